"""Sources and sinks: Parquet snapshots, the request log, JSON exports and JDBC."""

from .requests import SchemaMismatch, check_schema, commands, commands_of, read_log_file, read_requests
from .tables import (
    is_directory,
    is_published,
    path_exists,
    new_run_dir,
    read_table,
    read_tables,
    table_path,
    work_root,
    write_table,
)

__all__ = [
    "SchemaMismatch", "check_schema", "commands", "commands_of", "read_log_file", "read_requests", "is_directory", "is_published", "path_exists",
    "new_run_dir", "read_table", "read_tables", "table_path", "work_root", "write_table",
]
