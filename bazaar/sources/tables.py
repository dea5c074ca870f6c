"""Reading state snapshots and publishing the next ones.

Snapshots are Parquet.  A job never overwrites a path it reads: each run writes under a new
folder, and a multi-table publish writes a marker last, so readers use a version only once
every table of it is complete.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..schemas import SCHEMAS

PUBLISHED_MARKER = "_PUBLISHED"
# Timestamps in JSON exports keep their microseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a named table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put checkpoints, streaming state and published snapshots below it.  Only a local
    session without the setting gets a fresh folder of its own as its checkpoint folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="bazaar-work-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one job's outputs."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to a new ``path`` (failing if it exists) as Parquet or JSON lines."""
    writer = df.write.mode("errorifexists")
    if fmt == "json":
        writer = writer.option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return path


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system the session can reach."""
    return _fs_status(spark, path) is not None


def is_directory(spark: SparkSession, path: str) -> bool:
    status = _fs_status(spark, path)
    return status is not None and status.isDirectory()


def is_published(spark: SparkSession, run_dir: str) -> bool:
    """True once a run finished writing every table of ``run_dir`` and its marker."""
    return path_exists(spark, f"{run_dir.rstrip('/')}/{PUBLISHED_MARKER}")
