"""The raw request log and the per-kind command tables cut from it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import REQUESTS
from .tables import table_path


class SchemaMismatch(ValueError):
    """The log's files do not carry the declared column names and types."""


def check_schema(found, declared=REQUESTS) -> None:
    want = [(f.name, f.dataType) for f in declared.fields]
    got = [(f.name, f.dataType) for f in found.fields]
    if want != got:
        missing = sorted(set(n for n, _ in want) - set(n for n, _ in got))
        extra = sorted(set(n for n, _ in got) - set(n for n, _ in want))
        wrong = sorted(n for (n, t) in got if (n, t) not in want and n not in extra)
        raise SchemaMismatch(f"request log schema differs: missing={missing} extra={extra} retyped={wrong}")


def check_files(spark: SparkSession, path: str) -> None:
    """Reject the log if any of its files lacks a column, adds one or has another type.

    Reads each file's footer; a reader of the whole folder would take one file's columns for all.
    """
    files = spark.read.schema(REQUESTS).parquet(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        for schema in pool.map(lambda file: spark.read.parquet(file).schema, files):
            check_schema(schema)


def read_requests(spark: SparkSession, root: str, strict: bool = True) -> DataFrame:
    """Read the request log; with ``strict`` a file whose schema differs is rejected, not coerced."""
    path = table_path(root, "requests")
    if strict:
        check_files(spark, path)
    return spark.read.schema(REQUESTS).parquet(path)


def read_log_file(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Read request payloads delivered as JSON lines (or CSV) with the log's declared schema.

    Parsing fails on a value of the wrong type instead of turning it into NULL.
    """
    reader = spark.read.schema(REQUESTS).option("mode", "FAILFAST")
    if fmt == "json":
        return reader.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    raise ValueError(f"unsupported log format: {fmt}")


def commands(requests: DataFrame, kind: str, *columns: str) -> DataFrame:
    """One row per distinct ``seq`` of ``kind`` (compared exactly), with ``seq, ts`` and ``columns``.

    Redelivered copies share their ``seq`` and are identical, so any one of them stands for all.
    The kind filter and the projection reach the Parquet scan before the de-duplicating shuffle.
    """
    cols = ["seq", "ts", *columns]
    return requests.filter(F.col("kind") == F.lit(kind)).select(*cols).dropDuplicates(["seq"])


def commands_of(requests: DataFrame, kinds: tuple[str, ...], *columns: str) -> DataFrame:
    """Like :func:`commands` for several kinds together, keeping ``kind``."""
    cols = ["seq", "ts", "kind", *columns]
    return requests.filter(F.col("kind").isin(*kinds)).select(*cols).dropDuplicates(["seq"])
