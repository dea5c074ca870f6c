"""Tables that a job writes on its way, in the shared folder that the cluster names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the session's shared work folder and return it as read from there.

    Later steps, and executors that replace lost ones, read the files instead of computing the
    rows again.  Each call writes to a new folder.
    """
    path = f"{work_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_stored_order(docs: DataFrame, name: str) -> DataFrame:
    """``docs``, which must be read from Parquet files, with each row's place in the order it was written in.

    Spark reads files in any order, so a sorted table keeps its order only in where its rows stand.
    """
    placed = docs.drop(name).select("*", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("__file"),
                                    F.col("_metadata.row_index").alias("__row"))
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("__file").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("__file").alias("__of"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__before"))
    return placed.join(files, placed["__file"] == files["__of"]).withColumn(
        name, F.col("__before") + F.col("__row")).drop("__file", "__row", "__of", "__before")
