"""Materialising a job's outputs under one new run folder.

Each saved table is written once and read back, which cuts the lineage (a lost executor
re-reads files instead of recomputing the plan) and lets later outputs of the same run build
on it without recomputing it.  ``commit`` writes the marker that publishes the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import PUBLISHED_MARKER, new_run_dir, write_table


class Run:
    def __init__(self, spark: SparkSession, job: str, run_dir: str | None = None):
        self.spark = spark
        self.dir = run_dir or new_run_dir(spark, job)
        self.paths: dict[str, str] = {}

    def save(self, name: str, df: DataFrame, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> DataFrame:
        path = write_table(df, f"{self.dir}/{name}.{'parquet' if fmt == 'parquet' else fmt}", fmt, partition_by)
        self.paths[name] = path
        if fmt == "parquet":
            # The known schema spares a job that reads it from the files.
            return self.spark.read.schema(df.schema).parquet(path)
        return df

    def commit(self) -> str:
        names = ",".join(sorted(self.paths))
        marker = self.spark.createDataFrame([(names,)], "tables string").coalesce(1)
        marker.write.mode("errorifexists").text(f"{self.dir}/{PUBLISHED_MARKER}")
        return self.dir
