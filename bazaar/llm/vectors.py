"""Which vectors of a table can be compared with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(vector_col: str) -> Column:
    """Whether a vector is present and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def common_length(rows: DataFrame, vector_col: str) -> int:
    """The length that most vectors have, the smaller one if tied; 0 in an empty table."""
    most = rows.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return most["n"] if most else 0
