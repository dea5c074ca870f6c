"""Checks on loaded data: the request log's kinds and copies, and state-table key audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import KNOWN_KINDS
from .relational import null_safe_join


def known_kind(kind: str = "kind"):
    return F.coalesce(F.col(kind).isin(*KNOWN_KINDS), F.lit(False))


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(commands, quarantine)``: one row per distinct seq of a known kind, and the rest with a reason."""
    known = requests.filter(known_kind()).dropDuplicates(["seq"])
    other = requests.filter(~known_kind()).dropDuplicates(["seq"]).withColumn(
        "reason", F.when(F.col("kind").isNull(), F.lit("missing_kind")).otherwise(F.lit("unknown_kind")))
    return known, other


def copy_report(requests: DataFrame) -> DataFrame:
    """Rows read, distinct seqs, and redelivered copies dropped."""
    per_seq = requests.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
    return per_seq.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_read"),
        F.count(F.lit(1)).alias("distinct_seqs"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("copies_dropped"),
    )


def key_audit(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct keys (NULL parts equal), keys held by several rows, exact repeats."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    key_stats = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).cast("long").alias("repeated_keys"),
    ).withColumn("table_name", F.lit(name))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct")).withColumn("table_name", F.lit(name))
    return key_stats.join(distinct_rows, "table_name").select(
        "table_name", "rows", "distinct_keys", "repeated_keys",
        (F.col("rows") - F.col("_distinct")).cast("long").alias("exact_repeats"))


def repeated_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key another row also holds (NULL parts equal)."""
    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(*keys)
    return null_safe_join(df, hot, keys, "left_semi")


def dangling_rows(df: DataFrame, references: dict[str, str], users: DataFrame, products: DataFrame,
                  order_lines: DataFrame) -> DataFrame:
    """Rows of ``df`` that break a reference, once per broken one, named in ``reference``.

    ``references`` maps "user", "product" and "order" to the column that holds the id; NULL is never
    a known id.  With "options", a row of a known product must also carry the options that the
    product offers at its option level.
    """
    known = {"user": users.select("user_id"), "product": products.select("product_id"), "order": order_lines.select("order_id")}
    broken = []
    for reference, column in references.items():
        if reference != "options":
            ids = known[reference].toDF("__id").distinct().withColumn(f"__{reference}", F.lit(True))
            df = df.join(ids, F.col(column) == F.col("__id"), "left").drop("__id")
            broken.append(F.when(F.col(f"__{reference}").isNull(), F.lit(reference)))
    if "options" in references:
        offered = products.dropDuplicates(["product_id"]).select(
            F.col("product_id").alias("__id"), F.col("option_level").alias("__level"),
            F.col("colors.color_id").alias("__colors"), F.col("sizes.size_id").alias("__sizes"))
        df = df.join(offered, F.col("product_id") == F.col("__id"), "left")
        color, size = F.array_contains("__colors", F.col("color_id")), F.array_contains("__sizes", F.col("size_id"))
        right = (F.when(F.col("__level") == 3, color & size).when(F.col("__level") == 2, color & F.col("size_id").isNull())
                 .when(F.col("__level") == 1, F.col("color_id").isNull() & F.col("size_id").isNull()))
        broken.append(F.when(F.col("__id").isNotNull() & ~F.coalesce(right, F.lit(False)), F.lit("options")))
    rows = df.withColumn("reference", F.explode(F.array_compact(F.array(*broken))))
    return rows.drop(*[c for c in rows.columns if c.startswith("__")])
