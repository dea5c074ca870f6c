"""Exact de-duplication of documents, with frequent texts kept out of the shuffle.

A text's identity is the SHA-256 of its white-space-normalised form.  A Misra-Gries summary
(``DataFrame.freqItems``) names every digest that may hold more than ``SUPPORT`` of the rows; their
exact counts and first documents are then computed by a combining aggregate, and this table of at
most ``1 / SUPPORT`` rows is broadcast, so rows of frequent texts are decided where they are read.
The remaining digests have small groups by construction and go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .storage import stored

# Share of all rows above which a text counts as frequent; the summary holds 1 / SUPPORT digests.
SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text with each run of ASCII white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " "), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = SUPPORT) -> DataFrame:
    """Decide for every row whether it stays: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the smallest id stays; of repeated rows with that id exactly one stays.  A null
    text counts as empty.  A null id sorts last: such a row stays only if no other row has its
    text.  Other columns are ignored.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.unhex(text_digest(F.col(text_col))).alias("digest")),
                  "digests")
    # It compares strings by value but binary values by identity, hence the hex form.
    summary = rows.select(F.hex("digest").alias("hex")).freqItems(["hex"], support)
    frequent = summary.select(F.explode("hex_freqItems").alias("hex")).distinct().select(F.unhex("hex").alias("digest"))
    # The summary may name rare digests too; the exact count settles which of them are frequent.
    winners = stored(
        rows.join(F.broadcast(frequent), "digest").groupBy("digest").agg(
            F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "frequent")
    first = Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last())
    whole = Window.partitionBy("digest")

    rare = rows.join(F.broadcast(winners), "digest", "left_anti").select(
        "doc_id", "digest", F.min("doc_id").over(whole).alias("keep_id"),
        F.count(F.lit(1)).over(whole).alias("group_size"), (F.row_number().over(first) == 1).alias("kept"))
    common = rows.join(F.broadcast(winners), "digest")
    firsts = common.filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    # Rows repeated under the winning id are alike, so any one of them may stay.
    columns = ["doc_id", "digest", "keep_id", "group_size"]
    kept = firsts.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).select(
        *columns, F.explode(F.expr("transform(sequence(1L, copies), i -> i = 1)")).alias("kept"))
    dropped = common.filter(~F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(*columns, F.lit(False).alias("kept"))
    return rare.unionByName(kept).unionByName(dropped).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept."""
    digest, ident = "__text_digest", "__kept_id"
    kept = exact_duplicates(docs, id_col, text_col).filter("kept").select(
        F.col("doc_id").alias(ident), F.col("text_sha256").alias(digest + "_kept"))
    keyed = docs.withColumn(digest, text_digest(F.col(text_col)))
    joined = keyed.join(kept, keyed[id_col].eqNullSafe(kept[ident]) & (keyed[digest] == kept[digest + "_kept"]))
    one = Window.partitionBy(ident, digest + "_kept").orderBy(digest + "_kept")
    return joined.withColumn("__copy", F.row_number().over(one)).filter("__copy = 1").select(
        *[F.col(f"`{c}`") for c in docs.columns])


def documents_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The keep-or-drop decision for every row of the ``documents`` table."""
    return exact_duplicates(spark.read.parquet(table_path(root, "documents")))
