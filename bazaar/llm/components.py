"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

# Rows of one group that are compared with each other, or with as many others, at a time.
BLOCK_ROWS = 500


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for each linked id: ``node, component``, from links ``a, b``.

    Alternates two steps until the links form stars around the smallest id of each component:
    first each node links its larger neighbours to its smallest one, then its smaller ones.  Both
    steps are a combining minimum and a join, so a node with very many links is no bottleneck.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = stored(small.select("x.*").filter("a <> b").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def pairs_within(rows: DataFrame, key: str, id_col: str, condition: Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs of rows with the same ``key`` that meet ``condition``, columns named ``*_a`` and ``*_b``.

    The condition must pass a pair in one order only.  Groups larger than a block are cut into blocks
    and compared block by block, so a large group is spread over many tasks.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("__blocks"))
    cut = rows.join(sizes, key).withColumn("__own", F.pmod(F.xxhash64(id_col, F.lit(1)), F.col("__blocks")).cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1))
    a, b = (cut.select(key, F.col("__own").alias(own), each.alias(other),
                       *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != key])
            for side, own, other in (("a", "__x", "__y"), ("b", "__y", "__x")))
    same = (a[key] == b[key]) & (a["__x"] == b["__x"]) & (a["__y"] == b["__y"])
    return a.join(b, same & condition).drop(a["__x"], a["__y"], b["__x"], b["__y"], b[key])
