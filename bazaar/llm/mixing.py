"""Mixing sources to target weights along a curriculum.

Each source has a weight that changes over training time.  Its integral over time, scaled to the
source's target, is the number of words the mix has taken from the source by then; inverting that
curve gives the time at which each document of the source is due.  Documents of all sources are
then sorted by that position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.relational import global_rank
from ..sources.tables import table_path
from .storage import stored

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
# Relative weight of a source at the start and the end of training, repeating over the sources
# like WEIGHTS; it moves linearly in between.
SCHEDULES = ((1.5, 0.5), (0.5, 1.5), (1.0, 1.0))
# Each source's documents are cut into this many hashed slices for the running sums.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    gaps = F.regexp_replace(F.coalesce(text, F.lit("")), "[^\\x20\\x09-\\x0D]+", "x")
    return F.length(F.regexp_replace(gaps, "[\\x20\\x09-\\x0D]+", "")).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words the mix should take from each source: ``source, source_size, target, turn``.

    Sources take ``weights`` in turn, by code point with null last.  A source gives at most
    ``max_repeats`` times its size; what it can't give is shared among the others by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(per_source, [F.col("source").asc_nulls_last()], "turn")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("turn") - 1) % len(weights) + 1).cast("int"))
    table = stored(ranked.withColumn("weight", weight), "sources")
    limit = F.col("source_size") * F.lit(float(max_repeats))
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * total_share
    level, full = 0.0, -1
    while True:
        # The level rises as sources fill up, so each pass can only add to the full ones.
        is_full = F.lit(level) * F.col("weight") >= limit if full >= 0 else F.lit(False)
        row = table.agg(F.count(F.when(is_full, 1)).alias("n"), F.sum(F.when(is_full, limit)).alias("given"),
                        F.sum(F.when(~is_full, F.col("weight"))).alias("open")).first()
        if row["n"] == full or not row["open"]:
            break
        full, level = row["n"], (total - (row["given"] or 0.0)) / row["open"]
    if row["n"] and not row["open"]:
        target = limit
    else:
        target = F.least(limit, F.lit(level) * F.col("weight"))
    return table.select("source", "source_size", target.alias("target"), "turn")


def due_time(share: Column, start: Column, end: Column) -> Column:
    """Time in [0, 1] by which ``share`` of a source's target is taken.

    The weight moves linearly from ``start`` to ``end``; its integral, a quadratic, is inverted.
    """
    area = (start + end) / 2 * share
    slope = end - start
    root = F.sqrt(F.greatest(start * start + slope * area * 2, F.lit(0.0)))
    return F.least(F.lit(1.0), area * 2 / (start + root))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = 17, schedules=SCHEDULES, **options) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, positions``.

    ``taken`` counts the words that the mix takes from the document, repeats included;
    ``positions`` holds the time in [0, 1] of each of its turns, none if the mix leaves it out.
    The order inside a source is a seeded hash of id and text, so reruns agree.  Null texts have
    size 0 and are never taken; null ids and sources are values like others.
    """
    sizes = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw")), "sizes")
    targets = source_targets(sizes, **options)
    slot = F.pmod(F.shiftright("draw", 20), F.lit(SLICES)).alias("slot")
    keyed = sizes.withColumn("slot", slot)
    slots = keyed.groupBy("source", "slot").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slots.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(
        targets, slots["source"].eqNullSafe(targets["source"])).select(
        slots["source"].alias("s"), F.col("slot").alias("b"), "offset", "source_size", "target", "turn")
    joined = keyed.join(offsets, keyed["source"].eqNullSafe(offsets["s"]) & (keyed["slot"] == offsets["b"]))
    before = Window.partitionBy("s", "b").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("offset") + F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("size") / 2
    # A document's k-th turn comes k source sizes later; it is taken if its middle is within the target.
    due = joined.withColumn("middle", middle).withColumn("turns", F.when(F.col("size") > 0, F.greatest(
        F.lit(0), F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")))).otherwise(F.lit(0)).cast("int"))

    def scheduled(side: int) -> Column:
        return F.element_at(F.array(*[F.lit(float(s[side])) for s in schedules]),
                            ((F.col("turn") - 1) % len(schedules) + 1).cast("int"))

    turns = F.expr("transform(sequence(0, greatest(turns, 1) - 1), k -> (middle + k * source_size) / target)")
    return due.withColumn("from", scheduled(0)).withColumn("to", scheduled(1)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("turns")).alias("taken"),
        F.when(F.col("turns") > 0, F.transform(turns, lambda share: due_time(share, F.col("from"), F.col("to"))))
        .otherwise(F.array().cast("array<double>")).alias("positions"), "draw")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source", seed: int = 17, **options) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix takes it.

    Rows that are equal in id and text take the same places.  Null texts have no words and are left out.
    """
    plan = mix_plan(docs, id_col, text_col, source_col, seed, **options).filter("taken > 0").groupBy("doc_id", "draw").agg(
        F.min("positions").alias("__positions"))
    plan = plan.select(F.col("doc_id").alias("__id"), F.col("draw").alias("__draw"), "__positions")
    keyed = docs.withColumn("__hash", F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)))
    joined = keyed.join(plan, keyed[id_col].eqNullSafe(plan["__id"]) & (keyed["__hash"] == plan["__draw"]))
    return joined.withColumn("__position", F.explode("__positions")).orderBy("__position", "__hash").select(
        *[F.col(f"`{c}`") for c in docs.columns])


def documents_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the whole ``documents`` table, in order of first position; unused documents last."""
    plan = mix_plan(spark.read.parquet(table_path(root, "documents")))
    return plan.drop("draw").orderBy(F.try_element_at("positions", F.lit(1)).asc_nulls_last(), "doc_id")
