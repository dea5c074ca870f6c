"""Hard negatives: rows of another label that come close to an anchor, but not as close as its positives.

Candidates lie along a Hilbert curve and are stored in blocks, one Parquet row each, beside the
smallest and largest value of every dimension in the block.  Interval arithmetic on these gives
bounds of the scores that an anchor can have in a block.  So only blocks that can hold a row for one
of an anchor's windows of scores are read for it, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .vectors import common_length, finite_vectors

# Components are counted in steps of 1 / SCALE; larger ones than LARGEST steps would make inexact scores.
SCALE, LARGEST = 256, 1 << 20
CURVE_DIMENSIONS, CURVE_BITS = 15, 4
BLOCK_ROWS, PACK_ANCHORS = 1_000, 1_000
# Blocks whose bounds, and blocks whose rows, one task handles for a pack of anchors.
ZONES_AT_ONCE, BLOCKS_AT_ONCE = 10_000, 100
WINDOWS_AT_ONCE = 1_000
ANY_SCORE = 1 << 60


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (a row of whole numbers below ``2 ** bits``) on the Hilbert curve."""
    cells, count = cells.astype(np.int64).copy(), cells.shape[1]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(count):
            turned = (cells[:, i] >> bit) & 1 == 1
            swap = np.where(turned, 0, (cells[:, 0] ^ cells[:, i]) & low)
            cells[:, 0] ^= np.where(turned, low, swap)
            cells[:, i] ^= swap
    cells = np.bitwise_xor.accumulate(cells, axis=1)
    flip = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((cells[:, -1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    cells ^= flip[:, None]
    place = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(count):
            place = (place << 1) | ((cells[:, i] >> bit) & 1)
    return place


def along_curve(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``place`` on a Hilbert curve through the dimensions that vary most."""
    spread = rows.select(F.posexplode("q").alias("i", "x")).groupBy("i").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd")).orderBy(F.desc("sd"), "i").limit(CURVE_DIMENSIONS).collect()
    chosen = [r.i for r in spread]
    low, width = np.array([r["mean"] - 2 * r.sd for r in spread]), np.array([4 * r.sd or 1.0 for r in spread])

    @F.pandas_udf("long")
    def place(q: pd.Series) -> pd.Series:
        if not len(q):
            return pd.Series([], dtype="int64")
        cells = (np.stack(q.to_list())[:, chosen] - low) / width * (1 << CURVE_BITS)
        return pd.Series(curve_places(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS))

    return rows.withColumn("place", place("q"))


def zone_blocks(rows: DataFrame) -> DataFrame:
    """Neighbours on the curve packed in blocks: ``block, ids, labels, rows, low, high, kinds``.

    ``rows`` holds the vectors one after another, ``low`` and ``high`` are the zone map, and ``kinds``
    lists the different labels.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[at:at + BLOCK_ROWS].sort_values("vec_id")
                q = np.stack(part.q.to_list())
                yield pd.DataFrame({"block": [part.vec_id.iat[0]], "ids": [part.vec_id.to_numpy()], "labels": [part.label.to_numpy()],
                                    "rows": [q.ravel()], "low": [q.min(axis=0)], "high": [q.max(axis=0)],
                                    "kinds": [part.label.unique()]})

    ordered = rows.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    return ordered.select("vec_id", "label", "q").mapInPandas(
        pack, "block long, ids array<long>, labels array<long>, rows array<int>, low array<int>, high array<int>, kinds array<long>")


def chosen_blocks(windows: DataFrame, zones: DataFrame, zone_count: int, same: bool) -> DataFrame:
    """``pack, block``: the blocks that may hold a row for a window of the pack's anchors."""
    parts = max(1, -(-zone_count // ZONES_AT_ONCE))

    def choose(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"pack": [], "block": []})
        low, high = np.stack(held.low.to_list()).astype(float), np.stack(held.high.to_list()).astype(float)
        hit = np.zeros(len(held), bool)
        for at in range(0, len(asked), WINDOWS_AT_ONCE):
            some = asked.iloc[at:at + WINDOWS_AT_ONCE]
            least, most = score_bounds(np.stack(some.q.to_list()).astype(float), low, high)
            fits = (most >= some.low.to_numpy()[:, None]) & (least <= some.high.to_numpy()[:, None])
            for column in np.flatnonzero(fits.any(axis=0) & ~hit):
                label = some.label.to_numpy()[fits[:, column]]
                kinds = held.kinds.iat[column]
                hit[column] = np.isin(label, kinds).any() if same else len(kinds) > 1 or (label != kinds[0]).any()
        return pd.DataFrame({"pack": asked["pack"].iat[0], "block": held.block[hit]})

    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    packs = stored(windows.select("pack").distinct(), "packs")
    held = zones.select("block", "low", "high", "kinds", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int").alias("part"))
    asked = windows.withColumn("part", part)
    spread = held.join(packs.withColumn("part", part), "part")
    return asked.groupBy("pack", "part").cogroup(spread.groupBy("pack", "part")).applyInPandas(choose, "pack int, block long")


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def best_in_blocks(windows: DataFrame, reads: DataFrame, blocks: DataFrame, block_count: int, k: int, same: bool) -> DataFrame:
    """First ``k`` rows of each window in the blocks read for its pack: ``anchor_id, window, vec_id, score``."""
    shares = max(1, -(-block_count // BLOCKS_AT_ONCE))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        for at in range(0, len(asked) if len(held) else 0, WINDOWS_AT_ONCE):
            some = asked.iloc[at:at + WINDOWS_AT_ONCE]
            q, label, own = np.stack(some.q.to_list()).astype(float), some.label.to_numpy()[:, None], some.anchor_id.to_numpy()[:, None]
            lowest, highest = some.low.to_numpy()[:, None], some.high.to_numpy()[:, None]
            best = np.full((len(some), 1), -np.inf), np.zeros((len(some), 1), np.int64)
            for ids, labels, flat in zip(held.ids, held.labels, held.rows):
                score = q @ np.asarray(flat).reshape(len(ids), -1).T
                fits = ((label == labels) == same) & (own != ids) & (score >= lowest) & (score <= highest)
                # Ids rise within a block, so a place behind the score makes ties go to the smaller id.
                order = np.where(fits, score * len(ids) - np.arange(len(ids)), -np.inf)
                first = np.argpartition(-order, min(k, len(ids)) - 1, axis=1)[:, :k]
                scores = np.where(np.take_along_axis(fits, first, 1), np.take_along_axis(score, first, 1), -np.inf)
                scores, ends = np.hstack((best[0], scores)), np.hstack((best[1], np.asarray(ids)[first]))
                top = np.lexsort((ends, -scores), axis=1)[:, :k]
                best = np.take_along_axis(scores, top, 1), np.take_along_axis(ends, top, 1)
            line, place = np.nonzero(np.isfinite(best[0]))
            found.append(pd.DataFrame({"anchor_id": some.anchor_id.to_numpy()[line], "window": some.window.to_numpy()[line],
                                       "vec_id": best[1][line, place], "score": best[0][line, place].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []})

    share = F.pmod(F.xxhash64("block", F.lit(1)), F.lit(shares)).cast("int")
    held = blocks.select("block", "ids", "labels", "rows").join(reads, "block").withColumn("share", share)
    asked = windows.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    found = asked.groupBy("pack", "share").cogroup(held.groupBy("pack", "share")).applyInPandas(
        search, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def best_in_windows(windows: DataFrame, blocks: DataFrame, k: int, same: bool) -> DataFrame:
    """First ``k`` rows in each window: ``anchor_id, window, rank, vec_id, score``.

    ``windows`` are ``anchor_id, q, label, pack, home, window, low, high``.  The block in which an
    anchor lies is read first.  What it holds raises the window's lower end, and with it the bar for other blocks.
    """
    count = blocks.count()
    home = stored(windows.select("pack", F.col("home").alias("block")).distinct(), "home-blocks")
    first = best_in_blocks(windows, home, blocks, count, k, same).filter(F.col("rank") == k).select(
        "anchor_id", "window", F.col("score").alias("bar"))
    raised = stored(windows.join(first, ["anchor_id", "window"], "left").withColumn(
        "low", F.greatest("low", "bar")).drop("bar"), "score-windows")
    reads = stored(chosen_blocks(raised, blocks, count, same), "chosen-blocks")
    return best_in_blocks(raised, reads, blocks, count, k, same)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two vectors whose components are rounded down to steps of 1/256.
    An anchor's positives are its best rows of the same label.  For each, the negatives are the best
    rows of other labels that score between the two percentages of the positive.  Ties go to the
    smaller id.  Positives without such rows, and those that score below 0, give no row.

    Rows with a null id or label, and vectors that are null, hold null or non-finite components or
    components above 4,096 in size, or differ in length from most, take no part.  Of rows that share
    an id, the one with the smallest label and vector counts.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("name"), F.col(vector_col).alias("v"),
                          F.coalesce(is_anchor, F.lit(False)).alias("anchor")).filter(
        F.col("vec_id").isNotNull() & F.col("name").isNotNull() & finite_vectors("v")).withColumn(
        "q", F.transform("v", lambda x: F.floor(x.cast("double") * SCALE))).filter(
        F.forall("q", lambda x: F.abs(x) <= LARGEST)).groupBy("vec_id").agg(F.min(F.struct("name", "q", "anchor")).alias("r"))
    rows = stored(rows.select("vec_id", F.xxhash64("r.name").alias("label"), F.col("r.q").cast("array<int>").alias("q"), "r.anchor"),
                  "whole-vectors")
    rows = stored(along_curve(rows.filter(F.size("q") == common_length(rows, "q"))), "curve")
    blocks = stored(zone_blocks(rows), "zone-blocks")
    anchors = rows.filter("anchor")
    packs = max(1, -(-anchors.count() // PACK_ANCHORS))
    homes = blocks.select(F.col("block").alias("home"), F.explode("ids").alias("anchor_id"))
    asked = stored(anchors.select(F.col("vec_id").alias("anchor_id"), "q", "label", "place").join(homes, "anchor_id").repartitionByRange(
        packs, "place", "anchor_id").withColumn("pack", F.spark_partition_id()).drop("place"), "anchors")
    everything = asked.withColumns({"window": F.lit(0).cast("long"), "low": F.lit(-ANY_SCORE), "high": F.lit(ANY_SCORE)})
    best = stored(best_in_windows(everything, blocks, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = asked.join(best, "anchor_id").select(
        *asked.columns, F.col("positive_id").alias("window"),
        F.ceil(F.col("positive_score") * low_percent / 100).alias("low"), F.floor(F.col("positive_score") * high_percent / 100).alias("high"))
    found = best_in_windows(windows.filter("low <= high"), blocks, negatives, False)
    return found.withColumnRenamed("window", "positive_id").join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
