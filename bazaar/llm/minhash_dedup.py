"""Near-duplicate documents by SuperMinHash signatures.

Each shingle of a document draws a random permutation of the signature's places and offers each
place its rank plus a random fraction; a place keeps the smallest offer.  Ranks of one shingle are
all different, so places disagree less by chance than with independent hashes, and later ranks need
not be drawn once every place holds an earlier one.  Bands of the signature name candidates, the
full shingle sets confirm them, and confirmed links are grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .components import connected_components
from .storage import stored
from .words import LOWER, STEP, mixed, span_hashes, text_slices, words_of

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# A pair at the threshold shares no band with probability (1 - 0.8 ** 4) ** 24, about 3 in a million.
BANDS, BAND_PLACES = 24, 4
# Tell the two halves of a set's fingerprint apart.
SIDES = np.array([1, 2], np.uint64)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of the texts of a slice, and where each text's begin."""
    lowered = LOWER[data]
    starts, ends, row = words_of(lowered, bounds)
    words = span_hashes(lowered, starts, ends)
    count = np.bincount(row, minlength=len(bounds) - 1)
    # A text with fewer words than a shingle has one shingle of all its words.
    length = np.minimum(count, size)[row]
    place = np.arange(len(words)) - (np.cumsum(count) - count)[row]
    whole = place + length <= count[row]
    hashes = length.astype(np.uint64) * STEP
    for k in range(size):
        at = np.minimum(np.arange(len(words)) + k, max(len(words) - 1, 0))
        hashes = np.where(k < length, mixed(hashes ^ words[at]) + np.uint64(k), hashes)
    hashes, row = hashes[whole], row[whole]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(bounds)))


def super_minhash(hashes: np.ndarray, bounds: np.ndarray, places: int) -> np.ndarray:
    """Signature of each set, one row of ``places`` values for each pair of neighbouring bounds."""
    sets = len(bounds) - 1
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    signature = np.full((sets, places), np.uint64(places) << np.uint64(32))
    order, ranks = None, np.arange(1, places + 1, dtype=np.uint64) * STEP
    for rank in range(places):
        draw = mixed(hashes + ranks[rank])
        other = rank + (draw >> np.uint64(40)).astype(np.int64) % (places - rank)
        if rank == 0:
            place = first = other
        else:
            # The swaps of a shuffle, one for each rank.
            at = np.arange(len(order))
            place = order[at, other]
            order[at, other] = order[:, rank]
            order[:, rank] = place
        offer = (np.uint64(rank) << np.uint64(32)) | (draw & np.uint64(0xFFFFFFFF))
        np.minimum.at(signature, (owner, place), offer)
        going = (signature.max(axis=1) >= np.uint64(rank + 1) << np.uint64(32))[owner]
        if not going.any():
            break
        if rank == 0:
            hashes, owner, first = hashes[going], owner[going], first[going]
            order = np.tile(np.arange(places, dtype=np.uint8), (len(hashes), 1))
            order[np.arange(len(order)), first], order[:, 0] = 0, first
        elif going.mean() < 0.7:
            hashes, owner, order = hashes[going], owner[going], order[going]
    return signature


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, low, high, bands``: set size and fingerprint, band hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in text_slices(batch.column("text")):
                hashes, bounds = shingle_sets(data, rows, shingle_words)
                signature = super_minhash(hashes, bounds, BANDS * BAND_PLACES)
                bands = np.zeros((len(rows) - 1, BANDS), np.uint64)
                for k in range(BAND_PLACES):
                    bands = mixed(bands * np.uint64(3) + signature[:, k::BAND_PLACES])
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ seed)))) for seed in STEP * SIDES]
                low, high = (pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(rows) - 1), pa.array(np.diff(bounds)), low, high,
                     pa.ListArray.from_arrays(pa.array(np.arange(len(rows)) * BANDS, pa.int32()),
                                              pa.array(bands.view(np.int64).ravel()))],
                    ["doc_id", "n_shingles", "low", "high", "bands"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, low long, high long, bands array<long>")


def full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, shingles``: the sorted shingle hashes of each document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in text_slices(batch.column("text")):
                hashes, bounds = shingle_sets(data, rows, shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(rows) - 1),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))],
                    ["doc_id", "shingles"])

    return docs.mapInArrow(hashed, "doc_id long, shingles array<long>")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets reach the similarity."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return pairs.join(a, "a").join(b, "b").withColumn("common", common).filter(
        F.col("common") * 100 >= union * percent).select("a", "b")


def further_links(buckets: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` within buckets whose members the links found so far don't join.

    Shingles that no other document of such buckets has bound a document's similarity to all of
    them.  Only pairs within that bound are compared, inside the join, so a large group of texts
    that are alike but not enough gives no rows.
    """
    both = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    labelled = stored(buckets.join(low, buckets["doc_id"] == low["a"], "left").select(
        "bucket", "doc_id", F.least("low", "doc_id").alias("label")), "labelled")
    unsettled = labelled.groupBy("bucket").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).filter("lo < hi")
    labelled = stored(labelled.join(unsettled.select("bucket"), "bucket"), "unsettled")
    held = stored(sets.join(labelled.select("doc_id").distinct(), "doc_id"), "unsettled-shingles")
    alone = held.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).filter("n = 1")
    own = alone.groupBy("doc_id").agg(F.count(F.lit(1)).alias("own"))
    rows = labelled.join(held.join(own, "doc_id", "left").na.fill(0, ["own"]), "doc_id").withColumn(
        "shared", F.size("shingles") - F.col("own"))
    a, b = (rows.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "bucket"])
            for side in "ab")
    most = F.least("shared_a", "shared_b")
    least_union = F.greatest("shared_a", "shared_b") + F.col("own_a") + F.col("own_b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    alike = F.when((F.col("label_a") < F.col("label_b")) & (most * 100 >= least_union * percent), common * (100 + percent) >=
                   (F.size("shingles_a") + F.size("shingles_b")) * percent)
    return a.join(b, (a["bucket"] == b["bucket"]) & alike).select(
        F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group near-duplicates: ``doc_id, n_shingles, component_id, kept``, one row for each row.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  Documents
    whose sets of shingles have ``percent`` of their union in common are linked; ``component_id``
    is the smallest id that links lead to, and the row with that id is kept.  A document without
    words is linked with nothing.  Rows that share an id count as versions of one document.  A row
    with a null id can't be named in a group: it is kept, with a null component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(sketches(texts, shingle_words), "sketches")
    named = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets are one class, for which its smallest id stands from here on.
    classes = named.groupBy("low", "high").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("x")).select(
        "low", "high", "x.*")
    members = stored(named.select("doc_id", "low", "high").join(
        classes.select("low", "high", F.col("doc_id").alias("class")), ["low", "high"]).select("doc_id", "class"), "classes")
    banded = classes.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "value")).select(
        "doc_id", "n_shingles", F.xxhash64("band", "value").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    buckets = stored(banded.join(shared, "bucket"), "buckets")
    sets = stored(full_sets(texts.join(buckets.select("doc_id").distinct(), "doc_id"), shingle_words), "shingles")

    # Most links show when the members of a bucket are compared with its smallest id.
    pivots = buckets.groupBy("bucket").agg(F.min("doc_id").alias("a"))
    pairs = stored(buckets.join(pivots, "bucket").filter("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct(),
                   "pivot-pairs")
    found = stored(similar(pairs, sets, percent), "pivot-links")
    rest = further_links(buckets, found, sets, percent)
    equal = members.filter("doc_id <> class").select(F.col("doc_id").alias("a"), F.col("class").alias("b"))
    links = equal.unionByName(found).unionByName(rest)
    components = connected_components(links)
    return rows.join(components, rows["doc_id"] == components["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("component").isNull() | (F.col("component") == F.col("doc_id"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` without the documents that have a kept near-duplicate."""
    gone = near_duplicates(docs, id_col, text_col, shingle_words, percent).filter("NOT kept").select(
        F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs[id_col] == gone["__gone"], "left_anti")


def documents_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, on shingles of four words."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")), shingle_words=4)
