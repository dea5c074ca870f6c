"""Documents that share most of their word n-grams, by an exact similarity join.

Two sets that reach the similarity share n-grams near the front of any common order.  In the order
of hashes, a short head of every set already shows which documents have too much text of their own
to match any other.  The sets of the rest are put in order of rarity: only their rarest n-grams are
joined, sizes, places and a bitmap of the remaining n-grams rule out most pairs, and each pair that
is left is verified once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .components import connected_components, pairs_within
from .minhash_dedup import SHINGLE_WORDS, SIMILARITY_PERCENT, shingle_sets, similar
from .storage import stored
from .words import mixed, text_slices

# Ranges of hashes whose n-grams a set's bitmap counts, one bit each.
BITMAP_BITS = 256
# Lengths of the heads that tell which documents can match any, and of those that are joined.
SHORT_REACH, LONG_REACH = 0.5, 2.0
# Sets with which all that share an n-gram are compared at first, and next.
PIVOTS = (1, 16)
# N-grams before each one that show whether two sets have met already.
BEFORE = 4
# Bits that mark the texts to read again, and how many of them Spark puts into one bitmap.
MARKS, BITMAP_MARKS = 1 << 25, 1 << 15


def required(size: np.ndarray, percent: int) -> np.ndarray:
    """N-grams that a set of this size has in common with any set it matches, at least."""
    return -(-size * percent // 100)


def head_overlap(size: np.ndarray, percent: int, reach: float) -> np.ndarray:
    """N-grams that the heads of two matching sets share, if the smaller has this size.

    A head is that long and longer by as many n-grams as the set may have that its match lacks.
    ``reach`` sets the length, as a multiple of these.
    """
    lacking = size - required(size, percent)
    return np.minimum(np.ceil(lacking * reach).astype(np.int64) + 1, required(size, percent))


def head_lengths(size: np.ndarray, percent: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Length of each set's head, and n-grams that it shares with the head of any match, at least."""
    return (size - required(size, percent) + head_overlap(size, percent, reach),
            head_overlap(required(size, percent), percent, reach))


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A fingerprint of each set."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes))))
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def set_bitmaps(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each set, whether each range of hashes holds an odd number of it, one bit each."""
    n = np.diff(bounds)
    cell = np.repeat(np.arange(len(n)), n) * BITMAP_BITS + (hashes % np.uint64(BITMAP_BITS)).astype(np.int64)
    odd = np.bincount(cell, minlength=len(n) * BITMAP_BITS).astype(np.uint8) & 1
    return lists(np.packbits(odd).view(np.int64), np.arange(len(n) + 1) * (BITMAP_BITS // 64))


def heads(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, id, n, own, head``: fingerprint and size of each document's set, and its first hashes.

    A document matches none if more than ``own`` hashes of its head are in no other head.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, rows in text_slices(batch.column("text")):
                hashes, at = shingle_sets(data, rows, size)
                n = np.diff(at)
                length, shared = head_lengths(n, percent, SHORT_REACH)
                place = np.arange(len(hashes)) - np.repeat(at[:-1], n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(n)), pa.array(set_ids(hashes, at)), pa.array(n, pa.int32()),
                     pa.array(length - shared, pa.int32()),
                     lists(hashes[place < np.repeat(length, n)], np.concatenate(([0], np.cumsum(length))))],
                    ["doc_id", "id", "n", "own", "head"])

    return docs.mapInArrow(read, f"doc_id {id_type}, id long, n int, own int, head array<long>")


def mark(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(MARKS))


def marks(rows: DataFrame, column: str) -> np.ndarray:
    """A bitmap of fixed size in which the mark of each value is set, and few others."""
    at = rows.select(mark(column).alias("at"))
    bitmaps = at.groupBy(F.floor(F.col("at") / BITMAP_MARKS).alias("nth")).agg(
        F.bitmap_construct_agg(F.col("at") % BITMAP_MARKS).alias("bits")).collect()
    out = np.zeros((MARKS // BITMAP_MARKS, BITMAP_MARKS // 8), np.uint8)
    for row in bitmaps:
        out[row["nth"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def ngram_sets(docs: DataFrame, wanted: np.ndarray, size: int, percent: int) -> DataFrame:
    """``id, n, length, shared, bits, shingles``: whole sets of the documents marked in ``wanted``, in the order of hashes.

    ``bits`` tell whether each range of hashes holds an odd number of the set.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("mark").to_numpy()
            batch = batch.filter(pa.array((wanted[at >> 3] >> (at & 7) & 1).astype(bool)))
            if not batch.num_rows:
                continue
            for _, data, rows in text_slices(batch.column("text")):
                hashes, at = shingle_sets(data, rows, size)
                n = np.diff(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_ids(hashes, at)), *[pa.array(x, pa.int32()) for x in (n, *head_lengths(n, percent, LONG_REACH))],
                     set_bitmaps(hashes, at), lists(hashes, at)],
                    ["id", "n", "length", "shared", "bits", "shingles"])

    return docs.select("text", mark("doc_id").alias("mark")).mapInArrow(
        read, "id long, n int, length int, shared int, bits array<long>, shingles array<long>")


FIELDS = ("own", "id", "n", "length", "shared", "place", "bits")


def rarest(sets: DataFrame) -> DataFrame:
    """``token``, ``FIELDS`` and ``before``: the n-grams of each head on which matches must meet, placed by rarity.

    N-grams that no other head has come first; there are ``own`` of them.  They lead nowhere, but they
    use up places.  Where all heads with an n-gram have the same one before it, they meet there already,
    and it is left out.  ``before`` has the last n-grams of those left that come before this one in the head.
    """
    tokens = sets.select("id", F.explode(F.slice("shingles", F.lit(1), F.col("length"))).alias("token"))
    holders = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    of_set = Window.partitionBy("id")
    by_rarity = of_set.orderBy("holders", "token")
    ranked = tokens.join(holders, "token").select(
        "token", "id", F.row_number().over(by_rarity).alias("place"), F.count(F.lit(1)).over(of_set).alias("held"),
        F.lag("token").over(by_rarity).alias("last"))
    placed = stored(ranked.join(sets.select("id", "length", "shared"), "id").withColumn("own", F.col("length") - F.col("held")).withColumn(
        "place", F.col("own") + F.col("place")).filter(F.col("place") <= F.col("length") - F.col("shared") + 1).select(
        "token", "id", "own", "place", "last"), "placed-ngrams")
    meeting = placed.groupBy("token").agg(F.count(F.lit(1)).alias("holders"), F.count("last").alias("later"), F.min("last").alias(
        "lo"), F.max("last").alias("hi")).filter("holders > 1 AND NOT (later = holders AND lo = hi)").select("token")
    by_place = of_set.orderBy("place")
    return placed.join(meeting, "token").drop("last").join(sets.select("id", "n", "length", "shared", "bits"), "id").select(
        "token", *FIELDS, F.array(*[F.lag("token", k).over(by_place) for k in range(1, BEFORE + 1)]).alias("before"))


def may_match(percent: int) -> Column:
    """Whether rows ``*_a`` and ``*_b`` of one n-gram can belong to sets that reach the similarity."""
    both = F.col("n_a") + F.col("n_b")
    length = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    # All n-grams of the heads before the common one, and all behind it, as far as both have them.
    behind = F.least(F.col("length_a") - F.col("place_a"), F.col("length_b") - F.col("place_b"))
    position = F.least("place_a", "place_b") + behind >= F.greatest("shared_a", "shared_b")
    # Each differing bit is an n-gram that one of the sets lacks, wherever it stands.
    lacking = sum(F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(BITMAP_BITS // 64))
    suffix = (both - lacking) * (100 + percent) >= both * 2 * percent
    return length & position & suffix


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets reach the similarity; only sets in a pair are moved."""
    asked = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "ngram-asked")
    held = sets.join(asked, "id", "left_semi").select(F.col("id").alias("doc_id"), "shingles")
    return similar(pairs, held, percent)


def unsettled(prefix: DataFrame, groups: DataFrame, compared: int) -> DataFrame:
    """``prefix`` with each set's group as ``label``, for n-grams of over ``compared`` sets in different groups."""
    labelled = prefix.join(groups, prefix["id"] == groups["node"], "left").withColumn(
        "label", F.coalesce("component", "id")).drop("node", "component")
    apart = labelled.groupBy("token").agg(F.min("label").alias("lo"), F.max("label").alias("hi"), F.count(F.lit(1)).alias(
        "holders")).filter((F.col("lo") < F.col("hi")) & (F.col("holders") > compared))
    return labelled.join(apart.select("token"), "token")


def matches(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all sets which matches connect.

    Sets that share a rare n-gram are first compared with the one of them that has the fewest n-grams
    of its own, as the original has among its altered copies.  Where that leaves them in different
    groups, they are compared with a few more, and then all pairs across the groups that are left.
    No pair is verified twice.
    """
    prefix = stored(rarest(sets), "rare-ngrams")
    pair = [F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")]
    rows, tried, known = prefix.withColumn("label", F.col("id")), None, None
    for count in PIVOTS:
        few = rows.withColumn("nth", F.row_number().over(Window.partitionBy("token").orderBy("own", "id"))).filter(F.col("nth") <= count)
        a, b = (x.select("token", *[F.col(c).alias(f"{c}_{side}") for c in (*FIELDS, "label")]) for x, side in ((few, "a"), (rows, "b")))
        pairs = b.join(a, "token").filter((F.col("label_a") != F.col("label_b")) & may_match(percent)).select(*pair).distinct()
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs, "ngram-pairs")
        found = confirmed(pairs, sets, percent)
        groups = stored(connected_components(found.unionByName(known) if known else found), "ngram-groups")
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        tried = tried.unionByName(pairs) if tried else pairs
        # One more set than these has been compared with all others too.
        rows = stored(unsettled(prefix, groups, count + 1), "open-ngrams")
    # Most pairs share many n-grams; the first of them is enough.
    first = ~F.coalesce(F.arrays_overlap("before_a", "before_b"), F.lit(False))
    pairs = pairs_within(rows, "token", "id", (F.col("label_a") < F.col("label_b")) & may_match(percent) & first).select(*pair).distinct()
    further = confirmed(stored(pairs.join(tried, ["a", "b"], "left_anti"), "further-pairs"), sets, percent)
    return known.unionByName(further)


def ngram_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Groups of documents by shared n-grams: ``doc_id, n_shingles, component_id``, one row for each row.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; a text with
    fewer than ``words`` of them is one n-gram.  Documents are linked when ``percent`` of the n-grams
    that either has are in both, and ``component_id`` is the smallest id that links lead to.  Null
    and empty texts are linked with nothing.  Rows that share an id are told apart by their texts.
    A row with a null id is grouped by its text, but no group is named after it.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(heads(texts, words, percent), "heads")
    single = rows.select("id", F.explode("head").alias("token")).groupBy("token").agg(
        F.min("id").alias("id"), F.max("id").alias("hi")).filter("id = hi").groupBy("id").agg(F.count(F.lit(1)).alias("single"))
    classes = rows.filter("n > 0").groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.first("own").alias("own"))
    close = stored(classes.join(single, "id", "left").filter("coalesce(single, 0) <= own").select("id", "doc_id"), "close-texts")
    sets = stored(ngram_sets(texts, marks(close, "doc_id"), words, percent).join(close.select("id"), "id").dropDuplicates(["id"]),
                  "ngram-sets")
    groups = connected_components(matches(sets, percent))
    named = rows.select("doc_id", "id", "n").join(groups, rows["id"] == groups["node"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("label"))
    named = stored(named, "ngram-labels")
    lowest = named.filter("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("lowest"))
    return named.join(lowest, (named["label"] == lowest["label"]) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def documents_ngram_matches(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the whole ``documents`` table that share 85 % of their runs of four words."""
    return ngram_matches(spark.read.parquet(table_path(root, "documents")), words=4, percent=85)
