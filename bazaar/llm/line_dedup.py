"""Near-duplicate lines by an exact set-similarity join.

A line's tokens are its runs of five words.  Two sets that reach the similarity share a token among
the first few of both in any common order.  The order of hashes shows which lines can match any
other at all; the tokens of those are put in order of rarity and joined on the rarest, sizes and the
place of the shared token rule out most pairs, and full sets confirm the rest.  Of each class of
matching lines, the first one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .components import connected_components
from .minhash_dedup import SHINGLE_WORDS, SIMILARITY_PERCENT, shingle_sets
from .ngram_join import head_lengths, lists, LONG_REACH, matches, set_bitmaps, set_ids
from .storage import stored
from .words import text_slices

NEWLINE = 10
# Length of the heads that tell which lines can match any.
SHORT_REACH = 0.15
# Most lines, and tokens on average, of a class that are compared with one of its lines at a time.
BLOCK_LINES, BLOCK_TOKENS = 200, 200_000


def first_tokens(tokens: np.ndarray, at: np.ndarray, ids: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens that lead the lines of a slice, where each line's begin, and how many more each line shares.

    At most two lines of the slice keep a token, so a frequent line or token gives few rows.  The other
    lines that have it are known to share it.
    """
    once = np.zeros(len(ids), bool)
    once[np.unique(ids, return_index=True)[1]] = True
    owner = np.repeat(np.arange(len(ids)), np.diff(at))
    used = np.flatnonzero((np.arange(len(tokens)) - at[owner] < length[owner]) & once[owner])
    used = used[np.argsort(tokens[used], kind="stable")]
    new = np.ones(len(used) + 1, bool)
    new[1:-1] = tokens[used[1:]] != tokens[used[:-1]]
    end = new[:-1] | new[1:]
    more = np.bincount(owner[used[~end]], minlength=len(ids))
    kept = np.sort(used[end])
    return tokens[kept], np.searchsorted(owner[kept], np.arange(len(ids) + 1)), more


def lines_of(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id, line, id, needed, more, first``: every line with words, with a fingerprint of its set.

    A line matches none unless it shares ``needed`` of the tokens at its head with other lines.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, rows in text_slices(batch.column("text")):
                breaks = np.flatnonzero(data == NEWLINE) + 1
                bounds = np.union1d(rows, breaks)
                tokens, at = shingle_sets(data, bounds, SHINGLE_WORDS)
                some = np.flatnonzero(np.diff(at) > 0)
                begins = bounds[some]
                row = np.searchsorted(rows, begins, "right") - 1
                number = np.searchsorted(breaks, begins, "right") - np.searchsorted(breaks, rows[row], "right")
                at = np.append(at[some], len(tokens))
                ids = set_ids(tokens, at)
                length, needed = head_lengths(np.diff(at), percent, SHORT_REACH)
                first, first_at, more = first_tokens(tokens, at, ids, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(rows) - 1).take(pa.array(row)), pa.array(number, pa.int32()),
                     pa.array(ids), pa.array(needed, pa.int32()), pa.array(more, pa.int32()), lists(first, first_at)],
                    ["doc_id", "line", "id", "needed", "more", "first"])

    return docs.mapInArrow(read, f"doc_id {id_type}, line int, id long, needed int, more int, first array<long>")


def shared_tokens(lines: DataFrame) -> DataFrame:
    """``id, common``: how many of the tokens at a set's head other sets have, at least; none has no row."""
    # Partitioned once, to find the shared tokens and the sets that have them.
    held = lines.select("id", F.explode("first").alias("token")).repartition("token")
    shared = held.groupBy("token").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).filter("lo < hi").select("token")
    found = held.join(shared.hint("merge"), "token").distinct().select("id", F.lit(1).alias("found"), F.lit(0).alias("more"))
    return found.unionByName(lines.filter("more > 0").select("id", F.lit(0).alias("found"), "more")).groupBy("id").agg(
        (F.sum("found") + F.max("more")).alias("common"))


def line_sets(docs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """``id, n, length, shared, bits, shingles`` of the sets that may match any, each read from one document."""
    common = stored(shared_tokens(lines), "shared-tokens")
    asked = lines.join(common, "id").filter("common >= needed").groupBy("id").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(
        F.collect_list("id").alias("asked"))
    # Written first, so that its size is known: texts need not be shuffled if few of them are asked for.
    asked = stored(asked, "asked-lines")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, rows in text_slices(batch.column("text")):
                tokens, at = shingle_sets(data, np.union1d(rows, np.flatnonzero(data == NEWLINE) + 1), SHINGLE_WORDS)
                ids, n = set_ids(tokens, at), np.diff(at)
                wanted = np.isin(ids, batch.column("asked").slice(start, len(rows) - 1).flatten().to_numpy()) & (n > 0)
                once = np.zeros(len(ids), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                wanted &= once
                tokens, ids, n = tokens[np.repeat(wanted, n)], ids[wanted], n[wanted]
                at = np.concatenate(([0], np.cumsum(n)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), *[pa.array(x, pa.int32()) for x in (n, *head_lengths(n, percent, LONG_REACH))],
                     set_bitmaps(tokens, at), lists(tokens, at)], ["id", "n", "length", "shared", "bits", "shingles"])

    return docs.join(asked, "doc_id").select("text", "asked").mapInArrow(
        read, "id long, n int, length int, shared int, bits array<long>, shingles array<long>").dropDuplicates(["id"])


def link_counts(sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``id, n_links``: how many other sets of its class each set matches.

    Each set is compared with blocks of its class and gives one row for each block, so a large class is
    spread over many tasks and its pairs are never written.
    """
    sizes = classes.join(sets.select("id", "n"), classes["node"] == sets["id"]).groupBy("component").agg(
        F.count(F.lit(1)).alias("members"), F.ceil(F.greatest(
            F.count(F.lit(1)) / BLOCK_LINES, F.sum("n") / BLOCK_TOKENS)).cast("int").alias("blocks"))
    named = stored(classes.join(sizes, "component").withColumnRenamed("node", "id"), "line-classes")
    rows = named.filter("members > 2").join(sets.select("id", "shingles"), "id")
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).groupBy("component", "block").agg(
        F.collect_list(F.struct("id", "shingles")).alias("others"))
    each = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def match(other):
        a, b = F.size("shingles"), F.size(other["shingles"])
        near = (other["id"] != F.col("id")) & (F.least(a, b) * 100 >= F.greatest(a, b) * percent)
        return near & (F.size(F.array_intersect("shingles", other["shingles"])) * (100 + percent) >= (a + b) * percent)

    counted = each.join(blocks, ["component", "block"]).select("id", F.size(F.filter("others", match)).alias("n"))
    # Two sets in a class of their own match each other.
    return counted.groupBy("id").agg(F.sum("n").alias("n_links")).unionByName(
        named.filter("members = 2").select("id", F.lit(1).cast("long").alias("n_links")))


def near_duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Every line with words: ``doc_id, line, class_id, n_links, removed``.

    Lines count from 0.  Lines in one class are joined by matches; ``n_links`` counts the different
    sets of tokens that a line's own set matches, however many lines hold them.  All but a class's
    first line, by document id and place, are removed.  Null and empty texts have no lines.  Rows with
    a null id are left out.  Rows that share an id and repeat a line count it as one place.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id IS NOT NULL")
    lines = stored(lines_of(texts, percent), "lines")
    sets = stored(line_sets(texts, lines, percent), "line-sets")
    classes = stored(connected_components(matches(sets, percent)), "line-groups")
    degree = link_counts(sets, classes, percent)
    named = stored(classes.join(degree, classes["node"] == degree["id"]).select("node", "component", "n_links"), "line-links")
    placed = lines.join(named, lines["id"] == named["node"], "left").select(
        "doc_id", "line", F.coalesce("component", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    placed = stored(placed, "placed-lines")
    firsts = placed.groupBy("class_id").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    return placed.join(firsts, "class_id").select("doc_id", "line", "class_id", "n_links", (
        F.struct("doc_id", "line") != F.col("first")).alias("removed"))


def documents_line_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document: how many lines it has, their matches, and the lines that go or have matches.

    A class's first line is in ``kept_lines`` of its document if it has matches, and the others are in
    ``removed_lines``, each with the id of the class.  Documents without lines have none of them.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    listed = F.struct("line", "class_id")
    lines = near_duplicate_lines(docs).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("n_links").alias("n_links"),
        F.array_sort(F.collect_list(F.when(F.col("removed"), listed))).alias("removed_lines"),
        F.array_sort(F.collect_list(F.when(~F.col("removed") & (F.col("n_links") > 0), listed))).alias("kept_lines"))
    none = F.array().cast("array<struct<line:int,class_id:bigint>>")
    return docs.select("doc_id").distinct().join(lines, "doc_id", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_lines", "n_links")],
        *[F.coalesce(c, none).alias(c) for c in ("removed_lines", "kept_lines")])
