"""Repeated passages, found by content-defined chunks.

A gear hash rolls over each text's bytes and cuts where its top bits are zero.  A cut depends only
on the few bytes before it, so a passage is cut alike wherever it stands, whatever was inserted
before it.  Chunks are compared by digest.  Neighbouring repeated chunks form a repeated passage,
which is split where repeats of earlier text begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .storage import stored
from .words import BYTE_VALUES, span_hashes, text_slices, words_of

# The hash covers this many bytes; a chunk has 2 ** CUT_BITS bytes on average.
WINDOW_BYTES, CUT_BITS = 16, 5
# Words in repeated chunks that make a repeated passage.  The chunks at the edges of a passage also hold
# text beside it, so a passage of 50 words has some 35 in whole chunks.
LEAST_WORDS = 25


def chunk_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the chunks of a slice's texts begin."""
    rolled = BYTE_VALUES.astype(np.uint16)[data]
    step = 1
    while step < WINDOW_BYTES:
        # Doubles the window: the bytes further back are shifted further.
        rolled[step:] = rolled[step:] + (rolled[:-step] << np.uint16(step))
        step *= 2
    cut = (rolled >> np.uint16(16 - CUT_BITS)) == 0
    cut[1:] &= data[1:] != data[:-1]  # a long run of one character is one chunk
    ends = np.flatnonzero(cut) + 1
    row = np.searchsorted(bounds, ends, "left") - 1
    inside = (ends - bounds[row] >= WINDOW_BYTES) & (ends < bounds[row + 1])
    return np.union1d(ends[inside], bounds[:-1][np.diff(bounds) > 0])


def chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, place, digest, start, end, words`` of every chunk; offsets in code points."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_slices(batch.column("text")):
                starts = chunk_starts(data, bounds)
                ends = np.append(starts[1:], len(data))
                row = np.searchsorted(bounds, starts, "right") - 1
                characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                words = np.diff(np.searchsorted(words_of(data, bounds)[0], np.append(starts, len(data))))
                offset = characters[bounds[row]]
                columns = [np.arange(len(starts)) - np.searchsorted(row, row), span_hashes(data, starts, ends).view(np.int64),
                           characters[starts] - offset, characters[ends] - offset, words]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(bounds) - 1).take(pa.array(row)),
                     *[pa.array(c, pa.int64() if i == 1 else pa.int32()) for i, c in enumerate(columns)]],
                    ["doc_id", "place", "digest", "start", "end", "words"])

    return docs.mapInArrow(cut, "doc_id long, place int, digest long, start int, end int, words int")


def with_parts(runs: DataFrame, flag: str) -> DataFrame:
    """Numbers as ``part`` the neighbouring chunks of a run that agree in ``flag``."""
    number = F.row_number().over(Window.partitionBy("doc_id", "run", flag).orderBy("place"))
    return runs.withColumn("part", F.col("place") - number)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   least_words: int = LEAST_WORDS) -> DataFrame:
    """Spans of text that occur more than once: ``doc_id, start, end, n_words, first_doc_id, removed``.

    A passage of ``least_words`` or more is listed whole, split where text begins or ends that has
    occurred before, by id and place, for ``least_words`` or more; such spans are ``removed``.  The
    first occurrence of any text so stays, with the common phrases in it, and a span that stays
    beside removed ones may be short.  ``first_doc_id`` is the smallest id that holds the span's
    longest chunk.  Offsets are in code points, end exclusive.  Texts that are null, empty or nowhere
    repeated give no rows, nor do rows with a null id; repeated rows count as one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id IS NOT NULL")
    every = stored(chunks(texts), "chunks")
    repeated = every.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).filter("n > 1").drop("n")
    found = every.join(repeated, "digest").select(
        "doc_id", "place", "start", "end", "words", F.col("first.doc_id").alias("first_doc_id"),
        ((F.col("first.doc_id") != F.col("doc_id")) | (F.col("first.start") != F.col("start"))).alias("later"))
    # Neighbouring chunks keep the difference between their place and their number in the list.
    number = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("place"))
    runs = found.withColumn("run", F.col("place") - number).groupBy("doc_id", "run", "place").agg(
        *[F.max(c).alias(c) for c in ("start", "end", "words", "later")], F.min("first_doc_id").alias("first_doc_id"))
    known = with_parts(runs, "later").withColumn("again", F.col("later") & (
        F.sum("words").over(Window.partitionBy("doc_id", "run", "later", "part")) >= least_words))
    whole = F.sum("words").over(Window.partitionBy("doc_id", "run"))
    return with_parts(known, "again").withColumn("passage_words", whole).filter(F.col("passage_words") >= least_words).groupBy(
        "doc_id", "run", "again", "part").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
        F.max_by("first_doc_id", F.struct(F.col("end") - F.col("start"), "place")).alias("first_doc_id")).select(
        "doc_id", "start", "end", "n_words", "first_doc_id", F.col("again").alias("removed"))


def documents_repeated_spans(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return repeated_spans(spark.read.parquet(table_path(root, "documents")))
