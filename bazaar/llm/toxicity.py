"""Toxicity scores that see through disguised spelling.

A disguised word ("1d10t", "i d i o t", "idiooot") is taken for a clean one sent over a noisy
channel: every character may stand for some letters, repeat the last one or only fill space.  The
likeliest original under a character language model of the whole corpus is found by Viterbi
decoding.  A logistic regression on the words and word beginnings of the restored text gives the
score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .storage import stored
from .words import text_slices

THRESHOLD = 0.3
# Most labelled documents that the classifier is fitted on, and most features it has.
TRAINING_DOCUMENTS, FEATURES = 20_000, 4_000
# A feature needs this many toxic documents, and so many standard errors above its share of clean ones.
LEAST_TOXIC, LEAST_ERRORS = 4, 5.0
BEGINNINGS = (4, 5, 6)

# Letters that a character may stand for.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
FILLERS = " .-_*"
SPACED = re.compile(r"(?<!\w)(?:\w[ .\-_*]){3,}\w(?!\w)")
SPACED_SIGNS = re.compile(r"(?<!\w)(?:[\w@$!|+(€][ .\-_*]){3,}[\w@$!|+(€](?!\w)")
STRETCHED = re.compile(r"([^\W\d_])\1\1")
PUNCTUATION = ".,;:?!\"'()[]{}<>*#%&$|-_"
EDGE_SIGNS = set(PUNCTUATION) & DISGUISES.keys()
# Up to this far from a word's letters, each sign is tried as its first or last letter; beyond, the farthest is.
EDGE = 8
# Log probabilities of the channel: a disguise, a letter typed once more, a character that fills space.
DISGUISED, REPEATED, FILLED = math.log(0.05), math.log(0.1), math.log(0.3)
# The model tells a to z from each other, from other letters' bytes and from everything else.
SYMBOLS, ORDER = 28, 4
SYMBOL_OF = np.zeros(256, np.int64)
SYMBOL_OF[97:123] = SYMBOL_OF[65:91] = np.arange(1, 27)
SYMBOL_OF[128:] = 27


def character_counts(docs: DataFrame) -> DataFrame:
    """How often each run of ``ORDER`` symbols occurs in all texts: ``gram, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** ORDER, np.int64)
        for batch in batches:
            for _, data, _ in text_slices(batch.column(0)):
                symbols = SYMBOL_OF[data]
                grams = sum(symbols[k:len(symbols) - ORDER + 1 + k] * SYMBOLS ** (ORDER - 1 - k) for k in range(ORDER))
                if len(symbols) >= ORDER:
                    total += np.bincount(grams, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each symbol after the ``ORDER - 1`` before it.

    The table has ``SYMBOLS ** ORDER`` cells whatever the corpus, so it fits the driver.
    """
    counts = np.full(SYMBOLS ** ORDER, 0.01)
    for batch in character_counts(docs).toArrow().to_batches():
        counts[batch.column("gram").to_numpy()] += batch.column("n").to_numpy()
    table = counts.reshape(-1, SYMBOLS)
    return np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32).ravel()


def with_edge_signs(word: str) -> set[str]:
    """The word with the punctuation around it that may stand for its first or last letters."""
    core = word.strip(PUNCTUATION)
    start = word.find(core)
    end = start + len(core)
    before = [i for i in range(start) if word[i] in DISGUISES and word[i] != word[i + 1]]
    after = [i + 1 for i in range(end, len(word)) if word[i] in DISGUISES and word[i] != word[i - 1]]
    starts = [start, *before[:1], *[i for i in before if i >= start - EDGE]]
    ends = [end, *after[-1:], *[i for i in after if i <= end + EDGE]]
    return {word[a:b] for a in starts for b in ends}


class Restorer:
    """Finds the likeliest originals of disguised words."""

    def __init__(self, model: bytes):
        self.model = np.frombuffer(model, np.float32).tolist()
        self.restore = lru_cache(maxsize=30_000)(self._restore)

    def _restore(self, word: str) -> str:
        # Best path for each context of the last symbols: log probability, and letters as (those before, last).
        paths = {0: (0.0, (None, ""))}
        size = SYMBOLS ** (ORDER - 1)
        for char in word:
            choices = [(char, 0.0)] if char.isalpha() else []
            choices += [(c, DISGUISED) for c in DISGUISES.get(char, "")]
            reached: dict[int, tuple[float, tuple]] = {}
            for context, (score, letters) in paths.items():
                ways = [(context * SYMBOLS + self.symbol(c), cost, (letters, c)) for c, cost in choices]
                moves = [(gram % size, score + cost + self.model[gram], text) for gram, cost, text in ways]
                if letters[1] == char:
                    moves.append((context, score + REPEATED, letters))
                if char in FILLERS or not choices:
                    moves.append((context, score + FILLED, letters))
                for key, total, text in moves:
                    if key not in reached or reached[key][0] < total:
                        reached[key] = (total, text)
            paths = reached
        letters, found = max((score + self.model[context * SYMBOLS], context, text) for context, (score, text) in paths.items())[2], []
        while letters:
            letters, last = letters
            found.append(last)
        return "".join(reversed(found))

    @staticmethod
    def symbol(char: str) -> int:
        return ord(char) - 96 if "a" <= char <= "z" else 27

    def features(self, text: str) -> set[str]:
        """Distinct words of the restored text and their beginnings, which end in a hyphen."""
        text = text.lower()
        written = set(text.split())
        words = {word.strip(PUNCTUATION) for word in written}
        signed = set().union(*[with_edge_signs(w) for w in written - words if not EDGE_SIGNS.isdisjoint(w)])
        odd = {w for w in words | signed if not w.isalpha() and any(c.isalpha() for c in w)}
        if STRETCHED.search(text):
            odd.update(w for w in words if STRETCHED.search(w))
        odd.update(SPACED.findall(text), SPACED_SIGNS.findall(text))
        words.update(map(self.restore, odd))
        found = set(words)
        for size in BEGINNINGS:
            found.update([w[:size] + "-" for w in words if len(w) > size])
        return found


@lru_cache(maxsize=1)
def restorer_of(model: bytes) -> Restorer:
    """The restorer of a model, which a worker keeps from one task to the next."""
    return Restorer(model)


def fit_weights(rows: list[tuple[list[int], int]], features: int) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression on sets of features."""
    label = np.array([y for _, y in rows], float)
    owner = np.repeat(np.arange(len(rows)), [len(x) for x, _ in rows])
    column = np.array([i for x, _ in rows for i in x], np.int64)
    weights, bias = np.zeros(features), -2.0
    first, second = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, 401):
        score = bias + np.bincount(owner, weights[column], len(rows))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label
        slope = np.append(np.bincount(column, error[owner], features) + 0.1 * weights, error.sum()) / max(len(rows), 1)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope * slope
        change = 0.05 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights, float(bias)


def fit_classifier(labelled: DataFrame, model: bytes) -> tuple[dict[str, float], float]:
    """Feature weights and intercept from ``text, toxic``; without both labels there is only an intercept."""

    @F.arrow_udf("array<string>")
    def features(texts: pa.Array) -> pa.Array:
        restorer = restorer_of(model)
        return pa.array([sorted(restorer.features(t.as_py() or "")) for t in texts], pa.list_(pa.string()))

    rows = stored(labelled.select("toxic", features("text").alias("features")), "features")
    both = dict(rows.groupBy("toxic").count().collect())
    toxic, clean = both.get(1, 0), both.get(0, 0)
    if not toxic or not clean:
        return {}, -2.0 if not toxic else 2.0
    share = F.col("bad") / toxic
    pooled = (F.col("bad") + F.col("good") + 1) / (toxic + clean + 2)
    errors = (share - F.col("good") / clean) / F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / clean))
    chosen = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).filter(
        (F.col("bad") >= LEAST_TOXIC) & (errors >= LEAST_ERRORS)).orderBy(errors.desc(), "feature").limit(FEATURES)
    names = [r["feature"] for r in chosen.select("feature").collect()]
    place = {name: i for i, name in enumerate(names)}
    kept = rows.select("toxic", F.array_intersect("features", F.lit(names) if names else F.array().cast("array<string>")).alias("f"))
    weights, bias = fit_weights([([place[f] for f in r["f"]], r["toxic"]) for r in kept.collect()], len(names))
    return dict(zip(names, weights.tolist())), bias


def toxicity_scorer(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"):
    """A function from a text column to its score between 0 and 1, higher for likelier toxic.

    The language model reads all of ``docs``.  The classifier is fitted on ``labels``
    (``doc_id, toxic``), or if there are more than ``TRAINING_DOCUMENTS``, on those with the smallest
    hashed ids.
    Only the text counts.  Null and empty texts get the score of a text without known features.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    model = character_model(texts).tobytes()
    known = labels.filter("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    weights, bias = fit_classifier(texts.join(F.broadcast(known), "doc_id"), model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        restorer, known = restorer_of(model), weights.keys()
        sums = [sum(weights[f] for f in sorted(known & restorer.features(t.as_py() or ""))) for t in texts]
        return pa.array([1 / (1 + math.exp(-max(-30.0, min(30.0, bias + s)))) for s in sums], pa.float64())

    return score


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is left for measuring: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score at least ``threshold``."""
    score = toxicity_scorer(docs, labels.filter(~is_held_out(F.col("doc_id"))))
    return docs.filter(score(F.col("text")) < threshold)


def documents_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from the labels that aren't held out."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels")).filter(~is_held_out(F.col("doc_id")))
    score = toxicity_scorer(docs, labels)
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
