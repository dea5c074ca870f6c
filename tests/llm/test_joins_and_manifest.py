"""N-gram join, hard negatives, Merkle manifest and several shards of vectors against brute force, on made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaar.llm import hard_negatives, merkle, ngram_join, vector_search

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "so") for b in ("na", "ri", "to", "vel", "shu", "p", "gam", "x")]
COLUMNS = ("doc_id", "lang", "text")


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def altered(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS) + str(rng.randrange(99))
    return " ".join(words)


def documents(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string")


def components(texts, size, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    low = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    low[a] = low[b] = min(low[a], low[b])
    return [(len(s), i) for s, i in zip(sets, low)]


@pytest.mark.parametrize("percent", [60, 85])
def test_ngram_groups_equal_all_pairs(spark, percent):
    rng = random.Random(percent)
    bases = [prose(rng, n) for n in (7, 40, 90, 200)]
    # Twenty-eight alterations of one text are more than are compared at first.
    texts = [None, "", " \n", "two words", "Two  WORDS"] + [altered(rng, b, rng.randint(0, 5)) for b in bases for _ in range(7)]
    texts += [altered(rng, bases[2], rng.randint(1, 6)) for _ in range(28)] + [bases[1] + " " + bases[2], bases[3] * 30]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           ngram_join.ngram_matches(documents(spark, texts), words=4, percent=percent).collect()}
    assert [got[i] for i in range(len(texts))] == components(texts, 4, percent)


def test_copies_meet_on_few_of_their_ngrams(spark):
    rng = random.Random(5)
    text = prose(rng, 400)
    docs = documents(spark, [text, altered(rng, text, 2), altered(rng, text, 2), prose(rng, 400)])
    wanted = ngram_join.marks(docs.filter("doc_id <> 2"), "doc_id")
    sets = ngram_join.ngram_sets(docs, wanted, 4, 85).cache()
    assert sets.count() == 3
    held = {}
    for row in ngram_join.rarest(sets).collect():
        held.setdefault(row["token"], set()).add(row["id"])
    # Of a row of n-grams that both copies have, only the first is left.
    assert 1 <= len(held) <= 10 and all(len(ids) == 2 for ids in held.values())


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("count", [1, 2, 7, 3500])
def test_manifest_root_and_proofs(spark, count):
    ids = [i * i - 50 for i in range(count)]
    rows = [(i, ["en", None][k % 7 == 3], f"é{i}" if k % 5 else None) for k, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    leaves = {}
    for row in rows:
        leaves.setdefault(row[1], []).append(digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]))
    want = root_of([root_of(leaves[k]) for k in sorted(leaves, key=lambda x: (x is not None, x))])
    known = merkle.manifest(docs, COLUMNS)
    changed = docs.withColumn("text", F.when(F.col("doc_id") == -50, "other").otherwise(F.col("text")))
    got = merkle.verified_rows(changed, known, COLUMNS).collect()
    assert len(got) == count and {r.root for r in got} == {want}
    assert {r.doc_id for r in got if not r.verified} == {-50}
    assert {r.leaf for r in got} == {x for part in leaves.values() for x in part}


def test_manifest_of_rows_without_or_with_repeated_ids(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (2, "en", "b"), (2, "en", "c"), (None, "en", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = merkle.verified_rows(docs, merkle.manifest(docs, COLUMNS), COLUMNS).collect()
    assert sorted((str(r.doc_id), r.verified) for r in got) == [
        ("1", True), ("1", True), ("2", False), ("2", True), ("None", False)]
    assert merkle.manifest(docs.limit(0), COLUMNS).count() == 0


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(0, 12, 2600)] + rng.normal(size=(2600, 16)) * 0.2).astype(np.float32)
    x[100:140] = x[100]
    label = rng.integers(0, 3, 2600)
    odd = [(3000, None, 1), (3001, [0.5] * 16, None), (3002, [float("inf")] * 16, 1), (3003, [1.0] * 3, 1), (3004, [1e9] * 16, 1),
           (None, [0.5] * 16, 1)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label))] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("rank", F.lit("clash"))
    got = set(map(tuple, hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0).collect()))
    q, ids, want = np.floor(x.astype(float) * 256).astype(np.int64), np.arange(2600), set()
    for a in range(0, 2600, 100):
        score = q @ q[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if label[i] == label[a]][:5]:
            fits = [n for n in order if label[n] != label[a] and 30 * score[p] <= 100 * score[n] <= 90 * score[p]]
            want |= {(a, p, k, n, score[p], score[n]) for k, n in enumerate(fits[:10], 1)}
    assert got == want and want
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_bounds_leave_out_blocks_that_cannot_hold_a_row():
    low, high = np.array([[0.0, -2.0], [5.0, 5.0]]), np.array([[1.0, -1.0], [6.0, 7.0]])
    least, most = hard_negatives.score_bounds(np.array([[1.0, -1.0], [2.0, 0.0]]), low, high)
    assert least.tolist() == [[1, -2], [0, 10]] and most.tolist() == [[3, 1], [2, 12]]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    places = hard_negatives.curve_places(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_over_several_shards_and_lengths(spark):
    x = np.random.default_rng(3).normal(size=(1500, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(table, F.col("vec_id") % 20 == 0, 10, shard_vectors=400).collect()
    score = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(score, -np.inf)
    best = {(q, i) for q in range(0, 1500, 20) for i in np.argsort(-score[q])[:10]}
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best) and len(found) == 750
    assert vector_search.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
