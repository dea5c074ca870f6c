"""Distributed numbering and exact rounding against plain Python on random inputs."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaar import functions as bf
from bazaar.operators.relational import assign_ids, global_rank, latest_per_key


@pytest.mark.parametrize("seed,parts", [(1, 1), (2, 5), (3, 16)])
def test_global_rank_numbers_like_a_sort(spark, seed, parts):
    rng = random.Random(seed)
    rows = [(rng.randint(0, 50), i) for i in rng.sample(range(10_000), 700)]
    df = spark.createDataFrame(rows, "score long, id long")
    got = {r.id: r["rank"] for r in global_rank(df, [F.col("score").desc(), F.col("id")], partitions=parts).collect()}
    want = {r[1]: i for i, r in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])), 1)}
    assert got == want


def test_assign_ids_are_dense_and_rise_with_seq(spark):
    rng = random.Random(9)
    seqs = rng.sample(range(10**15, 10**15 + 10**9), 300)
    df = spark.createDataFrame([(s, s % 3 != 0) for s in seqs], "seq long, ok boolean")
    got = {r.seq: r.new_id for r in assign_ids(df, F.col("ok"), 1000, "new_id").collect()}
    ok = sorted(s for s in seqs if s % 3 != 0)
    assert {s: got[s] for s in ok} == {s: 1000 + i for i, s in enumerate(ok)}
    assert all(got[s] is None for s in seqs if s % 3 == 0)


def test_latest_per_key_takes_the_highest_order(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 9, "b"), (2, 1, "c"), (1, 7, "d")], "k long, seq long, v string")
    got = {r.k: (r.v, r.seq) for r in latest_per_key(df, ["k"], "seq", ["v"]).collect()}
    assert got == {1: ("b", 9), 2: ("c", 1)}


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-1, max_value=5), min_size=1, max_size=40))
def test_rounded_mean_is_half_away_from_zero(spark, scores):
    df = spark.createDataFrame([(len(scores), sum(scores))], "c long, t long")
    got = df.select(bf.rounded_mean("t", "c").alias("m")).first().m
    exact = Decimal(sum(scores)) / Decimal(len(scores))
    q = exact.copy_abs().quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    want = float(q if exact >= 0 else -q)
    assert got == want
