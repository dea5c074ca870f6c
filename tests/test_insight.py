"""Products bought together and the product dashboard."""

import random
from collections import Counter

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from bazaar.operators import together
from bazaar.operators.together import block_pairs, bought_together
from bazaar.plans import insight, search


@pytest.mark.parametrize("basket", [0, 6, 1000])
def test_pairs_equal_counting_each_two(spark, basket):
    rng = random.Random(basket)
    sold = {(u, rng.randrange(60)) for u in range(40) for _ in range(rng.choice([1, 3, 5, 12, 50]))}
    pairs = Counter((p, q) for u, p in sold for v, q in sold if u == v and p != q)
    want = set()
    for p in range(60):
        best = sorted((-n, q) for (x, q), n in pairs.items() if x == p)[:5]
        want |= {(p, rank, q, -n) for rank, (n, q) in enumerate(best, 1)}
    got = bought_together(spark.createDataFrame(sorted(sold), "user_id long, product_id long"), basket=basket)
    assert set(map(tuple, got.collect())) == want


def test_one_customer_with_very_many_products(spark):
    sold = spark.range(100_000).select(F.lit(1).cast("long").alias("user_id"), F.col("id").alias("product_id"))
    got = bought_together(sold)
    assert got.count() == 500_000
    assert [r.other_product_id for r in got.filter("product_id = 2").orderBy("rank").collect()] == [0, 1, 3, 4, 5]


def test_each_purchase_is_copied_once_for_each_block_at_most(spark):
    for customers in (20, 200):
        bought = spark.range(customers * 300).selectExpr("id % 300 AS user_id", "xxhash64(id) AS class")
        cells = block_pairs(bought, 4).selectExpr("sum(size(items) + if(x < y, size(others), 0)) AS n").first().n
        assert cells <= 4 * bought.count()


def test_many_products_and_customers_in_few_pieces(spark, monkeypatch):
    monkeypatch.setattr(together, "PAIRS_AT_ONCE", 50)
    sold = [(u, p) for u in range(30) for p in range(90) if (u * p + u) % 7 < 3]
    frame = spark.createDataFrame(sold, "user_id long, product_id long")
    blocks = set(map(tuple, bought_together(frame, basket=0).collect()))
    assert len(blocks) == 450 and blocks == set(map(tuple, bought_together(frame, basket=1000).collect()))


def test_dashboard_counts_searches_like_the_hits_report(spark, sf0001):
    got = insight.product_activity(spark, sf0001).groupBy("product_id").agg(F.sum("searches").alias("n")).filter("n > 0")
    want = search.search_request_hits(spark, sf0001).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    assert set(map(tuple, got.collect())) == set(map(tuple, want.collect()))


def test_bought_together_equals_sql(spark, sf001):
    assert_same(insight.bought_together(spark, sf001), insight.BOUGHT_TOGETHER_SQL, sf001)
