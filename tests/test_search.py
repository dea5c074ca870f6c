import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bazaar.plans import search as s
from oracle import assert_same

CASES = [
    (s.search_products, s.SEARCH_PRODUCTS_SQL),
    (s.popular_terms, s.POPULAR_TERMS_SQL),
    (s.recent_terms, s.RECENT_TERMS_SQL),
    (s.record_searches, s.RECORD_SEARCHES_SQL),
    (s.search_request_hits, s.SEARCH_REQUEST_HITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_search_jobs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_search_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_matching_equals_pairwise_like(spark):
    """The gram-keyed join finds exactly the pairs a full comparison finds."""
    from bazaar.operators.search import term_matches

    names = ["Red Widget", "red_widget", "100% cotton", "a\\b path", "Ünïcode 상품 이름", "x", "", "ab%cd", "AAAA"]
    terms = ["red", "d_w", "%", "_", "0% c", "\\b", "상품", "x", "AA", "ab%cd", "a%d", "zz", "%%", "__", "ü", "a\\"]
    products = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "product_id long, product_name string")
    t = spark.createDataFrame([(x,) for x in terms], "term string")
    got = {(r.term, r.product_id) for r in term_matches(t, products).collect()}

    import re

    def like(name, term):
        rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in term.lower())
        return re.search(rx, name.lower(), re.S) is not None

    want = {(x, i) for x in terms for i, n in enumerate(names) if like(n, x)}
    assert got == want


ALPHABET = "abAB%_\\ 상품"


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(ALPHABET, min_size=0, max_size=6), min_size=1, max_size=6),
       st.lists(st.text(ALPHABET, min_size=1, max_size=5), min_size=1, max_size=5))
def test_matching_equals_brute_force_on_random_text(spark, names, terms):
    import re

    from bazaar.operators.search import term_matches

    products = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "product_id long, product_name string")
    t = spark.createDataFrame([(x,) for x in terms], "term string")
    got = {(r.term, r.product_id) for r in term_matches(t, products).collect()}

    def like(name, term):
        rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in term.lower())
        return re.search(rx, name.lower(), re.S) is not None

    assert got == {(x, i) for x in set(terms) for i, n in enumerate(names) if like(n, x)}


def test_many_hits_of_a_term_are_made_by_several_tasks(spark):
    from bazaar.operators.search import search_request_hits

    products = spark.range(2000).selectExpr("id AS product_id", "concat('item ', id) AS product_name", "id % 7 AS review_count")
    searches = spark.range(1000).selectExpr("id AS seq", "id AS user_id", "'item' AS term", "'counted' AS status")
    hits = search_request_hits(searches, products).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in hits) == 2_000_000
    assert len(hits) > 1


def test_products_are_compared_with_terms_by_several_tasks(spark):
    from bazaar.operators.search import term_matches

    products = spark.range(300).selectExpr("id AS product_id", "concat('item ', id) AS product_name")
    terms = spark.range(300).selectExpr("concat(' ', id) AS term")
    matches = term_matches(terms, products).withColumn("task", F.spark_partition_id()).collect()
    assert {(r.term, r.product_id) for r in matches} == {
        (f" {i}", j) for i in range(300) for j in range(300) if str(j).startswith(str(i))}
    assert len({r.task for r in matches}) > 1
