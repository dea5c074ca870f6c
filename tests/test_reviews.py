import pytest

from bazaar.plans import reviews as r
from oracle import assert_same

CASES = [
    (r.review_preview, r.REVIEW_PREVIEW_SQL),
    (r.review_summary, r.REVIEW_SUMMARY_SQL),
    (r.reviews_by_likes, r.REVIEWS_BY_LIKES_SQL),
    (r.reviews_by_recent, r.REVIEWS_BY_RECENT_SQL),
    (r.add_reviews, r.ADD_REVIEWS_SQL),
    (r.delete_reviews, r.DELETE_REVIEWS_SQL),
    (r.like_reviews, r.LIKE_REVIEWS_SQL),
    (r.apply_clicks, r.APPLY_CLICKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_review_jobs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_review_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_review_pages_hold_ranked_reviews(spark, sf0001):
    pages = r.review_pages(spark, sf0001)
    ranked = r.reviews_by_likes(spark, sf0001)
    for page in pages.limit(20).collect():
        want = [x.review_id for x in ranked.filter(ranked.product_id == page.product_id).orderBy("rank").collect()]
        assert [e.review_id for e in page.reviews] == want


def test_post_scores(spark):
    from bazaar.operators.reviews import review_post_outcomes

    posts = spark.createDataFrame(
        [(1, None, 7, 1, "x", 0), (2, None, 7, 1, "x", 6), (3, None, 7, 1, "x", -1), (4, None, 7, 1, "x", 5),
         (5, None, 7, 1, "", 3), (6, None, 7, 1, " ", 3), (7, None, None, 1, "x", 3)],
        "seq long, ts timestamp_ntz, user_id long, product_id long, contents string, score int",
    )
    reviews = spark.createDataFrame([(10,)], "review_id long")
    got = {x.seq: (x.status, x.review_id) for x in review_post_outcomes(posts, reviews).collect()}
    assert got == {1: ("missing_score", None), 2: ("score_too_high", None), 3: ("ok", 11), 4: ("ok", 12),
                   5: ("missing_contents", None), 6: ("ok", 13), 7: ("invalid_command", None)}


def test_segmented_rank_splits_a_hot_key(spark):
    """One key holding most rows is ranked across several ranges and still numbered 1..n."""
    from pyspark.sql import functions as F

    from bazaar.operators.relational import segmented_rank

    rows = [(1, i % 97, i) for i in range(3000)] + [(k, i, 10_000 * k + i) for k in range(2, 40) for i in range(20)]
    rows += [(None, 5, 1), (None, 5, 2)]
    df = spark.createDataFrame(rows, "k long, likes long, id long")
    got = segmented_rank(df, ["k"], [F.col("likes").desc(), F.col("id")], partitions=7)
    want = {}
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(mine, 1):
            want[r[2], k] = i
    assert {(r.id, r.k): r["rank"] for r in got.collect()} == want
