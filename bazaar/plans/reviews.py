"""Review and click jobs over the shop's snapshots and request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reviews as ops
from ..sources import commands, read_requests, read_table
from .run import Run


def _tables(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def review_preview(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return ops.review_preview(*_tables(spark, root, "reviews", "shop_users", "products"), k=k)


def review_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.review_summary(*_tables(spark, root, "reviews", "products"))


def reviews_by_likes(spark: SparkSession, root: str) -> DataFrame:
    return ops.ranked_reviews(*_tables(spark, root, "reviews", "shop_users", "products"), by="likes")


def reviews_by_recent(spark: SparkSession, root: str) -> DataFrame:
    return ops.ranked_reviews(*_tables(spark, root, "reviews", "shop_users", "products"), by="recent")


def review_pages(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Review page documents, also exported as JSON lines (one object per product)."""
    docs = ops.review_pages(*_tables(spark, root, "reviews", "shop_users", "products"))
    run = run or Run(spark, "review_pages")
    saved = run.save("review_pages", docs)
    run.save("review_pages_json", saved, fmt="json")
    run.commit()
    return saved


def add_reviews(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Apply review posts; publishes the outcomes and the next reviews snapshot."""
    reviews = read_table(spark, root, "reviews")
    posts = commands(read_requests(spark, root), "review_post", "user_id", "product_id", "contents", "score")
    run = run or Run(spark, "add_reviews")
    outcomes = run.save("review_post_outcomes", ops.review_post_outcomes(posts, reviews))
    run.save("reviews", ops.apply_review_posts(reviews, outcomes))
    run.commit()
    return outcomes.select("seq", "status", "user_id", "product_id", "score", "review_id")


def delete_reviews(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    reviews = read_table(spark, root, "reviews")
    deletes = commands(read_requests(spark, root), "review_delete", "user_id", "product_id")
    run = run or Run(spark, "delete_reviews")
    outcomes = run.save("review_delete_outcomes", ops.review_delete_outcomes(deletes, reviews))
    run.save("reviews", ops.apply_review_deletes(reviews, outcomes))
    run.commit()
    return outcomes


def like_reviews(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    reviews, users, products = _tables(spark, root, "reviews", "shop_users", "products")
    likes = commands(read_requests(spark, root), "review_like", "user_id", "product_id", "review_id")
    run = run or Run(spark, "like_reviews")
    outcomes = run.save("review_like_outcomes", ops.review_like_outcomes(likes, reviews, users, products))
    run.save("review_likes_added", ops.new_like_rows(outcomes))
    nxt = run.save("reviews", ops.apply_review_likes(reviews, outcomes))
    run.commit()
    return nxt.select("review_id", "like_count")


def apply_clicks(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    products, product_clicks = _tables(spark, root, "products", "product_clicks")
    clicks = commands(read_requests(spark, root), "click", "user_id", "product_id")
    run = run or Run(spark, "apply_clicks")
    outcomes = run.save("click_outcomes", ops.click_outcomes(clicks, products))
    pairs = run.save("product_clicks_added", ops.new_viewer_pairs(outcomes, product_clicks))
    counters = run.save("click_counters", ops.click_counters(products, outcomes, pairs))
    run.save("product_clicks", product_clicks.unionByName(pairs))
    run.save("products", ops.apply_click_counters(products, counters))
    run.commit()
    return counters


# Reference SQL (DuckDB) for the review and click jobs.
REVIEW_PREVIEW_SQL = """
with r as (
  select r.*, row_number() over (partition by r.product_id order by r.review_id) as rank
  from reviews r where r.product_id in (select product_id from products)
)
select r.product_id, cast(r.rank as int) as rank, r.review_id, u.user_name, r.score, r.contents, r.created_at
from r left join shop_users u using (user_id) where r.rank <= 3
"""

REVIEW_SUMMARY_SQL = """
with s as (select product_id, sum(score) as t, count(score) as c from reviews group by product_id)
select p.product_id, sign(s.t) * ((abs(s.t) * 20000 + s.c) // (2 * s.c)) / 10000.0 as avg_score,
       p.review_count, s.c as reviews_found
from products p join s using (product_id)
"""

_RANKED = """
with r as (
  select r.*, row_number() over (partition by r.product_id order by {order}, r.review_id) as rank
  from reviews r where r.product_id in (select product_id from products)
)
select r.product_id, cast(r.rank as int) as rank, r.review_id, u.user_name, r.score, r.contents, r.created_at,
       cast(r.like_count as varchar) || '명에게 도움됐습니다.' as likes_label
from r left join shop_users u using (user_id)
"""
REVIEWS_BY_LIKES_SQL = _RANKED.format(order="r.like_count desc")
REVIEWS_BY_RECENT_SQL = _RANKED.format(order="r.created_at desc")

_POSTS = """
with c as (
  select distinct on (seq) seq, ts, user_id, product_id, contents, score from requests where kind = 'review_post'
),
j as (
  select *, case when user_id is null or product_id is null then 'invalid_command'
                 when contents is null or contents = '' then 'missing_contents'
                 when score is null or score = 0 then 'missing_score'
                 when score > 5 then 'score_too_high' else 'ok' end as status
  from c
)
"""
ADD_REVIEWS_SQL = _POSTS + """
select seq, status, user_id, product_id, score,
       case when status = 'ok' then (select coalesce(max(review_id), 0) from reviews)
                                    + row_number() over (partition by status = 'ok' order by seq) end as review_id
from j
"""

DELETE_REVIEWS_SQL = """
with c as (select distinct on (seq) seq, user_id, product_id from requests where kind = 'review_delete'),
f as (select user_id, product_id, min(seq) as s from c where user_id is not null and product_id is not null
      group by all),
n as (select user_id, product_id, count(*) as n from reviews group by all)
select c.seq,
       case when c.user_id is null or c.product_id is null then 'invalid_command'
            when n.n is null or c.seq <> f.s then 'not_found' else 'ok' end as status,
       c.user_id, c.product_id,
       case when n.n is not null and c.seq = f.s then n.n else 0 end as deleted
from c left join f using (user_id, product_id) left join n using (user_id, product_id)
"""

LIKE_REVIEWS_SQL = """
with c as (select distinct on (seq) seq, user_id, product_id, review_id from requests where kind = 'review_like'),
ok as (
  select review_id from c
  where user_id in (select user_id from shop_users) and review_id in (select review_id from reviews)
    and product_id in (select product_id from products)
),
g as (select review_id, count(*) as n from ok group by review_id)
select r.review_id, r.like_count + coalesce(g.n, 0) as like_count from reviews r left join g using (review_id)
"""

APPLY_CLICKS_SQL = """
with c as (select distinct on (seq) seq, user_id, product_id from requests where kind = 'click'),
ok as (select * from c where product_id in (select product_id from products)),
g as (select product_id, count(*) as n from ok group by product_id),
v as (
  select product_id, count(*) as v from (
    select distinct user_id, product_id from ok where user_id is not null
    except select user_id, product_id from product_clicks
  ) group by product_id
)
select p.product_id, p.click_count + coalesce(g.n, 0) as click_count, coalesce(v.v, 0) as new_viewers
from products p left join g using (product_id) left join v using (product_id)
"""


def refresh_review_counts(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Recount every product's reviews, show how the best-seller list moves, and write the next
    products snapshot with the right counts."""
    products = read_table(spark, root, "products")
    run = run or Run(spark, "refresh_review_counts")
    counts = run.save("review_counts", ops.recount_reviews(products, read_table(spark, root, "reviews")))
    real = counts.select("product_id", "review_count").distinct()
    run.save("products", products.drop("review_count").join(real, "product_id").select(*products.columns))
    run.commit()
    return counts


REFRESH_REVIEW_COUNTS_SQL = """
with c as (select p.product_id, p.review_count as stored_count, count(r.product_id) as review_count
           from products p left join reviews r using (product_id) group by all)
select *, row_number() over (order by stored_count desc nulls last, product_id)::int as old_rank,
       row_number() over (order by review_count desc, product_id)::int as new_rank
from c
"""
