"""Search jobs: product search per stored term, term rankings, and applying searches."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import search as ops
from ..sources import commands, read_requests, read_table
from .run import Run

AS_OF = _dt.datetime(2026, 11, 30)


def search_products(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    products, reviews, terms = (read_table(spark, root, n) for n in ("products", "reviews", "search_terms"))
    return ops.search_products(terms, cat.product_cards(products, reviews), products, as_of)


def popular_terms(spark: SparkSession, root: str) -> DataFrame:
    return ops.popular_terms(read_table(spark, root, "search_terms"))


def recent_terms(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ops.recent_terms(read_table(spark, root, "search_terms"), k)


def _search_outcomes(spark, root, run):
    terms, products = read_table(spark, root, "search_terms"), read_table(spark, root, "products")
    searches = commands(read_requests(spark, root), "search", "user_id", "term")
    return terms, products, run.save("search_outcomes", ops.search_outcomes(searches, terms, products))


def record_searches(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Apply searches; publishes the outcomes and the next search_terms snapshot."""
    run = run or Run(spark, "record_searches")
    terms, _, outcomes = _search_outcomes(spark, root, run)
    nxt = run.save("search_terms", ops.apply_searches(terms, outcomes))
    run.commit()
    return nxt


def search_request_hits(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    """Statuses and shown products of every search, matching each distinct typed term once."""
    run = run or Run(spark, "search_request_hits")
    terms, products = read_table(spark, root, "search_terms"), read_table(spark, root, "products")
    searches = run.save("searches", commands(read_requests(spark, root), "search", "user_id", "term"))
    matches = run.save("term_matches", ops.term_matches(ops.typed_terms(searches), products))
    outcomes = run.save("search_outcomes", ops.search_outcomes(searches, terms, products, matches))
    return ops.search_request_hits(outcomes, products, matches)


# Reference SQL (DuckDB).  DuckDB's LIKE has no escape character, so a backslash is literal.
_MATCH = "lower(p.product_name) like '%' || lower({term}) || '%'"

SEARCH_PRODUCTS_SQL = """
with stats as (select product_id, sum(score) as t, count(score) as c from reviews group by product_id),
cards as (
  select p.*, case when s.c > 0 then sign(s.t) * ((abs(s.t) * 20000 + s.c) // (2 * s.c)) / 10000.0 end as avg_score
  from products p left join stats s using (product_id)
),
hits as (
  select t.term, p.* from search_terms t join cards p on {match}
)
select term, cast(row_number() over (partition by term order by review_count desc, product_id) as int) as rank,
       product_id, product_name, image_url, price, avg_score, review_count, is_exclusive,
       date '2026-12-02' as arrival_date, '모레 12/2 도착 예정' as arrival_label
from hits
""".format(match=_MATCH.format(term="t.term"))

POPULAR_TERMS_SQL = """
select cast(row_number() over (order by search_count desc, term) as int) as rank, term, search_count
from search_terms
"""

RECENT_TERMS_SQL = """
select * from (
  select cast(row_number() over (order by created_at desc, term) as int) as rank, term, created_at
  from search_terms
) where rank <= 5
"""

_SEARCH_STATUS = """
with c as (select distinct on (seq) seq, ts, user_id, term from requests where kind = 'search'),
st as (select rtrim(lower(term)) as key, min(term) as stored_term from search_terms group by 1),
s as (select c.*, rtrim(lower(c.term)) as key, st.stored_term from c left join st on st.key = rtrim(lower(c.term))),
hit as (
  select distinct s.term from s
  where s.user_id is not null and s.term is not null and s.term <> '' and s.stored_term is null
    and exists (select 1 from products p where {match})
),
fa as (
  select key, min(seq) as added_seq from s where user_id is not null and term in (select term from hit)
    and stored_term is null group by key
),
o as (
  select s.*, fa.added_seq,
         case when s.user_id is null then 'invalid_command'
              when s.term is null or s.term = '' then 'missing_term'
              when s.stored_term is not null then 'counted'
              when fa.added_seq is null then 'no_results'
              when s.seq = fa.added_seq then 'added'
              when s.seq > fa.added_seq then 'counted'
              else 'no_results' end as status
  from s left join fa using (key)
)
""".format(match=_MATCH.format(term="s.term"))

RECORD_SEARCHES_SQL = _SEARCH_STATUS + """
select t.term, t.first_user_id,
       t.search_count + (select count(*) from o where o.status = 'counted' and o.stored_term = t.term) as search_count,
       t.created_at
from search_terms t
union all
select lower(a.term), a.user_id, 1 + (select count(*) from o where o.status = 'counted' and o.stored_term is null
                                      and o.key = a.key), a.ts
from o a where a.status = 'added'
"""

SEARCH_REQUEST_HITS_SQL = _SEARCH_STATUS + """
select o.seq, o.user_id, o.term,
       cast(row_number() over (partition by o.seq order by p.review_count desc, p.product_id) as int) as rank,
       p.product_id
from o join products p on {match}
where o.status in ('counted', 'added')
""".format(match=_MATCH.format(term="o.term"))
