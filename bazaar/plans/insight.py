"""Reports on what customers look at and buy: the product dashboard and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import search as search_ops
from ..operators import together
from ..operators.accounts import without_passwords
from ..operators.audit import split_requests
from ..operators.lines import LINE_KEY
from ..sources import read_requests, read_table, read_tables
from ..sources.tables import work_root
from .daily import buy_now_in_order, carts_in_order, created_lines
from .run import Run

COUNTS = ("clicks", "new_viewers", "searches", "cart_adds", "ordered_lines")
DASHBOARD_KINDS = ("click", "search", "cart_add", "cart_check", "cart_delete", "checkout", "wish_toggle", "wish_delete", "wish_move",
                   "buy_now", "payment_cancel", "payment_confirm")
DASHBOARD_COLUMNS = ("seq", "ts", "kind", *LINE_KEY, "quantity", "mode", "is_paid", "wished", "term")


def product_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per product and day: clicks, first-time viewers, searches that showed it, cart adds and order lines.

    Orders come from carts and payments as they were when each command arrived.  Searches are counted
    by term and day before they are spread over the products that the term finds, and each term is
    looked up once.
    """
    run = Run(spark, "product_activity")
    known, _ = split_requests(read_requests(spark, root).filter(F.col("kind").isin(*DASHBOARD_KINDS)))
    log = run.save("commands", without_passwords(known).select(*DASHBOARD_COLUMNS), partition_by=("kind",))
    names = ("products", "search_terms", "product_clicks", "cart_lines", "payments", "wishes")
    t = dict(zip(names, read_tables(spark, root, *names)))
    day = F.to_date("ts").alias("day")

    def counted(rows: DataFrame, name: str, count=F.count(F.lit(1))) -> DataFrame:
        return rows.groupBy("product_id", "day").agg(count.alias(name))

    clicks = log.filter("kind = 'click'").select("seq", "user_id", "product_id", day)
    viewers = clicks.filter("user_id IS NOT NULL").groupBy("user_id", "product_id").agg(F.min_by("day", "seq").alias("day")).join(
        t["product_clicks"], ["user_id", "product_id"], "left_anti")
    typed = log.filter("kind = 'search'").select("seq", "ts", "user_id", "term")
    matches = run.save("term_matches", search_ops.term_matches(search_ops.typed_terms(typed), t["products"]))
    searches = search_ops.search_outcomes(typed, t["search_terms"], t["products"], matches).filter(
        F.col("status").isin("counted", "added")).groupBy("term", day).agg(F.count(F.lit(1)).alias("n"))
    shown = matches.join(searches, "term")
    _, carts, _, taken = carts_in_order(log, t, run.save)
    added = carts.filter("part = 'outcome' AND status IN ('added', 'merged')").select("seq")
    adds = log.filter("kind = 'cart_add'").select("seq", "product_id", day).join(added, "seq")
    ordered = created_lines(taken, t["payments"], buy_now_in_order(log, t, run.save)).select("product_id", day)
    parts = [counted(clicks, "clicks"), counted(viewers, "new_viewers"), counted(shown, "searches", F.sum("n")),
             counted(adds, "cart_adds"), counted(ordered, "ordered_lines")]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.join(t["products"].select("product_id"), "product_id", "left_semi").groupBy("product_id", "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS])


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For every product, the five others that most of its buyers also bought."""
    work_root(spark)
    lines = read_table(spark, root, "order_lines").filter("is_paid AND NOT is_deleted")
    sold = lines.select("user_id", "product_id").join(
        read_table(spark, root, "products").select("product_id"), "product_id", "left_semi").distinct()
    return together.bought_together(sold)


BOUGHT_TOGETHER_SQL = """
with b as (
  select distinct user_id, product_id from order_lines
  where is_paid and not is_deleted and product_id in (select product_id from products)
),
p as (
  select x.product_id, y.product_id as other_product_id, count(*) as buyers
  from b x join b y on x.user_id = y.user_id and x.product_id <> y.product_id
  group by 1, 2
)
select product_id, cast(row_number() over (partition by product_id order by buyers desc, other_product_id) as int) as rank,
       other_product_id, buyers
from p
qualify rank <= 5
"""
