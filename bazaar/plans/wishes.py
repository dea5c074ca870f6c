"""Wish-list jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import wishes as ops
from ..sources import commands, read_requests, read_table
from .run import Run


def wish_list(spark: SparkSession, root: str) -> DataFrame:
    return ops.wish_list(read_table(spark, root, "wishes"), read_table(spark, root, "products"))


def toggle_wishes(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    wishes, products = read_table(spark, root, "wishes"), read_table(spark, root, "products")
    cmds = commands(read_requests(spark, root), "wish_toggle", "user_id", "product_id", "color_id", "size_id", "wished")
    run = run or Run(spark, "toggle_wishes")
    fold = run.save("wish_toggle_fold", ops.toggle_fold(cmds, wishes, products))
    next_wishes, next_products = ops.apply_toggles(wishes, products, fold)
    run.save("wishes", next_wishes)
    run.save("products", next_products)
    run.commit()
    return fold.filter(~F.col("is_final")).drop("is_final")


def delete_wishes(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    wishes, products = read_table(spark, root, "wishes"), read_table(spark, root, "products")
    cmds = commands(read_requests(spark, root), "wish_delete", "user_id", "product_id", "color_id", "size_id")
    run = run or Run(spark, "delete_wishes")
    outcomes = run.save("wish_delete_outcomes", ops.wish_delete_outcomes(cmds, wishes, products))
    run.save("wishes", ops.apply_wish_deletes(wishes, outcomes))
    run.commit()
    return outcomes


# Reference SQL (DuckDB).
WISH_LIST_SQL = """
select w.user_id, w.product_id, w.color_id, w.size_id, p.product_name,
       list_filter(p.colors, lambda e: e.color_id = w.color_id)[1].color as color,
       list_filter(p.sizes, lambda e: e.size_id = w.size_id)[1].size as size,
       p.is_exclusive, p.price, p.image_url
from wishes w left join products p using (product_id)
"""

DELETE_WISHES_SQL = """
with c as (
  select distinct on (seq) seq, user_id, product_id, color_id, size_id from requests where kind = 'wish_delete'
),
w as (select distinct user_id, product_id, color_id, size_id from wishes),
r as (
  select c.*, p.product_id is not null as known, p.option_level as lv,
         list_contains(list_transform(p.colors, lambda e: e.color_id), c.color_id) as cok,
         list_contains(list_transform(p.sizes, lambda e: e.size_id), c.size_id) as sok,
         case when p.option_level in (2, 3) then c.color_id end as rc,
         case when p.option_level = 3 then c.size_id end as rs
  from c left join products p using (product_id)
),
s as (
  select r.*, case when not known then 'unknown_product'
                   when lv = 3 and not coalesce(cok, false) then 'unknown_color'
                   when lv = 3 and not coalesce(sok, false) then 'unknown_size'
                   when lv = 2 and not coalesce(cok, false) then 'unknown_color' end as opt,
         w.user_id is not null as has_wish,
         w.color_id is not distinct from r.rc and w.size_id is not distinct from r.rs as same
  from r left join w on w.user_id = r.user_id and w.product_id = r.product_id
),
d as (select user_id, product_id, min(seq) as d from s where has_wish and opt is null and same
      and user_id is not null and product_id is not null group by all)
select s.seq,
       case when s.user_id is null or s.product_id is null then 'invalid_command'
            when not s.has_wish or s.seq > d.d then 'not_wished'
            else coalesce(s.opt, 'ok') end as status,
       s.user_id, s.product_id, case when s.seq = d.d then 1 else 0 end as removed
from s left join d using (user_id, product_id)
"""
