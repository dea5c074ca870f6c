"""Cart and checkout jobs over the shop's snapshots and request log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import cart as ops
from ..sources import commands, read_requests, read_table
from .run import Run

AS_OF = _dt.datetime(2026, 11, 30)


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def cart_view(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return ops.cart_view(*_t(spark, root, "cart_lines", "products"), as_of)


def cart_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.cart_totals(*_t(spark, root, "cart_lines", "shop_users"))


def checkout_preview(spark: SparkSession, root: str) -> DataFrame:
    return ops.checkout_preview(*_t(spark, root, "shop_users", "addresses", "cart_lines"))


def checkout_lines(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return ops.checkout_lines(*_t(spark, root, "cart_lines", "products"), as_of)


def checkout_documents(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF, run: Run | None = None) -> DataFrame:
    """Checkout documents per user, also exported as JSON lines."""
    docs = ops.checkout_documents(*_t(spark, root, "shop_users", "addresses", "cart_lines", "products"), as_of)
    run = run or Run(spark, "checkout_documents")
    saved = run.save("checkout_documents", docs)
    run.save("checkout_documents_json", saved, fmt="json")
    run.commit()
    return saved


def cart_pages(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF, run: Run | None = None) -> DataFrame:
    docs = ops.cart_pages(*_t(spark, root, "cart_lines", "products", "shop_users"), as_of)
    run = run or Run(spark, "cart_pages")
    saved = run.save("cart_pages", docs)
    run.save("cart_pages_json", saved, fmt="json")
    run.commit()
    return saved


def add_to_cart(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    cart, products = _t(spark, root, "cart_lines", "products")
    adds = commands(read_requests(spark, root), "cart_add", "user_id", "product_id", "color_id", "size_id", "quantity")
    run = run or Run(spark, "add_to_cart")
    outcomes = run.save("cart_add_outcomes", ops.add_outcomes(adds, cart, products))
    run.save("cart_lines", ops.apply_adds(cart, outcomes))
    run.commit()
    return outcomes


def set_cart_checks(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    cart = read_table(spark, root, "cart_lines")
    checks = commands(read_requests(spark, root), "cart_check", "user_id", "product_id", "color_id", "size_id", "mode")
    run = run or Run(spark, "set_cart_checks")
    outcomes = run.save("cart_check_outcomes", ops.check_outcomes(checks, cart))
    nxt = run.save("cart_lines", ops.apply_checks(cart, outcomes))
    run.commit()
    return nxt


def remove_checked(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    cart = read_table(spark, root, "cart_lines")
    deletes = commands(read_requests(spark, root), "cart_delete", "user_id", "product_id")
    run = run or Run(spark, "remove_checked")
    outcomes = run.save("cart_delete_outcomes", ops.delete_outcomes(deletes, cart))
    nxt = run.save("cart_lines", ops.apply_deletes(cart, outcomes))
    run.commit()
    return nxt


def checkout(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    cart, order_lines = _t(spark, root, "cart_lines", "order_lines")
    cmds = commands(read_requests(spark, root), "checkout", "user_id", "is_paid")
    run = run or Run(spark, "checkout")
    outcomes = run.save("checkout_outcomes", ops.checkout_outcomes(cmds, cart))
    added = run.save("order_lines_added", ops.new_order_lines(cart, outcomes, order_lines))
    run.save("order_lines", order_lines.unionByName(added.drop("seq")))
    run.save("cart_lines", ops.apply_checkout(cart, outcomes))
    run.commit()
    return added


def wishes_to_cart(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    wishes, cart, products = _t(spark, root, "wishes", "cart_lines", "products")
    moves = commands(read_requests(spark, root), "wish_move", "user_id", "product_id", "color_id", "size_id")
    run = run or Run(spark, "wishes_to_cart")
    outcomes = run.save("wish_move_outcomes", ops.wish_move_outcomes(moves, wishes, cart, products))
    run.save("cart_lines", ops.apply_adds(cart, outcomes))
    run.commit()
    return outcomes.select("seq", "status", "user_id", "product_id", "color_id", "size_id", "amount_added")


# Reference SQL (DuckDB).
_COLOR = "list_filter(p.colors, lambda e: e.color_id = c.color_id)[1].color"
_SIZE = "list_filter(p.sizes, lambda e: e.size_id = c.size_id)[1].size"

CART_VIEW_SQL = f"""
select c.user_id, c.product_id, c.color_id, c.size_id, p.product_name, {_COLOR} as color, {_SIZE} as size,
       p.is_exclusive, p.image_url, c.quantity, c.amount, c.is_checked, date '2026-12-02' as arrival_date,
       '내일 12/2 도착 예정' as arrival_label
from cart_lines c left join products p using (product_id)
"""

CART_TOTALS_SQL = """
with ids as (select user_id from shop_users union select user_id from cart_lines)
select i.user_id, cast(count(c.user_id) filter (where c.is_checked) as bigint) as checked_lines,
       cast(coalesce(sum(c.amount) filter (where c.is_checked), 0) as bigint) as checked_total
from ids i left join cart_lines c using (user_id) group by i.user_id
"""

_DEFAULT_ADDR = """
d as (
  select user_id, arg_min({{'recipient': recipient, 'address': address, 'recipient_phone': recipient_phone,
                            'request_note': request_note}}, address_no) as a
  from addresses where is_default group by user_id
)
"""

CHECKOUT_PREVIEW_SQL = "with " + _DEFAULT_ADDR.format() + """,
t as (select user_id, count(*) as n, sum(amount) as total from cart_lines where is_checked group by user_id)
select u.user_id, u.user_name, u.email, u.phone, d.a.recipient as recipient, d.a.address as address,
       d.a.recipient_phone as recipient_phone, d.a.request_note as request_note,
       cast(coalesce(t.total, 0) as bigint) as total,
       case when t.n > 0 and t.total > 19800 then true when t.n > 0 and t.total < 19800 then false end
         as free_shipping,
       cast(case when t.n > 0 and t.total > 19800 then t.total when t.n > 0 and t.total < 19800
                 then t.total + 2500 end as bigint) as payable
from shop_users u left join d using (user_id) left join t using (user_id)
"""

CHECKOUT_LINES_SQL = f"""
select c.user_id, c.product_id, p.product_name, {_COLOR} as color, {_SIZE} as size, p.is_exclusive, c.quantity,
       date '2026-12-02' as arrival_date, '모레12/2 도착 예정' as arrival_label
from cart_lines c left join products p using (product_id) where c.is_checked
"""

_CART_ADD = """
with c as (
  select distinct on (seq) seq, user_id, product_id, color_id, size_id, quantity from requests where kind = 'cart_add'
),
r as (
  select c.*, p.product_id is not null as known, p.option_level as lv, p.price,
         list_contains(list_transform(p.colors, lambda e: e.color_id), c.color_id) as cok,
         list_contains(list_transform(p.sizes, lambda e: e.size_id), c.size_id) as sok
  from c left join products p using (product_id)
),
s as (
  select seq, user_id, product_id, quantity, price,
         case when user_id is null or product_id is null or quantity is null then 'invalid_command'
              when not known then 'unknown_product'
              when lv = 3 and not coalesce(cok, false) then 'unknown_color'
              when lv = 3 and not coalesce(sok, false) then 'unknown_size'
              when lv = 2 and not coalesce(cok, false) then 'unknown_color' end as pre,
         color_id, size_id, lv
  from r
),
v as (
  select seq, pre, user_id, product_id,
         case when pre is null then (case when lv in (2, 3) then color_id end) else color_id end as color_id,
         case when pre is null then (case when lv = 3 then size_id end) else size_id end as size_id,
         quantity, case when pre is null then quantity * price end as amount_added
  from s
),
f as (
  select user_id, product_id, color_id, size_id, min(seq) as first_seq from v where pre is null
  group by all
)
"""

ADD_TO_CART_SQL = _CART_ADD + """
select v.seq,
       coalesce(v.pre, case when v.seq = f.first_seq and not exists (
           select 1 from cart_lines k where k.user_id = v.user_id and k.product_id = v.product_id
             and k.color_id is not distinct from v.color_id and k.size_id is not distinct from v.size_id)
         then 'added' else 'merged' end) as status,
       v.user_id, v.product_id, v.color_id, v.size_id, v.quantity, v.amount_added
from v left join f on f.user_id = v.user_id and f.product_id = v.product_id
  and f.color_id is not distinct from v.color_id and f.size_id is not distinct from v.size_id
"""

SET_CART_CHECKS_SQL = """
with c as (
  select distinct on (seq) seq, user_id, product_id, color_id, size_id, mode from requests where kind = 'cart_check'
),
o as (
  select c.*,
    case when user_id is null or product_id is null then 'invalid_command'
         when not exists (select 1 from cart_lines k where k.user_id = c.user_id and k.product_id = c.product_id)
           then 'not_in_cart'
         when mode is null or mode not in (0, 1, 2, 3) then 'invalid_command'
         when mode in (0, 1) and not exists (
           select 1 from cart_lines k where k.user_id = c.user_id and k.product_id = c.product_id
             and k.color_id is not distinct from c.color_id and k.size_id is not distinct from c.size_id)
           then 'line_not_found'
         else 'ok' end as status
  from c
),
touch as (
  select k.user_id, k.product_id, k.color_id, k.size_id, k.quantity, k.amount, k.is_checked,
         (select arg_max(case when o.mode in (0, 2) then true else false end, o.seq) from o
          where o.status = 'ok' and o.user_id = k.user_id and (o.mode in (2, 3) or (
            o.product_id = k.product_id and o.color_id is not distinct from k.color_id
            and o.size_id is not distinct from k.size_id))) as flag
  from cart_lines k
)
select user_id, product_id, color_id, size_id, quantity, amount, coalesce(flag, is_checked) as is_checked from touch
"""

REMOVE_CHECKED_SQL = """
with c as (select distinct on (seq) seq, user_id, product_id from requests where kind = 'cart_delete'),
ok as (
  select distinct user_id, product_id from c
  where user_id is not null and product_id is not null
    and exists (select 1 from cart_lines k where k.user_id = c.user_id and k.product_id = c.product_id)
)
select * from cart_lines k
where not k.is_checked or not exists (select 1 from ok where ok.user_id = k.user_id and ok.product_id = k.product_id)
"""

CHECKOUT_SQL = """
with c as (select distinct on (seq) seq, ts, user_id, is_paid from requests where kind = 'checkout'),
f as (
  select user_id, min(seq) as seq from c
  where user_id is not null and is_paid is not null
    and user_id in (select user_id from cart_lines where is_checked)
  group by user_id
),
ok as (select c.* from c join f using (user_id, seq)),
moved as (
  select ok.seq, ok.ts, ok.is_paid, k.*,
         row_number() over (partition by ok.seq order by k.product_id, k.color_id nulls first, k.size_id nulls first,
                            k.quantity, k.amount) as line_no
  from ok join cart_lines k on k.user_id = ok.user_id and k.is_checked
),
stride as (select coalesce(max(line_no), 1) as s from moved)
select seq, (select coalesce(max(order_id), 0) + 1 from order_lines) + (dense_rank() over (order by seq) - 1)
              * (select s from stride) + line_no - 1 as order_id,
       user_id, product_id, color_id, size_id, quantity, amount, is_paid, false as is_deleted, ts as created_at
from moved
"""

WISHES_TO_CART_SQL = """
with c as (
  select distinct on (seq) seq, user_id, product_id, color_id, size_id from requests where kind = 'wish_move'
),
s as (
  select c.*, p.price,
    case when c.user_id is null or c.product_id is null then 'invalid_command'
         when not exists (select 1 from wishes w where w.user_id = c.user_id and w.product_id = c.product_id
                          and w.color_id is not distinct from c.color_id and w.size_id is not distinct from c.size_id)
           then 'not_wished'
         when p.product_id is null then 'unknown_product' end as pre
  from c left join products p using (product_id)
),
f as (select user_id, product_id, color_id, size_id, min(seq) as first_seq from s where pre is null group by all)
select s.seq,
       coalesce(s.pre, case when s.seq = f.first_seq and not exists (
           select 1 from cart_lines k where k.user_id = s.user_id and k.product_id = s.product_id
             and k.color_id is not distinct from s.color_id and k.size_id is not distinct from s.size_id)
         then 'added' else 'merged' end) as status,
       s.user_id, s.product_id, s.color_id, s.size_id, case when s.pre is null then s.price end as amount_added
from s left join f on f.user_id = s.user_id and f.product_id = s.product_id
  and f.color_id is not distinct from s.color_id and f.size_id is not distinct from s.size_id
"""
