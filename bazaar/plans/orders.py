"""Order, cancellation, expiry and buy-now jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import orders as ops
from ..sources import commands, commands_of, read_requests, read_table
from .run import Run

AS_OF = _dt.datetime(2026, 11, 30)
# Run time of the scheduled expiry job.
EXPIRY_AS_OF = _dt.datetime(2026, 11, 30, 4, 0, 0)
# Run time and grace period of the expiry that spares recent orders.
GRACE_AS_OF, GRACE_DAYS = _dt.datetime(2026, 11, 1, 4, 0, 0), 5


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def order_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_history(*_t(spark, root, "order_lines", "products"))


def active_order_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.order_history(*_t(spark, root, "order_lines", "products"), active_only=True)


def cancel_history(spark: SparkSession, root: str) -> DataFrame:
    return ops.cancel_history(*_t(spark, root, "cancelled_orders", "products"))


def buy_now_preview(spark: SparkSession, root: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return ops.buy_now_preview(*_t(spark, root, "payments", "shop_users", "addresses", "products"), as_of)


def cancel_orders(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    order_lines, products = _t(spark, root, "order_lines", "products")
    cmds = commands(read_requests(spark, root), "order_cancel", "user_id", "product_id", "color_id", "size_id")
    run = run or Run(spark, "cancel_orders")
    outcomes = run.save("order_cancel_outcomes", ops.cancel_outcomes(cmds, order_lines, products))
    run.save("order_cancel_report", ops.cancel_matches(outcomes, order_lines, products))
    nxt = run.save("order_lines", ops.apply_cancels(order_lines, outcomes, products))
    run.commit()
    return nxt.select("order_id", "is_deleted")


def expire_unpaid(spark: SparkSession, root: str, as_of: _dt.datetime = EXPIRY_AS_OF, min_age_days: int = 0,
                  run: Run | None = None) -> DataFrame:
    """Archive and soft-delete unpaid lines; both next tables are published together."""
    order_lines, cancelled = _t(spark, root, "order_lines", "cancelled_orders")
    run = run or Run(spark, "expire_unpaid")
    expired = run.save("expired", ops.expiring_lines(order_lines, cancelled, as_of, min_age_days))
    run.save("cancelled_orders", cancelled.unionByName(expired))
    run.save("order_lines", ops.apply_expiry(order_lines, expired))
    run.commit()
    return expired


def expire_unpaid_aged(spark: SparkSession, root: str) -> DataFrame:
    """The expiry job with its grace period: lines still unpaid after five days."""
    return expire_unpaid(spark, root, GRACE_AS_OF, GRACE_DAYS)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_sales(*_t(spark, root, "order_lines", "products"))


def stage_buy_now(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    payments, products = _t(spark, root, "payments", "products")
    cmds = commands(read_requests(spark, root), "buy_now", "user_id", "product_id", "color_id", "size_id", "quantity")
    run = run or Run(spark, "stage_buy_now")
    outcomes = run.save("buy_now_outcomes", ops.stage_outcomes(cmds, payments, products))
    run.save("payments", ops.apply_stage(payments, outcomes))
    run.commit()
    return outcomes.select("seq", "status", "user_id", "product_id", "color_id", "size_id", "quantity", "amount",
                           "payment_id")


def cancel_buy_now(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    payments = read_table(spark, root, "payments")
    cmds = commands(read_requests(spark, root), "payment_cancel", "user_id")
    run = run or Run(spark, "cancel_buy_now")
    outcomes = run.save("payment_cancel_outcomes", ops.release_outcomes(cmds, payments))
    run.save("payments", ops.apply_release(payments, outcomes))
    run.commit()
    return outcomes.select("seq", "user_id", "status", "removed")


def confirm_buy_now(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    payments, order_lines = _t(spark, root, "payments", "order_lines")
    cmds = commands(read_requests(spark, root), "payment_confirm", "user_id")
    run = run or Run(spark, "confirm_buy_now")
    outcomes = run.save("payment_confirm_outcomes", ops.release_outcomes(cmds, payments))
    added = run.save("order_lines_added", ops.confirmed_order_lines(payments, outcomes, order_lines))
    run.save("order_lines", order_lines.unionByName(added.drop("seq")))
    run.save("payments", ops.apply_release(payments, outcomes))
    run.commit()
    return added


def buy_now_flow(spark: SparkSession, root: str, run: Run | None = None) -> DataFrame:
    payments, products, order_lines = _t(spark, root, "payments", "products", "order_lines")
    cmds = commands_of(read_requests(spark, root), ("buy_now", "payment_cancel", "payment_confirm"),
                       "user_id", "product_id", "color_id", "size_id", "quantity")
    run = run or Run(spark, "buy_now_flow")
    flow = run.save("buy_now_flow", ops.buy_now_flow(cmds, payments, products))
    added = run.save("order_lines_added", ops.flow_order_lines(payments, flow, order_lines))
    run.save("order_lines", order_lines.unionByName(added.drop("seq")))
    run.save("payments", ops.flow_payments(payments, flow))
    run.commit()
    return flow.select("seq", "kind", "user_id", "status", "lines")


# Reference SQL (DuckDB).
_COLOR = "list_filter(p.colors, lambda e: e.color_id = o.color_id)[1].color"
_SIZE = "list_filter(p.sizes, lambda e: e.size_id = o.size_id)[1].size"

_HISTORY = f"""
select distinct o.user_id, p.product_name, {_COLOR} as color, {_SIZE} as size, p.is_exclusive, o.quantity, o.amount,
       cast(o.created_at as date) + 2 as arrival_date,
       cast(month(cast(o.created_at as date) + 2) as varchar) || '/' || cast(day(cast(o.created_at as date) + 2) as varchar)
         || '도착예정' as arrival_label,
       case when o.amount > 19800 then true when o.amount < 19800 then false end as free_shipping,
       case when o.amount > 19800 then o.amount when o.amount < 19800 then o.amount + 2500 end as payable
from order_lines o left join products p using (product_id)
"""
ORDER_HISTORY_SQL = _HISTORY
ACTIVE_ORDER_HISTORY_SQL = _HISTORY + " where not o.is_deleted"

CANCEL_HISTORY_SQL = f"""
select o.user_id, o.order_id, p.product_name, {_COLOR} as color, {_SIZE} as size, p.is_exclusive, o.quantity, o.amount
from cancelled_orders o left join products p using (product_id)
"""

BUY_NOW_PREVIEW_SQL = f"""
with n as (
  select user_id, arg_max(payment_id, payment_id) as payment_id, sum(amount) as total from payments group by user_id
),
d as (
  select user_id, arg_min({{'recipient': recipient, 'address': address, 'recipient_phone': recipient_phone,
                            'request_note': request_note}}, address_no) as a
  from addresses where is_default group by user_id
)
select n.user_id, u.user_name, u.email, u.phone, d.a.recipient as recipient, d.a.address as address,
       d.a.recipient_phone as recipient_phone, d.a.request_note as request_note, n.payment_id, o.product_id,
       p.product_name, {_COLOR} as color, {_SIZE} as size, o.quantity,
       case when p.option_level in (2, 3) then '내일12/2 도착 예정' else '모레12/2 도착 예정' end as arrival_label,
       cast(n.total as bigint) as total,
       case when n.total > 19800 then true when n.total < 19800 then false end as free_shipping,
       cast(case when n.total > 19800 then n.total when n.total < 19800 then n.total + 2500 end as bigint) as payable
from n join payments o using (payment_id) left join products p on p.product_id = o.product_id
  left join shop_users u on u.user_id = n.user_id left join d on d.user_id = n.user_id
"""

CANCEL_ORDERS_SQL = """
with c as (
  select distinct on (seq) seq, user_id, product_id, color_id, size_id from requests where kind = 'order_cancel'
),
r as (
  select c.*, p.product_id is not null as known, p.option_level as lv,
         list_contains(list_transform(p.colors, lambda e: e.color_id), c.color_id) as cok,
         list_contains(list_transform(p.sizes, lambda e: e.size_id), c.size_id) as sok
  from c left join products p using (product_id)
),
ok as (
  select * from r
  where user_id is not null and product_id is not null
    and exists (select 1 from order_lines o where o.user_id = r.user_id and o.product_id = r.product_id)
    and known and not (lv = 3 and not coalesce(cok, false)) and not (lv = 3 and not coalesce(sok, false))
    and not (lv = 2 and not coalesce(cok, false))
)
select o.order_id, o.is_deleted or exists (
  select 1 from ok where ok.user_id = o.user_id and ok.product_id = o.product_id
    and (ok.lv not in (2, 3) or ok.color_id = o.color_id) and (ok.lv <> 3 or ok.size_id = o.size_id)
) as is_deleted
from order_lines o
"""

EXPIRE_UNPAID_SQL = """
select order_id, user_id, product_id, color_id, size_id, quantity, amount from order_lines
where not is_paid and created_at <= timestamp '2026-11-30 04:00:00'
  and order_id not in (select order_id from cancelled_orders)
"""

EXPIRE_UNPAID_AGED_SQL = EXPIRE_UNPAID_SQL.replace("2026-11-30", "2026-10-27")

DAILY_SALES_SQL = """
select cast(created_at as date) as day, category,
       count(*) filter (is_paid and not is_deleted) as sold_lines,
       coalesce(sum(quantity) filter (is_paid and not is_deleted), 0)::bigint as sold_units,
       coalesce(sum(amount) filter (is_paid and not is_deleted), 0)::bigint as sales,
       count(distinct user_id) filter (is_paid and not is_deleted) as buyers,
       coalesce(sum(amount) filter (not is_paid and not is_deleted), 0)::bigint as awaiting,
       coalesce(sum(amount) filter (is_deleted), 0)::bigint as cancelled
from order_lines left join products using (product_id) group by 1, 2
"""

_STAGE = """
with c as (
  select distinct on (seq) seq, user_id, product_id, color_id, size_id, quantity from requests where kind = 'buy_now'
),
r as (
  select c.*, p.product_id is not null as known, p.option_level as lv, p.price,
         list_contains(list_transform(p.colors, lambda e: e.color_id), c.color_id) as cok,
         list_contains(list_transform(p.sizes, lambda e: e.size_id), c.size_id) as sok
  from c left join products p using (product_id)
),
s as (
  select r.*, case when user_id is null or product_id is null or quantity is null then 'invalid_command'
              when not known then 'unknown_product'
              when lv = 3 and not coalesce(cok, false) then 'unknown_color'
              when lv = 3 and not coalesce(sok, false) then 'unknown_size'
              when lv = 2 and not coalesce(cok, false) then 'unknown_color' else 'ok' end as status
  from r
)
"""
STAGE_BUY_NOW_SQL = _STAGE + """
select seq, status, user_id, product_id,
       case when status = 'ok' then (case when lv in (2, 3) then color_id end) else color_id end as color_id,
       case when status = 'ok' then (case when lv = 3 then size_id end) else size_id end as size_id,
       quantity, case when status = 'ok' then quantity * price end as amount,
       case when status = 'ok' then (select coalesce(max(payment_id), 0) from payments)
                                    + row_number() over (partition by status = 'ok' order by seq) end as payment_id
from s
"""

_RELEASE = """
with c as (select distinct on (seq) seq, ts, user_id from requests where kind = '{kind}'),
n as (select user_id, count(*) as n from payments group by user_id),
f as (select c.user_id, min(c.seq) as seq from c join n using (user_id) group by c.user_id)
"""
CANCEL_BUY_NOW_SQL = _RELEASE.format(kind="payment_cancel") + """
select c.seq, c.user_id,
       case when c.user_id is null then 'invalid_command' when f.seq is not null then 'ok' else 'nothing_staged' end
         as status,
       case when f.seq is not null then n.n else 0 end as removed
from c left join f using (user_id, seq) left join n using (user_id)
"""

CONFIRM_BUY_NOW_SQL = _RELEASE.format(kind="payment_confirm") + """,
moved as (
  select c.seq, c.ts, p.*, row_number() over (partition by c.seq order by p.payment_id) as line_no
  from c join f using (user_id, seq) join payments p on p.user_id = c.user_id
)
select seq, (select coalesce(max(order_id), 0) + 1 from order_lines)
            + (dense_rank() over (order by seq) - 1) * (select coalesce(max(line_no), 1) from moved) + line_no - 1
         as order_id,
       user_id, product_id, color_id, size_id, quantity, amount, true as is_paid, false as is_deleted,
       ts as created_at
from moved
"""
