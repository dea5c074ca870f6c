import datetime as dt
import random

import pytest

from bazaar.plans import orders as o
from oracle import assert_same

CASES = [
    (o.order_history, o.ORDER_HISTORY_SQL),
    (o.active_order_history, o.ACTIVE_ORDER_HISTORY_SQL),
    (o.cancel_history, o.CANCEL_HISTORY_SQL),
    (o.buy_now_preview, o.BUY_NOW_PREVIEW_SQL),
    (o.cancel_orders, o.CANCEL_ORDERS_SQL),
    (o.expire_unpaid, o.EXPIRE_UNPAID_SQL),
    (o.expire_unpaid_aged, o.EXPIRE_UNPAID_AGED_SQL),
    (o.daily_sales, o.DAILY_SALES_SQL),
    (o.stage_buy_now, o.STAGE_BUY_NOW_SQL),
    (o.cancel_buy_now, o.CANCEL_BUY_NOW_SQL),
    (o.confirm_buy_now, o.CONFIRM_BUY_NOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_order_jobs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_order_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_expiry_is_idempotent(spark, sf001):
    from bazaar.operators.orders import apply_expiry, expiring_lines

    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    archive = spark.read.parquet(f"{sf001}/cancelled_orders.parquet")
    as_of = dt.datetime(2026, 11, 30, 4)
    first = expiring_lines(lines, archive, as_of)
    again = expiring_lines(apply_expiry(lines, first), archive.unionByName(first), as_of)
    assert first.count() > 0 and again.count() == 0


PAY = "payment_id long, user_id long, product_id long, color_id long, size_id long, quantity long, amount long"
PRODUCTS = (
    "product_id long, product_name string, image_url string, detail_url string, price long, category int,"
    " option_level int, is_exclusive boolean, review_count long, click_count long, is_wished boolean,"
    " colors array<struct<option_color_id:long,color_id:long,color:string,color_url:string>>,"
    " sizes array<struct<option_size_id:long,size_id:long,size:string>>"
)


def _model(payments, cmds):
    """One-command-at-a-time replay of the buy-now traffic."""
    staged = {}
    for p in payments:
        staged.setdefault(p[1], []).append(p)
    out = {}
    for seq, kind, user, product, qty in cmds:
        if kind == "buy_now":
            if user is None or product is None or qty is None:
                out[seq] = ("invalid_command", 0)
            elif product != 1:
                out[seq] = ("unknown_product", 0)
            else:
                staged.setdefault(user, []).append(seq)
                out[seq] = ("ok", 1)
        elif user is None:
            out[seq] = ("invalid_command", 0)
        else:
            n = len(staged.pop(user, []))
            out[seq] = ("ok" if n else "nothing_staged", n)
    return out


def test_flow_equals_sequential_replay(spark):
    from bazaar.operators.orders import buy_now_flow

    rng = random.Random(7)
    payments = [(100 + i, rng.choice([1, 2, 3]), 1, None, None, 1, 10) for i in range(6)]
    kinds = ["buy_now", "buy_now", "payment_cancel", "payment_confirm"]
    cmds = []
    for seq in range(1, 120):
        cmds.append((seq, rng.choice(kinds), rng.choice([1, 2, 3, 4, None]), rng.choice([1, 1, 1, 9, None]),
                     rng.choice([1, 2, None])))
    p_df = spark.createDataFrame(payments, PAY)
    c_df = spark.createDataFrame(
        [(s, dt.datetime(2026, 11, 1), k, u, pr, None, None, q) for s, k, u, pr, q in cmds],
        "seq long, ts timestamp_ntz, kind string, user_id long, product_id long, color_id long, size_id long,"
        " quantity long")
    products = spark.createDataFrame([(1, "p", None, None, 10, 1, 1, False, 0, 0, False, None, None)], PRODUCTS)
    got = {r.seq: (r.status, r.lines) for r in buy_now_flow(c_df, p_df, products).collect()}
    assert got == _model(payments, cmds)


def test_daily_batch_with_expiry_archives_every_unpaid_line(spark, sf0001, scratch_dir):
    from bazaar.plans.daily import advance_shop_state
    from bazaar.plans.run import Run

    run = Run(spark, "daily", run_dir=f"{scratch_dir}/daily")
    advance_shop_state(spark, sf0001, run=run, expire_as_of=dt.datetime(2026, 12, 1))
    lines = spark.read.parquet(f"{run.dir}/next/order_lines.parquet")
    archive = spark.read.parquet(f"{run.dir}/next/cancelled_orders.parquet")
    unpaid = lines.filter("not is_paid")
    assert unpaid.filter("not is_deleted").count() == 0
    assert unpaid.join(archive.select("order_id").distinct(), "order_id", "left_anti").count() == 0


def test_buyer_without_account_keeps_the_default_address(spark):
    from bazaar.operators.orders import buy_now_preview
    from bazaar.schemas import SCHEMAS

    payments = spark.createDataFrame([(1, 7, 3, None, None, 1, 500)], SCHEMAS["payments"])
    addresses = spark.createDataFrame(
        [(7, 1, "Kim", "Road 1", "010-0000-0000", None, True, dt.datetime(2026, 1, 1))], SCHEMAS["addresses"])
    users, products = (spark.createDataFrame([], SCHEMAS[t]) for t in ("shop_users", "products"))
    row = buy_now_preview(payments, users, addresses, products, dt.datetime(2026, 11, 30)).first()
    assert (row.user_id, row.user_name, row.address, row.total) == (7, None, "Road 1", 500)
