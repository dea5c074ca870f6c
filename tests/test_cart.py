import datetime as dt

import pytest

from bazaar.plans import cart as c
from oracle import assert_same

CASES = [
    (c.cart_view, c.CART_VIEW_SQL),
    (c.cart_totals, c.CART_TOTALS_SQL),
    (c.checkout_preview, c.CHECKOUT_PREVIEW_SQL),
    (c.checkout_lines, c.CHECKOUT_LINES_SQL),
    (c.add_to_cart, c.ADD_TO_CART_SQL),
    (c.set_cart_checks, c.SET_CART_CHECKS_SQL),
    (c.remove_checked, c.REMOVE_CHECKED_SQL),
    (c.checkout, c.CHECKOUT_SQL),
    (c.wishes_to_cart, c.WISHES_TO_CART_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_cart_jobs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_cart_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


LINE = "user_id long, product_id long, color_id long, size_id long"
PRODUCTS = (
    "product_id long, product_name string, image_url string, detail_url string, price long, category int,"
    " option_level int, is_exclusive boolean, review_count long, click_count long, is_wished boolean,"
    " colors array<struct<option_color_id:long,color_id:long,color:string,color_url:string>>,"
    " sizes array<struct<option_size_id:long,size_id:long,size:string>>"
)


def _product(pid, price, level, colors=None, sizes=None):
    return (pid, f"p{pid}", None, None, price, 1, level, False, 0, 0, False, colors, sizes)


def test_merge_keeps_old_unit_prices(spark):
    """Add 2 at 9,000, the price becomes 9,500, add 1: one line of 3 units worth 27,500."""
    from bazaar.operators.cart import add_outcomes, apply_adds

    cart = spark.createDataFrame([(1, 5, None, None, 2, 18000, True)], LINE + ", quantity long, amount long, is_checked boolean")
    products = spark.createDataFrame([_product(5, 9500, 1)], PRODUCTS)
    adds = spark.createDataFrame([(1, dt.datetime(2026, 11, 2), 1, 5, None, None, 1)],
                                 "seq long, ts timestamp_ntz, " + LINE + ", quantity long")
    out = add_outcomes(adds, cart, products)
    assert [(r.status, r.amount_added) for r in out.collect()] == [("merged", 9500)]
    nxt = apply_adds(cart, out).collect()
    assert [(r.quantity, r.amount) for r in nxt] == [(3, 27500)]


def test_options_resolve_and_first_failure_wins(spark):
    from bazaar.operators.cart import add_outcomes

    colors = [(1, 1, "red", None), (2, 2, "blue", None)]
    sizes = [(1, 1, "S", None)[:3]]
    products = spark.createDataFrame([_product(1, 100, 1, [(9, 2, "x", None)]), _product(3, 100, 3, colors, sizes)], PRODUCTS)
    cart = spark.createDataFrame([], LINE + ", quantity long, amount long, is_checked boolean")
    adds = spark.createDataFrame(
        [(1, None, 7, 1, 2, 5, 1),   # level 1 with surplus options: stored without them
         (2, None, 7, 3, 8, 9, 1),   # unknown colour and size: colour is reported
         (3, None, 7, 3, 1, 9, 1),   # known colour, unknown size
         (4, None, 7, 3, 1, 1, 2),   # valid: added
         (5, None, 7, 3, 1, 1, 1),   # same line again: merged
         (6, None, 7, 4, 1, 1, 1),   # unknown product
         (7, None, 7, 1, None, None, None)],  # no quantity
        "seq long, ts timestamp_ntz, " + LINE + ", quantity long")
    got = {r.seq: (r.status, r.color_id, r.size_id) for r in add_outcomes(adds, cart, products).collect()}
    assert got == {1: ("added", None, None), 2: ("unknown_color", 8, 9), 3: ("unknown_size", 1, 9),
                   4: ("added", 1, 1), 5: ("merged", 1, 1), 6: ("unknown_product", 1, 1),
                   7: ("invalid_command", None, None)}


def test_checkout_conserves_amounts(spark, sf001):
    cart = spark.read.parquet(f"{sf001}/cart_lines.parquet")
    added = c.checkout(spark, sf001)
    ok_users = added.select("user_id").distinct()
    moved = cart.filter("is_checked").join(ok_users, "user_id")
    assert added.agg({"amount": "sum"}).first()[0] == moved.agg({"amount": "sum"}).first()[0]
    ids = [r.order_id for r in added.orderBy("seq", "order_id").collect()]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)
    existing = spark.read.parquet(f"{sf001}/order_lines.parquet").agg({"order_id": "max"}).first()[0]
    assert min(ids) > existing


def test_documents_nest_sorted_lines(spark, sf0001):
    docs = c.cart_pages(spark, sf0001)
    totals = {r.user_id: (r.checked_lines, r.checked_total) for r in c.cart_totals(spark, sf0001).collect()}
    views = c.cart_view(spark, sf0001).collect()
    per_user = {}
    for v in views:
        per_user.setdefault(v.user_id, []).append(v)
    for d in docs.collect():
        assert (d.checked_lines, d.checked_total) == totals[d.user_id]
        assert len(d.lines) == len(per_user.get(d.user_id, []))
        keys = [(x.product_id, x.product_name or "", x.color or "", x.size or "") for x in d.lines]
        assert keys == sorted(keys)
