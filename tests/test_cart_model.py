"""Cart commands equal a one-command-at-a-time replay on random carts, products and commands."""

import random
from collections import Counter

import pytest

from bazaar.operators import cart as ops

LINE = "user_id long, product_id long, color_id long, size_id long"
CART = LINE + ", quantity long, amount long, is_checked boolean"
PRODUCTS = (
    "product_id long, product_name string, image_url string, detail_url string, price long, category int,"
    " option_level int, is_exclusive boolean, review_count long, click_count long, is_wished boolean,"
    " colors array<struct<option_color_id:long,color_id:long,color:string,color_url:string>>,"
    " sizes array<struct<option_size_id:long,size_id:long,size:string>>"
)
# product -> (option level, price, listed colour ids, listed size ids)
CATALOG = {1: (1, 100, [], []), 2: (2, 250, [1, 2], []), 3: (3, 999, [1, 3], [1, 2]), 4: (3, 50, [2], [])}


def _products(spark):
    rows = []
    for pid, (lv, price, cs, ss) in CATALOG.items():
        rows.append((pid, f"p{pid}", None, None, price, 1, lv, False, 0, 0, False,
                     [(pid * 10 + c, c, f"c{c}", None) for c in cs] or None, [(pid * 10 + z, z, f"s{z}") for z in ss]))
    return spark.createDataFrame(rows, PRODUCTS)


def _random_cart(rng):
    rows = []
    for _ in range(25):
        u, p = rng.choice([1, 2, 3]), rng.choice([1, 2, 3, 4, 8])
        c, s = rng.choice([None, 1, 2, 3]), rng.choice([None, 1, 2])
        row = (u, p, c, s, rng.randint(1, 3), rng.randint(1, 9) * 100, rng.random() < 0.5)
        rows.append(row)
        if rng.random() < 0.15:
            rows.append(row)  # a line key held twice
    return rows


def _options(p, c, s):
    lv, _, cs, ss = CATALOG[p]
    if lv == 3 and c not in cs:
        return "unknown_color", None
    if lv == 3 and s not in ss:
        return "unknown_size", None
    if lv == 2 and c not in cs:
        return "unknown_color", None
    return None, (c if lv in (2, 3) else None, s if lv == 3 else None)


def _key_totals(rows):
    totals = Counter()
    for u, p, c, s, q, a, _ in rows:
        totals[(u, p, c, s, "q")] += q
        totals[(u, p, c, s, "a")] += a
    return totals


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_adds_equal_replay(spark, seed):
    rng = random.Random(seed)
    cart = _random_cart(rng)
    cmds = [(seq, None, rng.choice([1, 2, 3, None]), rng.choice([1, 2, 3, 4, 9, None]), rng.choice([None, 1, 2, 3]),
             rng.choice([None, 1, 2]), rng.choice([1, 2, 0, -1, None])) for seq in range(1, 150)]
    state = [list(r) for r in cart]
    want = {}
    for seq, _, u, p, c, s, q in cmds:
        if u is None or p is None or q is None:
            want[seq] = ("invalid_command", None)
            continue
        if p not in CATALOG:
            want[seq] = ("unknown_product", None)
            continue
        fail, line = _options(p, c, s)
        if fail:
            want[seq] = (fail, None)
            continue
        amount = q * CATALOG[p][1]
        hit = [r for r in state if (r[0], r[1], r[2], r[3]) == (u, p, *line)]
        if hit:
            hit[0][4] += q
            hit[0][5] += amount
            want[seq] = ("merged", amount)
        else:
            state.append([u, p, *line, q, amount, True])
            want[seq] = ("added", amount)
    cart_df = spark.createDataFrame(cart, CART)
    adds = spark.createDataFrame(cmds, "seq long, ts timestamp_ntz, " + LINE + ", quantity long")
    out = ops.add_outcomes(adds, cart_df, _products(spark))
    assert {r.seq: (r.status, r.amount_added) for r in out.collect()} == want
    nxt = [tuple(r) for r in ops.apply_adds(cart_df, out).collect()]
    assert _key_totals(nxt) == _key_totals([tuple(r) for r in state])
    assert len(nxt) == len(state)


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_checks_and_deletes_equal_replay(spark, seed):
    rng = random.Random(seed)
    cart = _random_cart(rng)
    checks = [(seq, None, rng.choice([1, 2, 3, None]), rng.choice([1, 2, 3, 4, None]), rng.choice([None, 1, 2, 3]),
               rng.choice([None, 1, 2]), rng.choice([0, 1, 2, 3, 4, None])) for seq in range(1, 120)]
    state = [list(r) for r in cart]
    want = {}
    for seq, _, u, p, c, s, mode in checks:
        if u is None or p is None:
            want[seq] = "invalid_command"
        elif not any(r[0] == u and r[1] == p for r in state):
            want[seq] = "not_in_cart"
        elif mode not in (0, 1, 2, 3):
            want[seq] = "invalid_command"
        elif mode in (0, 1) and not any((r[0], r[1], r[2], r[3]) == (u, p, c, s) for r in state):
            want[seq] = "line_not_found"
        else:
            want[seq] = "ok"
            for r in state:
                if mode in (0, 1) and (r[0], r[1], r[2], r[3]) == (u, p, c, s):
                    r[6] = mode == 0
                elif mode in (2, 3) and r[0] == u:
                    r[6] = mode == 2
    cart_df = spark.createDataFrame(cart, CART)
    checks_df = spark.createDataFrame(checks, "seq long, ts timestamp_ntz, " + LINE + ", mode int")
    out = ops.check_outcomes(checks_df, cart_df)
    assert {r.seq: r.status for r in out.collect()} == want
    checked = ops.apply_checks(cart_df, out)
    assert Counter(tuple(r) for r in checked.collect()) == Counter(tuple(r) for r in state)

    deletes = [(seq, None, rng.choice([1, 2, 3, None]), rng.choice([1, 2, 3, 4, None])) for seq in range(200, 260)]
    want = {}
    for seq, _, u, p in deletes:
        if u is None or p is None:
            want[seq] = "invalid_command"
        elif not any(r[0] == u and r[1] == p for r in state):
            want[seq] = "not_in_cart"
        else:
            want[seq] = "ok"
            state = [r for r in state if not (r[0] == u and r[1] == p and r[6])]
    deletes_df = spark.createDataFrame(deletes, "seq long, ts timestamp_ntz, user_id long, product_id long")
    out = ops.delete_outcomes(deletes_df, checked)
    assert {r.seq: r.status for r in out.collect()} == want
    left = ops.apply_deletes(checked, out)
    assert Counter(tuple(r) for r in left.collect()) == Counter(tuple(r) for r in state)
