import random

import pytest

from bazaar.plans import wishes as w
from oracle import assert_same

CASES = [(w.wish_list, w.WISH_LIST_SQL), (w.delete_wishes, w.DELETE_WISHES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_wish_jobs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_wish_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


PRODUCTS = (
    "product_id long, product_name string, image_url string, detail_url string, price long, category int,"
    " option_level int, is_exclusive boolean, review_count long, click_count long, is_wished boolean,"
    " colors array<struct<option_color_id:long,color_id:long,color:string,color_url:string>>,"
    " sizes array<struct<option_size_id:long,size_id:long,size:string>>"
)
LEVELS = {1: 1, 2: 2, 3: 3}
COLORS = {2: {1, 2}, 3: {1, 2}}
SIZES = {3: {1}}


def _model(wishes, cmds):
    """One-command-at-a-time wish toggling."""
    state = {(u, p): (c, s) for u, p, c, s in wishes}
    out = {}
    for seq, u, p, c, s, wished in cmds:
        if u is None or p is None or wished is None:
            out[seq] = "invalid_command"
            continue
        if p not in LEVELS:
            out[seq] = "unknown_product"
            continue
        lv = LEVELS[p]
        fail = None
        if lv == 3 and c not in COLORS[3]:
            fail = "unknown_color"
        elif lv == 3 and s not in SIZES[3]:
            fail = "unknown_size"
        elif lv == 2 and c not in COLORS[2]:
            fail = "unknown_color"
        line = (c if lv >= 2 else None, s if lv == 3 else None)
        if wished:
            if (u, p) in state:
                out[seq] = "already_wished"
            elif fail:
                out[seq] = fail
            else:
                state[(u, p)] = line
                out[seq] = "ok"
        else:
            if state.get((u, p), "none") != line:
                out[seq] = "not_wished"
            elif fail:
                out[seq] = fail
            else:
                del state[(u, p)]
                out[seq] = "ok"
    return out, state


def test_toggles_equal_sequential_replay(spark):
    from bazaar.operators.wishes import apply_toggles, toggle_fold

    rng = random.Random(3)
    products = spark.createDataFrame(
        [(1, "a", None, None, 1, 1, 1, False, 0, 0, False, None, None),
         (2, "b", None, None, 1, 1, 2, False, 0, 0, False, [(1, 1, "r", None), (2, 2, "g", None)], None),
         (3, "c", None, None, 1, 1, 3, False, 0, 0, False, [(1, 1, "r", None), (2, 2, "g", None)], [(1, 1, "S")])],
        PRODUCTS)
    wishes = [(1, 2, 1, None), (2, 3, 1, 1), (3, 1, None, None)]
    cmds = [(seq, rng.choice([1, 2, 3, None]), rng.choice([1, 2, 3, 9]), rng.choice([1, 2, 5, None]),
             rng.choice([1, 4, None]), rng.choice([True, False, None])) for seq in range(10**17 + 1, 10**17 + 400)]
    w_df = spark.createDataFrame(wishes, "user_id long, product_id long, color_id long, size_id long")
    c_df = spark.createDataFrame([(s, None, u, p, c, z, x) for s, u, p, c, z, x in cmds],
                                 "seq long, ts timestamp_ntz, user_id long, product_id long, color_id long,"
                                 " size_id long, wished boolean")
    fold = toggle_fold(c_df, w_df, products, partitions=3)
    got = {r.seq: r.status for r in fold.filter("not is_final").collect()}
    want, state = _model(wishes, cmds)
    assert got == want
    next_wishes, _ = apply_toggles(w_df, products, fold)
    assert {(r.user_id, r.product_id): (r.color_id, r.size_id) for r in next_wishes.collect()} == state
