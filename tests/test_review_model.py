"""Review deletions and likes equal a one-by-one replay."""

import random
from collections import Counter

from bazaar.operators import reviews as ops

REV = "review_id long, user_id long, product_id long, contents string, score int, like_count long, created_at timestamp_ntz"


def test_deletes_and_likes_equal_replay(spark):
    rng = random.Random(31)
    rows = [(i, rng.choice([1, 2, 3]), rng.choice([10, 11, 12]), "text", 4, rng.randint(0, 3), None) for i in range(1, 40)]
    deletes = [(seq, None, rng.choice([1, 2, 3, None]), rng.choice([10, 11, 12, 13])) for seq in range(1, 30)]
    alive = {r[0]: r for r in rows}
    want = {}
    for seq, _, u, p in deletes:
        if u is None or p is None:
            want[seq] = ("invalid_command", 0)
            continue
        gone = [k for k, r in alive.items() if (r[1], r[2]) == (u, p)]
        for k in gone:
            del alive[k]
        want[seq] = ("ok", len(gone)) if gone else ("not_found", 0)
    reviews = spark.createDataFrame(rows, REV)
    d_df = spark.createDataFrame(deletes, "seq long, ts timestamp_ntz, user_id long, product_id long")
    out = ops.review_delete_outcomes(d_df, reviews)
    assert {r.seq: (r.status, r.deleted) for r in out.collect()} == want
    left = ops.apply_review_deletes(reviews, out)
    assert sorted(r.review_id for r in left.collect()) == sorted(alive)

    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    products = spark.createDataFrame([(10,), (11,), (12,)], "product_id long")
    likes = [(seq, None, rng.choice([1, 2, 9, None]), rng.choice([10, 11, 99, None]), rng.choice(list(alive) + [500, None]))
             for seq in range(100, 180)]
    gained = Counter()
    want = {}
    for seq, _, u, p, rid in likes:
        if u not in (1, 2, 3):
            want[seq] = "unknown_user"
        elif rid not in alive:
            want[seq] = "unknown_review"
        elif p not in (10, 11, 12):
            want[seq] = "unknown_product"
        else:
            want[seq] = "ok"
            gained[rid] += 1
    l_df = spark.createDataFrame(likes, "seq long, ts timestamp_ntz, user_id long, product_id long, review_id long")
    out = ops.review_like_outcomes(l_df, left, users, products)
    assert {r.seq: r.status for r in out.collect()} == want
    counts = {r.review_id: r.like_count for r in ops.apply_review_likes(left, out).collect()}
    assert counts == {k: r[5] + gained[k] for k, r in alive.items()}
