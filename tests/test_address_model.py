"""Address commands equal a one-by-one replay on random address books and commands."""

import random
from collections import Counter

from bazaar.operators import accounts as ops

ADDR = ("user_id long, address_no long, recipient string, address string, recipient_phone string,"
        " request_note string, is_default boolean, created_at timestamp_ntz")
# made-up recipients and phone numbers for the test
NAMES = ["홍길동", "김철수", "홍", None, ""]
PHONES = ["010-1234-5678", "010-123-4567", "01012345678", None]


def _book(rng):
    rows = []
    for user in (1, 2, 3):
        for no in sorted(rng.sample(range(1, 6), rng.randint(0, 3))):
            rows.append((user, no, "홍길동", "addr", "010-1111-2222", None, rng.random() < 0.4, None))
    return rows


def test_adds_number_after_the_highest(spark):
    rng = random.Random(21)
    book = _book(rng)
    cmds = [(seq, None, rng.choice([1, 2, 3, 4, None]), rng.choice(NAMES), "a", rng.choice(PHONES), None)
            for seq in range(1, 120)]
    top = {}
    for u, no, *_ in book:
        top[u] = max(top.get(u, 0), no)
    want = {}
    for seq, _, u, name, _, phone, _ in cmds:
        if u is None:
            want[seq] = ("invalid_command", None, None)
        elif not name:
            want[seq] = ("missing_recipient", None, None)
        elif not phone:
            want[seq] = ("missing_phone", None, None)
        elif name not in ("홍길동", "김철수"):
            want[seq] = ("bad_recipient", None, None)
        elif phone not in ("010-1234-5678", "010-123-4567"):
            want[seq] = ("bad_phone", None, None)
        else:
            had = u in top
            top[u] = top.get(u, 0) + 1
            want[seq] = ("ok", top[u], not had)
    adds = spark.createDataFrame(cmds, "seq long, ts timestamp_ntz, user_id long, recipient string, address string,"
                                       " recipient_phone string, request_note string")
    out = ops.address_add_outcomes(adds, spark.createDataFrame(book, ADDR))
    assert {r.seq: (r.status, r.address_no, r.is_default) for r in out.collect()} == want


def test_deletes_and_defaults_equal_replay(spark):
    rng = random.Random(22)
    book = _book(rng)
    state = {(u, no): d for u, no, *_, d, _ in book}
    deletes = [(seq, None, rng.choice([1, 2, 3, None]), rng.choice([1, 2, 3, 4, 5, None])) for seq in range(1, 40)]
    want = {}
    for seq, _, u, no in deletes:
        if u is None or no is None:
            want[seq] = "invalid_command"
        elif (u, no) in state:
            del state[(u, no)]
            want[seq] = "ok"
        else:
            want[seq] = "not_found"
    book_df = spark.createDataFrame(book, ADDR)
    d_df = spark.createDataFrame(deletes, "seq long, ts timestamp_ntz, user_id long, address_no long")
    out = ops.address_delete_outcomes(d_df, book_df)
    assert {r.seq: r.status for r in out.collect()} == want
    left = ops.apply_address_deletes(book_df, out)
    assert Counter((r.user_id, r.address_no) for r in left.collect()) == Counter(state)

    defaults = [(seq, None, rng.choice([1, 2, 3, None]), rng.choice([1, 2, 3, 4, 5]), rng.choice([True, False, None]))
                for seq in range(100, 160)]
    want = {}
    for seq, _, u, no, make in defaults:
        if u is None or no is None or make is None:
            want[seq] = "invalid_command"
        elif (u, no) not in state:
            want[seq] = "not_found"
        else:
            for k in state:
                if k[0] == u:
                    state[k] = make and k[1] == no
            want[seq] = "ok" if make else "cleared"
    c_df = spark.createDataFrame(defaults, "seq long, ts timestamp_ntz, user_id long, address_no long,"
                                           " make_default boolean")
    out = ops.address_default_outcomes(c_df, left)
    assert {r.seq: r.status for r in out.collect()} == want
    nxt = ops.apply_address_defaults(left, out)
    assert {(r.user_id, r.address_no): r.is_default for r in nxt.collect()} == state
