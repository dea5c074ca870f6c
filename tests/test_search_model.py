"""Searches equal a one-by-one replay: known terms count, the first finding text adds a new term."""

import random
import re

from bazaar.operators.search import apply_searches, search_outcomes

NAMES = ["Red Widget", "blue gadget", "100% cotton tee", "a_b c", "Gizmo Pro"]


def _like(name, term):
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in term.lower())
    return re.search(rx, name.lower(), re.S) is not None


def test_searches_equal_replay(spark):
    rng = random.Random(11)
    stored = {"widget": ("widget", 7, 3)}  # key -> (term as stored, first user, count)
    words = ["widget", "WIDGET ", "gadget", "Gadget", "gadget  ", "zzz", "%", "a_b", "A\\B", "", None, "cot", "COT"]
    cmds = [(seq, None, rng.choice([1, 2, None]), rng.choice(words)) for seq in range(1, 200)]
    state = dict(stored)
    want = {}
    for seq, _, user, term in cmds:
        if user is None:
            want[seq] = "invalid_command"
        elif term is None or term == "":
            want[seq] = "missing_term"
        else:
            key = term.lower().rstrip(" ")
            if key in state:
                t, u, n = state[key]
                state[key] = (t, u, n + 1)
                want[seq] = "counted"
            elif any(_like(n, term) for n in NAMES):
                state[key] = (term.lower(), user, 1)
                want[seq] = "added"
            else:
                want[seq] = "no_results"
    terms = spark.createDataFrame([(t, u, n, None) for t, u, n in stored.values()],
                                  "term string, first_user_id long, search_count long, created_at timestamp_ntz")
    products = spark.createDataFrame(list(enumerate(NAMES)), "product_id long, product_name string")
    searches = spark.createDataFrame(cmds, "seq long, ts timestamp_ntz, user_id long, term string")
    out = search_outcomes(searches, terms, products)
    assert {r.seq: r.status for r in out.collect()} == want
    nxt = {r.term: (r.first_user_id, r.search_count) for r in apply_searches(terms, out).collect()}
    assert nxt == {t: (u, n) for t, u, n in state.values()}
