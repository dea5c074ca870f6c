"""The daily batch equals a one-command-at-a-time replay of a random log with all kinds mixed."""

import datetime as dt
import hashlib
import random
from collections import Counter

from bazaar import streaming
from bazaar.plans.daily import NUMBERED, STATE_TABLES, advance_shop_state
from bazaar.plans.run import Run
from bazaar.schemas import SCHEMAS
from bazaar.sources import read_requests

T0 = dt.datetime(2026, 11, 1)
# product -> (option level, price, listed colour ids, listed size ids)
CATALOG = {1: (1, 100, [], []), 2: (2, 250, [1, 2], []), 3: (3, 999, [1, 2], [1, 2])}
# Made up for the test.
PASSWORDS = ["abcd123!", "zyxw987!", "weak", None]
EMAILS = ["a@shop.com", "B@shop.com", "c@shop.com ", "d@shop.com", None]
KINDS = ["cart_add"] * 5 + ["cart_check"] * 3 + ["cart_delete", "checkout", "buy_now", "buy_now", "payment_cancel", "payment_confirm",
         "order_cancel", "review_post", "review_post", "review_delete", "review_like", "wish_toggle", "wish_toggle", "wish_toggle",
         "wish_move", "wish_delete", "address_add", "address_update", "address_delete", "address_default", "signup", "login", "click"]


def digest(text):
    return hashlib.sha512(text.encode()).hexdigest()


def random_line(rng):
    return {"user_id": rng.choice([1, 1, 1, 2, 3, None] if rng.random() < 0.3 else [1, 2]), "product_id": rng.choice([1, 2, 3, 3, 9]),
            "color_id": rng.choice([None, 1, 1, 2, 7]), "size_id": rng.choice([None, 1, 1, 2])}


def make_tables(rng):
    def option(p, n, kind):
        return [(10 * p + i, i, f"{kind}{i}", *([None] if kind == "c" else [])) for i in n]

    lines = [{**random_line(rng), "user_id": rng.choice([1, 2]), "quantity": rng.randint(1, 3), "amount": rng.randint(1, 9),
              "is_checked": rng.random() < 0.5} for _ in range(8)]
    t = {
        "products": [{"product_id": p, "product_name": f"name {p}", "price": c[1], "category": 1, "option_level": c[0], "is_exclusive": False,
                      "review_count": 0, "click_count": 0, "is_wished": False, "colors": option(p, c[2], "c"),
                      "sizes": option(p, c[3], "s")} for p, c in CATALOG.items()],
        "search_terms": [], "cancelled_orders": [], "product_clicks": [{"user_id": 1, "product_id": 1}],
        "shop_users": [{"user_id": i, "email": e, "password_hash": digest(PASSWORDS[0])} for i, e in enumerate(EMAILS[:2], 1)],
        "reviews": [{"review_id": i, "user_id": rng.choice([1, 2]), "product_id": rng.choice([1, 2, 3]), "contents": "x", "score": 3,
                     "like_count": 0, "created_at": T0} for i in range(1, 7)],
        "cart_lines": lines + lines[:1],
        "payments": [{"payment_id": 5, "user_id": 1, "product_id": 1, "quantity": 1, "amount": 100}],
        "order_lines": [{**random_line(rng), "user_id": 1, "order_id": i, "quantity": 1, "amount": 1, "is_paid": True, "is_deleted": False,
                         "created_at": T0} for i in range(1, 5)],
        "wishes": [{"user_id": 1, "product_id": 2, "color_id": 1, "size_id": None}],
        "addresses": [{"user_id": 1, "address_no": n, "recipient": "김민수", "recipient_phone": "010-1234-5678", "is_default": n == 2,
                       "created_at": T0} for n in (2, 4)],
    }
    return {n: [{f: row.get(f) for f in SCHEMAS[n].fieldNames()} for row in rows] for n, rows in t.items()}


def make_log(rng, count):
    log = []
    for seq in range(1, count + 1):
        r = {f: None for f in SCHEMAS["requests"].fieldNames()} | {"seq": seq, "ts": T0 + dt.timedelta(minutes=seq), "kind": rng.choice(KINDS)}
        r |= random_line(rng) | {"quantity": rng.choice([1, 2, None]), "mode": rng.choice([0, 1, 2, 3, 9, None]), "is_paid": rng.random() < 0.7,
                                 "wished": rng.random() < 0.6, "review_id": rng.randint(1, 8), "score": rng.choice([5, 4, 0]), "contents": "text",
                                 "email": rng.choice(EMAILS), "password": rng.choice(PASSWORDS), "user_name": "홍길동", "phone": "010-1111-2222",
                                 "recipient": rng.choice(["박서준", "박서준", "x"]), "recipient_phone": "010-3333-4444", "address": f"road {seq}",
                                 "address_no": rng.randint(1, 5), "make_default": rng.random() < 0.7}
        log.append(r)
    return log


def options(r):
    """Fault of the named options, and the options that the product's level uses."""
    if r["product_id"] not in CATALOG:
        return "unknown_product", (None, None)
    level, _, colors, sizes = CATALOG[r["product_id"]]
    fault = "unknown_color" if level > 1 and r["color_id"] not in colors else "unknown_size" if level > 2 and r["size_id"] not in sizes else None
    return fault, (r["color_id"] if level > 1 else None, r["size_id"] if level > 2 else None)


def key(x):
    return x["user_id"], x["product_id"], x["color_id"], x["size_id"]


def apply_one(t, r, known_reviews):
    """Apply one request to the tables ``t``; returns its status and number of lines."""
    kind, u, p = r["kind"], r["user_id"], r["product_id"]
    fault, (c, s) = options(r)
    line = {"user_id": u, "product_id": p, "color_id": c, "size_id": s}

    def new_id(name):
        t["ids"][name] += 1
        return t["ids"][name]

    def remove(table, rows):
        t[table] = [x for x in t[table] if not any(x is y for y in rows)]
        return rows

    def put_in_cart(where, quantity):
        same = [x for x in t["cart_lines"] if key(x) == key(where)]
        if same:
            best = min(same, key=lambda x: (x["quantity"], x["amount"], x["is_checked"]))
            best["quantity"] += quantity
            best["amount"] += quantity * CATALOG[p][1]
            return "merged", None
        t["cart_lines"].append({**where, "quantity": quantity, "amount": quantity * CATALOG[p][1], "is_checked": True})
        return "added", None

    def order(rows, paid):
        for x in rows:
            t["order_lines"].append({**{k: x[k] for k in (*line, "quantity", "amount")}, "order_id": new_id("order_id"),
                                     "is_paid": paid, "is_deleted": False, "created_at": r["ts"]})

    if kind == "click":
        if fault == "unknown_product":
            return fault, None
        next(x for x in t["products"] if x["product_id"] == p)["click_count"] += 1
        if u is not None and {"user_id": u, "product_id": p} not in t["product_clicks"]:
            t["product_clicks"].append({"user_id": u, "product_id": p})
        return "ok", None
    if kind in ("signup", "login"):
        mail = None if r["email"] is None else r["email"].lower().rstrip(" ")
        account = [x for x in t["shop_users"] if x["email"].lower().rstrip(" ") == mail]
        if mail is None:
            return "missing_email", None
        if kind == "login":
            return ("missing_password" if r["password"] is None else "unknown_email" if not account else
                    "ok" if account[0]["password_hash"] == digest(r["password"]) else "wrong_password"), None
        if r["email"].endswith(" "):
            return "bad_email", None
        if r["password"] in ("weak", None) or account:
            return ("weak_password" if r["password"] in ("weak", None) else "duplicate_email"), None
        t["shop_users"].append({"user_id": new_id("user_id"), "email": r["email"], "password_hash": digest(r["password"]),
                                "user_name": r["user_name"], "phone": r["phone"]})
        return "ok", None
    takes = kind in ("cart_delete", "checkout", "payment_cancel", "payment_confirm", "review_delete", "order_cancel")
    if kind == "review_like":
        review = [x for x in t["reviews"] if x["review_id"] == r["review_id"] <= known_reviews]
        if u not in (1, 2) or not review or fault == "unknown_product":
            return ("unknown_user" if u not in (1, 2) else "unknown_review" if not review else fault), None
        review[0]["like_count"] += 1
        return "ok", None
    if u is None or (kind in ("cart_add", "buy_now") and r["quantity"] is None):
        return "invalid_command", 0 if takes else None
    if kind == "cart_add":
        return (fault, None) if fault else put_in_cart(line, r["quantity"])
    cart = [x for x in t["cart_lines"] if x["user_id"] == u]
    if kind in ("cart_check", "cart_delete"):
        rows = [x for x in cart if x["product_id"] == p]
        if not rows:
            return "not_in_cart", 0 if takes else None
        if kind == "cart_delete":
            return "ok", len(remove("cart_lines", [x for x in rows if x["is_checked"]]))
        if r["mode"] not in (0, 1, 2, 3):
            return "invalid_command", None
        hit = cart if r["mode"] > 1 else [x for x in rows if key(x) == key(r)]
        for x in hit:
            x["is_checked"] = r["mode"] in (0, 2)
        return ("ok" if hit else "line_not_found"), None
    if kind == "checkout":
        rows = remove("cart_lines", [x for x in cart if x["is_checked"]])
        order(sorted(rows, key=lambda x: [(v is not None, v) for v in (*key(x), x["quantity"], x["amount"])]), r["is_paid"])
        return ("ok" if rows else "nothing_checked"), len(rows)
    if kind == "buy_now":
        if not fault:
            t["payments"].append({"payment_id": new_id("payment_id"), **line, "quantity": r["quantity"],
                                  "amount": r["quantity"] * CATALOG[p][1]})
        return fault or "ok", None
    if kind.startswith("payment_"):
        rows = remove("payments", [x for x in t["payments"] if x["user_id"] == u])
        if kind == "payment_confirm":
            order(rows, True)
        return ("ok" if rows else "nothing_staged"), len(rows)
    if kind == "order_cancel":
        rows = [x for x in t["order_lines"] if (x["user_id"], x["product_id"]) == (u, p)]
        if not rows or fault:
            return ("not_ordered" if not rows else fault), 0
        hit = [x for x in rows if options(x)[1] == (c, s)]
        for x in hit:
            x["is_deleted"] = True
        return "ok", len(hit)
    if kind == "review_post":
        if r["score"]:
            t["reviews"].append({"review_id": new_id("review_id"), "user_id": u, "product_id": p, "contents": r["contents"],
                                 "score": r["score"], "like_count": 0, "created_at": r["ts"]})
        return ("ok" if r["score"] else "missing_score"), None
    if kind == "review_delete":
        rows = remove("reviews", [x for x in t["reviews"] if (x["user_id"], x["product_id"]) == (u, p)])
        return ("ok" if rows else "not_found"), len(rows)
    if kind.startswith("wish_"):
        held = [x for x in t["wishes"] if (x["user_id"], x["product_id"]) == (u, p)]
        if kind == "wish_move":
            if not held or key(held[0]) != key(r):
                return "not_wished", None
            return put_in_cart(held[0], 1)
        if kind == "wish_toggle" and fault == "unknown_product":
            return fault, None
        add = kind == "wish_toggle" and r["wished"]
        if (held if add else not held or kind == "wish_toggle" and held[0] != line):
            return ("already_wished" if add else "not_wished"), None
        if not fault:
            remove("wishes", [x for x in held if x == line])
            if add:
                t["wishes"].append(line)
            if kind == "wish_toggle":
                next(x for x in t["products"] if x["product_id"] == p)["is_wished"] = r["wished"]
        return fault or "ok", None
    book = [x for x in t["addresses"] if x["user_id"] == u]
    hit = [x for x in book if x["address_no"] == r["address_no"]]
    if kind in ("address_add", "address_update") and r["recipient"] == "x":
        return "bad_recipient", None
    fields = {f: r[f] for f in ("recipient", "address", "recipient_phone", "request_note")}
    if kind == "address_add":
        t["addresses"].append({"user_id": u, "address_no": max([x["address_no"] for x in book], default=0) + 1, **fields,
                               "is_default": not book, "created_at": r["ts"]})
    elif not hit:
        return "not_found", None
    elif kind == "address_update":
        hit[0].update(fields)
    elif kind == "address_delete":
        remove("addresses", hit)
    else:
        for x in book:
            x["is_default"] = r["make_default"] and x is hit[0]
        return ("ok" if r["make_default"] else "cleared"), None
    return "ok", None


def rows_of(table, rows):
    drop = {"colors", "sizes"}
    return Counter(tuple(row.get(f) for f in SCHEMAS[table].fieldNames() if f not in drop) for row in rows)


def write_tables(spark, root, tables, log):
    for n, rows in {**tables, "requests": log}.items():
        frame = spark.createDataFrame([tuple(row[f] for f in SCHEMAS[n].fieldNames()) for row in rows], SCHEMAS[n])
        frame.coalesce(1).write.parquet(f"{root}/{n}.parquet")


def test_mixed_log_equals_replay(spark, scratch_dir):
    rng = random.Random(1)
    tables, log = make_tables(rng), make_log(rng, 700)
    write_tables(spark, scratch_dir, tables, log + log[:5])
    run = Run(spark, "daily", run_dir=f"{scratch_dir}/run")
    got = {r.seq: (r.kind, r.user_id, r.status, r.lines) for r in advance_shop_state(spark, scratch_dir, run=run).collect()}
    tables["ids"] = {c: max(x[c] for x in tables[n]) for n, c in NUMBERED.items()}
    known = tables["ids"]["review_id"]
    want = {r["seq"]: (r["kind"], r["user_id"], *apply_one(tables, r, known)) for r in log}
    assert {s: (got.get(s), w) for s, w in want.items() if got.get(s) != w} == {} and len(got) == len(want)
    for n in STATE_TABLES:
        left = spark.read.parquet(f"{run.dir}/next/{n}.parquet").collect()
        assert rows_of(n, [x.asDict() for x in left]) == rows_of(n, tables[n]), n
    assert "password" not in spark.read.parquet(f"{run.dir}/commands.parquet").columns


def test_stream_gives_the_same_tables_however_it_is_split(spark, scratch_dir):
    rng = random.Random(5)
    tables, log = make_tables(rng), make_log(rng, 240)
    write_tables(spark, scratch_dir, tables, log)
    requests = read_requests(spark, scratch_dir)
    results = []
    for parts in (1, 2):
        source = f"{scratch_dir}/log-{parts}"
        for i in range(parts):
            requests.filter(f"seq > {240 * i // parts} AND seq <= {240 * (i + 1) // parts}").coalesce(1).write.mode("append").parquet(source)
            outcomes = streaming.stream_commands(spark, scratch_dir, state=f"{scratch_dir}/state-{parts}", source=source)
        left = {n: rows_of(n, [x.asDict() for x in spark.read.parquet(f"{scratch_dir}/state-{parts}/{n}/v={parts - 1}").collect()])
                for n in STATE_TABLES}
        results.append((set(outcomes.collect()), left))
    assert results[0][0] == results[1][0] and len(results[0][0]) == 240
    for n in STATE_TABLES:
        assert results[0][1][n] == results[1][1][n], n
