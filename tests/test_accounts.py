import hashlib

import pytest
from pyspark.sql import functions as F

from bazaar.plans import accounts as a
from oracle import assert_same, duck

CASES = [
    (a.user_profiles, a.USER_PROFILES_SQL),
    (a.profile_counters, a.PROFILE_COUNTERS_SQL),
    (a.register_coupons, a.REGISTER_COUPONS_SQL),
    (a.address_book, a.ADDRESS_BOOK_SQL),
    (a.add_addresses, a.ADD_ADDRESSES_SQL),
    (a.update_addresses, a.UPDATE_ADDRESSES_SQL),
    (a.delete_addresses, a.DELETE_ADDRESSES_SQL),
    (a.set_default_address, a.SET_DEFAULT_ADDRESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_account_jobs_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_account_jobs_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_signups_match_sql_and_digest(spark, root_name, sf001, odd):
    root = sf001 if root_name == "sf0.01" else odd
    got = a.register_users(spark, root)
    con = duck(root)
    want = {r[0]: r for r in con.execute(a.REGISTER_USERS_SQL).fetchall()}
    plain = {r[0]: r[1] for r in con.execute(
        "select distinct on (seq) seq, password from requests where kind = 'signup'").fetchall()}
    rows = got.collect()
    assert len(rows) == len(want)
    for r in rows:
        w = want[r.seq]
        assert (r.status, r.email, r.user_id) == (w[1], w[2], w[4]), (r, w)
        if r.status == "ok":
            assert r.password_hash == hashlib.sha512(plain[r.seq].encode("utf-8")).hexdigest()
        else:
            assert r.password_hash is None


def test_password_and_name_rules(spark):
    from bazaar.operators.accounts import signup_outcomes

    # made-up sign-up rows for the test
    rows = [
        (1, "a1@x.io", "abcd12!x", "홍길동", "010-1234-5678"),
        (2, "a2@x.io", "abcd1234", "홍길동", "010-1234-5678"),
        (3, "a3@x.io", "aaab12!x", "홍길동", "010-1234-5678"),
        (4, "a4@x.io", "abcd12&x", "홍길동", "010-1234-5678"),
        (5, "a5@x.io", "abcd12!xyzabcd12!xyz12345", "홍길동", "010-123-4567"),
        (6, "a6@x.io", "abcd12!x", "홍", "010-1234-5678"),
        (7, "a7@x.io", "abcd12!x", "Hong", "010-1234-5678"),
        (8, "a8@x.io", "abcd12!x", "홍길동\n", "010-1234-5678"),
        (9, "a9@x.io", "abcd12!x", "홍길동", "01012345678"),
        (10, "A1@X.IO", "abcd12!x", "홍길동", "010-1234-5678"),
        (11, "no-at-sign", "abcd12!x", "홍길동", "010-1234-5678"),
        (12, "b@x.io\n", "abcd12!x", "홍길동", "010-1234-5678"),
        (13, "", "abcd12!x", "홍길동", "010-1234-5678"),
    ]
    signups = spark.createDataFrame([(s, None, e, p, n, ph) for s, e, p, n, ph in rows],
                                    "seq long, ts timestamp_ntz, email string, password string, user_name string,"
                                    " phone string")
    users = spark.createDataFrame([(1, "taken@x.io", "h", "김철수", "010-0000-0000")],
                                  "user_id long, email string, password_hash string, user_name string, phone string")
    got = {r.seq: r.status for r in signup_outcomes(signups, users).collect()}
    assert got == {1: "ok", 2: "weak_password", 3: "repeated_password", 4: "weak_password", 5: "ok",
                   6: "bad_name", 7: "bad_name", 8: "bad_name", 9: "bad_phone", 10: "duplicate_email",
                   11: "bad_email", 12: "bad_email", 13: "missing_email"}


def test_logins(spark):
    from bazaar.operators.accounts import login_outcomes

    digest = hashlib.sha512("pw-1!".encode()).hexdigest()
    # made-up accounts and login attempts for the test
    users = spark.createDataFrame(
        [(1, "a@x.io", digest, None, None), (2, "dup@x.io", digest, None, None), (3, "DUP@x.io ", digest, None, None)],
        "user_id long, email string, password_hash string, user_name string, phone string")
    attempts = spark.createDataFrame(
        [(1, None, "A@X.IO  ", "pw-1!"), (2, None, " a@x.io", "pw-1!"), (3, None, "dup@x.io", "pw-1!"),
         (4, None, "a@x.io", "wrong"), (5, None, None, "x"), (6, None, "a@x.io", "")],
        "seq long, ts timestamp_ntz, email string, password string")
    got = {r.seq: (r.status, r.user_id) for r in login_outcomes(attempts, users).collect()}
    assert got == {1: ("ok", 1), 2: ("unknown_email", None), 3: ("ambiguous_email", None),
                   4: ("wrong_password", None), 5: ("missing_email", None), 6: ("missing_password", None)}


def test_one_default_per_user_after_choices(spark, sf001):
    nxt = a.set_default_address(spark, sf001)
    base = spark.read.parquet(f"{sf001}/addresses.parquet")
    changed = nxt.join(base.select("user_id", "address_no", base.is_default.alias("old")), ["user_id", "address_no"])
    per_user = changed.filter("is_default <> old").select("user_id").distinct()
    counts = nxt.join(per_user, "user_id").groupBy("user_id").agg(F.count_if("is_default")).collect()
    assert counts and all(c[1] <= 1 for c in counts)


def test_login_summary_counts_outcomes_per_account(spark, sf001):
    from pyspark.sql import functions as F

    summary = {r.user_id: r for r in a.login_audit_summary(spark, sf001).collect()}
    audit = a.audit_logins(spark, sf001)
    oks = {r.user_id: r.n for r in audit.filter("status = 'ok'").groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert {u: r.ok_logins for u, r in summary.items() if r.ok_logins} == oks
    wrong = audit.filter("status = 'wrong_password'").count()
    assert sum(r.wrong_passwords for r in summary.values()) == wrong
    assert all(r.attempts == r.ok_logins + r.wrong_passwords for r in summary.values())


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_audit_logins_equals_python_check(spark, root_name, sf001, odd):
    root = sf001 if root_name == "sf0.01" else odd
    con = duck(root)
    accounts = {}
    for uid, email, digest in con.execute("select user_id, email, password_hash from shop_users").fetchall():
        accounts.setdefault(email.lower().rstrip(" "), []).append((uid, digest))
    want = {}
    for seq, email, pw in con.execute(
            "select distinct on (seq) seq, email, password from requests where kind = 'login'").fetchall():
        if not email:
            want[seq] = ("missing_email", None)
        elif not pw:
            want[seq] = ("missing_password", None)
        elif email.lower().rstrip(" ") not in accounts:
            want[seq] = ("unknown_email", None)
        elif len(accounts[email.lower().rstrip(" ")]) > 1:
            want[seq] = ("ambiguous_email", None)
        else:
            uid, digest = accounts[email.lower().rstrip(" ")][0]
            ok = hashlib.sha512(pw.encode("utf-8")).hexdigest() == digest
            want[seq] = ("ok", uid) if ok else ("wrong_password", None)
    got = {r.seq: (r.status, r.user_id) for r in a.audit_logins(spark, root).collect()}
    assert got == want
