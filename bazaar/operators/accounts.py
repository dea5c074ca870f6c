"""Accounts, profiles, coupons and delivery addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as bf
from .lines import default_addresses
from .relational import assign_ids, latest_per_key, scalar

ADDRESS_COLUMNS = ["user_id", "address_no", "recipient", "address", "recipient_phone", "request_note", "is_default",
                   "created_at"]


# ---- sign-ups and logins -------------------------------------------------------------------

def without_passwords(requests: DataFrame) -> DataFrame:
    """Replace plain passwords by their digests and by what the checks ask about them."""
    if "password" not in requests.columns:
        return requests
    return requests.withColumns({
        "password_digest": bf.password_digest("password"), "no_password": bf.empty("password"),
        "weak_password": ~bf.strong_password("password"), "repeated_password": bf.matches("password", bf.REPEATED_CHAR_PATTERN),
    }).drop("password")


def signup_checks():
    return [
        (bf.empty("email"), "missing_email"),
        (~bf.matches("email", bf.EMAIL_PATTERN), "bad_email"),
        (F.col("weak_password"), "weak_password"),
        (F.col("repeated_password"), "repeated_password"),
        (~bf.matches("user_name", bf.HANGUL_NAME_PATTERN), "bad_name"),
        (~bf.matches("phone", bf.PHONE_PATTERN), "bad_phone"),
    ]


def signup_outcomes(signups: DataFrame, users: DataFrame) -> DataFrame:
    """Validate sign-ups; the first valid one per e-mail (ignoring case and trailing spaces) wins,
    unless an account already has it.  Accepted rows get a digest and a new user id."""
    judged = without_passwords(signups).withColumn("_pre", bf.classify(signup_checks(), otherwise=F.lit(None).cast("string")))
    judged = judged.withColumn("_key", bf.email_key("email"))
    taken = users.select(bf.email_key("email").alias("_key")).distinct()
    firsts = judged.filter(F.col("_pre").isNull()).join(taken, "_key", "left_anti").groupBy("_key").agg(
        F.min("seq").alias("_first"))
    j = judged.join(firsts, "_key", "left")
    status = F.coalesce(F.col("_pre"), F.when(F.col("seq") == F.col("_first"), F.lit("ok")).otherwise(
        F.lit("duplicate_email")))
    base = scalar(users, F.max("user_id"), 0) + 1
    ok = F.col("status") == "ok"
    judged = j.withColumn("status", status)
    return assign_ids(judged, ok, base, "user_id").select(
        "seq", "status", "email", F.when(ok, F.col("password_digest")).alias("password_hash"), "user_id",
        "user_name", "phone",
    )


def apply_signups(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    return users.unionByName(outcomes.filter(F.col("status") == "ok").select(*users.columns))


def login_outcomes(attempts: DataFrame, users: DataFrame, signups: DataFrame | None = None) -> DataFrame:
    """Decide every login; with ``signups``, outcomes of the same log, a login also knows earlier ones."""
    accounts = users.select(bf.email_key("email").alias("_key"), "user_id", "password_hash", F.lit(None).cast("long").alias("_since"))
    if signups is not None:
        accounts = accounts.unionByName(signups.filter("status = 'ok'").select(
            bf.email_key("email").alias("_key"), "user_id", "password_hash", F.col("seq").alias("_since")))
    # An e-mail that an account has can't sign up again, so all accounts of an e-mail are equally old.
    accounts = accounts.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("user_id").alias("_uid"), F.min("password_hash").alias("_hash"), F.min("_since").alias("_since"))
    j = without_passwords(attempts).withColumn("_key", bf.email_key("email")).join(accounts, "_key", "left")
    status = bf.classify([
        (bf.empty("email"), "missing_email"),
        (F.col("no_password"), "missing_password"),
        (F.col("_n").isNull() | F.coalesce(F.col("_since") > F.col("seq"), F.lit(False)), "unknown_email"),
        (F.col("_n") > 1, "ambiguous_email"),
        (F.col("password_digest") != F.col("_hash"), "wrong_password"),
    ])
    return j.select("seq", status.alias("status"), F.when(status == "ok", F.col("_uid")).alias("user_id"))


def login_audit_summary(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Per account: successful logins, wrong passwords and the last attempt, for every account
    that an attempt's e-mail names unambiguously (combined map-side per account)."""
    accounts = users.groupBy(bf.email_key("email").alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("user_id").alias("user_id"), F.min("password_hash").alias("_hash"))
    named = attempts.filter(~bf.empty("email") & ~bf.empty("password")).withColumn("_key", bf.email_key("email"))
    j = named.join(accounts.filter(F.col("_n") == 1), "_key")
    ok = bf.password_digest("password") == F.col("_hash")
    return j.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("ok_logins"),
        F.count_if(~ok).alias("wrong_passwords"), F.max("ts").alias("last_attempt_at"))


# ---- profiles ------------------------------------------------------------------------------

def user_profiles(users: DataFrame, addresses: DataFrame) -> DataFrame:
    return users.join(default_addresses(addresses), "user_id", "left").select(
        "user_id", "user_name", "email", "phone", "recipient", "address", "recipient_phone")


def profile_counters(users: DataFrame, reviews: DataFrame, clicks: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Activity counts per user, each aggregated before it is joined to the accounts."""
    def counted(df, name):
        return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    j = (users.join(counted(reviews, "reviews_written"), "user_id", "left")
         .join(counted(clicks, "products_viewed"), "user_id", "left")
         .join(counted(order_lines, "order_line_count"), "user_id", "left"))
    return j.select("user_id", "user_name", "email", "phone",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("reviews_written", "products_viewed", "order_line_count")])


# Coupon numbers the shop accepts.
VALID_COUPON_NUMBER = "20"


def coupon_outcomes(posts: DataFrame) -> DataFrame:
    status = bf.classify([
        (F.col("user_id").isNull(), "invalid_command"),
        (F.col("coupon_number").isNull() | (F.col("coupon_number") != VALID_COUPON_NUMBER), "invalid_coupon"),
    ])
    return posts.select("seq", status.alias("status"), "user_id", "coupon_name", "coupon_number")


def accepted_coupons(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("status") == "ok").select("user_id", "coupon_name", "coupon_number")


# ---- addresses -------------------------------------------------------------------------------

def address_checks():
    return [
        (F.col("user_id").isNull(), "invalid_command"),
        (bf.empty("recipient"), "missing_recipient"),
        (bf.empty("recipient_phone"), "missing_phone"),
        (~bf.matches("recipient", bf.HANGUL_NAME_PATTERN), "bad_recipient"),
        (~bf.matches("recipient_phone", bf.PHONE_PATTERN), "bad_phone"),
    ]


def address_add_outcomes(adds: DataFrame, addresses: DataFrame) -> DataFrame:
    """Accepted addresses take the user's highest number so far plus one; the first address of a
    user without any becomes the default."""
    judged = adds.withColumn("status", bf.classify(address_checks()))
    top = addresses.groupBy("user_id").agg(F.max("address_no").alias("_top"))
    ok = judged.filter(F.col("status") == "ok")
    w = Window.partitionBy("user_id").orderBy("seq")
    numbered = ok.withColumn("_k", F.row_number().over(w)).join(top, "user_id", "left").select(
        "seq", (F.coalesce("_top", F.lit(0)) + F.col("_k")).alias("address_no"),
        ((F.col("_k") == 1) & F.col("_top").isNull()).alias("is_default"))
    return judged.join(numbered, "seq", "left").select(
        "seq", "status", "user_id", "address_no", "is_default", "recipient", "address", "recipient_phone",
        "request_note", "ts")


def apply_address_adds(addresses: DataFrame, outcomes: DataFrame) -> DataFrame:
    added = outcomes.filter(F.col("status") == "ok").select(
        *ADDRESS_COLUMNS[:-1], F.col("ts").alias("created_at"))
    return addresses.unionByName(added)


def _exists(cmds: DataFrame, addresses: DataFrame) -> DataFrame:
    keys = addresses.select("user_id", "address_no").distinct().withColumn("_exists", F.lit(True))
    return cmds.join(keys, ["user_id", "address_no"], "left")


def address_update_outcomes(updates: DataFrame, addresses: DataFrame) -> DataFrame:
    j = _exists(updates, addresses)
    status = bf.classify(address_checks() + [(F.col("_exists").isNull(), "not_found")])
    return j.select("seq", status.alias("status"), "user_id", "address_no", "recipient", "address",
                    "recipient_phone", "request_note")


def apply_address_updates(addresses: DataFrame, outcomes: DataFrame) -> DataFrame:
    fields = ["recipient", "address", "recipient_phone", "request_note"]
    last = latest_per_key(outcomes.filter(F.col("status") == "ok"), ["user_id", "address_no"], "seq", fields)
    last = last.select("user_id", "address_no", F.lit(True).alias("_hit"), *[F.col(f).alias(f"_n_{f}") for f in fields])
    j = addresses.join(last, ["user_id", "address_no"], "left")
    return j.select("user_id", "address_no",
                    *[F.when(F.col("_hit"), F.col(f"_n_{f}")).otherwise(F.col(f)).alias(f) for f in fields],
                    "is_default", "created_at")


def address_delete_outcomes(deletes: DataFrame, addresses: DataFrame) -> DataFrame:
    valid = deletes.filter(F.col("user_id").isNotNull() & F.col("address_no").isNotNull())
    j = _exists(deletes, addresses).join(
        valid.groupBy("user_id", "address_no").agg(F.min("seq").alias("_first")), ["user_id", "address_no"], "left")
    status = (
        F.when(F.col("user_id").isNull() | F.col("address_no").isNull(), F.lit("invalid_command"))
        .when(F.col("_exists").isNotNull() & (F.col("seq") == F.col("_first")), F.lit("ok"))
        .otherwise(F.lit("not_found"))
    )
    return j.select("seq", status.alias("status"), "user_id", "address_no")


def apply_address_deletes(addresses: DataFrame, outcomes: DataFrame) -> DataFrame:
    gone = outcomes.filter(F.col("status") == "ok").select("user_id", "address_no")
    return addresses.join(gone, ["user_id", "address_no"], "left_anti")


def address_default_outcomes(cmds: DataFrame, addresses: DataFrame) -> DataFrame:
    j = _exists(cmds, addresses)
    status = (
        F.when(F.col("user_id").isNull() | F.col("address_no").isNull() | F.col("make_default").isNull(),
               F.lit("invalid_command"))
        .when(F.col("_exists").isNull(), F.lit("not_found"))
        .when(F.col("make_default"), F.lit("ok"))
        .otherwise(F.lit("cleared"))
    )
    return j.select("seq", status.alias("status"), "user_id", "address_no", "make_default")


def apply_address_defaults(addresses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The user's last successful command decides every one of the user's defaults."""
    done = outcomes.filter(F.col("status").isin("ok", "cleared"))
    last = done.groupBy("user_id").agg(F.max(F.struct("seq", "address_no", "make_default")).alias("_l"))
    j = addresses.join(last, "user_id", "left")
    flag = F.when(F.col("_l").isNull(), F.col("is_default")).otherwise(
        F.col("_l.make_default") & (F.col("_l.address_no") == F.col("address_no")))
    return j.select(*[flag.alias(c) if c == "is_default" else F.col(c) for c in addresses.columns])


def customer_visits(requests: DataFrame, minutes: int = 30) -> DataFrame:
    """Each user's visits, which end where the next request comes more than ``minutes`` later.

    Requests in the same ``minutes`` of the clock always share a visit, so they are added up first;
    even the busiest user then has few rows to put in order.
    """
    minute = F.unix_date(F.to_date("ts")).cast("long") * 1440 + F.hour("ts") * 60 + F.minute("ts")
    counts = {"clicks": ("click",), "searches": ("search",), "cart_adds": ("cart_add",), "orders": ("checkout", "payment_confirm")}
    slots = requests.filter("user_id IS NOT NULL").groupBy("user_id", F.floor(minute / minutes).alias("slot")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("kind").isin(*kinds)).alias(name) for name, kinds in counts.items()])
    by_time = Window.partitionBy("user_id").orderBy("slot")
    late = F.col("started_at") - F.lag("ended_at").over(by_time) > F.expr(f"INTERVAL '{minutes}' MINUTE")
    visits = slots.withColumn("late", late.cast("int")).withColumn("visit", F.sum(F.coalesce("late", F.lit(0))).over(by_time))
    return visits.groupBy("user_id", "visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in ("requests", *counts)]).drop("visit")
