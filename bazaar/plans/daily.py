"""The daily batch: apply the whole request log to every state snapshot at once.

Every command is judged, and takes effect, on the state that all commands before it left, whatever
their kinds: a checkout takes the lines added before it, a deletion the reviews posted before it.
Results are written as they come, and the run is published (its marker written) only after all
tables and outcomes are complete.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import accounts as acc
from ..operators import orders as order_ops
from ..operators import replay
from ..operators import reviews as review_ops
from ..operators import search as search_ops
from ..operators.audit import split_requests
from ..operators.lines import LINE_KEY
from ..operators.relational import global_rank, scalar
from ..sources import read_requests, read_table
from .run import Run

STATE_TABLES = ("products", "search_terms", "shop_users", "reviews", "product_clicks", "cart_lines", "payments",
                "order_lines", "cancelled_orders", "wishes", "addresses")
# Tables whose rows get new ids, and the ids.
NUMBERED = {"shop_users": "user_id", "reviews": "review_id", "payments": "payment_id", "order_lines": "order_id"}

Save = Callable[[str, DataFrame], DataFrame]


def given_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """``name, known, last``: per id column, the highest id before the log and the highest given so far.

    Later batches of a log go on from the last id, even if its row is gone by then, and requests can
    only mean rows that were there before the log.
    """
    top = [(c, m, m) for n, c in NUMBERED.items() for m in [scalar(tables[n], F.max(c), 0)]]
    return tables["products"].sparkSession.createDataFrame(top, "name string, known long, last long")


def carts_in_order(log: DataFrame, t: dict[str, DataFrame], save: Save) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Replay wishes, then carts: both results, the outcomes, and the lines that checkouts took."""
    live, failed = replay.split_wishes(log, t["products"])
    wishes = save("wish_replay", replay.replayed(t["wishes"], live, replay.PAIR, replay.Wish, replay.LINE + ", kind string, wished boolean"))
    moves = wishes.filter("kind = 'wish_move' AND part = 'outcome'")
    priced = moves.filter("status = 'wished'").join(t["products"].select("product_id", "price"), "product_id", "left")
    cmds, faults = replay.cart_commands(log, priced, t["products"])
    carts = save("cart_replay", replay.replayed(t["cart_lines"], cmds, ["user_id"], replay.Cart, f"{replay.LINE}, {replay.CART}"))
    outcomes = failed.unionByName(faults).unionByName(replay.outcomes_of(carts)).unionByName(
        replay.outcomes_of(wishes.filter("kind <> 'wish_move' OR status = 'not_wished'")))
    checkouts = log.filter("kind = 'checkout'").select("seq", "ts", "is_paid")
    taken = carts.filter("part = 'moved'").select("seq", *LINE_KEY, "quantity", "amount").join(checkouts, "seq")
    return wishes, carts, outcomes, taken


def buy_now_in_order(log: DataFrame, t: dict[str, DataFrame], save: Save, shift: int = 0) -> DataFrame:
    """Replay the buy-now commands; new payment ids are raised by ``shift``."""
    cmds = log.filter(F.col("kind").isin("buy_now", "payment_cancel", "payment_confirm")).select(
        "seq", "ts", "kind", *LINE_KEY, "quantity")
    flow = order_ops.buy_now_flow(cmds, t["payments"], t["products"])
    return save("buy_now_flow", flow.withColumn("payment_id", F.col("payment_id") + shift))


def created_lines(taken: DataFrame, payments: DataFrame, flow: DataFrame) -> DataFrame:
    """Lines that checkouts and confirmed payments turn into orders."""
    confirmed = order_ops.flow_confirmed(payments, flow).withColumn("is_paid", F.lit(True))
    return taken.unionByName(confirmed, allowMissingColumns=True)


def apply_log(spark: SparkSession, tables: dict[str, DataFrame], log: DataFrame, save: Save) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply de-duplicated commands of every known kind; returns the next tables and all outcomes.

    ``save(name, df)`` materialises an intermediate result and returns it read back.  ``log`` holds no
    plain passwords (see :func:`accounts.without_passwords`).
    """
    t = dict(tables)
    ids = {r.name: r for r in t["given_ids"].collect()}
    last, outs = {}, []

    def cmds(kind, *cols):
        return log.filter(F.col("kind") == kind).select("seq", "ts", *cols)

    def step(name, outcomes, lines=F.lit(None)):
        saved = save(f"outcomes_{name}", outcomes)
        outs.append(saved.select("seq", "status", lines.cast("long").alias("lines")))
        return saved

    def numbered(df, name):
        """Go on from the last id that any batch gave."""
        table = next(n for n, c in NUMBERED.items() if c == name)
        return df.withColumn(name, F.col(name) + ids[name]["last"] - scalar(t[table], F.max(name), 0))

    users, reviews = t["shop_users"], t["reviews"]
    secrets = ("password_digest", "no_password", "weak_password", "repeated_password")
    signups = step("signup", numbered(acc.signup_outcomes(cmds("signup", "email", *secrets, "user_name", "phone"), users), "user_id"))
    t["shop_users"] = acc.apply_signups(users, signups)
    step("login", acc.login_outcomes(cmds("login", "email", *secrets), users, signups))
    coupons = step("coupon_post", acc.coupon_outcomes(cmds("coupon_post", "user_id", "coupon_name", "coupon_number")))
    save("coupons_added", acc.accepted_coupons(coupons))

    live, failed = replay.split_addresses(log)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString().replace('bigint', 'long')}" for f in t["addresses"].schema)
    book = save("address_replay", replay.replayed(t["addresses"], live, ["user_id"], replay.AddressBook, fields))
    outs.extend((save("address_faults", failed), replay.outcomes_of(book)))
    t["addresses"] = replay.next_rows(t["addresses"], book, live, ["user_id"])

    clicks = step("click", review_ops.click_outcomes(cmds("click", "user_id", "product_id"), t["products"]))
    pairs = save("product_clicks_added", review_ops.new_viewer_pairs(clicks, t["product_clicks"]))
    t["product_clicks"] = t["product_clicks"].unionByName(pairs)
    searches = step("search", search_ops.search_outcomes(cmds("search", "user_id", "term"), t["search_terms"], t["products"]))
    t["search_terms"] = search_ops.apply_searches(t["search_terms"], searches)

    posts = step("review_post", numbered(review_ops.review_post_outcomes(
        cmds("review_post", "user_id", "product_id", "contents", "score"), reviews), "review_id"))
    deletes = cmds("review_delete", "user_id", "product_id")
    step("review_delete", replay.review_deletes(deletes, posts, reviews), F.col("lines"))
    bounds = save("review_delete_bounds", replay.delete_bounds(deletes))
    dated = reviews.filter(F.col("review_id") <= ids["review_id"]["known"]).join(bounds, replay.PAIR, "left")
    likes = review_ops.review_like_outcomes(
        cmds("review_like", "user_id", "product_id", "review_id"), dated.select("review_id"),
        users.filter(F.col("user_id") <= ids["user_id"]["known"]), t["products"])
    ends = dated.filter("first_delete IS NOT NULL").select("review_id", "first_delete")
    gone = F.col("status").isin("ok", "unknown_product") & (F.col("first_delete") < F.col("seq"))
    likes = step("review_like", likes.join(ends, "review_id", "left").withColumn(
        "status", F.when(gone, "unknown_review").otherwise(F.col("status"))).drop("first_delete"))
    save("review_likes_added", review_ops.new_like_rows(likes))
    kept = review_ops.apply_review_likes(reviews, likes).join(bounds.select(*replay.PAIR), replay.PAIR, "left_anti")
    later = posts.join(bounds, replay.PAIR, "left").filter("last_delete IS NULL OR last_delete < seq")
    t["reviews"] = review_ops.apply_review_posts(kept.select(*reviews.columns), later)

    wishes, carts, outcomes, taken = carts_in_order(log, t, save)
    outs.append(save("outcomes_carts", outcomes))
    flow = buy_now_in_order(log, t, save, ids["payment_id"]["last"] - scalar(t["payments"], F.max("payment_id"), 0))
    outs.append(flow.select("seq", "status", F.when(F.col("kind") != "buy_now", F.col("lines")).alias("lines")))
    in_command = Window.partitionBy("seq").orderBy("payment_id", *LINE_KEY, "quantity", "amount")
    placed = created_lines(taken, t["payments"], flow).withColumn("line_no", F.row_number().over(in_command))
    created = save("order_lines_added", global_rank(placed, [F.col("seq"), F.col("line_no")], "n").select(
        "seq", (F.col("n") + ids["order_id"]["last"]).alias("order_id"), *LINE_KEY, "quantity", "amount", "is_paid",
        F.lit(False).alias("is_deleted"), F.col("ts").alias("created_at")))
    cancels = step("order_cancel", replay.order_cancels(cmds("order_cancel", *LINE_KEY), t["order_lines"], created, t["products"]),
                   F.col("lines"))
    lines = t["order_lines"].withColumn("seq", F.lit(None).cast("long")).unionByName(created)
    t["order_lines"] = replay.cancelled_lines(lines, cancels, t["products"])

    t["cart_lines"] = replay.next_rows(t["cart_lines"], carts, carts.filter("part <> 'left'"), ["user_id"])
    t["wishes"] = replay.next_rows(t["wishes"], wishes, wishes.filter("part = 'outcome'"), replay.PAIR)
    t["payments"] = order_ops.flow_payments(t["payments"], flow)
    flags = wishes.filter("kind = 'wish_toggle' AND status = 'ok' AND part = 'outcome'").groupBy("product_id").agg(
        F.max_by("wished", "seq").alias("flag"))
    counters = review_ops.click_counters(t["products"], clicks, pairs)
    t["products"] = review_ops.apply_click_counters(t["products"], counters).join(flags, "product_id", "left").withColumn(
        "is_wished", F.coalesce("flag", "is_wished")).select(*t["products"].columns)

    new = {"user_id": signups, "review_id": posts, "payment_id": flow, "order_id": created}
    last = [(c, r.known, max(r["last"], scalar(new[c], F.max(c), 0))) for c, r in ids.items()]
    t["given_ids"] = spark.createDataFrame(last, "name string, known long, last long")
    outcomes = outs[0]
    for x in outs[1:]:
        outcomes = outcomes.unionByName(x)
    return t, log.select("seq", "kind", "user_id").join(outcomes, "seq")


def advance_shop_state(spark: SparkSession, root: str, run: Run | None = None,
                       expire_as_of: _dt.datetime | None = None) -> DataFrame:
    """Apply the whole log to all snapshots; publish next snapshots and outcomes together.

    Returns ``seq, kind, user_id, status, lines``, one row for each command.  ``lines`` counts the rows
    that a deletion, checkout or payment took, or that a cancellation matched; null for other kinds.
    The de-duplicated log is saved partitioned by kind, so each step's command table is a
    partition-pruned scan.  With ``expire_as_of`` the scheduled expiry job runs last, on the
    order lines the log left, and its archive rows are published with the rest.
    """
    run = run or Run(spark, "advance_shop_state")
    known, other = split_requests(read_requests(spark, root))
    run.save("quarantine", other)
    log = run.save("commands", acc.without_passwords(known), partition_by=("kind",))
    tables = {n: read_table(spark, root, n) for n in STATE_TABLES}
    tables["given_ids"] = given_ids(tables)
    nxt, outcomes = apply_log(spark, tables, log, save=lambda n, d: run.save(f"steps/{n}", d))
    if expire_as_of is not None:
        lines = run.save("steps/order_lines_before_expiry", nxt["order_lines"])
        expired = run.save("expired", order_ops.expiring_lines(lines, nxt["cancelled_orders"], expire_as_of))
        nxt["cancelled_orders"] = nxt["cancelled_orders"].unionByName(expired)
        nxt["order_lines"] = order_ops.apply_expiry(lines, expired)
    saved = run.save("outcomes", outcomes)
    for n, d in nxt.items():
        run.save(f"next/{n}", d)
    run.commit()
    return saved
