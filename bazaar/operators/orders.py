"""Orders and buy-now: histories, previews, cancellations, expiry, and the buy-now commands."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as bf
from .cart import BUYER, number_lines, numbered_moves
from .lines import LINE_KEY, default_addresses, resolve_options, shipping_columns, with_line_details
from .relational import assign_ids, null_safe_join, scalar


def order_history(order_lines: DataFrame, products: DataFrame, active_only: bool = False) -> DataFrame:
    """Distinct purchased lines with names, arrival two days after the order, and per-line shipping.

    Lines equal in every shown value collapse into one row (a distinct with map-side combine).
    """
    lines = order_lines.filter(~F.col("is_deleted")) if active_only else order_lines
    d = with_line_details(lines, products, fields=("product_name", "is_exclusive"))
    arrival = bf.arrival_date("created_at")
    free, payable = bf.shipping("amount")
    return d.select(
        "user_id", "product_name", "color", "size", "is_exclusive", "quantity", "amount",
        arrival.alias("arrival_date"), bf.arrival_label(arrival, "", bf.ARRIVAL_SUFFIX_TIGHT).alias("arrival_label"),
        free.alias("free_shipping"), payable.alias("payable"),
    ).distinct()


def cancel_history(cancelled: DataFrame, products: DataFrame) -> DataFrame:
    d = with_line_details(cancelled, products, fields=("product_name", "is_exclusive"))
    return d.select("user_id", "order_id", "product_name", "color", "size", "is_exclusive", "quantity", "amount")


# ---- order cancellation ------------------------------------------------------------------

def cancel_outcomes(cancels: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Status of each cancellation and the match key its product's level uses."""
    ordered = order_lines.select("user_id", "product_id").distinct().withColumn("_ordered", F.lit(True))
    r = resolve_options(cancels.join(ordered, ["user_id", "product_id"], "left"), products)
    status = (
        F.when(F.col("user_id").isNull() | F.col("product_id").isNull(), F.lit("invalid_command"))
        .when(F.col("_ordered").isNull(), F.lit("not_ordered"))
        .otherwise(F.coalesce(F.col("option_status"), F.lit("ok")))
    )
    return r.select("seq", status.alias("status"), "user_id", "product_id", "color_id", "size_id",
                    F.col("res_color_id").alias("match_color_id"), F.col("res_size_id").alias("match_size_id"))


def match_keys(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with the options their product's level matches on (unused ones NULL)."""
    lv = products.select("product_id", "option_level")
    return order_lines.join(lv, "product_id", "left").withColumn(
        "match_color_id", F.when(F.col("option_level").isin(2, 3), F.col("color_id"))
    ).withColumn("match_size_id", F.when(F.col("option_level") == 3, F.col("size_id")))


MATCH = ["user_id", "product_id", "match_color_id", "match_size_id"]


def cancel_matches(outcomes: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines matched by each command: counted per match key first, so no command-line pairs."""
    per_key = match_keys(order_lines, products).groupBy(*MATCH).agg(F.count(F.lit(1)).alias("lines_matched"))
    j = null_safe_join(outcomes, per_key, MATCH, "left")
    matched = F.when(F.col("status") == "ok", F.coalesce("lines_matched", F.lit(0))).otherwise(F.lit(0))
    return j.select("seq", "status", "user_id", "product_id", "color_id", "size_id",
                    matched.cast("long").alias("lines_matched"))


def apply_cancels(order_lines: DataFrame, outcomes: DataFrame, products: DataFrame) -> DataFrame:
    """Soft-delete every line whose match key some successful command names."""
    keys = outcomes.filter(F.col("status") == "ok").select(*MATCH).distinct().withColumn("_hit", F.lit(True))
    j = null_safe_join(match_keys(order_lines, products), keys, MATCH, "left")
    return j.withColumn("is_deleted", F.col("is_deleted") | F.coalesce("_hit", F.lit(False))).select(
        *order_lines.columns)


# ---- expiry ------------------------------------------------------------------------------

def expiring_lines(order_lines: DataFrame, cancelled: DataFrame, as_of: _dt.datetime, min_age_days: int = 0) -> DataFrame:
    """Unpaid lines old enough and not yet archived, as archive rows."""
    cutoff = bf.timestamp_literal(as_of) - F.make_interval(days=F.lit(min_age_days))
    due = order_lines.filter(~F.col("is_paid") & (F.col("created_at") <= cutoff))
    return due.join(cancelled.select("order_id").distinct(), "order_id", "left_anti").select(
        "order_id", *LINE_KEY, "quantity", "amount")


def apply_expiry(order_lines: DataFrame, expired: DataFrame) -> DataFrame:
    hit = expired.select("order_id").withColumn("_hit", F.lit(True))
    return order_lines.join(hit, "order_id", "left").withColumn(
        "is_deleted", F.col("is_deleted") | F.coalesce("_hit", F.lit(False))).select(*order_lines.columns)


def daily_sales(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order day and category: what was sold, awaits payment and was cancelled.

    Lines of products without a category, or unknown ones, count under a NULL category.
    """
    lines = order_lines.join(products.select("product_id", "category"), "product_id", "left")
    sold, open_ = F.col("is_paid") & ~F.col("is_deleted"), ~F.col("is_paid") & ~F.col("is_deleted")

    def total(rows, column):
        return F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0)).cast("long")

    return lines.groupBy(F.to_date("created_at").alias("day"), "category").agg(
        F.count(F.when(sold, 1)).alias("sold_lines"), total(sold, "quantity").alias("sold_units"),
        total(sold, "amount").alias("sales"), F.countDistinct(F.when(sold, F.col("user_id"))).alias("buyers"),
        total(open_, "amount").alias("awaiting"), total(F.col("is_deleted"), "amount").alias("cancelled"))


# ---- buy now -----------------------------------------------------------------------------

def buy_now_preview(payments: DataFrame, users: DataFrame, addresses: DataFrame, products: DataFrame,
                    as_of: _dt.datetime) -> DataFrame:
    """Per user with staged lines: buyer, newest staged line, and total and shipping over all."""
    per_user = payments.groupBy("user_id").agg(
        F.max_by(F.struct("payment_id", "product_id", "color_id", "size_id", "quantity"), "payment_id").alias("_n"),
        F.sum("amount").cast("long").alias("total"),
    )
    newest = per_user.select("user_id", "total", *[F.col("_n")[c].alias(c) for c in
                                                   ("payment_id", "product_id", "color_id", "size_id", "quantity")])
    d = with_line_details(newest, products, fields=("product_name", "option_level"))
    arrival = bf.arrival_date(as_of)
    label = F.when(F.col("option_level").isin(2, 3), bf.arrival_label(arrival, bf.TOMORROW)).otherwise(
        bf.arrival_label(arrival, bf.DAY_AFTER_TOMORROW))
    # A user may have a default address without an account row, so each is joined on its own.
    accounts = users.select("user_id", "user_name", "email", "phone")
    j = d.join(accounts, "user_id", "left").join(default_addresses(addresses), "user_id", "left")
    return j.select(*BUYER, "payment_id", "product_id", "product_name", "color", "size", "quantity",
                    label.alias("arrival_label"), "total", *shipping_columns(F.col("total"), F.lit(True)))


def stage_outcomes(cmds: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    r = resolve_options(cmds, products)
    invalid = F.col("user_id").isNull() | F.col("product_id").isNull() | F.col("quantity").isNull()
    status = F.when(invalid, F.lit("invalid_command")).otherwise(F.coalesce("option_status", F.lit("ok")))
    ok = status == "ok"
    base = scalar(payments, F.max("payment_id"), 0) + 1
    judged = r.select(
        "seq", "ts", status.alias("status"), "user_id", "product_id",
        F.when(ok, F.col("res_color_id")).otherwise(F.col("color_id")).alias("color_id"),
        F.when(ok, F.col("res_size_id")).otherwise(F.col("size_id")).alias("size_id"),
        "quantity", F.when(ok, F.col("quantity") * F.col("price")).alias("amount"),
    )
    return assign_ids(judged, F.col("status") == "ok", base, "payment_id")


def apply_stage(payments: DataFrame, outcomes: DataFrame) -> DataFrame:
    return payments.unionByName(outcomes.filter(F.col("status") == "ok").select(*payments.columns))


def release_outcomes(cmds: DataFrame, payments: DataFrame) -> DataFrame:
    """Cancel or confirm: the first valid command of a user with staged lines takes them all."""
    staged = payments.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    valid = cmds.filter(F.col("user_id").isNotNull())
    firsts = valid.join(staged, "user_id").groupBy("user_id").agg(F.min("seq").alias("_first"))
    j = cmds.join(firsts, "user_id", "left").join(staged, "user_id", "left")
    first = F.col("seq") == F.col("_first")
    status = (
        F.when(F.col("user_id").isNull(), F.lit("invalid_command"))
        .when(first, F.lit("ok")).otherwise(F.lit("nothing_staged"))
    )
    return j.select("seq", "ts", "user_id", status.alias("status"),
                    F.when(first, F.col("_n")).otherwise(F.lit(0)).cast("long").alias("removed"))


def apply_release(payments: DataFrame, outcomes: DataFrame) -> DataFrame:
    users = outcomes.filter(F.col("status") == "ok").select("user_id").distinct()
    return payments.join(users, "user_id", "left_anti")


def confirmed_order_lines(payments: DataFrame, outcomes: DataFrame, order_lines: DataFrame) -> DataFrame:
    ok = outcomes.filter(F.col("status") == "ok").select("seq", "ts", "user_id")
    base = scalar(order_lines, F.max("order_id"), 0) + 1
    moved = numbered_moves(payments, ok, base, ["payment_id"])
    return moved.select("seq", "order_id", *LINE_KEY, "quantity", "amount", F.lit(True).alias("is_paid"),
                        F.lit(False).alias("is_deleted"), F.col("ts").alias("created_at"))


def buy_now_flow(cmds: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """Stage, cancel and confirm commands of each user replayed together in ``seq`` order.

    Staged lines accumulate until a valid cancel or confirm releases all of them, so the lines a
    release takes are the user's initial lines (if it is the first release) plus the lines staged
    since the previous release: running sums over the user's commands, no sequential loop.
    Returns one row per command with ``status``, ``lines`` and, for staged lines, the seq/kind of
    the release that takes them.
    """
    stage = stage_outcomes(cmds.filter(F.col("kind") == "buy_now"), payments, products)
    stage = stage.withColumn("kind", F.lit("buy_now"))
    releases = cmds.filter(F.col("kind") != "buy_now").select(
        "seq", "ts", "kind", "user_id", F.lit(None).cast("string").alias("status"))
    events = stage.select("seq", "ts", "kind", "user_id", "status", "product_id", "color_id", "size_id", "quantity",
                          "amount", "payment_id").unionByName(releases, allowMissingColumns=True)
    initial = payments.groupBy("user_id").agg(F.count(F.lit(1)).alias("_init"))
    ev = events.join(initial, "user_id", "left").withColumn("_init", F.coalesce("_init", F.lit(0)))
    is_stage = (F.col("kind") == "buy_now") & (F.col("status") == "ok")
    is_release = (F.col("kind") != "buy_now") & F.col("user_id").isNotNull()
    # Commands without a user belong together in no way, so each has a window of its own.
    ev = ev.withColumn("_lane", F.when(F.col("user_id").isNull(), F.col("seq")))
    w = Window.partitionBy("user_id", "_lane").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # Read from the end, the next release is the last one seen: a running frame, linear in the rows.
    later = Window.partitionBy("user_id", "_lane").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_staged", F.sum(is_stage.cast("long")).over(upto))
    ev = ev.withColumn("_prev", F.last(F.when(is_release, F.col("_staged")), ignorenulls=True).over(before))
    ev = ev.withColumn("_taken_by", F.last(F.when(is_release, F.struct("seq", "kind", "ts")), ignorenulls=True).over(later))
    held = F.when(F.col("_prev").isNull(), F.col("_init") + F.col("_staged")).otherwise(F.col("_staged") - F.col("_prev"))
    status = (
        F.when(F.col("kind") == "buy_now", F.col("status"))
        .when(F.col("user_id").isNull(), F.lit("invalid_command"))
        .when(held > 0, F.lit("ok")).otherwise(F.lit("nothing_staged"))
    )
    lines = F.when(F.col("kind") == "buy_now", F.when(F.col("status") == "ok", 1).otherwise(0)).when(
        F.col("user_id").isNull(), 0).otherwise(held)
    first_release = F.min(F.when(is_release, F.struct("seq", "kind", "ts"))).over(Window.partitionBy("user_id", "_lane"))
    return ev.select(
        "seq", "ts", "kind", "user_id", status.alias("status"), lines.cast("long").alias("lines"),
        "product_id", "color_id", "size_id", "quantity", "amount", "payment_id",
        F.when(is_stage, F.col("_taken_by")).alias("taken_by"), first_release.alias("first_release"),
    )


def flow_payments(payments: DataFrame, flow: DataFrame) -> DataFrame:
    """Staged lines left after the flow: initial lines of users never released, and staged
    lines no later release took."""
    released = flow.filter(F.col("first_release").isNotNull()).select("user_id").distinct()
    kept_initial = payments.join(released, "user_id", "left_anti")
    staged = flow.filter((F.col("kind") == "buy_now") & (F.col("status") == "ok") & F.col("taken_by").isNull())
    return kept_initial.unionByName(staged.select(*payments.columns))


def flow_confirmed(payments: DataFrame, flow: DataFrame) -> DataFrame:
    """Staged lines that the flow's confirmations move into orders, with the command's ``seq`` and ``ts``."""
    first = flow.filter(F.col("first_release").isNotNull()).select(
        "user_id", F.col("first_release")).distinct()
    initial = payments.join(first, "user_id").filter(F.col("first_release.kind") == "payment_confirm").select(
        *payments.columns, F.col("first_release.seq").alias("seq"), F.col("first_release.ts").alias("ts"))
    staged = flow.filter(F.col("taken_by").isNotNull() & (F.col("taken_by.kind") == "payment_confirm")).select(
        *payments.columns, F.col("taken_by.seq").alias("seq"), F.col("taken_by.ts").alias("ts"))
    return initial.unionByName(staged)


def flow_order_lines(payments: DataFrame, flow: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Order lines the flow's confirmations create, numbered like :func:`confirmed_order_lines`."""
    moved = flow_confirmed(payments, flow)
    base = scalar(order_lines, F.max("order_id"), 0) + 1
    releases = moved.select("seq", "ts").distinct().withColumn("user_id", F.lit(None).cast("long"))
    numbered = number_lines(moved, releases, base, ["payment_id"], join_on="seq")
    return numbered.select(
        "seq", "order_id", *LINE_KEY, "quantity", "amount", F.lit(True).alias("is_paid"),
        F.lit(False).alias("is_deleted"), F.col("ts").alias("created_at"))
