"""Carts and checkout: views, totals, documents, and applying cart commands."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as bf
from .lines import (LINE_KEY, apply_line_deltas, buyer, first_new_keys, resolve_options, shipping_columns,
                    with_line_details)
from .relational import global_rank, null_safe_join, scalar


def cart_view(cart: DataFrame, products: DataFrame, as_of: _dt.datetime) -> DataFrame:
    arrival = bf.arrival_date(as_of)
    return with_line_details(cart, products).select(
        *LINE_KEY, "product_name", "color", "size", "is_exclusive", "image_url", "quantity", "amount", "is_checked",
        arrival.alias("arrival_date"), bf.arrival_label(arrival, bf.TOMORROW + " ").alias("arrival_label"),
    )


def checked_totals(cart: DataFrame) -> DataFrame:
    return cart.groupBy("user_id").agg(
        F.count_if(F.col("is_checked")).alias("checked_lines"),
        F.coalesce(F.sum(F.when(F.col("is_checked"), F.col("amount"))), F.lit(0)).cast("long").alias("checked_total"),
    )


def cart_totals(cart: DataFrame, users: DataFrame) -> DataFrame:
    """Checked line count and total for every user of the accounts or the carts."""
    ids = users.select("user_id").unionByName(cart.select("user_id")).distinct()
    return ids.join(checked_totals(cart), "user_id", "left").select(
        "user_id", F.coalesce("checked_lines", F.lit(0)).cast("long").alias("checked_lines"),
        F.coalesce("checked_total", F.lit(0)).cast("long").alias("checked_total"),
    )


BUYER = ["user_id", "user_name", "email", "phone", "recipient", "address", "recipient_phone", "request_note"]


def checkout_preview(users: DataFrame, addresses: DataFrame, cart: DataFrame) -> DataFrame:
    totals = checked_totals(cart)
    j = buyer(users, addresses).join(totals, "user_id", "left")
    has = F.coalesce(F.col("checked_lines"), F.lit(0)) > 0
    total = F.coalesce(F.col("checked_total"), F.lit(0)).cast("long")
    return j.select(*BUYER, total.alias("total"), *shipping_columns(total, has))


def checkout_lines(cart: DataFrame, products: DataFrame, as_of: _dt.datetime) -> DataFrame:
    arrival = bf.arrival_date(as_of)
    return with_line_details(cart.filter(F.col("is_checked")), products).select(
        "user_id", "product_id", "product_name", "color", "size", "is_exclusive", "quantity",
        arrival.alias("arrival_date"), bf.arrival_label(arrival, bf.DAY_AFTER_TOMORROW).alias("arrival_label"),
    )


def _nested(rows: DataFrame, fields: list[str], name: str) -> DataFrame:
    """Per user, ``fields`` of each row as structs sorted by the fields in order, NULLs first."""
    return rows.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


LINE_DOC = ["product_id", "product_name", "color", "size", "is_exclusive", "quantity", "arrival_label"]
CART_DOC = ["product_id", "product_name", "color", "size", "is_exclusive", "image_url", "quantity", "amount",
            "is_checked", "arrival_label"]


def checkout_documents(users, addresses, cart, products, as_of) -> DataFrame:
    header = checkout_preview(users, addresses, cart)
    lines = _nested(checkout_lines(cart, products, as_of), LINE_DOC, "lines")
    empty = F.array().cast(lines.schema["lines"].dataType)
    return header.join(lines, "user_id", "left").withColumn("lines", F.coalesce("lines", empty))


def cart_pages(cart, products, users, as_of) -> DataFrame:
    totals = cart_totals(cart, users)
    lines = _nested(cart_view(cart, products, as_of), CART_DOC, "lines")
    empty = F.array().cast(lines.schema["lines"].dataType)
    return totals.join(lines, "user_id", "left").withColumn("lines", F.coalesce("lines", empty))


# ---- adding to the cart ----------------------------------------------------------------

def add_outcomes(adds: DataFrame, cart: DataFrame, products: DataFrame) -> DataFrame:
    """Status of every add-to-cart command in ``seq`` order.

    A valid command merges into its line when the cart or an earlier command already has it;
    otherwise it adds the line.  So the first valid command per absent key is 'added' and the
    rest 'merged': a grouped minimum, not a sequential pass.
    """
    r = resolve_options(adds, products)
    invalid = F.col("user_id").isNull() | F.col("product_id").isNull() | F.col("quantity").isNull()
    pre = F.when(invalid, F.lit("invalid_command")).otherwise(F.col("option_status"))
    r = r.withColumn("_pre", pre)
    ok = F.col("_pre").isNull()
    r = r.select(
        "seq", "ts", "_pre", "user_id", "product_id",
        F.when(ok, F.col("res_color_id")).otherwise(F.col("color_id")).alias("color_id"),
        F.when(ok, F.col("res_size_id")).otherwise(F.col("size_id")).alias("size_id"),
        "quantity", F.when(ok, F.col("quantity") * F.col("price")).alias("amount_added"),
    )
    valid = r.filter(F.col("_pre").isNull())
    firsts = first_new_keys(valid, cart)
    j = null_safe_join(r, firsts, LINE_KEY, "left")
    status = F.coalesce(
        F.col("_pre"), F.when(F.col("seq") == F.col("first_seq"), F.lit("added")).otherwise(F.lit("merged")))
    return j.select("seq", status.alias("status"), *LINE_KEY, "quantity", "amount_added")


def apply_adds(cart: DataFrame, outcomes: DataFrame, quantity: str = "quantity") -> DataFrame:
    """Next cart after merged and added lines (deltas combined per line before the join)."""
    deltas = outcomes.filter(F.col("status").isin("added", "merged")).groupBy(*LINE_KEY).agg(
        F.sum(quantity).cast("long").alias("dq"), F.sum("amount_added").cast("long").alias("da"))
    return apply_line_deltas(cart, deltas)


# ---- checking and unchecking -----------------------------------------------------------

def check_outcomes(checks: DataFrame, cart: DataFrame) -> DataFrame:
    up = cart.select("user_id", "product_id").distinct().withColumn("_has_product", F.lit(True))
    lines = cart.select(*LINE_KEY).distinct().withColumn("_has_line", F.lit(True))
    j = checks.join(up, ["user_id", "product_id"], "left")
    j = null_safe_join(j, lines, LINE_KEY, "left")
    status = bf.classify([
        (F.col("user_id").isNull() | F.col("product_id").isNull(), "invalid_command"),
        (F.col("_has_product").isNull(), "not_in_cart"),
        (~F.col("mode").isin(0, 1, 2, 3), "invalid_command"),
        (F.col("mode").isin(0, 1) & F.col("_has_line").isNull(), "line_not_found"),
    ])
    return j.select("seq", status.alias("status"), *LINE_KEY, "mode")


def apply_checks(cart: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each cart row takes the flag of the last successful command touching it: the last
    one-line command for its key or the last all-lines command for its user, whichever is later."""
    ok = outcomes.filter(F.col("status") == "ok")
    one = ok.filter(F.col("mode").isin(0, 1)).groupBy(*LINE_KEY).agg(
        F.max(F.struct("seq", (F.col("mode") == 0).alias("flag"))).alias("_line"))
    every = ok.filter(F.col("mode").isin(2, 3)).groupBy("user_id").agg(
        F.max(F.struct("seq", (F.col("mode") == 2).alias("flag"))).alias("_user"))
    j = null_safe_join(cart, one, LINE_KEY, "left").join(every, "user_id", "left")
    line_seq = F.coalesce(F.col("_line.seq"), F.lit(None).cast("long"))
    flag = (
        F.when(F.col("_line").isNull() & F.col("_user").isNull(), F.col("is_checked"))
        .when(F.col("_user").isNull(), F.col("_line.flag"))
        .when(F.col("_line").isNull(), F.col("_user.flag"))
        .when(line_seq > F.col("_user.seq"), F.col("_line.flag"))
        .otherwise(F.col("_user.flag"))
    )
    return j.select(*LINE_KEY, "quantity", "amount", flag.alias("is_checked"))


# ---- deleting checked lines ------------------------------------------------------------

def delete_outcomes(deletes: DataFrame, cart: DataFrame) -> DataFrame:
    """A delete removes the user's checked lines of the product.  Once only unchecked lines (or
    none) remain, later deletes of that product find nothing to remove; when the product had
    no unchecked line, they fail as 'not_in_cart'."""
    per = cart.groupBy("user_id", "product_id").agg(
        F.count_if(F.col("is_checked")).alias("_checked"), F.count_if(~F.col("is_checked")).alias("_unchecked"))
    valid = deletes.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    firsts = valid.groupBy("user_id", "product_id").agg(F.min("seq").alias("_first"))
    j = deletes.join(per, ["user_id", "product_id"], "left").join(firsts, ["user_id", "product_id"], "left")
    first = F.col("seq") == F.col("_first")
    status = (
        F.when(F.col("user_id").isNull() | F.col("product_id").isNull(), F.lit("invalid_command"))
        .when(F.col("_checked").isNull(), F.lit("not_in_cart"))
        .when(first | (F.col("_unchecked") > 0), F.lit("ok"))
        .otherwise(F.lit("not_in_cart"))
    )
    removed = F.when(first & F.col("_checked").isNotNull(), F.col("_checked")).otherwise(F.lit(0)).cast("long")
    return j.select("seq", status.alias("status"), "user_id", "product_id", removed.alias("lines_removed"))


def apply_deletes(cart: DataFrame, outcomes: DataFrame) -> DataFrame:
    gone = outcomes.filter(F.col("status") == "ok").select("user_id", "product_id").distinct()
    checked = cart.filter(F.col("is_checked")).join(gone, ["user_id", "product_id"], "left_anti")
    return cart.filter(~F.col("is_checked")).unionByName(checked)


# ---- checkout ----------------------------------------------------------------------------

def checkout_outcomes(checkouts: DataFrame, cart: DataFrame) -> DataFrame:
    """The first valid checkout of a user with checked lines takes them all; later ones find none."""
    has = cart.filter(F.col("is_checked")).select("user_id").distinct().withColumn("_has", F.lit(True))
    valid = checkouts.filter(F.col("user_id").isNotNull() & F.col("is_paid").isNotNull())
    firsts = valid.join(has, "user_id").groupBy("user_id").agg(F.min("seq").alias("_first"))
    j = checkouts.join(firsts, "user_id", "left")
    status = (
        F.when(F.col("user_id").isNull() | F.col("is_paid").isNull(), F.lit("invalid_command"))
        .when(F.col("seq") == F.col("_first"), F.lit("ok"))
        .otherwise(F.lit("nothing_checked"))
    )
    return j.select("seq", "ts", status.alias("status"), "user_id", "is_paid")


def number_lines(moved: DataFrame, cmds: DataFrame, base: int, order: list[str], join_on: str = "seq") -> DataFrame:
    """Order ids for lines moved by commands: above ``base`` and rising with the command's seq.

    The k-th moving command (in seq order, ranked without a single-partition sort) owns the
    block of ``stride`` ids starting at ``base + (k - 1) * stride``, where ``stride`` is the most
    lines one command moves; so ids never collide and stay dense.
    """
    w = Window.partitionBy("seq").orderBy(*order)
    numbered = moved.withColumn("_line_no", F.row_number().over(w))
    stride = scalar(numbered, F.max("_line_no"), 1)
    ranks = global_rank(cmds.select("seq").distinct(), [F.col("seq")], "_k")
    return numbered.join(ranks, join_on).withColumn(
        "order_id", (F.lit(base) + (F.col("_k") - 1) * F.lit(stride) + F.col("_line_no") - 1).cast("long"))


def numbered_moves(lines: DataFrame, cmds: DataFrame, base: int, order: list[str]) -> DataFrame:
    """Lines of each moving command's user, with new order ids (see :func:`number_lines`)."""
    return number_lines(lines.join(cmds, "user_id"), cmds, base, order)


def new_order_lines(cart: DataFrame, outcomes: DataFrame, order_lines: DataFrame) -> DataFrame:
    ok = outcomes.filter(F.col("status") == "ok").select("seq", "ts", "user_id", "is_paid")
    base = scalar(order_lines, F.max("order_id"), 0) + 1
    moved = numbered_moves(cart.filter(F.col("is_checked")), ok, base,
                           ["product_id", "color_id", "size_id", "quantity", "amount"])
    return moved.select(
        "seq", "order_id", *LINE_KEY, "quantity", "amount", "is_paid", F.lit(False).alias("is_deleted"),
        F.col("ts").alias("created_at"))


def apply_checkout(cart: DataFrame, outcomes: DataFrame) -> DataFrame:
    users = outcomes.filter(F.col("status") == "ok").select("user_id").distinct()
    moved = cart.filter(F.col("is_checked")).join(users, "user_id", "left_anti")
    return cart.filter(~F.col("is_checked")).unionByName(moved)


# ---- wish to cart --------------------------------------------------------------------------

def wish_move_outcomes(moves: DataFrame, wishes: DataFrame, cart: DataFrame, products: DataFrame) -> DataFrame:
    wished = wishes.select(*LINE_KEY).distinct().withColumn("_wished", F.lit(True))
    prices = products.select("product_id", "price", F.lit(True).alias("_known"))
    j = null_safe_join(moves, wished, LINE_KEY, "left").join(prices, "product_id", "left")
    pre = (
        F.when(F.col("user_id").isNull() | F.col("product_id").isNull(), F.lit("invalid_command"))
        .when(F.col("_wished").isNull(), F.lit("not_wished"))
        .when(F.col("_known").isNull(), F.lit("unknown_product"))
    )
    j = j.withColumn("_pre", pre)
    firsts = first_new_keys(j.filter(F.col("_pre").isNull()), cart)
    j = null_safe_join(j, firsts, LINE_KEY, "left")
    status = F.coalesce(
        F.col("_pre"), F.when(F.col("seq") == F.col("first_seq"), F.lit("added")).otherwise(F.lit("merged")))
    return j.select(
        "seq", status.alias("status"), *LINE_KEY,
        F.when(F.col("_pre").isNull(), F.col("price")).alias("amount_added"),
        F.when(F.col("_pre").isNull(), F.lit(1)).cast("long").alias("quantity"),
    )
