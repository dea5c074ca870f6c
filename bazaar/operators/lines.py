"""Order-line helpers shared by carts, buy-now, orders and wishes.

A line is ``user_id, product_id, color_id, size_id``; the product's ``option_level`` says which
options apply (1 none, 2 colour, 3 colour and size).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as bf
from .relational import null_safe_join

LINE_KEY = ["user_id", "product_id", "color_id", "size_id"]


def with_line_details(lines: DataFrame, products: DataFrame,
                      fields: Sequence[str] = ("product_name", "is_exclusive", "image_url", "price")) -> DataFrame:
    """Add product fields and the colour and size names (first list entry with the line's id).

    Unknown products and unlisted options give NULLs; the line rows are never dropped.
    """
    p = products.select("product_id", *[F.col(f).alias(f"_p_{f}") for f in fields],
                        F.col("colors").alias("_colors"), F.col("sizes").alias("_sizes"))
    j = lines.join(p, "product_id", "left")
    for f in fields:
        j = j.withColumnRenamed(f"_p_{f}", f)
    return (
        j.withColumn("color", bf.first_color("_colors", "color_id"))
        .withColumn("size", bf.first_size("_sizes", "size_id"))
        .drop("_colors", "_sizes")
    )


def resolve_options(cmds: DataFrame, products: DataFrame) -> DataFrame:
    """Check a command's options against its product and resolve the line it names.

    Adds ``price``, ``option_level``, ``option_status`` ('unknown_product', 'unknown_color',
    'unknown_size' or NULL when valid) and ``res_color_id`` / ``res_size_id``, the options with
    the ones the level does not use set to NULL.
    """
    p = products.select(
        "product_id", F.lit(True).alias("_known"), "option_level", F.col("price").alias("price"),
        F.transform("colors", lambda e: e["color_id"]).alias("_color_ids"),
        F.transform("sizes", lambda e: e["size_id"]).alias("_size_ids"),
    )
    j = cmds.join(p, "product_id", "left")
    level = F.col("option_level")
    color_ok = F.coalesce(F.exists("_color_ids", lambda x: x == F.col("color_id")), F.lit(False))
    size_ok = F.coalesce(F.exists("_size_ids", lambda x: x == F.col("size_id")), F.lit(False))
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_product"))
        .when((level == 3) & ~color_ok, F.lit("unknown_color"))
        .when((level == 3) & ~size_ok, F.lit("unknown_size"))
        .when((level == 2) & ~color_ok, F.lit("unknown_color"))
    )
    return (
        j.withColumn("option_status", status)
        .withColumn("res_color_id", F.when(level.isin(2, 3), F.col("color_id")))
        .withColumn("res_size_id", F.when(level == 3, F.col("size_id")))
        .drop("_known", "_color_ids", "_size_ids")
    )


def line_keys(lines: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """Distinct line keys of a table, NULL options included."""
    return lines.select(*keys).distinct()


def first_new_keys(valid: DataFrame, existing: DataFrame, keys: Sequence[str] = LINE_KEY) -> DataFrame:
    """For keys absent from ``existing``, the smallest seq of ``valid`` naming them (NULL equal to NULL)."""
    firsts = valid.groupBy(*keys).agg(F.min("seq").alias("first_seq"))
    return null_safe_join(firsts, line_keys(existing, keys), keys, "left_anti")


def apply_line_deltas(cart: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add ``dq``/``da`` per line key to the cart; new keys become new checked lines.

    When a key is held by several cart rows, the delta goes to one of them (the lowest by
    quantity, amount, flag), so the totals stay right and every other row is unchanged.
    """
    hit = null_safe_join(cart, deltas.select(*LINE_KEY), LINE_KEY, "left_semi")
    rest = null_safe_join(cart, deltas.select(*LINE_KEY), LINE_KEY, "left_anti")
    w = Window.partitionBy(*LINE_KEY).orderBy("quantity", "amount", "is_checked")
    numbered = hit.withColumn("_rn", F.row_number().over(w))
    with_delta = null_safe_join(numbered, deltas.select(*LINE_KEY, "dq", "da"), LINE_KEY, "left")
    first = F.col("_rn") == 1
    updated = with_delta.select(
        *LINE_KEY,
        F.when(first, F.col("quantity") + F.col("dq")).otherwise(F.col("quantity")).alias("quantity"),
        F.when(first, F.col("amount") + F.col("da")).otherwise(F.col("amount")).alias("amount"),
        "is_checked",
    )
    new = null_safe_join(deltas, cart.select(*LINE_KEY), LINE_KEY, "left_anti").select(
        *LINE_KEY, F.col("dq").alias("quantity"), F.col("da").alias("amount"), F.lit(True).alias("is_checked"))
    return rest.select(*cart.columns).unionByName(updated).unionByName(new)


def default_addresses(addresses: DataFrame) -> DataFrame:
    """Each user's default address: among rows with ``is_default``, the lowest ``address_no``."""
    fields = ["recipient", "address", "recipient_phone", "request_note"]
    d = addresses.filter(F.col("is_default")).groupBy("user_id").agg(
        F.min_by(F.struct(*fields), "address_no").alias("_a"))
    return d.select("user_id", *[F.col("_a")[f].alias(f) for f in fields])


def buyer(users: DataFrame, addresses: DataFrame) -> DataFrame:
    """Buyer fields per user: name, e-mail, phone and the default address (NULLs without one)."""
    return users.select("user_id", "user_name", "email", "phone").join(default_addresses(addresses), "user_id", "left")


def shipping_columns(total: Column, has_lines: Column) -> list[Column]:
    free, payable = bf.shipping(total)
    return [F.when(has_lines, free).alias("free_shipping"), F.when(has_lines, payable).alias("payable")]
