"""Wish lists: the list view, toggling wishes, and deleting wished lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lines import LINE_KEY, resolve_options, with_line_details


def wish_list(wishes: DataFrame, products: DataFrame) -> DataFrame:
    d = with_line_details(wishes, products, fields=("product_name", "is_exclusive", "price", "image_url"))
    return d.select(*LINE_KEY, "product_name", "color", "size", "is_exclusive", "price", "image_url")


# ---- toggling wishes -------------------------------------------------------------------

FOLD_SCHEMA = (
    "seq long, status string, user_id long, product_id long, color_id long, size_id long, wished boolean,"
    " is_final boolean"
)


def wish_toggle_fold():
    """The per-partition fold over clustered, sorted toggles (see :func:`toggle_fold`).

    Built as a closure with its helpers inside, so Spark ships it to the Python workers by value
    and they need not import this package.  Values pass as Arrow integers, exact at any size.
    """
    import pyarrow as pa

    schema = pa.schema([("seq", pa.int64()), ("status", pa.string()), ("user_id", pa.int64()), ("product_id", pa.int64()),
                        ("color_id", pa.int64()), ("size_id", pa.int64()), ("wished", pa.bool_()), ("is_final", pa.bool_())])

    def rows_of(out):
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema=schema)

    def fold(batches):
        """Replay each user-product pair's wish state over its commands in ``seq`` order.

        Rows arrive clustered by (user, product) with the stored wish first and commands sorted by
        seq, possibly split over several batches; the state is carried across batch boundaries, so
        memory stays one batch however many commands a pair has.
        """
        key, has, line = None, False, None
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                k = (r["user_id"], r["product_id"])
                if k != key:
                    if key is not None and has:
                        out.append((None, "final", *key, *line, None, True))
                    key, has, line = k, False, None
                resolved = (r["res_color_id"], r["res_size_id"])
                if r["is_init"]:
                    has, line = True, resolved
                    continue
                if r["wished"]:
                    status = "already_wished" if has else (r["option_status"] or "ok")
                    if status == "ok":
                        has, line = True, resolved
                else:
                    status = "not_wished" if not (has and line == resolved) else (r["option_status"] or "ok")
                    if status == "ok":
                        has, line = False, None
                shown = resolved if status == "ok" else (r["color_id"], r["size_id"])
                out.append((r["seq"], status, *k, *shown, r["wished"], False))
            yield rows_of(out)
        if key is not None and has:
            yield rows_of([(None, "final", *key, *line, None, True)])

    return fold


def toggle_fold(toggles: DataFrame, wishes: DataFrame, products: DataFrame, partitions: int | None = None) -> DataFrame:
    """Statuses of all wish toggles plus each touched pair's final wish (``is_final`` rows).

    Commands that fail on their own (missing fields, unknown product) need no state.  The rest
    are a true state machine per user and product, so they are clustered by that pair, sorted
    by seq and folded in one streaming pass per partition (``mapInArrow``).
    """
    r = resolve_options(toggles, products)
    pre = (
        F.when(F.col("user_id").isNull() | F.col("product_id").isNull() | F.col("wished").isNull(),
               F.lit("invalid_command"))
        .when(F.col("option_status") == "unknown_product", F.lit("unknown_product"))
    )
    r = r.withColumn("_pre", pre)
    failed = r.filter(F.col("_pre").isNotNull()).select(
        "seq", F.col("_pre").alias("status"), "user_id", "product_id", "color_id", "size_id", "wished",
        F.lit(False).alias("is_final"))
    live = r.filter(F.col("_pre").isNull()).select(
        "user_id", "product_id", "seq", F.lit(False).alias("is_init"), "wished", "option_status",
        "color_id", "size_id", "res_color_id", "res_size_id")
    touched = live.select("user_id", "product_id").distinct()
    stored = wishes.join(touched, ["user_id", "product_id"], "left_semi").groupBy("user_id", "product_id").agg(
        F.min(F.struct("color_id", "size_id")).alias("_w"))
    init = stored.select(
        "user_id", "product_id", F.lit(None).cast("long").alias("seq"), F.lit(True).alias("is_init"),
        F.lit(None).cast("boolean").alias("wished"), F.lit(None).cast("string").alias("option_status"),
        F.col("_w.color_id").alias("color_id"), F.col("_w.size_id").alias("size_id"),
        F.col("_w.color_id").alias("res_color_id"), F.col("_w.size_id").alias("res_size_id"))
    n = partitions or int(toggles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = live.unionByName(init).repartition(n, "user_id", "product_id").sortWithinPartitions(
        "user_id", "product_id", F.col("is_init").desc(), "seq")
    folded = clustered.mapInArrow(wish_toggle_fold(), FOLD_SCHEMA)
    return failed.unionByName(folded)


def apply_toggles(wishes: DataFrame, products: DataFrame, fold: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next wishes (touched pairs replaced by their final state) and next products (flag of the
    last successful toggle per product)."""
    touched = fold.filter(~F.col("is_final") & (F.col("status") != "invalid_command")
                          & (F.col("status") != "unknown_product")).select("user_id", "product_id").distinct()
    final = fold.filter(F.col("is_final")).select(*LINE_KEY)
    kept = wishes.join(touched, ["user_id", "product_id"], "left_anti")
    next_wishes = kept.unionByName(final)
    last = fold.filter(F.col("status") == "ok").groupBy("product_id").agg(
        F.max(F.struct("seq", "wished")).alias("_l"))
    next_products = products.join(last, "product_id", "left").withColumn(
        "is_wished", F.coalesce(F.col("_l.wished"), F.col("is_wished"))).select(*products.columns)
    return next_wishes, next_products


# ---- deleting wishes ---------------------------------------------------------------------

def wish_delete_outcomes(deletes: DataFrame, wishes: DataFrame, products: DataFrame) -> DataFrame:
    """The first valid delete naming the stored line removes it; every later delete of that
    product finds no wish.  Earlier valid deletes naming another line succeed but remove nothing."""
    stored = wishes.groupBy("user_id", "product_id").agg(F.min(F.struct("color_id", "size_id")).alias("_w"))
    r = resolve_options(deletes, products).join(stored, ["user_id", "product_id"], "left")
    same = r["res_color_id"].eqNullSafe(F.col("_w.color_id")) & r["res_size_id"].eqNullSafe(F.col("_w.size_id"))
    r = r.withColumn("_removes", F.col("_w").isNotNull() & F.col("option_status").isNull() & same
                     & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    firsts = r.filter(F.col("_removes")).groupBy("user_id", "product_id").agg(F.min("seq").alias("_d"))
    r = r.join(firsts, ["user_id", "product_id"], "left")
    status = (
        F.when(F.col("user_id").isNull() | F.col("product_id").isNull(), F.lit("invalid_command"))
        .when(F.col("_w").isNull() | (F.col("seq") > F.col("_d")), F.lit("not_wished"))
        .otherwise(F.coalesce("option_status", F.lit("ok")))
    )
    removed = F.when(F.col("seq") == F.col("_d"), F.lit(1)).otherwise(F.lit(0)).cast("long")
    return r.select("seq", status.alias("status"), "user_id", "product_id", removed.alias("removed"))


def apply_wish_deletes(wishes: DataFrame, outcomes: DataFrame) -> DataFrame:
    gone = outcomes.filter(F.col("removed") == 1).select("user_id", "product_id")
    return wishes.join(gone, ["user_id", "product_id"], "left_anti")
