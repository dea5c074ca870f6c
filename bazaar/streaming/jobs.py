"""Streaming versions of the click, like, search, cart and whole-log jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cart as cart_ops
from ..operators import reviews as review_ops
from ..operators import search as search_ops
from ..operators import wishes as wish_ops
from ..operators.accounts import without_passwords
from ..schemas import KNOWN_KINDS, REQUESTS
from ..sources import is_directory, new_run_dir, read_table, table_path
from ..sources.requests import check_files
from .keyed import Apply, KeyedTables, Save


def _is_dir(spark: SparkSession, path: str) -> bool:
    return is_directory(spark, path)


def request_stream(spark: SparkSession, source: str, kinds: tuple[str, ...], columns: tuple[str, ...],
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log as a stream: only ``kinds``, one row per distinct ``seq``.

    ``source`` is a folder the log's files arrive in, or a single Parquet file.
    """
    check_files(spark, source)
    reader = spark.readStream.schema(REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, source):
        raw = reader.parquet(source)
    else:
        parent, name = source.rstrip("/").rsplit("/", 1)
        raw = reader.option("pathGlobFilter", name).parquet(parent)
    return raw.filter(F.col("kind").isin(*kinds)).select("seq", "ts", "kind", *columns).dropDuplicates(["seq"])


class Versions:
    """Tables versioned by micro-batch id under one state folder."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark, self.state = spark, state

    def path(self, table: str) -> str:
        return f"{self.state}/{table}"

    def write(self, table: str, df: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.path(table)}/v={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def previous(self, table: str, batch_id: int, base: DataFrame | None) -> DataFrame | None:
        """The table as the batch before left it, ``base`` for the first batch.

        A missing version is an error: going on from ``base`` would lose all earlier updates.
        """
        if batch_id == 0:
            return base
        path = f"{self.path(table)}/v={batch_id - 1}"
        if not _is_dir(self.spark, path):
            raise FileNotFoundError(f"state of the batch before is missing: {path}")
        return self.spark.read.parquet(path)

    def latest(self, table: str, base: DataFrame) -> DataFrame:
        if not _is_dir(self.spark, self.path(table)):
            return base
        every = self.spark.read.parquet(self.path(table))
        top = every.agg(F.max("v")).first()[0]
        return every.filter(F.col("v") == top).drop("v")

    def all(self, table: str, empty: DataFrame) -> DataFrame:
        if not _is_dir(self.spark, self.path(table)):
            return empty
        return self.spark.read.parquet(self.path(table)).drop("v")

    def upto(self, table: str, batch_id: int) -> DataFrame:
        """Rows of every version up to ``batch_id`` (the versions of earlier batches and this one)."""
        return self.spark.read.parquet(self.path(table)).filter(F.col("v") <= batch_id).drop("v")

    def newest_per_seq(self, table: str, empty: DataFrame) -> DataFrame:
        """Per seq, the row of the newest version holding it (a later full replay supersedes)."""
        if not _is_dir(self.spark, self.path(table)):
            return empty
        every = self.spark.read.parquet(self.path(table))
        cols = [c for c in every.columns if c != "v"]
        best = every.groupBy("seq").agg(F.max_by(F.struct(*cols), "v").alias("_r"))
        return best.select(*[F.col("_r")[c].alias(c) for c in cols])


def apply_in_order(versions: Versions, batch: DataFrame, batch_id: int, base: dict[str, DataFrame],
                   apply: Apply) -> None:
    """Apply one micro-batch of order-dependent commands as if the whole log were applied in seq order.

    When every seq of the batch lies above the highest seq applied so far (the normal case: the log
    arrives in seq order), the batch is applied to the tables the previous batch left.  A batch
    holding an older seq (a file that arrived out of order) is instead replayed with all commands
    received so far from the base tables, and its outcomes supersede the earlier ones.
    ``apply(commands, tables, save)`` saves its outcomes as "outcomes" and returns the next tables.
    """
    cmds = versions.write("commands", batch, batch_id)
    lo, hi = cmds.agg(F.min("seq"), F.max("seq")).first()
    mark = versions.previous("high_water", batch_id, None) if batch_id > 0 else None
    prev_hi = mark.first()["seq"] if mark is not None else None

    def save(name: str, df: DataFrame) -> DataFrame:
        return versions.write(name, df, batch_id)

    if lo is None or prev_hi is None or lo > prev_hi:
        tables = {n: versions.previous(n, batch_id, df) for n, df in base.items()}
        nxt = apply(cmds, tables, save)
    else:
        nxt = apply(versions.upto("commands", batch_id), dict(base), save)
    for n, df in nxt.items():
        save(n, df)
    marks = [x for x in (prev_hi, hi) if x is not None]
    save("high_water", versions.spark.createDataFrame([(max(marks) if marks else None,)], "seq long"))


def _run(stream: DataFrame, state: str, fn: Callable[[DataFrame, int], None], name: str) -> None:
    query = (stream.writeStream.queryName(f"{name}_{abs(hash(state)) % 10**8}")
             .option("checkpointLocation", f"{state}/_checkpoint")
             .foreachBatch(fn).trigger(availableNow=True).start())
    query.awaitTermination()


def _setup(spark, root, state, source, job):
    state = state or new_run_dir(spark, job)
    return state, (source or table_path(root, "requests")), Versions(spark, state)


def _raised(base: DataFrame, gains: DataFrame, key: str, count: str) -> DataFrame:
    """``key`` and ``count`` of every row of ``base``, raised by what all batches gained."""
    total = gains.groupBy(key).agg(F.sum("gained").alias("gained"))
    return base.join(total, key, "left").select(key, (F.col(count) + F.coalesce("gained", F.lit(0))).alias(count))


def stream_clicks(spark: SparkSession, root: str, state: str | None = None, source: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Click counters and first-viewer pairs, kept current per micro-batch.

    Two queries read the log.  One counts valid clicks (copies dropped by seq) and writes what each
    clicked product gained in the batch.  The other keeps the valid (user, product) pairs in the
    streaming de-duplication state, so each pair reaches the pair sink once, in the batch that
    first sees it, without re-reading earlier batches; pairs already in product_clicks are left out.
    """
    state, source, versions = _setup(spark, root, state, source, "stream_clicks")
    products, known_pairs = read_table(spark, root, "products"), read_table(spark, root, "product_clicks")

    def count_batch(df: DataFrame, batch_id: int) -> None:
        valid = review_ops.click_outcomes(df, products).filter(F.col("status") == "ok")
        versions.write("gains", valid.groupBy("product_id").agg(F.count(F.lit(1)).alias("gained")), batch_id)

    pair_state = f"{state}/pair_sink"

    def pair_batch(df: DataFrame, batch_id: int) -> None:
        fresh = df.join(known_pairs.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
        fresh.write.mode("overwrite").parquet(f"{pair_state}/pairs/v={batch_id}")

    clicks = request_stream(spark, source, ("click",), ("user_id", "product_id"), max_files_per_trigger)
    _run(clicks, state, count_batch, "stream_click_counts")
    valid = clicks.filter(F.col("user_id").isNotNull()).join(products.select("product_id"), "product_id", "left_semi")
    first_seen = valid.select("user_id", "product_id").dropDuplicates(["user_id", "product_id"])
    _run(first_seen, pair_state, pair_batch, "stream_click_pairs")
    viewers = _all_versions(spark, f"{pair_state}/pairs", "user_id long, product_id long").groupBy(
        "product_id").agg(F.count(F.lit(1)).alias("new_viewers"))
    gains = _all_versions(spark, versions.path("gains"), "product_id long, gained long")
    return _raised(products, gains, "product_id", "click_count").join(viewers, "product_id", "left").select(
        "product_id", "click_count", F.coalesce("new_viewers", F.lit(0)).cast("long").alias("new_viewers"))


def _all_versions(spark: SparkSession, path: str, empty_schema: str) -> DataFrame:
    if not _is_dir(spark, path):
        return spark.createDataFrame([], empty_schema)
    return spark.read.parquet(path).drop("v")


def stream_review_likes(spark: SparkSession, root: str, state: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Review like counters kept current per micro-batch, which writes its likes and what each review gained."""
    state, source, versions = _setup(spark, root, state, source, "stream_review_likes")
    reviews, users, products = (read_table(spark, root, n) for n in ("reviews", "shop_users", "products"))

    def batch(df: DataFrame, batch_id: int) -> None:
        outcomes = review_ops.review_like_outcomes(df, reviews, users, products)
        likes = versions.write("likes", review_ops.new_like_rows(outcomes), batch_id)
        versions.write("gains", likes.groupBy("review_id").agg(F.count(F.lit(1)).alias("gained")), batch_id)

    _run(request_stream(spark, source, ("review_like",), ("user_id", "product_id", "review_id"),
                        max_files_per_trigger), state, batch, "stream_review_likes")
    gains = _all_versions(spark, versions.path("gains"), "review_id long, gained long")
    return _raised(reviews, gains, "review_id", "like_count")


def stream_searches(spark: SparkSession, root: str, state: str | None = None, source: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored search terms kept current, as if all searches so far were applied in seq order.

    State is kept by term (see :class:`KeyedTables`): a late search replays those of its own term only.
    """
    state, source, versions = _setup(spark, root, state, source, "stream_searches")
    products = read_table(spark, root, "products")
    keyed = KeyedTables(versions, {"search_terms": read_table(spark, root, "search_terms")}, search_ops.term_key("term"))

    def apply(cmds: DataFrame, tables: dict[str, DataFrame], save: Save) -> dict[str, DataFrame]:
        outcomes = save("outcomes", search_ops.search_outcomes(cmds, tables["search_terms"], products))
        return {"search_terms": search_ops.apply_searches(tables["search_terms"], outcomes)}

    _run(request_stream(spark, source, ("search",), ("user_id", "term"), max_files_per_trigger),
         state, lambda df, batch_id: keyed.apply(df.drop("kind"), batch_id, apply), "stream_searches")
    return keyed.latest("search_terms")


def stream_cart_adds(spark: SparkSession, root: str, state: str | None = None, source: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Carts kept current from add-to-cart requests, by user; returns every command's outcome."""
    state, source, versions = _setup(spark, root, state, source, "stream_cart_adds")
    products = read_table(spark, root, "products")
    keyed = KeyedTables(versions, {"cart_lines": read_table(spark, root, "cart_lines")}, F.col("user_id"))

    def apply(cmds: DataFrame, tables: dict[str, DataFrame], save: Save) -> dict[str, DataFrame]:
        outcomes = save("outcomes", cart_ops.add_outcomes(cmds, tables["cart_lines"], products))
        return {"cart_lines": cart_ops.apply_adds(tables["cart_lines"], outcomes)}

    _run(request_stream(spark, source, ("cart_add",), ("user_id", "product_id", "color_id", "size_id", "quantity"),
                        max_files_per_trigger),
         state, lambda df, batch_id: keyed.apply(df.drop("kind"), batch_id, apply), "stream_cart_adds")
    empty = spark.createDataFrame([], "seq long, status string, user_id long, product_id long, color_id long,"
                                      " size_id long, quantity long, amount_added long")
    return versions.newest_per_seq("outcomes", empty)


def stream_wish_toggles(spark: SparkSession, root: str, state: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Wishes and the shop-wide wish flags kept current from wish toggles, by product; returns every
    toggle's outcome."""
    state, source, versions = _setup(spark, root, state, source, "stream_wish_toggles")
    keyed = KeyedTables(versions, {n: read_table(spark, root, n) for n in ("wishes", "products")}, F.col("product_id"))

    def apply(cmds: DataFrame, tables: dict[str, DataFrame], save: Save) -> dict[str, DataFrame]:
        fold = save("fold", wish_ops.toggle_fold(cmds, tables["wishes"], tables["products"]))
        save("outcomes", fold.filter(~F.col("is_final")).drop("is_final"))
        next_wishes, next_products = wish_ops.apply_toggles(tables["wishes"], tables["products"], fold)
        return {"wishes": next_wishes, "products": next_products}

    line = ("user_id", "product_id", "color_id", "size_id", "wished")
    _run(request_stream(spark, source, ("wish_toggle",), line, max_files_per_trigger), state,
         lambda df, batch_id: keyed.apply(df.drop("kind"), batch_id, apply), "stream_wish_toggles")
    empty = spark.createDataFrame([], "seq long, status string, user_id long, product_id long, color_id long,"
                                      " size_id long, wished boolean")
    return versions.newest_per_seq("outcomes", empty)


def stream_commands(spark: SparkSession, root: str, state: str | None = None, source: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Every state table kept current from the whole log, in one order across kinds: each micro-batch
    is applied as by the daily batch, starting from the tables the previous batch left."""
    from ..plans.daily import STATE_TABLES, apply_log, given_ids

    state, source, versions = _setup(spark, root, state, source, "stream_commands")
    base = {n: read_table(spark, root, n) for n in STATE_TABLES}
    base["given_ids"] = given_ids(base)

    def apply(cmds: DataFrame, tables: dict[str, DataFrame], save: Save) -> dict[str, DataFrame]:
        nxt, outcomes = apply_log(spark, tables, cmds, save=lambda n, d: save(f"steps/{n}", d))
        save("outcomes", outcomes)
        return nxt

    def batch(df: DataFrame, batch_id: int) -> None:
        apply_in_order(versions, without_passwords(df), batch_id, base, apply)

    columns = tuple(f for f in REQUESTS.fieldNames() if f not in ("seq", "ts", "kind"))
    _run(request_stream(spark, source, KNOWN_KINDS, columns, max_files_per_trigger), state, batch,
         "stream_commands")
    empty = spark.createDataFrame([], "seq long, kind string, user_id long, status string, lines long")
    return versions.newest_per_seq("outcomes", empty)
