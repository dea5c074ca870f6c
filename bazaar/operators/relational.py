"""Relational building blocks the shop's jobs are made of.

They take and return DataFrames and stay inside Catalyst: joins, grouped aggregates with
map-side combine, windows, and range partitioning.  Scalars collected to the driver are single
aggregate values (a maximum, a count), never rows of a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task of a fan-out join should produce at most.
FAN_OUT_ROWS_PER_TASK = 500_000


def scalar(df: DataFrame, expr: Column, default=None):
    """One aggregate value of ``df`` (e.g. a maximum id), or ``default`` when it is NULL."""
    value = df.agg(expr.alias("v")).first()["v"]
    return default if value is None else value


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping the left copy of the key columns."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = "seq", name: str = "first_seq") -> DataFrame:
    """Smallest ``order`` value per key: a grouped min with partial aggregation, so a hot key
    is combined on the map side instead of landing in one task."""
    return df.groupBy(*keys).agg(F.min(order).alias(name))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, value_cols: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as a grouped ``max`` over a struct."""
    packed = F.struct(F.col(order).alias("__o"), *[F.col(c) for c in value_cols])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("__latest"))
    return latest.select(*keys, *[F.col("__latest")[c].alias(c) for c in value_cols], F.col("__latest")["__o"].alias(order))


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank",
                limit: int | None = None) -> DataFrame:
    """Number each key's rows 1..n in ``order``; with ``limit`` keep the first ``limit``.

    A limit lets Spark cut each key to ``limit`` rows before the shuffle (WindowGroupLimit).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    if limit is not None:
        ranked = ranked.filter(F.col(name) <= limit)
    return ranked


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole frame in ``order``, numbered 1..k.

    Only ``k`` rows per partition cross the exchange, so this holds at any input size.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in ``order`` (which must be unique) without a single-partition sort.

    Rows are range-partitioned on ``order`` and sorted inside each range.  The range's index
    and the row's position in it give a deterministic id; per-range row counts (one number per
    partition) turn positions into global ranks.  The numbered frame is checkpointed to the
    session's checkpoint folder, so the counts and the final ranks read the same rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__rid", F.monotonically_increasing_id())
    )
    from ..sources.tables import work_root

    work_root(spark)
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("__rid"), 33)
    counts = dict(
        (r["p"], r["c"]) for r in numbered.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("c")).collect()
    )
    offsets, running = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(p, 0)
    if not offsets:
        return numbered.drop("__rid").withColumn(name, F.lit(None).cast("long"))
    offset_of = F.element_at(F.array(*[F.lit(o) for o in offsets]), (part + 1).cast("int"))
    position = F.col("__rid").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(name, (offset_of + position + 1).cast("long")).drop("__rid")


def segmented_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank",
                   partitions: int | None = None) -> DataFrame:
    """Number each key's rows 1..n in ``order`` even when one key holds a large share of the rows.

    A window partitioned by the key would sort a hot key in one task.  Here rows are
    range-partitioned on (key, order), so a hot key is cut into several ranges; each
    (range, key) part is numbered by a window, and the parts of a key that spans ranges are
    shifted by the row counts of its earlier parts.  Only the first and last key of each range
    can span ranges, so the counts needed are at most two per range, collected to the driver
    and broadcast back.
    """
    from ..sources.tables import work_root

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work_root(spark)
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order).withColumn(
        "__pid", F.spark_partition_id()).checkpoint(eager=True)
    key = F.struct(*[F.col(k) for k in keys])
    edges = ranged.groupBy("__pid").agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect()
    edge_keys = {tuple(r["lo"]) for r in edges} | {tuple(r["hi"]) for r in edges}
    schema = df.select(*keys).schema
    offsets_rows = []
    if edge_keys:
        edge_df = spark.createDataFrame(sorted(edge_keys, key=repr), schema)
        parts = null_safe_join(ranged.select("__pid", *keys), F.broadcast(edge_df), keys, "left_semi").groupBy(
            "__pid", *keys).agg(F.count(F.lit(1)).alias("c")).collect()
        by_key: dict[tuple, list[tuple[int, int]]] = {}
        for r in parts:
            by_key.setdefault(tuple(r[k] for k in keys), []).append((r["__pid"], r["c"]))
        for k, pcs in by_key.items():
            running = 0
            for pid, c in sorted(pcs):
                if running:
                    offsets_rows.append((pid, *k, running))
                running += c
    offsets = spark.createDataFrame(offsets_rows, f"__pid int, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema.fields)}, __off long")
    w = Window.partitionBy("__pid", *keys).orderBy(*order)
    local = ranged.withColumn("__local", F.row_number().over(w))
    joined = null_safe_join(local, F.broadcast(offsets), ["__pid", *keys], "left")
    return joined.withColumn(name, (F.col("__local") + F.coalesce("__off", F.lit(0))).cast("int")).drop(
        "__pid", "__local", "__off")


def assign_ids(df: DataFrame, ok: Column, base: int, name: str, order: str = "seq") -> DataFrame:
    """Give rows where ``ok`` holds consecutive ids from ``base`` in ``order``; NULL elsewhere.

    Ids are dense and rise with ``order`` however sparse its values are, via :func:`global_rank`.
    """
    flagged = df.withColumn("__ok", F.coalesce(ok, F.lit(False)))
    ranked = global_rank(flagged.filter(F.col("__ok")), [F.col(order)], "__n")
    with_id = ranked.withColumn(name, (F.lit(base) + F.col("__n") - 1).cast("long")).drop("__n")
    rest = flagged.filter(~F.col("__ok")).withColumn(name, F.lit(None).cast("long"))
    return with_id.unionByName(rest).drop("__ok")


def fan_out_join(big: DataFrame, small: DataFrame, key: str,
                 rows_per_task: int = FAN_OUT_ROWS_PER_TASK) -> DataFrame:
    """Equi-join on a low-cardinality ``key`` whose output is the product of the two sides.

    A plain join would put each key value, and its whole share of the output, into one task.  Here
    the output of a key is a table of cells: a row of ``big`` belongs to one line of cells and is
    copied to each of them, a row of ``small`` to one column.  The cells are about as many rows high
    as wide, which takes the fewest copies, and there are at most a few for each task.
    """
    n = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = big.groupBy(key).agg(F.count(F.lit(1)).alias("__b")).join(
        small.groupBy(key).agg(F.count(F.lit(1)).alias("__s")), key)
    cells = F.least(F.ceil(F.col("__b").cast("double") * F.col("__s") / rows_per_task), F.lit(4 * n))
    lines = F.least(F.greatest(F.round(F.sqrt(cells * F.col("__b") / F.col("__s"))), F.lit(1)), cells)
    cut = sizes.select(key, lines.cast("int").alias("__lines"), F.ceil(cells / lines).cast("int").alias("__columns"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row's own line (or column) of cells, once for every cell of it."""
        return side.join(cut, key).select(
            *side.columns, F.pmod(F.xxhash64(*side.columns), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    # A given number of partitions keeps small inputs with a large output from being put into few tasks.
    on = [key, "__lines", "__columns"]
    left, right = dealt(big, "__lines", "__columns"), dealt(small, "__columns", "__lines")
    return left.repartition(n, *on).join(right.repartition(n, *on), on).drop("__lines", "__columns")
