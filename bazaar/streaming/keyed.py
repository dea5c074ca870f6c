"""State of order-dependent streams, kept by key.

A command's outcome often depends only on earlier commands of the same key: a search on its term, an
add on its user's cart.  A micro-batch then reads and writes just the keys that it names.  A key whose
commands arrive late is replayed from the base tables with all of its commands; the others go on from
the rows that the batch which last named them left.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from ..sources import is_directory

if TYPE_CHECKING:
    from .jobs import Versions

# Folders that keys are dealt to, so that a batch opens only those of its keys.
BUCKETS = 64
# Every so many batches all changed keys are written together, and older versions are no longer read.
GATHER_EVERY = 32

Save = Callable[[str, DataFrame], DataFrame]
Apply = Callable[[DataFrame, dict[str, DataFrame], Save], dict[str, DataFrame]]


class KeyedTables:
    """Tables whose rows belong to keys; ``key`` is computed alike from a table's row and a command."""

    def __init__(self, versions: Versions, base: dict[str, DataFrame], key: Column, gather_every: int = GATHER_EVERY):
        self.versions, self.base, self.gather_every = versions, base, gather_every
        self.key = F.coalesce(key.cast("string"), F.lit(""))

    def _keyed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("state_key", self.key).withColumn(
            "bucket", F.pmod(F.xxhash64("state_key"), F.lit(BUCKETS)).cast("int"))

    def _write(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.versions.path(name)}/v={batch_id}"
        rows.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(path)
        return self.versions.spark.read.schema(rows.schema).parquet(path)

    def _read(self, name: str, schema: StructType, first: int, end: int, buckets: list[int] | None = None) -> DataFrame:
        """Rows that batches ``first`` to ``end - 1`` wrote, with their version ``v``."""
        full = StructType([*schema.fields]).add("v", IntegerType())
        if not is_directory(self.versions.spark, self.versions.path(name)):
            return self.versions.spark.createDataFrame([], full)
        rows = self.versions.spark.read.schema(full).parquet(self.versions.path(name)).filter(
            (F.col("v") >= first) & (F.col("v") < end))
        return rows if buckets is None else rows.filter(F.col("bucket").isin(buckets))

    def _first(self, end: int) -> int:
        """The latest version before ``end`` that holds every key changed until then."""
        return max(end - 1, 0) // self.gather_every * self.gather_every

    def _known(self, end: int, buckets: list[int] | None = None) -> DataFrame:
        """``state_key, bucket, at, known``: the version with each changed key's rows, and its highest seq."""
        schema = StructType().add("state_key", "string").add("hi", "long").add("bucket", IntegerType())
        return self._read("keys", schema, self._first(end), end, buckets).groupBy("state_key", "bucket").agg(
            F.max("v").alias("at"), F.max("hi").alias("known"))

    def apply(self, batch: DataFrame, batch_id: int, step: Apply) -> None:
        """Apply a micro-batch as if all commands so far were applied in ``seq`` order.

        ``step(commands, tables, save)`` gets the rows of the named keys and returns what they become.
        """
        if batch_id > 0 and not is_directory(self.versions.spark, f"{self.versions.path('keys')}/v={batch_id - 1}"):
            raise FileNotFoundError(f"state of the batch before is missing: {self.versions.path('keys')}/v={batch_id - 1}")
        commands = self._write("commands", self._keyed(batch), batch_id)
        gather = batch_id % self.gather_every == 0
        buckets = None if gather else _buckets(commands)
        named = commands.groupBy("state_key", "bucket").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
        keys = self._write("keys", named.join(
            self._known(batch_id, buckets), ["state_key", "bucket"], "full" if gather else "left").select(
            "state_key", F.greatest("hi", "known").alias("hi"), "at", F.coalesce(F.col("lo") < F.col("known"), F.lit(False)).alias("late"),
            "bucket"), batch_id)

        late = keys.filter("late")
        late_buckets = _buckets(late)
        if late_buckets:
            earlier = self._read("commands", commands.schema, 0, batch_id, late_buckets)
            commands = commands.unionByName(earlier.drop("v").join(late.select("state_key"), "state_key", "left_semi"))
        anew = keys.filter("late OR at IS NULL").select("state_key")
        going = keys.filter("NOT late").select("state_key", F.col("at").alias("v"))
        tables = {}
        for name, base in self.base.items():
            keyed = self._keyed(base)
            held = self._read(name, keyed.schema, self._first(batch_id), batch_id, buckets)
            tables[name] = keyed.join(anew, "state_key", "left_semi").select(*base.columns).unionByName(
                held.join(going, ["state_key", "v"], "left_semi").select(*base.columns))

        def save(name: str, rows: DataFrame) -> DataFrame:
            return self.versions.write(name, rows, batch_id)

        for name, rows in step(commands.drop("state_key", "bucket"), tables, save).items():
            self._write(name, self._keyed(rows), batch_id)

    def latest(self, name: str) -> DataFrame:
        """The whole table after all batches so far."""
        base = self.base[name]
        schema = StructType().add("state_key", "string").add("bucket", IntegerType())
        last = self._read("keys", schema, 0, 2**31 - 1).agg(F.max("v")).first()[0]
        if last is None:
            return base
        keyed, known = self._keyed(base), self._known(last + 1)
        changed = self._read(name, keyed.schema, self._first(last + 1), last + 1).join(
            known.select("state_key", F.col("at").alias("v")), ["state_key", "v"], "left_semi")
        return keyed.join(known, "state_key", "left_anti").select(*base.columns).unionByName(changed.select(*base.columns))


def _buckets(rows: DataFrame) -> list[int]:
    return [r["bucket"] for r in rows.select("bucket").distinct().collect()]
