"""Commands of several kinds replayed in one arrival order.

Most effects can be told from sums and first or last commands per key.  Carts, wishes and address
books can't: what a command does depends on what the one before left.  These are replayed by user
(wishes: by user and product), each with a small class that applies one command at a time.  Rows
arrive sorted, so a task holds one key's state and one batch of commands.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as bf
from .accounts import ADDRESS_COLUMNS, address_checks
from .lines import LINE_KEY, resolve_options
from .orders import MATCH, match_keys
from .relational import null_safe_join

ARROW = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "timestamp_ntz": pa.timestamp("us")}
RESULT = "part string, seq long, status string, lines long, "
LINE = "user_id long, product_id long, color_id long, size_id long"
CART = "quantity long, amount long, is_checked boolean"


class Cart:
    """A user's cart: lines by product, of which several may have the same options."""

    def __init__(self):
        self.lines = {}

    def step(self, r: dict) -> Iterator[dict]:
        kind, rows = r["kind"], self.lines.get(r["product_id"], [])
        same = [x for x in rows if (x["color_id"], x["size_id"]) == (r["color_id"], r["size_id"])]
        if kind is None:
            self.lines.setdefault(r["product_id"], []).append(r)
        elif kind in ("cart_add", "wish_move"):
            if same:
                line = min(same, key=lambda x: (x["quantity"], x["amount"], x["is_checked"]))
                line["quantity"], line["amount"] = line["quantity"] + r["quantity"], line["amount"] + r["amount"]
            else:
                self.lines.setdefault(r["product_id"], []).append({**r, "is_checked": True})
            yield {"seq": r["seq"], "status": "merged" if same else "added"}
        elif kind == "checkout":
            taken = [x for part in self.lines.values() for x in part if x["is_checked"]]
            self.lines = {p: left for p, part in self.lines.items() if (left := [x for x in part if not x["is_checked"]])}
            yield {"seq": r["seq"], "status": "ok" if taken else "nothing_checked", "lines": len(taken)}
            yield from ({**x, "part": "moved", "seq": r["seq"]} for x in taken)
        elif not rows:
            yield {"seq": r["seq"], "status": "not_in_cart", "lines": 0 if kind == "cart_delete" else None}
        elif kind == "cart_delete":
            left = [x for x in rows if not x["is_checked"]]
            self.lines[r["product_id"]] = left
            yield {"seq": r["seq"], "status": "ok", "lines": len(rows) - len(left)}
        elif r["mode"] not in (0, 1, 2, 3):
            yield {"seq": r["seq"], "status": "invalid_command"}
        elif r["mode"] < 2 and not same:
            yield {"seq": r["seq"], "status": "line_not_found"}
        else:
            for line in same if r["mode"] < 2 else [x for part in self.lines.values() for x in part]:
                line["is_checked"] = r["mode"] in (0, 2)
            yield {"seq": r["seq"], "status": "ok"}

    def left(self) -> Iterator[dict]:
        return (line for part in self.lines.values() for line in part)


class Wish:
    """A user's wish of one product."""

    def __init__(self):
        self.line = None

    def step(self, r: dict) -> Iterator[dict]:
        typed, meant = (r["color_id"], r["size_id"]), (r["res_color_id"], r["res_size_id"])
        if r["kind"] is None:
            self.key, self.line = r, typed
            return
        self.key, held = r, self.line
        if r["kind"] == "wish_move":
            status = "wished" if held == typed else "not_wished"
        elif r["kind"] == "wish_delete":
            status = "not_wished" if held is None else r["option_status"] or "ok"
            if status == "ok" and held == meant:
                self.line = None
        elif r["wished"]:
            status = "already_wished" if held else r["option_status"] or "ok"
            if status == "ok":
                self.line = meant
        else:
            status = r["option_status"] or "ok" if held == meant else "not_wished"
            if status == "ok":
                self.line = None
        yield {**r, "status": status}

    def left(self) -> Iterator[dict]:
        if self.line:
            yield {**self.key, "color_id": self.line[0], "size_id": self.line[1]}


class AddressBook:
    """A user's delivery addresses by number."""

    def __init__(self):
        self.rows = {}

    def step(self, r: dict) -> Iterator[dict]:
        kind, no = r["kind"], r["address_no"]
        if kind is None:
            self.rows[no] = r
            return
        status = "ok" if kind == "address_add" or no in self.rows else "not_found"
        if kind == "address_add":
            no = max(self.rows, default=0) + 1
            self.rows[no] = {**r, "address_no": no, "is_default": not self.rows}
        elif status == "not_found":
            pass
        elif kind == "address_update":
            self.rows[no] = {**r, **{c: self.rows[no][c] for c in ("is_default", "created_at")}}
        elif kind == "address_delete":
            del self.rows[no]
        else:
            for other, row in self.rows.items():
                row["is_default"] = r["make_default"] and other == no
            status = "ok" if r["make_default"] else "cleared"
        yield {"seq": r["seq"], "status": status}

    def left(self) -> Iterator[dict]:
        return iter(self.rows.values())


def replayed(stored: DataFrame, commands: DataFrame, keys: Sequence[str], machine: type, fields: str) -> DataFrame:
    """Apply each key's ``commands`` in ``seq`` order to its ``stored`` rows.

    Returns ``part, seq, status, lines`` and ``fields``: one row of part "outcome" for each command,
    rows of other parts that it brings forth, and the key's last rows as part "left".  Only keys with
    commands take part.
    """
    stored = stored.join(commands.select(*keys).distinct(), list(keys), "left_semi")
    rows = commands.unionByName(stored, allowMissingColumns=True)
    schema = pa.schema([(f.split()[0], ARROW[f.split()[1]]) for f in (RESULT + fields).split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(out: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(out, schema=schema)

        key, state = None, machine()
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if key != (key := tuple(r[k] for k in keys)):
                    out += [{**x, "part": "left", "seq": None} for x in state.left()]
                    state = machine()
                out += [{"part": "outcome", **dict(zip(keys, key)), **x} for x in state.step(r)]
            yield table(out)
        yield table([{**x, "part": "left", "seq": None} for x in state.left()])

    partitions = int(commands.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(partitions, *keys).sortWithinPartitions(*keys, F.col("seq").asc_nulls_first())
    return ordered.mapInArrow(run, RESULT + fields)


def next_rows(table: DataFrame, result: DataFrame, commands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A state table after a replay: rows of keys without commands, and what the replay left."""
    return table.join(commands.select(*keys).distinct(), list(keys), "left_anti").select(*table.columns).unionByName(
        result.filter("part = 'left'").select(*table.columns))


def judged(rows: DataFrame, status, lines=None) -> DataFrame:
    return rows.select("seq", status.alias("status"), F.lit(lines).cast("long").alias("lines"))


def outcomes_of(result: DataFrame) -> DataFrame:
    return result.filter("part = 'outcome'").select("seq", "status", "lines")


# ---- wishes and carts ------------------------------------------------------------------------

def split_wishes(log: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Wish commands that need the stored wish, and outcomes of those that fail without it."""
    r = resolve_options(log.filter(F.col("kind").isin("wish_toggle", "wish_delete", "wish_move")).select(
        "seq", "kind", *LINE_KEY, "wished"), products)
    toggle = F.col("kind") == "wish_toggle"
    fault = F.when(F.col("user_id").isNull() | F.col("product_id").isNull() | (toggle & F.col("wished").isNull()), "invalid_command").when(
        toggle & (F.col("option_status") == "unknown_product"), "unknown_product")
    r = r.withColumn("_fault", fault)
    return r.filter("_fault IS NULL").drop("_fault", "option_level"), judged(r.filter("_fault IS NOT NULL"), F.col("_fault"))


def cart_commands(log: DataFrame, wish_moves: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cart commands that need the cart, and outcomes of those that fail without it.

    ``wish_moves`` are moves of wished lines, with the price of the product (null if unknown).
    """
    own = log.filter(F.col("kind").isin("cart_add", "cart_check", "cart_delete", "checkout")).select(
        "seq", "ts", "kind", *LINE_KEY, "quantity", "mode", "is_paid")
    r = resolve_options(own, products)
    kind = F.col("kind")
    lacks = F.col("user_id").isNull() | F.when(kind == "checkout", F.col("is_paid").isNull()).otherwise(
        F.col("product_id").isNull() | ((kind == "cart_add") & F.col("quantity").isNull()))
    adds = kind == "cart_add"
    r = r.withColumn("_fault", F.when(lacks, "invalid_command").when(adds, F.col("option_status")))
    columns = ["seq", "kind", *LINE_KEY, "quantity", "amount", "mode"]
    live = r.filter("_fault IS NULL").withColumns({
        "color_id": F.when(adds, F.col("res_color_id")).otherwise(F.col("color_id")),
        "size_id": F.when(adds, F.col("res_size_id")).otherwise(F.col("size_id")),
        "amount": F.when(adds, F.col("quantity") * F.col("price"))}).select(*columns)
    moved = wish_moves.filter("price IS NOT NULL").select(
        "seq", F.lit("wish_move").alias("kind"), *LINE_KEY, F.lit(1).cast("long").alias("quantity"), F.col("price").alias("amount"),
        F.lit(None).cast("int").alias("mode"))
    takes = kind.isin("cart_delete", "checkout")
    failed = r.filter("_fault IS NOT NULL").select(
        "seq", F.col("_fault").alias("status"), F.when(takes, 0).cast("long").alias("lines"))
    return live.unionByName(moved), failed.unionByName(judged(wish_moves.filter("price IS NULL"), F.lit("unknown_product")))


# ---- addresses -------------------------------------------------------------------------------

def split_addresses(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Address commands that need the address book, and outcomes of those that fail without it."""
    r = log.filter(F.col("kind").startswith("address_")).select(
        "seq", "kind", F.col("ts").alias("created_at"), *[c for c in ADDRESS_COLUMNS if c not in ("is_default", "created_at")], "make_default")
    writes, names = F.col("kind").isin("address_add", "address_update"), F.col("kind") != "address_add"
    # An edit of an address without a number finds none.
    lacks = F.col("user_id").isNull() | (names & ~writes & F.col("address_no").isNull()) | (
        (F.col("kind") == "address_default") & F.col("make_default").isNull())
    fault = F.when(lacks, "invalid_command").when(writes, F.nullif(bf.classify(address_checks()), F.lit("ok")))
    r = r.withColumn("_fault", fault)
    return r.filter("_fault IS NULL").drop("_fault"), judged(r.filter("_fault IS NOT NULL"), F.col("_fault"))


# ---- reviews ---------------------------------------------------------------------------------

PAIR = ["user_id", "product_id"]


def review_deletes(deletes: DataFrame, posts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Outcomes of deletions, where each takes the pair's stored reviews or those posted since the last one."""
    valid = deletes.filter("user_id IS NOT NULL AND product_id IS NOT NULL")
    events = valid.select("seq", *PAIR, F.lit(0).alias("posted")).unionByName(
        posts.filter("status = 'ok'").select("seq", *PAIR, F.lit(1).alias("posted")))
    by_seq = Window.partitionBy(*PAIR).orderBy("seq")
    events = events.withColumn("total", F.sum("posted").over(by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    before = F.last(F.when(F.col("posted") == 0, F.col("total")), ignorenulls=True).over(by_seq.rowsBetween(Window.unboundedPreceding, -1))
    stored = reviews.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("stored"))
    taken = F.when(F.col("before").isNull(), F.col("total") + F.coalesce("stored", F.lit(0))).otherwise(F.col("total") - F.col("before"))
    found = events.withColumn("before", before).filter("posted = 0").join(stored, PAIR, "left").withColumn("lines", taken.cast("long"))
    return found.select("seq", F.when(F.col("lines") > 0, "ok").otherwise("not_found").alias("status"), "lines").unionByName(
        judged(deletes.filter("user_id IS NULL OR product_id IS NULL"), F.lit("invalid_command"), 0))


def delete_bounds(deletes: DataFrame) -> DataFrame:
    """First and last valid deletion of each user's reviews of a product."""
    return deletes.filter("user_id IS NOT NULL AND product_id IS NOT NULL").groupBy(*PAIR).agg(
        F.min("seq").alias("first_delete"), F.max("seq").alias("last_delete"))


# ---- order cancellations -----------------------------------------------------------------------

def order_cancels(cancels: DataFrame, order_lines: DataFrame, created: DataFrame, products: DataFrame) -> DataFrame:
    """Outcomes of cancellations with their match keys, on stored lines and those ``created`` before each."""
    r = resolve_options(cancels, products).withColumns({
        "match_color_id": F.col("res_color_id"), "match_size_id": F.col("res_size_id")})
    lines = order_lines.select(*LINE_KEY, F.lit(-1).cast("long").alias("seq")).unionByName(created.select(*LINE_KEY, "seq"))
    first = lines.groupBy(*PAIR).agg(F.min("seq").alias("_ordered"))
    keyed = match_keys(lines.join(cancels.select(*PAIR).distinct(), PAIR, "left_semi"), products).groupBy(*MATCH, "seq").agg(
        F.count(F.lit(1)).alias("n"))
    events = keyed.unionByName(r.select(*MATCH, "seq", F.lit(None).cast("long").alias("n")))
    so_far = F.sum("n").over(Window.partitionBy(*MATCH).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    counts = events.withColumn("found", so_far).filter("n IS NULL").select("seq", F.coalesce("found", F.lit(0)).alias("found"))
    status = (F.when(F.col("user_id").isNull() | F.col("product_id").isNull(), "invalid_command")
              .when(F.col("_ordered").isNull() | (F.col("_ordered") > F.col("seq")), "not_ordered")
              .otherwise(F.coalesce("option_status", F.lit("ok"))))
    return r.join(first, PAIR, "left").withColumn("status", status).join(counts, "seq").select(
        "seq", "status", F.when(F.col("status") == "ok", F.col("found")).otherwise(0).cast("long").alias("lines"), *MATCH)


def cancelled_lines(order_lines: DataFrame, cancels: DataFrame, products: DataFrame) -> DataFrame:
    """``order_lines`` (with the ``seq`` that created them, null for stored ones) after all cancellations."""
    last = cancels.filter("status = 'ok'").groupBy(*MATCH).agg(F.max("seq").alias("_last"))
    hit = F.coalesce(F.col("_last") > F.coalesce("seq", F.lit(-1)), F.lit(False))
    return null_safe_join(match_keys(order_lines, products), last, MATCH, "left").withColumn(
        "is_deleted", F.col("is_deleted") | hit).select(*[c for c in order_lines.columns if c != "seq"])
