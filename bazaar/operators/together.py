"""Products that the same customers buy.

While all customers have few products, each adds one to the count of each two of them.  With very many
in some baskets, that would be far more pairs than the table has rows.  Then the products are dealt
into blocks, and each task counts the common buyers of two blocks and keeps only the best of each
product: a purchase is copied once for each block at most, and pairs never leave their task.  Products
that exactly the same customers bought form a class and are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# If a customer has more products than this, products are compared by blocks.
BASKET_PRODUCTS = 100
# Blocks of products; more are made only where one would hold more purchases than a task should.
BLOCKS, BLOCK_PURCHASES = 12, 8_000_000
# Pairs of products that a task counts at a time.
PAIRS_AT_ONCE = 4_000_000


def best_partners(items: pa.ListArray, others: pa.ListArray, keep: int) -> Iterator[pa.RecordBatch]:
    """``class, other, buyers``: for each of ``items`` the ``keep`` of ``others`` that share most rows with it.

    Each row holds what one customer bought.  Ties go to the smaller id.
    """
    size = others.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.cumsum(size) - size
    names, other = np.unique(others.flatten().to_numpy(), return_inverse=True)
    item = items.flatten().to_numpy()
    row = np.repeat(np.arange(len(items)), items.value_lengths().to_numpy(zero_copy_only=False))
    order = np.argsort(item, kind="stable")
    item, row = item[order], row[order]
    ids, first, code = np.unique(item, return_index=True, return_inverse=True)
    # Pairs before each item's own; an item alone has no more than there are purchases in the other block.
    before = np.concatenate(([0], np.cumsum(size[row])))[np.append(first, len(item))]
    at = 0
    while at < len(ids):
        end = max(at + 1, int(np.searchsorted(before, before[at] + PAIRS_AT_ONCE, "right")) - 1)
        part = slice(first[at], first[end] if end < len(ids) else len(item))
        n = size[row[part]]
        place = np.arange(n.sum()) + np.repeat(start[row[part]] - (np.cumsum(n) - n), n)
        pair, buyers = np.unique(np.repeat(code[part], n) * len(names) + other[place], return_counts=True)
        left, right = np.divmod(pair, len(names))
        # Most pairs have one common buyer; they can't be among the best of an item that has enough others.
        use = ids[left] != names[right]
        often = np.bincount(left[use & (buyers > 1)], minlength=end)
        use &= (buyers > 1) | (often < keep)[left]
        left, right, buyers = left[use], right[use], buyers[use]
        # Pairs stand in order of ids, so a stable sort lets ties go to the smaller one.
        best = np.argsort((left + 1) * (len(size) + 1) - buyers, kind="stable")
        best = best[np.arange(len(left)) - np.searchsorted(left, left) < keep]
        yield pa.RecordBatch.from_arrays([pa.array(ids[left[best]]), pa.array(names[right[best]]), pa.array(buyers[best])],
                                         ["class", "other", "buyers"])
        at = end


def block_pairs(bought: DataFrame, blocks: int) -> DataFrame:
    """``x, y, items, others``: what each customer bought of each two blocks, from ``user_id, class``."""
    block = F.pmod(F.xxhash64("class"), F.lit(blocks)).cast("int")
    lists = bought.repartition("user_id").groupBy("user_id", block.alias("x")).agg(F.collect_list("class").alias("items")).groupBy(
        "user_id").agg(F.collect_list(F.struct("x", "items")).alias("lists"))
    both = lists.select("lists", F.explode("lists").alias("a")).select(
        "a", F.explode(F.filter("lists", lambda b: b["x"] >= F.col("a.x"))).alias("b"))
    # A product alone in its block has no partner there.
    return both.filter("a.x < b.x OR size(a.items) > 1").select(
        "a.x", F.col("b.x").alias("y"), "a.items", F.col("b.items").alias("others"))


def best_of_classes(bought: DataFrame, blocks: int, keep: int) -> DataFrame:
    """``class, other, buyers``: the ``keep`` other classes that most buyers of each class bought."""

    def compare(rows: pa.Table) -> pa.Table:
        items, others = (pa.concat_arrays(rows[c].chunks) for c in ("items", "others"))
        found = list(best_partners(items, others, keep))
        if rows["x"][0] != rows["y"][0]:
            found += best_partners(others, items, keep)
        return pa.Table.from_batches(found)

    # Few bytes make much work here, so each two blocks get a task of their own.
    found = block_pairs(bought, blocks).repartition(blocks * blocks, "x", "y").groupBy("x", "y").applyInArrow(
        compare, "class long, other long, buyers long")
    return first_of(found, "class", "other", keep).drop("rank")


def first_of(found: DataFrame, key: str, other: str, keep: int) -> DataFrame:
    """The ``keep`` rows of each key with the most buyers, with their ``rank``; ties go to the smaller other id."""
    order = Window.partitionBy(key).orderBy(F.desc("buyers"), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def bought_together(purchases: DataFrame, k: int = 5, basket: int = BASKET_PRODUCTS) -> DataFrame:
    """``product_id, rank, other_product_id, buyers`` from different pairs ``user_id, product_id``.

    Each product's ``k`` others with the most common buyers; ties go to the smaller id.
    """
    columns = "product_id", "rank", "other_product_id", "buyers"
    bought = purchases.select("user_id", "product_id").dropna()
    largest, total = bought.groupBy("user_id").count().agg(F.max("count"), F.sum("count")).first()
    if (largest or 0) <= basket:
        pairs = bought.join(bought.select("user_id", F.col("product_id").alias("other_product_id")), "user_id").filter(
            "product_id <> other_product_id").groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("buyers"))
        return first_of(pairs, "product_id", "other_product_id", k).select(*columns)

    # Two fingerprints and the number of buyers tell their sets apart.
    prints = [F.bit_xor(F.xxhash64("user_id", F.lit(seed))).alias(f"print_{seed}") for seed in (1, 2)]
    sets = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"), *prints)
    same = Window.partitionBy("buyers", "print_1", "print_2").orderBy("product_id")
    # A class is named after its first product.
    products = sets.select("product_id", "buyers", F.first("product_id").over(same).alias("class"),
                           F.row_number().over(same).alias("nth")).checkpoint()
    of_classes = bought.join(products.filter("nth = 1").select("product_id"), "product_id").select("user_id", F.col("product_id").alias("class"))
    partners = best_of_classes(of_classes, max(BLOCKS, -(-total // BLOCK_PURCHASES)), k + 1).unionByName(
        products.filter("nth = 2").select("class", F.col("class").alias("other"), "buyers"))
    members = products.filter(F.col("nth") <= k + 1).select(F.col("class").alias("other"), F.col("product_id").alias("other_product_id"))
    best = first_of(partners.join(members, "other"), "class", "other_product_id", k + 1).select("class", "other_product_id", "buyers")
    found = products.select("product_id", "class").join(best, "class").filter("product_id <> other_product_id")
    return first_of(found, "product_id", "other_product_id", k).select(*columns)
