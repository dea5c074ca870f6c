"""A Merkle manifest of a dataset: one root digest that any row can be checked against.

The rows of each group are leaves in the order of their ids.  A leaf's place comes from a compressed
bitmap of the group's ids: 64 ids share a word, only words that hold an id are kept, and counts of
the ids in smaller words, level by level, turn a bit into a rank.  So no rows are sorted, and a large
group is spread over many tasks.  Places name slots; 1,024 neighbouring slots are reduced at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.relational import global_rank
from .storage import stored

# Levels of the tree that are reduced in one step, and the nodes which they join.
SLOT_LEVELS = 10
SLOTS = 1 << SLOT_LEVELS
# A step of a proof is the text hashed at one level, with this mark where the node below stands.
MARK = "*"


def row_digest(columns: Sequence[str]) -> Column:
    """Hex SHA-256 of the columns' values in a row, each preceded by its length in bytes; "-" for null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def group_key(group_col: str) -> Column:
    """A key of each group that is never null and sorts by its value's UTF-8 bytes, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))


def counted_before(nodes: DataFrame) -> DataFrame:
    """For nodes ``tree, node, held``: how many ids smaller nodes of the same tree hold, as ``before``."""
    up_to = Window.orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    most = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    if (most or 0) <= SLOTS:
        return nodes.select("tree", "node", F.coalesce(F.sum("held").over(
            up_to.partitionBy("tree")), F.lit(0)).alias("before"))
    parts = nodes.withColumn("part", F.shiftright("node", SLOT_LEVELS))
    above = counted_before(stored(parts.groupBy("tree", F.col("part").alias("node")).agg(F.sum("held").alias("held")), "id-counts"))
    inner = parts.select("tree", "node", "part", F.coalesce(F.sum("held").over(
        up_to.partitionBy("tree", "part")), F.lit(0)).alias("inner"))
    return inner.join(above.select("tree", F.col("node").alias("part"), "before"), ["tree", "part"]).select(
        "tree", "node", (F.col("before") + F.col("inner")).alias("before"))


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """``tree, place, size, id, digest``: leaves ``tree, id, digest`` with their rank and their tree's size."""
    words = stored(leaves.groupBy("tree", F.shiftright("id", 6).alias("node")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(id & 63))")).alias("bits"),
        F.collect_list(F.struct("id", "digest")).alias("leaves")), "id-bitmap")
    counts = words.select("tree", "node", F.bit_count("bits").cast("long").alias("held"))
    sizes = counts.groupBy("tree").agg(F.sum("held").alias("size"))
    below = F.expr("bit_count(bits & ~shiftleft(-1L, int(leaf.id & 63)))")
    return words.join(counted_before(counts), ["tree", "node"]).join(sizes, "tree").select(
        "tree", "before", "size", "bits", F.explode("leaves").alias("leaf")).select(
        "tree", (F.col("before") + below).alias("place"), "size", "leaf.id", "leaf.digest")


def reduce_slots(part: pd.DataFrame) -> pd.DataFrame:
    """Join up to ``SLOTS`` neighbouring nodes of a tree to one, and list each node's steps on the way."""
    size, at = int(part["size"].iat[0]), part["place"].to_numpy() % SLOTS
    nodes = np.empty(len(part), object)
    nodes[at] = part["digest"].to_numpy()
    steps = []
    for _ in range(min(SLOT_LEVELS, (size - 1).bit_length())):
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        texts = np.array([text for run in runs for text in
                          ([MARK + run[1], run[0] + MARK] if len(run) > 1 else [MARK])], object)
        steps.append(texts[at])
        nodes = np.array([hashlib.sha256("".join(run).encode()).hexdigest() for run in runs], object)
        at = at // 2
    return part.assign(path=[list(path) for path in zip(*steps)] if steps else [[]] * len(part), top=nodes[0])


def grown(nodes: DataFrame) -> DataFrame:
    """Nodes ``tree, place, size, digest, …`` with their tree's root ``top`` and their ``path`` to it."""
    nodes = nodes.withColumn("block", F.shiftright("place", SLOT_LEVELS))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    part = stored(nodes.groupBy("tree", "block").applyInPandas(reduce_slots, f"{fields}, path array<string>, top string"), "tree-nodes")
    above = part.filter((F.col("place") % SLOTS == 0) & (F.col("size") > SLOTS)).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / SLOTS).alias("size"), F.col("top").alias("digest"))
    if above.isEmpty():
        return part.drop("block")
    above = grown(above).select("tree", F.col("place").alias("block"), F.col("path").alias("more"), F.col("top").alias("root"))
    return part.join(above, ["tree", "block"], "left").withColumns({
        "path": F.concat("path", F.coalesce("more", F.array().cast("array<string>"))),
        "top": F.coalesce("root", "top")}).drop("block", "more", "root")


def manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """``id, tree, leaf, subroot, root, path`` for each id of each group.

    A leaf is the digest of the row's ``columns``.  Per group, leaves stand by id; two neighbours at
    a time are hashed to one node, a last one alone by itself, until the group's subroot is left.
    Subroots, by group with null first, are joined to the root in the same way.  ``path`` holds what
    is hashed at each level, with ``*`` in place of the node below.

    Ids are whole numbers.  Rows with a null id have no place and are left out.  Of rows that share
    group and id the smallest digest is the leaf, so of different ones only that one can be verified.
    """
    leaves = docs.filter(F.col(id_col).isNotNull()).select(
        group_key(group_col).alias("tree"), F.col(id_col).cast("long").alias("id"), row_digest(columns).alias("digest"))
    trees = grown(placed_leaves(leaves.groupBy("tree", "id").agg(F.min("digest").alias("digest"))))
    subroots = stored(trees.filter("place = 0").select(F.col("tree").alias("of"), F.col("top").alias("digest")), "subroots")
    ranked = global_rank(subroots, [F.col("of")], "place")
    whole = grown(ranked.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), F.lit(subroots.count()).cast(
        "long").alias("size"), "digest", "of")).select("of", F.col("top").alias("root"), F.col("path").alias("more"))
    return trees.join(whole, trees["tree"] == whole["of"]).select(
        "id", "tree", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "more").alias("path"))


def proof_digest(path: Column) -> Column:
    """Hex SHA-256 of all siblings on a path."""
    return F.sha2(F.translate(F.array_join(path, ""), MARK, ""), 256)


def verified_rows(docs: DataFrame, known: DataFrame, columns: Sequence[str], id_col: str = "doc_id",
                  group_col: str = "lang") -> DataFrame:
    """Check each row of ``docs`` against the manifest ``known``, which was made with the same columns.

    Returns the id, the manifest's ``leaf, subroot, root, path``, the root that the row as it is now
    leads to (``folded_root``), and whether that is the manifest's (``verified``).  Rows that the
    manifest lacks, those with a null id among them, have nulls there and are not verified.
    """
    rows = docs.select(F.col(id_col), F.col(id_col).cast("long").alias("__id"), group_key(group_col).alias("__tree"),
                       row_digest(columns).alias("__now"))
    found = rows.join(known, (rows["__id"] == known["id"]) & (rows["__tree"] == known["tree"]), "left")
    folded = F.aggregate("path", F.col("__now"), lambda node, step: F.sha2(F.replace(step, F.lit(MARK), node), 256))
    return found.withColumn("folded_root", folded).select(
        rows[id_col], "leaf", "subroot", "root", "path", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
