"""Approximate nearest neighbours by inner product, on robust-pruned directed graphs.

Vectors are dealt into shards of bounded size.  In each, greedy searches propose neighbours for
every vector and relaxed pruning keeps edges that lead in different directions.  A query's beam
search walks the graph of every shard.  A task walks many of them and merges what it finds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .storage import stored
from .vectors import common_length, finite_vectors

SHARD_VECTORS = 2_000
# Shards that one task searches for a block of queries, to return only the best of all of them.
SHARDS_AT_ONCE = 50
QUERY_BLOCK, MIN_BLOCK = 4_000, 100
DEGREE, BUILD_BEAM, SEARCH_BEAM = 32, 64, 96
# An edge is dropped if a kept one comes this much closer to its end.
RELAXATION = 1.2
SEARCHED_AT_ONCE, EXPANDED_AT_ONCE = 500, 4


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> np.ndarray:
    """The ``beam`` nearest points that a greedy walk from ``start`` finds for each query; -1 pads.

    ``points`` have a last row that stands for no point, at which missing edges (-1) lead.
    """
    found, lengths = np.empty((len(queries), beam), np.int64), norms(points)
    for at in range(0, len(queries), SEARCHED_AT_ONCE):
        query = queries[at:at + SEARCHED_AT_ONCE]
        line = np.arange(len(query))[:, None]
        seen = np.zeros((len(query), len(points)), bool)
        seen[:, [start, -1]] = True
        ids = np.full((len(query), beam), -1)
        far = np.full((len(query), beam), np.inf, np.float32)
        ids[:, 0], far[:, 0] = start, ((query - points[start]) ** 2).sum(axis=1)
        open_ = ids >= 0
        while open_.any():
            best = np.argsort(np.where(open_, far, np.inf), axis=1, kind="stable")[:, :EXPANDED_AT_ONCE]
            source = np.where(open_[line, best], ids[line, best], -1)
            open_[line, best] = False
            near = np.where(source[:, :, None] >= 0, graph[source], -1).reshape(len(query), -1)
            near.sort(axis=1)
            new = ~seen[line, near]
            new[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[line, near] = True
            near = np.where(new, near, -1)
            gap = (points[near] @ query[:, :, None])[:, :, 0]
            gap = np.where(new, lengths[near] - 2 * gap + norms(query)[:, None], np.inf)
            ids, far = np.hstack((ids, near)), np.hstack((far, gap.astype(np.float32)))
            open_ = np.hstack((open_, new))
            keep = np.argpartition(far, beam - 1, axis=1)[:, :beam]
            ids, far, open_ = ids[line, keep], far[line, keep], open_[line, keep]
        found[at:at + len(query)] = ids
    return found


def norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", points, points)


def pruned(points: np.ndarray, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Out of each node's proposed neighbours, nearest first, those that no kept one stands before."""
    if len(nodes) > SEARCHED_AT_ONCE:
        parts = range(0, len(nodes), SEARCHED_AT_ONCE)
        return np.vstack([pruned(points, nodes[i:i + SEARCHED_AT_ONCE], proposed[i:i + SEARCHED_AT_ONCE]) for i in parts])
    proposed = np.where(proposed == nodes[:, None], -1, np.sort(proposed, axis=1))
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    line = np.arange(len(nodes))
    ends = points[proposed] - points[nodes][:, None]
    gap = (ends ** 2).sum(axis=2)
    between = gap[:, :, None] + gap[:, None] - 2 * (ends @ ends.transpose(0, 2, 1))
    left, kept = np.where(proposed >= 0, gap, np.inf), np.full((len(nodes), DEGREE), -1)
    for k in range(DEGREE):
        best = left.argmin(axis=1)
        some = np.isfinite(left[line, best])
        if not some.any():
            break
        kept[:, k] = np.where(some, proposed[line, best], -1)
        left[(between[line, best] * RELAXATION ** 2 <= gap) & some[:, None]] = np.inf
        left[line, best] = np.inf
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Out-neighbours of every point (-1 pads) and the point where searches start."""
    n = len(points) - 1
    random = np.random.Generator(np.random.PCG64(n))
    graph = np.full((n + 1, DEGREE), -1)
    graph[:n, :DEGREE // 2] = random.integers(0, n, (n, DEGREE // 2))
    start = int(((points[:n] - points[:n].mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = random.permutation(n)
    for at in range(0, n, SEARCHED_AT_ONCE):
        nodes = order[at:at + SEARCHED_AT_ONCE]
        near = beam_search(points, graph, start, points[nodes], BUILD_BEAM)
        graph[nodes] = pruned(points, nodes, np.hstack((near, graph[nodes])))
        # Each edge is also proposed backwards; a node takes the nearest that come its way.
        back, to = graph[nodes].ravel(), np.repeat(nodes, DEGREE)
        back, to = back[graph[nodes].ravel() >= 0], to[graph[nodes].ravel() >= 0]
        sort = np.lexsort((((points[back] - points[to]) ** 2).sum(axis=1), back))
        back, to = back[sort], to[sort]
        place = np.arange(len(back)) - np.searchsorted(back, back)
        ends, line = np.unique(back, return_inverse=True)
        offered = np.full((len(ends), DEGREE), -1)
        offered[line[place < DEGREE], place[place < DEGREE]] = to[place < DEGREE]
        both = -np.sort(-np.hstack((graph[ends], offered)), axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        full = (both >= 0).sum(axis=1) > DEGREE
        graph[ends[~full]] = -np.sort(-both[~full], axis=1)[:, :DEGREE]
        graph[ends[full]] = pruned(points, ends[full], both[full])
    return graph, start


def as_points(vectors: pd.Series, queries: bool = False) -> np.ndarray:
    """Points whose nearness by distance is that of the vectors by inner product.

    One more dimension brings all vectors to the same length; queries have 0 there.
    """
    points = np.stack(vectors.to_list()).astype(np.float32)
    length = norms(points)
    more = np.zeros(len(points)) if queries else np.sqrt(np.maximum(length.max() - length, 0))
    return np.column_stack((points, more)).astype(np.float32)


def search_shard(shard: pd.DataFrame, asked: pd.DataFrame, beam: int) -> pd.DataFrame:
    """Points of one shard that the walks of all asked vectors find, with their scores."""
    shard = shard.sort_values("place", ignore_index=True)
    points = as_points(shard.v)
    points = np.vstack((points, np.zeros_like(points[:1])))
    graph = np.vstack((np.stack(shard.edges.to_list()), np.full((1, DEGREE), -1)))
    found = beam_search(points, graph, int(shard.start[0]), as_points(asked.q, True), beam)
    exact, q = np.stack(shard.v.to_list()).astype(float), np.stack(asked.q.to_list()).astype(float)
    line, place = np.nonzero(found >= 0)
    end = found[line, place]
    return pd.DataFrame({"query_id": asked.query_id.to_numpy()[line], "point": shard.point.to_numpy()[end],
                         "score": np.einsum("nd,nd->n", exact[end], q[line])})


def nearest(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest other vectors of each query row: ``query_id, rank, vec_id, score``.

    ``score`` is the inner product in double precision; ties go to the smaller id.  Vectors that are
    null, zero or hold null or non-finite components take no part, nor do those of another length than
    most, and rows with a null id.  Equal vectors are one point of the index, so copies don't crowd it.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v")).filter(
        finite_vectors("v") & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull())
    rows = stored(rows.dropDuplicates(["vec_id"]), "vectors")
    rows = rows.filter(F.size("v") == common_length(rows, "v"))
    # A query can have k copies besides itself at most among its nearest.
    copies = rows.select("vec_id", "v", F.row_number().over(Window.partitionBy("v").orderBy("vec_id")).alias("n")).filter(
        F.col("n") <= k + 1)
    copies = stored(copies.withColumn("point", F.first("vec_id").over(Window.partitionBy("v").orderBy("vec_id"))), "copies")
    points = copies.filter("n = 1").select("point", "v")
    shards = max(1, -(-points.count() // shard_vectors))
    queries = rows.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    asked = queries.count()
    # Enough blocks to use all cores, even if the queries are few.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, min(cores, asked // MIN_BLOCK), -(-asked // QUERY_BLOCK))

    def index(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("point", ignore_index=True)
        all_points = as_points(group.v)
        graph, start = build_graph(np.vstack((all_points, np.zeros_like(all_points[:1]))))
        return group.assign(place=np.arange(len(group)), start=start, edges=list(graph[:-1].astype(np.int32)))

    dealt = points.withColumn("shard", F.pmod(F.xxhash64("point"), F.lit(shards)).cast("int"))
    graphs = stored(dealt.groupBy("shard").applyInPandas(
        index, "point long, v array<float>, shard int, place int, start int, edges array<int>"), "graphs")

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        best = pd.DataFrame({"query_id": [], "point": [], "score": []})
        for _, shard in held.groupby("shard") if len(asked) else ():
            found = search_shard(shard, asked, max(SEARCH_BEAM, 2 * k))
            best = (pd.concat((best, found)) if len(best) else found).sort_values(
                ["query_id", "score", "point"], ascending=[True, False, True]).groupby("query_id").head(k + 1)
        return best

    bundles = -(-shards // SHARDS_AT_ONCE)
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    asked = queries.select("query_id", "q", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle"))
    held = graphs.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))),
                               "bundle": (F.col("shard") % bundles).cast("int")})
    found = held.groupBy("bundle", "block").cogroup(asked.groupBy("bundle", "block")).applyInPandas(
        search, "query_id long, point long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "point"))).filter(
        F.col("n") <= k + 1)
    return best.join(copies.select("point", "vec_id"), "point").filter("vec_id <> query_id").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embeddings_nearest(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of every twentieth vector of ``embeddings`` among all others."""
    return nearest(spark.read.parquet(table_path(root, "embeddings")), F.col("vec_id") % 20 == 0)
