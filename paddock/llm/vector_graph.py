"""Nearest neighbours by inner product, over robust-pruned graphs.

Distinct vectors are dealt into shards. In each shard greedy searches over the graph so
far propose neighbours for every vector, and relaxed distance pruning keeps those that lead
in different directions. A beam search then finds each query's neighbours in each shard, and
the best over all shards are ranked by their exact scores. Graphs are files in the shared
folder, so a search task loads one graph and a block of queries, whatever their numbers.
"""

from __future__ import annotations

import io
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch, join_small, open_folder

SHARD = 8192  # vectors in the smallest graphs, on average
SHARD_BYTES = 1 << 28  # memory of the largest ones, which take a task some quarter of an hour
DEGREE, BEAM, RELAX = 32, 64, 1.2
BATCH = 512
EXPAND = 4  # nodes that each step of a search opens


def beam_search(vectors: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the ``beam`` nodes with the largest inner products found, and these; -1 where there are fewer."""
    n = len(queries)
    line = np.arange(n)[:, None]
    ids = np.full((n, beam), -1)
    near = np.full((n, beam), -np.inf, dtype=np.float32)
    start = entries[:beam]
    ids[:, :len(start)], near[:, :len(start)] = start, queries @ vectors[start].T
    closed = ids < 0
    while not closed.all():
        todo = np.argsort(np.where(closed, np.inf, -near), axis=1, kind="stable")[:, :EXPAND]
        fresh = ~closed[line, todo]
        closed[line, todo] = True
        found = np.where(fresh[:, :, None], edges[ids[line, todo]], -1).reshape(n, -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[(found[:, :, None] == ids[:, None, :]).any(axis=2)] = -1
        scores = np.where(found < 0, -np.inf, np.einsum("qd,qkd->qk", queries, vectors[found]))
        every, scores = np.concatenate([ids, found], axis=1), np.concatenate([near, scores], axis=1)
        done = np.concatenate([closed, found < 0], axis=1)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        ids, near, closed = every[line, best], scores[line, best], done[line, best]
    return ids, near


def robust_prune(points: np.ndarray, vectors: np.ndarray, candidates: np.ndarray, own: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each point: a candidate goes if a kept one is ``relax`` times nearer to it than the point is.

    All vectors have the same length, so distances follow from inner products.
    """
    n, k = candidates.shape
    square = float(vectors[0] @ vectors[0])
    there = vectors[candidates]
    far = np.where((candidates < 0) | (candidates == own[:, None]), np.inf, np.maximum(2 * (square - np.einsum("qd,qkd->qk", points, there)), 0))
    order = np.argsort(far, axis=1, kind="stable")
    line = np.arange(n)[:, None]
    candidates, far, there = candidates[line, order], far[line, order], there[line, order]
    between = np.maximum(2 * (square - there @ there.transpose(0, 2, 1)), 0)
    alive, kept, count = np.isfinite(far), np.full((n, degree), -1), np.zeros(n, dtype=int)
    for j in range(k):
        take = np.flatnonzero(alive[:, j] & (count < degree))
        kept[take, count[take]] = candidates[take, j]
        count[take] += 1
        alive[take] &= relax ** 2 * between[take, j] > far[take]
    return kept


def build_graph(vectors: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Edges of each vector (-1 where there are fewer) and the nodes at which searches enter."""
    norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
    # One more coordinate brings all vectors to the same length; then the nearest has the largest inner product.
    level = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))]).astype(np.float32)
    rng, n = np.random.default_rng(seed), len(vectors)
    edges = np.full((n, DEGREE), -1)
    entries = np.unique(np.append(np.argmax(level @ level.mean(axis=0)), rng.choice(n, min(n, 8), replace=False)))
    order = rng.permutation(n)
    edges[:, :4] = rng.integers(0, n, (n, 4))
    for relax in (1.0, RELAX):
        for at in range(0, n, BATCH):
            own = order[at:at + BATCH]
            ids, _ = beam_search(level, edges, entries, level[own], BEAM)
            edges[own] = robust_prune(level[own], level, np.concatenate([ids, edges[own]], axis=1), own, DEGREE, relax)
            target = edges[own].ravel()
            source = np.repeat(own, DEGREE)[target >= 0]
            target = target[target >= 0]
            by = np.argsort(target, kind="stable")
            target, source = target[by], source[by]
            nodes, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(nodes), min(int(count.max()), DEGREE)), -1)
            nth = np.arange(len(target)) - np.repeat(first, count)
            fits = nth < back.shape[1]
            back[np.repeat(np.arange(len(nodes)), count)[fits], nth[fits]] = source[fits]
            for part in range(0, len(nodes), BATCH):
                some = nodes[part:part + BATCH]
                both = np.sort(np.concatenate([edges[some], back[part:part + BATCH]], axis=1), axis=1)
                both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
                edges[some] = robust_prune(level[some], level, both, some, DEGREE, relax)
    return edges, entries


def shard_size(rows: int, dimension: int) -> int:
    """Vectors in a graph. It grows with the root of ``rows``, up to what a task can hold, so that queries don't meet ever more small graphs."""
    return min(max(SHARD, int(32 * rows ** 0.5)), SHARD_BYTES // (12 * dimension + 16 * DEGREE))


def nearest(vectors: DataFrame, wanted: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows of each row that meets ``wanted``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` holds ``vec_id`` and ``embedding``, all of one length. Null vectors, zero vectors and vectors
    with a null or non-finite component take no part, nor do rows without an id. Ties go to the smaller
    ``vec_id``. Rows with the query's own id are not its neighbours. Of equal vectors the ``k + 1``
    smallest ids are kept, which no result can exceed.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "vectors")
    usable = F.expr("""vec_id is not null and exists(embedding, x -> x != 0)
        and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('Infinity'))""")
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.xxhash64("embedding").alias("key"))
    nth = F.dense_rank().over(Window.partitionBy("key").orderBy("vec_id"))
    distinct = scratch.keep("distinct", rows.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("key").agg(
        F.first("embedding").alias("embedding"), F.array_sort(F.collect_set("vec_id")).alias("ids")))
    rows_held, dimension = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    shards = max(1, -(-rows_held // shard_size(rows_held, dimension)))
    folder = scratch.folder("graphs")

    def build(shard: tuple, own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("key")
        points = np.stack(own["embedding"].to_numpy()).astype(np.float32)
        edges, entries = build_graph(points)
        files, path = open_folder(folder)
        name = f"{path}/graph-{shard[0]}-{uuid.uuid4().hex[:12]}.npz"
        data = io.BytesIO()
        np.savez(data, vectors=points, edges=edges.astype(np.int32), entries=entries, keys=own["key"].to_numpy())
        with files.open_output_stream(name) as out:
            out.write(data.getvalue())
        return pd.DataFrame({"shard": [shard[0]], "graph": [name]})

    dealt = distinct.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
    graphs = scratch.keep("graphs-list", dealt.groupBy("shard").applyInPandas(build, "shard int, graph string"))

    queries = scratch.keep("queries", rows.where(wanted).select("vec_id", "key"))
    asked = queries.select("key").distinct().join(distinct.select("key", "embedding"), "key")
    blocks = max(1, -(-queries.count() // (4 * BATCH)))

    def search(_: tuple, own: pd.DataFrame) -> pd.DataFrame:
        files = open_folder(folder)[0]
        with files.open_input_stream(own["graph"].iloc[0]) as file:
            graph = np.load(io.BytesIO(file.read()))
        points, edges, entries, keys = (graph[x] for x in ("vectors", "edges", "entries", "keys"))
        exact, found = points.astype(np.float64), []
        for at in range(0, len(own), BATCH):
            part = own.iloc[at:at + BATCH]
            asked = np.stack(part["embedding"].to_numpy())
            ids = beam_search(points, edges, entries, asked.astype(np.float32), max(BEAM, 2 * k))[0][:, :k + 1]
            scores = np.einsum("qd,qkd->qk", asked.astype(np.float64), exact[ids])
            there = ids >= 0
            found.append(pd.DataFrame({"query": np.repeat(part["key"].to_numpy(), there.sum(axis=1)), "key": keys[ids[there]], "score": scores[there]}))
        return pd.concat(found)

    hits = (asked.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(F.broadcast(graphs), "shard")
            .groupBy("shard", "block").applyInPandas(search, "query long, key long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    top = hits.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1).drop("nth")
    found = (top.join(distinct.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("vec_id"))
             .join(queries.select(F.col("vec_id").alias("query_id"), F.col("key").alias("query")), "query").where("vec_id != query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id % 20 = 0")
