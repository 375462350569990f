"""Approximate nearest neighbours by inner product, over pruned graphs of bounded shards.

Rows are dealt to shards of bounded size, each with vectors of nearly one length: among these, the
largest products belong to the nearest directions.  Each shard gets a directed graph.  Points
enter it in growing batches: a greedy search proposes neighbours, and robust pruning keeps
those that no kept neighbour is much nearer to, which leaves edges in all directions.  A query
walks every shard's graph with a beam, and the best of all shards are merged.

Inner products become distances by one extra coordinate that gives all vectors of a shard equal
length.  It is counted from that length, so a very long vector takes no digits from the others,
and queries compare plain products.  Equal vectors are one point of the graph, with the list of their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed

DEGREE, BUILD_BEAM, SLACK = 32, 64, 1.2
STARTS, EXPANDED, LARGEST_BATCH = 32, 4, 512
# Vectors of a shard differ in length by less than a factor of 2 ** (1 / BANDS).
BANDS = 4


def _distances(points: np.ndarray, squares: np.ndarray, near: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances from each row of ``to`` to its row of point numbers, less the square of the former; infinite for -1."""
    products = np.matmul(points[near], to[:, :, None])[:, :, 0]
    return np.where(near < 0, np.inf, squares[near] - 2 * products)


def beam_search(points: np.ndarray, squares: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, width: int) -> np.ndarray:
    """For each query the ``width`` nearest points met (-1 where fewer), nearest first; with zeros as ``squares``, those of the largest products."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(points)), bool)
    near = np.tile(starts, (len(queries), 1))
    seen[rows, near] = True
    dist, done = _distances(points, squares, near, queries), np.zeros(near.shape, bool)
    while True:
        order = np.argsort(dist, axis=1, kind="stable")[:, :width]
        near, dist, done = near[rows, order], dist[rows, order], done[rows, order]
        waiting = np.where(done | (near < 0), np.inf, dist)
        chosen = np.argsort(waiting, axis=1, kind="stable")[:, :EXPANDED]
        live = np.isfinite(waiting[rows, chosen])
        if not live.any():
            return near
        done[rows, chosen] = True
        found = np.where(live[:, :, None], edges[near[rows, chosen]], -1).reshape(len(queries), -1)
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found = np.where(seen[rows, found], -1, found)
        at, column = np.nonzero(found >= 0)
        seen[at, found[at, column]] = True
        near, dist, done = np.hstack([near, found]), np.hstack([dist, _distances(points, squares, found, queries)]), np.hstack([done, np.zeros(found.shape, bool)])


def robust_prune(points: np.ndarray, squares: np.ndarray, of: np.ndarray, near: np.ndarray) -> np.ndarray:
    """At most DEGREE diverse neighbours for each point of ``of`` among its row of candidates."""
    if len(of) > LARGEST_BATCH:
        return np.vstack([robust_prune(points, squares, of[i : i + LARGEST_BATCH], near[i : i + LARGEST_BATCH]) for i in range(0, len(of), LARGEST_BATCH)])
    rows = np.arange(len(of))
    near = np.where(near == of[:, None], -1, near)
    dist = _distances(points, squares, near, points[of]) + squares[of, None]
    candidates = points[near]
    between = squares[near][:, :, None] + squares[near][:, None, :] - 2 * np.matmul(candidates, candidates.transpose(0, 2, 1))
    kept = np.full((len(of), DEGREE), -1, np.int32)
    for k in range(DEGREE):
        first = np.argmin(dist, axis=1)
        live = np.isfinite(dist[rows, first])
        if not live.any():
            break
        kept[:, k] = np.where(live, near[rows, first], -1)
        dist[SLACK**2 * between[rows, first] <= dist] = np.inf
        dist[rows, first] = np.inf
    return kept


def build_graph(points: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(edges, starts): a row of neighbours for each point, and where searches begin."""
    order = np.random.default_rng(seed).permutation(len(points)).astype(np.int32)
    edges, squares = np.full((len(points), DEGREE), -1, np.int32), (points**2).sum(1)
    starts = order[:STARTS]
    edges[starts] = robust_prune(points, squares, starts, np.tile(starts, (len(starts), 1)))
    at = len(starts)
    while at < len(order):
        new = order[at : at + min(at, LARGEST_BATCH)]
        edges[new] = robust_prune(points, squares, new, beam_search(points, squares, edges, starts, points[new], BUILD_BEAM))
        sources, targets = np.repeat(new, DEGREE), edges[new].ravel()
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        while len(targets):  # each target takes up to DEGREE new neighbours a turn
            by = np.argsort(targets, kind="stable")
            sources, targets = sources[by], targets[by]
            nodes, first, of = np.unique(targets, return_index=True, return_inverse=True)
            turn = np.arange(len(targets)) - first[of]
            now = turn < DEGREE
            offered = np.full((len(nodes), DEGREE), -1, np.int32)
            offered[of[now], turn[now]] = sources[now]
            edges[nodes] = robust_prune(points, squares, nodes, np.hstack([edges[nodes], offered]))
            sources, targets = sources[~now], targets[~now]
        at += len(new)
    return edges, starts


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id", kind="stable")
    vectors, of = np.unique(np.stack(rows["vector"]).astype(np.float64), axis=0, return_inverse=True)
    by = np.argsort(of.ravel(), kind="stable")
    norms = (vectors**2).sum(1)
    # sqrt(longest - norm) less sqrt(longest), without the rounding of that difference.
    extra = -norms / (np.sqrt(norms.max()) + np.sqrt(norms.max() - norms))
    points = np.hstack([vectors, extra[:, None]]).astype(np.float32)
    edges, starts = build_graph(points)
    # Hardly an edge leads to vectors much longer than the rest, though they are near to many queries.
    starts = np.union1d(starts, np.argsort(-norms, kind="stable")[:STARTS])
    parts = [vectors, points, edges, starts.astype(np.int32), rows["id"].to_numpy(np.int64)[by], np.bincount(of.ravel()).astype(np.int64)]
    return pd.DataFrame([[rows["shard"].iat[0], *(p.tobytes() for p in parts)]], columns=["shard", *PARTS])


PARTS = ["vectors", "points", "edges", "starts", "ids", "copies"]


def build_index(vectors: DataFrame, shard_rows: int) -> DataFrame:
    """One row per shard: its vectors, graph and ids. ``vectors`` has columns id and vector."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    banded = vectors.withColumn("band", F.floor(F.log2(length) * BANDS))
    # Doubles have room for a few thousand bands.
    sizes = [(r.band, -(-r["count"] // shard_rows)) for r in banded.groupBy("band").count().collect()]
    parts = banded.sparkSession.createDataFrame(sizes, "band long, parts long")
    dealt = banded.join(F.broadcast(parts), "band").select("id", "vector", F.xxhash64("band", F.pmod(F.xxhash64("id", "vector"), "parts")).alias("shard"))
    return dealt.groupBy("shard").applyInPandas(_index_shard, f"shard long, {', '.join(f'{p} binary' for p in PARTS)}")


def _search(k: int, width: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(index) and len(queries):
            asked = np.stack(queries["vector"]).astype(np.float64)
            row, size = index.iloc[0], asked.shape[1]
            vectors = np.frombuffer(row["vectors"]).reshape(-1, size)
            points = np.frombuffer(row["points"], np.float32).reshape(-1, size + 1)
            edges, starts = np.frombuffer(row["edges"], np.int32).reshape(-1, DEGREE), np.frombuffer(row["starts"], np.int32)
            ids, ends = np.frombuffer(row["ids"], np.int64), np.cumsum(np.frombuffer(row["copies"], np.int64))
            for at in range(0, len(asked), LARGEST_BATCH):
                some = asked[at : at + LARGEST_BATCH]
                near = beam_search(points, np.zeros(len(points), np.float32), edges, starts, np.hstack([some, np.zeros((len(some), 1))]).astype(np.float32), width)
                scores = np.where(near < 0, -np.inf, (vectors[near] * some[:, None, :]).sum(-1))
                for query, found, score in zip(queries["query"].iloc[at : at + LARGEST_BATCH], near, scores, strict=True):
                    pairs = [(-s, i) for n, s in zip(found, score, strict=True) if n >= 0 for i in ids[ends[n - 1] if n else 0 : ends[n]][: k + 1] if i != query["id"]]
                    out += [(query["id"], query["print"], i, -s) for s, i in sorted(pairs)[:k]]
        return pd.DataFrame(out, columns=["query_id", "print", "id", "score"])

    return search


def nearest(df: DataFrame, key: str, vector: str, is_query, k: int = 20, beam: int = 128, shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    ``is_query`` is a condition on ``df``.  Every shard is searched for every query, in blocks.
    Null or all-zero vectors, those with a null, NaN or infinite component, and those of another
    length than most take no part, nor do null keys.  Repeated rows count once; rows with the
    query's key are its own and never returned.  An empty table gives an empty result.

    Returns query_id, rank (from 1), id and score, in double precision on the original vectors;
    ties go to the smaller id.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(~bad & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id", "vector"])
    rows = checkpointed(rows)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (length.n if length else 0))
    index = checkpointed(build_index(rows.select("id", "vector"), shard_rows))
    asked = rows.where("asks").select(F.struct("id", F.xxhash64("vector").alias("print")).alias("query"), "vector")
    blocks = max(1, -(-asked.count() // block_rows))
    shards = [r.shard for r in index.select("shard").collect()]
    by_block = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    by_shard = asked.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.array(*map(F.lit, shards)).cast("array<bigint>")))
    found = by_block.groupBy("shard", "block").cogroup(by_shard.groupBy("shard", "block")).applyInPandas(_search(k, beam), "query_id long, print long, id long, score double")
    best = Window.partitionBy("query_id", "print").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
