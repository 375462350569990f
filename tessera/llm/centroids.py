"""k-means in exact whole numbers, over blocks of vectors that lie close together.

Vectors are sorted along a Hilbert curve and stored in blocks, each with the box that its vectors
fill.  In every round the distances from a centroid to the nearest and the farthest point of a
box bound those to its vectors: a centroid whose least distance is above another's largest can't
be nearest to any of them.  Only the others are compared with the block's vectors, all at once.
What leaves a task is one sum for each centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed

BLOCK_ROWS = 256
# Bits of each component that the order along the curve looks at.
CURVE_BITS = 4
# Squared distances between larger numbers may not fit 64 bits; those between numbers below EXACT are exact in doubles too.
LARGEST, EXACT = 1 << 27, 1 << 21


def curve_places(cells: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place of each row of ``cells`` (numbers of ``bits`` bits) on the Hilbert curve, as a row of bytes in sorting order.

    From the coarsest bit down, each half of the cube is turned and mirrored so that the curve
    through it begins where the one before has ended.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    return np.packbits(np.stack([x >> level & 1 for level in range(bits - 1, -1, -1)]).reshape(-1, len(cells)).T.astype(np.uint8), axis=1)


def nearest_centroids(points: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller if two are as near) and squared distance, for vectors in the box from ``low`` to ``high``."""
    least = (np.maximum(0, np.maximum(low - centroids, centroids - high)) ** 2).sum(1)
    most = (np.maximum(np.abs(centroids - low), np.abs(centroids - high)) ** 2).sum(1)
    near = np.flatnonzero(least <= most.min())
    kind = np.float64 if max(np.abs(points).max(), np.abs(centroids[near]).max()) < EXACT else np.int64
    x, c = points.astype(kind), centroids[near].astype(kind)
    distances = (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)
    best = distances.argmin(1)
    return near[best], distances[np.arange(len(x)), best].astype(np.int64)


def _matrix(values: pa.ListArray, width: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def ordered_blocks(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(ids, points, low, high) of each block; ``points`` has the columns id and vector, whole numbers."""
    width = centroids.shape[1]
    bottom, top = centroids.min(0), centroids.max(0)
    names = ["ids", "points", "low", "high"]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b.column(1), width)
            if len(x) and np.abs(x).max() > LARGEST:
                raise OverflowError(f"a component is beyond {LARGEST}, so squared distances may not fit 64 bits")
            cells = np.clip((x - bottom) * (1 << CURVE_BITS) // (top - bottom + 1), 0, (1 << CURVE_BITS) - 1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array([p.tobytes() for p in curve_places(cells)], pa.binary())], names=["id", "vector", "place"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, starts = _matrix(b.column(1), width), np.arange(0, b.num_rows, BLOCK_ROWS)
            if b.num_rows:
                ends = np.append(starts, b.num_rows)
                listed = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
                boxes = [listed(np.arange(len(ends)) * width, pa.array(side.reduceat(x, starts).ravel(), pa.int32())) for side in (np.minimum, np.maximum)]
                yield pa.RecordBatch.from_arrays([listed(ends, b.column(0)), listed(ends * width, b.column(1).flatten()), *boxes], names=names)

    rows = points.mapInArrow(placed, "id long, vector array<int>, place binary")
    # Equal vectors are dealt by their ids, so that a very frequent one fills many blocks.
    ordered = rows.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "vector")
    return ordered.mapInArrow(blocks, "ids array<long>, points array<int>, low array<int>, high array<int>")


def _assigned(b: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, centroids and distances of each block."""
    width = centroids.shape[1]
    lows, highs = _matrix(b.column(2), width), _matrix(b.column(3), width)
    for i in range(b.num_rows):
        x = _matrix(b.column(1).slice(i, 1), width)
        yield b.column(0).slice(i, 1).flatten(), x, *nearest_centroids(x, lows[i], highs[i], centroids)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of each mean; one without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for b in batches:
            for _, x, cluster, _ in _assigned(b, centroids):
                np.add.at(total, cluster, x)
                count += np.bincount(cluster, minlength=len(count))
        where = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([*map(pa.array, where), pa.array(total.ravel()), pa.array(np.repeat(count, total.shape[1]))], names=["cluster", "axis", "total", "n"])

    found = blocks.mapInArrow(sums, "cluster long, axis long, total long, n long").groupBy("cluster", "axis").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for r in found.where("n > 0").collect():  # one row for each component of each centroid
        moved[r.cluster, r.axis] = r.total // r.n
    return moved


def cluster_vectors(df: DataFrame, key: str, vector: str, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster of every vector after ``rounds`` of k-means on ``floor(scale * x)``, in exact arithmetic.

    The first centroids are the ``k`` vectors with the smallest SHA-256 of ``seed:key``.  Null vectors,
    those of another ``width`` and those with null or non-finite components take no part.  Repeated
    rows count as often as they occur; a row with a null key is clustered, but no first centroid
    while others are left.  With fewer than ``k`` vectors there are fewer centroids; an empty
    table gives an empty result.

    Returns id, cluster (from 0), distance (squared, to the final centroid), cluster_inertia and
    inertia (distances summed over the cluster and over all), and centroid (its whole numbers).
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(F.size("vector") == width)
    rows = rows.where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    points = rows.select("id", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))
    first = points.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, width)
    if first:
        blocks = checkpointed(ordered_blocks(points, centroids))
        for _ in range(rounds):
            centroids = _moved(blocks, centroids)
    else:
        blocks = df.sparkSession.createDataFrame([], "ids array<long>, points array<int>, low array<int>, high array<int>")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, _, cluster, distance in _assigned(b, centroids):
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    assigned = checkpointed(blocks.mapInArrow(assign, "id long, cluster int, distance long"))
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(i, c.tolist(), inertia.get(i, 0), sum(inertia.values())) for i, c in enumerate(centroids)]
    # A row for each centroid, k at most.
    named = df.sparkSession.createDataFrame(about, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    return assigned.join(F.broadcast(named), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
