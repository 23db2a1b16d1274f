"""k-means over integer vectors, exact and with most distances never computed.

The vectors are rotated onto their principal axes once. Each keeps its leading
coordinates there and the norm of the others. The squared distance over the leading
coordinates plus the squared difference of those norms is never more than the true
squared distance, so a centroid whose bound exceeds a distance already known is out. The
few that are left are compared in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.tables import written

SCALE = 256
# Rotated coordinates kept per vector.
LEADING = 12
# Vectors that one step of the comparison holds in memory.
STEP = 2048
# Components beyond this could overflow a 64-bit squared distance.
MAX_COMPONENT = 1 << 27
# Tasks that add up the other tasks' sums, so that the driver gets as many rows.
ADDERS = 8


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def to_integers(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Every component x as floor(``scale`` x)."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if scaled.size and np.abs(scaled).max() >= MAX_COMPONENT:
        raise ValueError(f"a vector component is {MAX_COMPONENT / scale:g} or more; exact distances need smaller ones")
    return scaled.astype(np.int64)


class Rotation:
    """Principal axes of a set of vectors, from their number, sum and sum of outer products."""

    def __init__(self, count: float, total: np.ndarray, products: np.ndarray, leading: int = LEADING):
        self.mean = total / max(count, 1)
        spread = products / max(count, 1) - np.outer(self.mean, self.mean)
        self.axes = np.linalg.eigh(spread)[1][:, ::-1]
        self.leading = leading

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector, its leading coordinates and the norm of the others."""
        turned = (vectors - self.mean) @ self.axes
        rest = np.sqrt((turned[:, self.leading:] ** 2).sum(axis=1))
        return np.column_stack([turned[:, :self.leading], rest])


def nearest(vectors: np.ndarray, turned: np.ndarray, centroids: np.ndarray, turned_centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of several, and the exact squared distance.

    ``turned`` and ``turned_centroids`` are what :class:`Rotation` gives for both.
    """
    sizes, centroid_sizes = (turned ** 2).sum(axis=1)[:, None], (turned_centroids ** 2).sum(axis=1)
    bounds = sizes + centroid_sizes - 2 * turned @ turned_centroids.T
    guess = bounds.argmin(axis=1)
    known = ((vectors - centroids[guess]) ** 2).sum(axis=1)
    # The bounds are rounded; what they could be off by is far below this share of the sizes.
    rows, left = np.nonzero(bounds <= known[:, None] + 1e-9 * (sizes + centroid_sizes) + 1e-6)
    distances = ((vectors[rows] - centroids[left]) ** 2).sum(axis=1)
    order = np.lexsort((left, distances, rows))
    first = order[np.unique(rows[order], return_index=True)[1]]
    return left[first], distances[first]


def _added(parts: DataFrame, kind: str) -> np.ndarray:
    """The sum of the arrays in the column ``sums``, one of each task that had rows; empty if none had."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for sums in batch["sums"].to_pylist():
                total = np.frombuffer(sums, kind) + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["sums"])

    found = [np.frombuffer(r["sums"], kind) for r in parts.repartition(ADDERS).mapInArrow(add, "sums binary").collect()]
    return np.sum(found, axis=0) if found else np.zeros(0, kind)


def _rotation(rows: DataFrame, dimensions: int, scale: int, leading: int) -> Rotation:
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((dimensions + 1, dimensions + 1)), False
        for batch in batches:
            if batch.num_rows:
                vectors = to_integers(_matrix(batch["vector"], np.float64), scale).astype(np.float64)
                one = np.column_stack([np.ones(len(vectors)), vectors])
                total, seen = total + one.T @ one, True
        if seen:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["sums"])

    found = _added(rows.select("vector").mapInArrow(moments, "sums binary"), "<f8")
    if not len(found):
        found = np.zeros((dimensions + 1) ** 2)
    products = found.reshape(dimensions + 1, dimensions + 1)
    return Rotation(products[0, 0], products[0, 1:], products[1:, 1:], leading)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, dimensions: int = 64, scale: int = SCALE,
                    leading: int = LEADING, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per vector: id, ``cluster`` (from 0), ``distance``, ``cluster_inertia``, ``inertia`` and the cluster's ``centroid``.

    Vectors of another length than ``dimensions``, or with a null or non-finite component,
    are left out. The others count as integers (:func:`to_integers`). The first centroids are the
    vectors whose ``seed:id`` has the smallest SHA-256, fewer if there are fewer vectors. In each round
    every vector goes to its nearest centroid, the one with the smallest number in a tie, and every centroid moves to
    its vectors' mean, rounded down; one without vectors stays. Distances are squared and
    inertias their sums. Rows that repeat an id are vectors of their own; rows without an id count, but start
    no cluster while others can. An empty table gives an empty result.
    """
    value = F.col(vector_column).cast("array<double>")
    odd = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where((F.size(value) == dimensions) & ~odd).select(F.col(id_column).alias("id"), value.alias("vector"))
    rotate = _rotation(rows, dimensions, scale, leading)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = to_integers(_matrix(batch["vector"], np.float64), scale)
                yield pa.record_batch([batch["id"], pa.array([v.tobytes() for v in whole.astype("<i4")], pa.binary()),
                                       pa.array([t.tobytes() for t in rotate(whole).astype("<f8")], pa.binary())], ["id", "vector", "turned"])

    kind = rows.schema["id"].dataType.simpleString()
    table = written(rows.mapInArrow(turn, f"id {kind}, vector binary, turned binary"), "vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last()
    start = table.orderBy(by_hash, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([np.frombuffer(r["vector"], "<i4") for r in start], np.int64).reshape(-1, dimensions)

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        turned_centroids = rotate(centroids)
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                whole = np.frombuffer(b"".join(part["vector"].to_pylist()), "<i4").reshape(-1, dimensions).astype(np.int64)
                turned = np.frombuffer(b"".join(part["turned"].to_pylist()), "<f8").reshape(len(whole), -1)
                yield part, whole, *nearest(whole, turned, centroids, turned_centroids)

    def sums_around(centroids: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), dimensions + 1), "<i8")
            for _, whole, chosen, _ in assigned(batches, centroids):
                np.add.at(total, chosen, np.column_stack([np.ones(len(whole), np.int64), whole]))
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["sums"])
        return add

    for _ in range(rounds if len(centroids) else 0):
        sums = _added(table.select("vector", "turned").mapInArrow(sums_around(centroids), "sums binary"), "<i8").reshape(len(centroids), -1)
        counts = sums[:, :1]
        centroids = np.where(counts > 0, sums[:, 1:] // np.maximum(counts, 1), centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, chosen, distances in assigned(batches, centroids):
            yield pa.record_batch([part["id"], pa.array(chosen, pa.int32()), pa.array(distances, pa.int64())], ["id", "cluster", "distance"])

    labelled = written(table.mapInArrow(label, f"id {kind}, cluster int, distance long"), "clusters")
    inertias = {r["cluster"]: r["inertia"] for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row per cluster, so this side is as small as their number.
    summary = vectors.sparkSession.createDataFrame(
        [(c, n, sum(inertias.values()), centroids[c].tolist()) for c, n in inertias.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return labelled.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
