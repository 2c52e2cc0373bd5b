"""Centroid clustering of embedding vectors that skips most distances, with exact integer results.

The distances of every vector to a few fixed pivots are measured once and stored beside
it.  By the triangle inequality, the distance from a vector to a centroid is at least the
difference of their distances to any pivot.  Each round therefore measures only the
centroids whose largest such difference is not above the distance to the most promising
one, and measures those in whole numbers, so ties are real ties.

A round sends one row per centroid and task to the shuffle, however the vectors are
spread over the clusters, and only the centroids reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import discard, saved
from linkrank.sources.tables import read_table

COMPONENTS = 64
CENTROIDS = 16
ROUNDS = 3
# Components are multiplied by this and rounded down to whole numbers.
SCALE = 64
# Scaled components below this size have squared distances that fit 64 bits.
COMPONENT_LIMIT = 1 << 27


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id, parts``: vectors of exactly ``components`` finite numbers, as whole numbers floor(scale * x).

    Vectors with a scaled component of 2^27 or more in size are left out as well.
    """
    def usable(x):
        return x.isNotNull() & (F.abs(x.cast("double")) < COMPONENT_LIMIT / scale)

    return vectors.where((F.size("embedding") == components) & F.forall("embedding", usable)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("parts")
    )


def first_centroids(vectors: DataFrame, centroids: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``<seed>:<vec_id>``; ids that are null come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "parts").limit(centroids).collect()
    return np.array([r["parts"] for r in rows], np.int64)


def squared_distances(parts: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.square(parts - point).sum(axis=1)


def nearest(parts: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, centroids_to_pivots: np.ndarray):
    """Number of the nearest centroid of every vector (ties: the smaller) and the squared distance to it."""
    lower = np.zeros((len(parts), len(centroids)))
    for mine, theirs in zip(to_pivots.T, centroids_to_pivots.T):
        np.maximum(lower, np.abs(mine[:, None] - theirs), out=lower)
    promising = centroids[lower.argmin(axis=1)]
    reach = np.sqrt(np.square(parts - promising).sum(axis=1))
    # Stored distances are rounded, so the bound gets a little room.
    reach += 1e-9 * (1 + to_pivots.max(axis=1))
    exact = np.full(lower.shape, np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero(lower[:, number] <= reach)
        exact[left, number] = squared_distances(parts[left], centroid)
    cluster = exact.argmin(axis=1)
    return cluster, exact[np.arange(len(parts)), cluster]


def _matrix(lists: pa.Array, width: int, kind: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with ``to_pivots``, the distance to each pivot."""
    width = pivots.shape[1] if pivots.size else 0

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _matrix(batch.column("parts"), width, np.int64)
            table = np.sqrt(np.stack([squared_distances(parts, p) for p in pivots], axis=1))
            offsets = np.arange(len(parts) + 1, dtype=np.int32) * len(pivots)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "to_pivots"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(measure, f"vec_id {id_type}, parts array<int>, to_pivots array<double>")


def _assigner(pivots: np.ndarray, centroids: np.ndarray):
    """A function from a batch of stored vectors to their whole numbers, clusters and squared distances."""
    between = np.sqrt(np.stack([squared_distances(centroids, p) for p in pivots], axis=1))

    def assign(batch: pa.RecordBatch):
        parts = _matrix(batch.column("parts"), centroids.shape[1], np.int64)
        return parts, *nearest(parts, _matrix(batch.column("to_pivots"), len(pivots), float), centroids, between)

    return assign


def moved_centroids(table: DataFrame, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the mean of the vectors nearest to it, rounded down; empty ones stay."""
    assign = _assigner(pivots, centroids)
    number, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(number, np.int64), np.zeros((number, width), np.int64)
        for batch in batches:
            parts, cluster, _ = assign(batch)
            counts += np.bincount(cluster, minlength=number)
            for own in np.unique(cluster):
                totals[own] += parts[cluster == own].sum(axis=0)
        rows = [{"cluster": c, "n": int(counts[c]), "totals": totals[c].tolist()} for c in np.flatnonzero(counts).tolist()]
        if rows:
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("totals", pa.list_(pa.int64()))])
            )

    # Sums over all tasks may need more than 64 bits.
    totals = [F.sum(F.col("totals")[n].cast("decimal(20,0)")).alias(f"t{n}") for n in range(width)]
    sums = table.mapInArrow(add_up, "cluster int, n bigint, totals array<bigint>").groupBy("cluster").agg(F.sum("n").alias("n"), *totals)
    centroids = centroids.copy()
    for row in sums.collect():
        centroids[row["cluster"]] = [int(row[f"t{n}"]) // row["n"] for n in range(width)]
    return centroids


def cluster_vectors(
    vectors: DataFrame,
    *,
    components: int = COMPONENTS,
    scale: int = SCALE,
    centroids: int = CENTROIDS,
    rounds: int = ROUNDS,
    seed: int = 1,
) -> DataFrame:
    """Cluster of every usable row of ``vectors`` (``vec_id, embedding``) after ``rounds`` rounds.

    Returns ``vec_id, cluster, distance`` (squared, in whole numbers), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``, the hash of the final centroid's components joined by commas.

    Null vectors, vectors of another length and vectors with a null or non-finite number
    have no row (see ``whole_vectors``); repeated rows count as often as they occur, and an
    empty table gives an empty result.  With fewer vectors than ``centroids``, each starts one.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, components, scale)
    pivots = first_centroids(kept, centroids, seed)
    table = saved(with_pivot_distances(kept, pivots), "vectors")
    points, assign = pivots, None
    if len(pivots):
        for _ in range(rounds):
            points = moved_centroids(table, pivots, points)
        assign = _assigner(pivots, points)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assign(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"]
            )

    id_type = table.schema["vec_id"].dataType.simpleString()
    labelled = saved(table.mapInArrow(label, f"vec_id {id_type}, cluster int, distance bigint"), "clusters")
    discard(table)
    # One row per cluster.
    spread = {r["cluster"]: r["s"] for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    summary = [
        (c, s, sum(spread.values()), sha256(",".join(map(str, points[c].tolist())).encode()).hexdigest()) for c, s in spread.items()
    ]
    figures = spark.createDataFrame(summary, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return labelled.join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding: 16 centroids, three rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
