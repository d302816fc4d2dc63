"""Cluster embedding vectors around centroids, in whole numbers from start to end.

The nearer of two centroids is told by the sign of one linear form: the plane halfway
between them has an integer normal and an integer threshold, computed once per pair
and round. A vector's nearest centroid is the winner of a knock-out contest: the
winner so far meets the next centroid, one sign test each, k - 1 tests in all. Zero
means equal distance and favours the smaller number. Only the distance to the final
winner is computed.

Vectors never move. Each task sends one sum per centroid, Spark adds them up, and k
rows reach the driver per round, whatever the table's size.

Vectors that are NULL, have another number of components, or hold a NULL or
non-finite one are left out. Fewer vectors than clusters give one cluster each.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.integer_vectors import is_finite, whole_numbers
from cellar.session import materialize

ROWS = 2048


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normal and threshold per pair (i, j): a vector x is nearer to j if x @ normal > threshold."""
    squares = (centroids * centroids).sum(1)
    return 2 * (centroids[None, :] - centroids[:, None]), squares[None, :] - squares[:, None]


def nearest(x: np.ndarray, normals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The number of each row's nearest centroid; of equally near ones the smallest."""
    best = np.zeros(len(x), np.int64)
    for rival in range(1, len(normals)):
        side = np.einsum("ij,ij->i", x, normals[best, rival]) - thresholds[best, rival]
        best[side > 0] = rival
    return best


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """(ids, vectors, nearest centroids) for some rows at a time."""
    normals, thresholds = bisectors(centroids)
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            ids, numbers = (c.slice(at, ROWS) for c in batch.columns)
            x = numbers.flatten().to_numpy().reshape(len(ids), -1)
            yield ids, x, nearest(x, normals, thresholds)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; those without vectors stay."""
    k, width = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for _, x, cluster in _assigned(batches, centroids):
            np.add.at(total, cluster, x)
            count += np.bincount(cluster, minlength=k)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(count[held]), pa.array(list(total[held]), pa.list_(pa.int64()))],
            ["cluster", "n", "total"])

    parts = vectors.mapInArrow(sums, "cluster int, n long, total array<long>")
    moved = centroids.copy()
    for r in parts.groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total")).collect():
        moved[r.cluster] = [x // r.n for x in r.total]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, components: int = 64,
                    seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each usable row of (vec_id, embedding).

    Centroids start at the vectors whose ``seed:vec_id`` has the smallest SHA-256. Distances
    are squared and refer to components times 256, rounded down.
    """
    spark = vectors.sparkSession
    usable = vectors.where((F.size("embedding") == components) & is_finite(F.col("embedding")))
    numbers = materialize(usable.select("vec_id", whole_numbers(F.col("embedding")).alias("numbers")))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = numbers.orderBy(F.asc_nulls_last(drawn), "numbers").limit(clusters).collect()
    centroids = np.array([r.numbers for r in first], np.int64).reshape(-1, components)
    for _ in range(rounds if len(first) else 0):
        centroids = _moved(numbers, centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x, cluster in _assigned(batches, centroids):
            apart = x - centroids[cluster]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster, pa.int32()), pa.array((apart * apart).sum(1))], ["vec_id", "cluster", "distance"])

    placed = materialize(numbers.mapInArrow(place, "vec_id long, cluster int, distance long"))
    digests = spark.createDataFrame(
        [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
        "cluster int, centroid_sha256 string")
    # One row per cluster: at most ``clusters`` rows stand in the window and are sent to every task.
    spread = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return placed.join(F.broadcast(spread.join(digests, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def centroid_report(spark, source_dir: str) -> DataFrame:
    """Per embedding vector: its cluster, its squared distance, and how tight the clusters are."""
    return cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
