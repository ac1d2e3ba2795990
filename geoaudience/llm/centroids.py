"""Clustering vectors around centroids, with lower bounds loosened by geometry.

Each vector keeps a lower bound on its distance to every centroid but its own.
As long as its own centroid is nearer than that, no other can be the nearest,
and the vector is not compared with the rest.  When centroids move, the bounds
have to be loosened.  The full drift of a centroid is more than needed: the
vectors of a cluster lie in a sphere around its centroid, and in the plane
through that centre and a moved centroid's old and new place, only vectors
straight ahead of the movement see all of it.  Ambiguous vectors are compared
with every centroid, in exact whole numbers.

The vectors and their bounds are one stored table, which each pass rewrites;
the one before is deleted.  Only centroids and sums per cluster reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.llm.vectors import as_matrix
from geoaudience.session import new_run_dir
from geoaudience.sources.files import delete_own_output
from geoaudience.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
# Components become whole numbers of this fraction of one.
SCALE = 256
# Whole-number components are cut to this size, so that squared distances fit a long.
LARGEST = 1 << 27
# Up to this size, sums of products are exact in double precision too.
_EXACT_IN_DOUBLES = 1 << 22


def whole_numbers(column: str, scale: int = SCALE) -> Column:
    """The floor of each component times ``scale``."""

    def whole(v: Column) -> Column:
        scaled = F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), v.cast("double") * scale)))
        return scaled.cast("int")

    return F.transform(column, whole)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, by how much another centroid can have come nearer to one of its vectors.

    ``radius`` is the distance of each cluster's farthest vector from ``old``.
    A vector at the angle ``a`` to a movement, seen from its middle, is at most
    ``cos(a)`` times its length nearer to its end than to its start.
    """
    shift, middle = new - old, (new + old) / 2
    drift = np.linalg.norm(shift, axis=1)
    found = np.zeros(len(old))
    for k, (centre, reach) in enumerate(zip(old, radius)):
        apart = centre - middle
        far = np.linalg.norm(apart, axis=1)
        outside = (far > reach) & (drift > 0)
        nearer = drift.copy()
        ahead = (apart * shift)[outside].sum(axis=1) / (far * drift)[outside]
        angle = np.arccos(np.clip(ahead, -1, 1)) - np.arcsin(reach / far[outside])
        nearer[outside] *= np.maximum(0, np.cos(np.maximum(0, angle)))
        nearer[k] = 0
        found[k] = nearer.max()
    return found


def nearest_others(centroids: np.ndarray) -> np.ndarray:
    """The distance of each centroid to the nearest other one."""
    found = np.full(len(centroids), np.inf)
    for k, centre in enumerate(centroids):
        apart = np.linalg.norm(centroids - centre, axis=1)
        apart[k] = np.inf
        found[k] = apart.min()
    return found


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to every centroid."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest <= _EXACT_IN_DOUBLES else np.int64
    x, c = x.astype(kind), centroids.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def _assign(centroids: np.ndarray, loose: np.ndarray):
    """Put each vector to its nearest centroid, the first of equally near ones."""
    others = nearest_others(centroids.astype(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("vector")).astype(np.int64)
            was = batch.column("cluster").to_numpy()
            cluster, lower = was.copy(), batch.column("lower").to_numpy() - loose[was]
            apart = x - centroids[was] if len(x) else np.zeros((0, 1), np.int64)
            distance = (apart * apart).sum(axis=1)
            own = np.sqrt(distance)
            lower = np.maximum(lower, others[was] - own)
            # A little more than rounding can take away.
            unsure = np.flatnonzero(~(own + 1e-9 * (1 + own) < lower))
            if len(unsure):
                every = squared_distances(x[unsure], centroids)
                best, row = every.argmin(axis=1), np.arange(len(unsure))
                cluster[unsure], distance[unsure] = best, every[row, best]
                every[row, best] = np.iinfo(np.int64).max
                lower[unsure] = np.sqrt(every.min(axis=1))
            yield pa.record_batch(
                [batch.column("id"), batch.column("vector"), cluster, was, distance, lower],
                names=["id", "vector", "cluster", "was", "distance", "lower"],
            )

    return run


def _sums(assigned: DataFrame, size: int, first: bool) -> dict[int, tuple[int, list[int]]]:
    """What vectors that came to or left a cluster add to its count and component sums."""
    came = F.struct("cluster", F.lit(1).alias("sign"))
    left = F.struct(F.col("was").alias("cluster"), F.lit(-1).alias("sign"))
    moved = assigned if first else assigned.where("cluster != was")
    changes = moved.select(F.explode(F.array(came) if first else F.array(came, left)).alias("c"), "vector")
    totals = changes.groupBy("c.cluster").agg(
        F.sum("c.sign"), F.array(*[F.sum(F.col("vector")[d].cast("long") * F.col("c.sign")) for d in range(size)])
    )
    return {cluster: (count, sums) for cluster, count, sums in totals.collect()}


def cluster_vectors(
    vectors: DataFrame,
    id_column: str,
    vector_column: str,
    size: int,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = 2,
) -> DataFrame:
    """Each vector's cluster: ``(id, cluster, distance, cluster_inertia, inertia, centroid)``.

    Vectors of ``size`` components, none of them NULL or not finite, take part
    as whole numbers (see :func:`whole_numbers`); all others are left out.  The
    first centroids are the vectors with the lowest SHA-256 of ``seed:id``; a
    NULL id comes last, and fewer vectors than ``clusters`` make fewer clusters.
    Each of ``rounds`` rounds moves every centroid that has vectors to the floor
    of their mean.  ``distance`` is squared, and ``cluster_inertia`` and
    ``inertia`` are its sums over the cluster and over all.  Ids may repeat:
    every row is a vector.
    """
    spark = vectors.sparkSession

    def bad(v: Column) -> Column:
        return v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))

    whole = F.col(vector_column)
    rows = vectors.where((F.size(whole) == size) & ~F.exists(whole, bad)).select(
        F.col(id_column).alias("id"), whole_numbers(vector_column).alias("vector")
    )
    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(ticket.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), size)

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, vector array<int>, cluster int, was int, distance bigint, lower double"
    # No bound yet, so the first pass compares every vector with every centroid.
    current, folder = rows.withColumns({"cluster": F.lit(0), "lower": F.lit(float("-inf"))}), None
    loose = np.zeros(max(1, len(centroids)))
    counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for turn in range(rounds + 1 if len(centroids) else 0):
        before, folder = folder, new_run_dir(spark, "clustered-vectors")
        current.select("id", "vector", "cluster", "lower").mapInArrow(_assign(centroids, loose), schema).write.parquet(folder)
        current = spark.read.parquet(folder)
        if before:
            delete_own_output(spark, before)
        if turn == rounds:
            break
        for cluster, (count, sums) in _sums(current, size, turn == 0).items():
            counts[cluster] += count
            totals[cluster] += np.array(sums, np.int64)
        radius = np.zeros(len(centroids))
        for cluster, farthest in current.groupBy("cluster").agg(F.max("distance")).collect():
            radius[cluster] = np.sqrt(farthest)
        moved = np.where(counts[:, None] > 0, totals // np.maximum(1, counts)[:, None], centroids)
        loose = loosening(centroids.astype(float), moved.astype(float), radius)
        centroids = moved

    if not len(centroids):
        current = current.withColumn("distance", F.lit(0).cast("bigint"))
    inertia = {r.cluster: r.total for r in current.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    whole_inertia = sum(inertia.values())
    described = spark.createDataFrame(
        [(k, total, whole_inertia, centroids[k].tolist()) for k, total in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    return current.select("id", "cluster", "distance").join(F.broadcast(described), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )


def run_centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40 clusters of ``embeddings`` with 64 components, after five rounds."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 64)
    return found.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
