"""Groups of nearly equal vectors by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within sqrt(2 - 2c) of each other.
The vectors are sorted by the cells of a grid of that width on their leading
principal dimensions, and the sequence is cut into blocks.  Starting from the
whole sequence, pairs of intervals whose bounding boxes are near enough are
split again, until pairs of blocks are left; those are compared row by row.
Only vectors with equal labels can link.

Equal vectors are compared once and counted as often as they occur.  Comparing
tasks return counts, and one link per vector at most, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.llm.linking import Linked
from geoaudience.llm.vectors import as_lists, as_matrix, usable
from geoaudience.operators.components import connected_components
from geoaudience.operators.sequence import number_globally
from geoaudience.session import new_run_dir
from geoaudience.sources.tables import read_table

COSINE = 0.98
DIMENSIONS = 4
# Rows of a block; two blocks are compared in one task.
BLOCK_ROWS = 2048
# Intervals are split into this many at each step.
FAN = 8
# Vectors that the principal dimensions are fitted to.  They steer the order
# of the sequence, and so the speed, but not the result.
SAMPLE = 10_000


def _axes(vectors: DataFrame) -> np.ndarray:
    """The leading principal dimensions, fitted to vectors of the lowest id hash."""
    rows = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
    if not rows.num_rows:
        return np.zeros((0, 1))
    x = as_matrix(rows.column(0))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))[1][:, ::-1][:, :DIMENSIONS]


def _near_blocks(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs ``(i, j)``, i <= j, of blocks that may hold linked vectors.

    ``boxes`` has ``block``, and the ``low`` and ``high`` corners of what it
    holds; the first dimension is the label.
    """
    last = boxes.agg(F.max("block")).first()[0]
    if last is None:
        return boxes.select(F.col("block").alias("i"), F.col("block").alias("j"))
    level = 0
    while FAN**level <= last:
        level += 1
    size = len(boxes.first().low)
    pairs = boxes.limit(1).select(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"))
    for step in range(level - 1, -1, -1):
        interval = F.floor(F.col("block") / FAN**step)
        parts = boxes.groupBy(interval.alias("n")).agg(
            F.array(*[F.min(F.col("low")[d]) for d in range(size)]).alias("low"),
            F.array(*[F.max(F.col("high")[d]) for d in range(size)]).alias("high"),
        )
        parts = parts.withColumn("parent", F.floor(F.col("n") / FAN))
        a, b = (parts.select(*[F.col(c).alias(f"{c}_{s}") for c in parts.columns]) for s in "ab")
        gaps = [
            F.greatest(F.lit(0.0), F.col("low_a")[d] - F.col("high_b")[d], F.col("low_b")[d] - F.col("high_a")[d])
            for d in range(size)
        ]
        near = (gaps[0] == 0) & (sum((g * g for g in gaps[1:]), F.lit(0.0)) <= F.lit(reach * reach))
        pairs = (
            pairs.join(a, F.col("i") == F.col("parent_a"))
            .join(b, F.col("j") == F.col("parent_b"))
            .where((F.col("n_a") <= F.col("n_b")) & near)
            .select(F.col("n_a").alias("i"), F.col("n_b").alias("j"))
        )
    return pairs


def _compare(cosine: float):
    """Compare the two blocks of a pair: link counts, and links that connect what is linked."""

    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        same = key[0].as_py() == key[1].as_py()
        ids, times, labels = (
            [t.column(c).to_numpy() for t in (left, right)] for c in ("vec", "times", "label")
        )
        x, y = (as_matrix(t.column("vector")) for t in (left, right))
        x, y = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (x, y))
        counts = [np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)]
        met = Linked(len(x) + len(y))
        for at in range(0, len(x), 256):
            linked = (x[at : at + 256] @ y.T >= cosine) & (labels[0][at : at + 256, None] == labels[1])
            if same:
                linked &= ids[0][at : at + 256, None] != ids[1]
            counts[0][at : at + 256] += linked @ times[1]
            counts[1] += times[0][at : at + 256] @ linked
            for row in np.flatnonzero(linked.any(axis=1)):
                met.add(at + int(row), len(x) + np.flatnonzero(linked[row]))
        both = np.concatenate(ids)
        src, dst = (both[np.array([link[k] for link in met.links], np.int64)] for k in (0, 1))
        own = [ids[0], counts[0]] if same else [both, np.concatenate(counts)]
        some = own[1] > 0
        return pa.table(
            {
                "vec": np.concatenate((own[0][some], src)),
                "other": np.concatenate((own[0][some], dst)),
                "links": np.concatenate((own[1][some], np.zeros(len(src), np.int64))),
            }
        )

    return run


def near_equal_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, label_column: str, cosine: float = COSINE
) -> DataFrame:
    """Each row's links and group: ``(id, n_links, component_id)``.

    Rows link when their labels are equal and not NULL and their cosine, in
    double precision, is at least ``cosine``; ``component_id`` is the smallest
    id that links lead to.  Vectors that are NULL, zero, or hold a NULL or a
    number that is not finite link with nothing, and so do vectors of another
    length.  Ids may repeat or be NULL: every row is a vector and comes back
    once, and a group without any id has a NULL one.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label")
    )
    # The length is part of the label, so only vectors of one length meet.
    label = F.xxhash64("label", F.size("vector"))
    takes_part = F.col("label").isNotNull() & usable("vector")
    able = rows.where(takes_part).withColumn("label", label)

    stored = new_run_dir(spark, "vector-duplicates-distinct")
    # Equal vectors share a number, which stays the same as it is stored once.
    able.groupBy("label", "vector").agg(F.min("id").alias("least"), F.count("*").alias("times")).withColumn(
        "vec", F.monotonically_increasing_id()
    ).write.parquet(stored)
    distinct = spark.read.parquet(stored)
    lengths = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9
    axes = {n: _axes(distinct.where(F.size("vector") == n).select(F.col("vec").alias("id"), "vector")) for n in lengths}

    @F.arrow_udf("array<double>")
    def place(column: pa.Array) -> pa.Array:
        out = np.zeros((len(column), DIMENSIONS))
        sizes = np.diff(column.offsets.to_numpy())
        for n in np.unique(sizes):
            own = np.flatnonzero(sizes == n)
            x = as_matrix(column.take(pa.array(own)))
            found = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ axes[int(n)]
            out[own, : found.shape[1]] = found
        return as_lists(out)

    placed = distinct.withColumn("place", place("vector"))
    cells = [F.floor(F.col("place")[d] / reach) for d in range(DIMENSIONS)]
    ordered = number_globally(placed, [F.col("label"), *cells, F.col("vec")], "n")
    sequence_dir = new_run_dir(spark, "vector-duplicates-sequence")
    ordered.withColumn("block", F.floor((F.col("n") - 1) / BLOCK_ROWS)).write.parquet(sequence_dir)
    sequence = spark.read.parquet(sequence_dir)

    corner = F.concat(F.array(F.col("label").cast("double")), F.col("place"))
    size = DIMENSIONS + 1
    boxes = sequence.select("block", corner.alias("c")).groupBy("block").agg(
        F.array(*[F.min(F.col("c")[d]) for d in range(size)]).alias("low"),
        F.array(*[F.max(F.col("c")[d]) for d in range(size)]).alias("high"),
    )
    boxed = new_run_dir(spark, "vector-duplicates-boxes")
    boxes.write.parquet(boxed)
    near = new_run_dir(spark, "vector-duplicates-pairs")
    _near_blocks(spark.read.parquet(boxed), reach).write.parquet(near)

    def side(block: str) -> DataFrame:
        rows = spark.read.parquet(sequence_dir).select("block", "vec", "times", "label", "vector")
        return spark.read.parquet(near).join(rows, F.col(block) == F.col("block")).drop("block").groupBy("i", "j")

    compared = new_run_dir(spark, "vector-duplicates-links")
    side("i").cogroup(side("j")).applyInArrow(
        _compare(cosine), "vec long, other long, links long"
    ).write.parquet(compared)
    found = spark.read.parquet(compared)

    counts = found.groupBy("vec").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("vec != other").select(F.col("vec").alias("src"), F.col("other").alias("dst")))
    members = distinct.join(roots.withColumnRenamed("node", "vec"), "vec", "left").withColumn("root", F.coalesce("root", "vec"))
    names = members.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = (
        members.join(names, "root")
        .join(counts, "vec", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), "component_id")
    )
    alone = rows.where(~takes_part).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return able.join(groups, ["label", "vector"]).select("id", "n_links", "component_id").unionByName(alone)


def run_vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of ``embeddings`` with a cosine of at least 0.98 inside a label, and which row of each stays."""
    found = near_equal_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
    return found.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
