"""Nearest vectors by inner product, with multi-index hashing.

Vectors become binary codes: principal dimensions turned by rotations that are
learnt to lose little when only signs are kept.  The bits of a code are cut
into substrings, and every substring has an index.  If two codes differ in at
most r bits, one of m substrings differs in at most r / m, so looking up all
substring values that near yields every code within the radius; those codes'
vectors are then ranked exactly.  Where neighbours are so far apart that the
lookups would reach nearly every code, the codes are compared one by one.

Vectors of similar length share an index.  There one more component makes all
of them equally long, which turns the largest inner product into the smallest
angle.  Blocks of queries meet blocks of the index, and both are of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoaudience.llm.vectors import as_matrix, usable
from geoaudience.sources.tables import read_table

NEIGHBOURS = 20
# Bits of a code, from as many rotations as it takes, and of a substring.
BITS = 256
SUBSTRING_BITS = 16
# Share of the true neighbours that the radius must cover on the sample.
RECALL = 0.97
# Vectors that rotations and radius are fitted to.
SAMPLE = 8_000
# Vectors and queries that meet in one task.
INDEX_ROWS = 16_384
QUERY_ROWS = 16_384
# Indexes for each doubling of a vector's length.
LENGTH_STEPS = 4


def rotations(x: np.ndarray, bits: int, rounds: int = 20, seed: int = 0) -> np.ndarray:
    """Directions whose signs are the bits: iterative quantisation from random starts."""
    rng = np.random.default_rng(seed)
    axes = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    projected, found = x @ axes, []
    for _ in range(-(-bits // x.shape[1])):
        turn = np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.sign(projected @ turn).T @ projected)
            turn = (u @ v).T
        found.append(axes @ turn)
    return np.hstack(found)[:, :bits]


def codes(x: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Each vector's code as 64-bit words."""
    return np.packbits(x @ directions > 0, axis=1).view(np.uint64)


def differing_bits(query: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(query ^ others).sum(axis=1, dtype=np.int64)


def reached(radius: int, parts: int) -> float:
    """Expected lookups that hit a random code, over all its substrings."""
    ball = sum(math.comb(SUBSTRING_BITS, k) for k in range(radius // parts + 1))
    return parts * ball / (1 << SUBSTRING_BITS)


class HashIndex:
    """Codes with an index on each substring."""

    def __init__(self, values: np.ndarray) -> None:
        self.codes, self.substrings, self.tables = values, values.view(np.uint16), None

    def _look_up(self, query: np.ndarray, near: int) -> np.ndarray:
        """Rows of which a substring differs from the query's in at most ``near`` bits."""
        if self.tables is None:
            self.tables = []
            for column in self.substrings.T:
                order = np.argsort(column, kind="stable")
                keys, first = np.unique(column[order], return_index=True)
                self.tables.append((keys, np.append(first, len(order)), order))
        met = np.zeros(len(self.codes), bool)
        for value, (keys, first, order) in zip(query.view(np.uint16), self.tables):
            met[order[np.repeat(np.bitwise_count(keys ^ value) <= near, np.diff(first))]] = True
        return np.flatnonzero(met)

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose codes differ from the query's in at most ``radius`` bits, in order."""
        parts = self.substrings.shape[1]
        if reached(radius, parts) > 0.5:
            return np.flatnonzero(differing_bits(query, self.codes) <= radius)
        rows = self._look_up(query, radius // parts)
        return rows[differing_bits(query, self.codes[rows]) <= radius]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def equally_long(x: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component that makes each as long as the longest."""
    rest = np.sqrt(np.maximum(0, longest**2 - (x * x).sum(axis=1)))
    return np.hstack([x, rest[:, None]]) / longest


def as_queries(x: np.ndarray) -> np.ndarray:
    return np.hstack([_unit(x), np.zeros((len(x), 1))])


def fit(sample: np.ndarray, neighbours: int) -> tuple[np.ndarray, int]:
    """Directions for the bits, and the radius that covers enough of the sample's neighbours.

    A sample is sparser than the whole, so its neighbours are farther away and
    the radius errs on the large side.
    """
    x = equally_long(sample, np.linalg.norm(sample, axis=1).max())
    directions = rotations(x, BITS)
    own, asked, apart = codes(x, directions), codes(as_queries(sample[:300]), directions), []
    for k, code in enumerate(asked):
        score = sample @ sample[k]
        score[k] = -np.inf
        best = np.argsort(-score, kind="stable")[: min(neighbours, len(x) - 1)]
        apart.append(differing_bits(code, own[best]))
    apart = np.concatenate(apart)
    return directions, int(np.ceil(np.quantile(apart, RECALL))) if len(apart) else BITS


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` ids with the highest scores, each id once."""
    order = np.lexsort((ids, -scores))
    _, first = np.unique(ids[order], return_index=True)
    return order[np.sort(first)[:count]]


def _search(models: dict[int, tuple[np.ndarray, int, float]], neighbours: int, exact: bool):
    def run(key: tuple, queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if queries.num_rows and rows.num_rows:
            directions, radius, longest = models[key[0].as_py()]
            ids, asked = rows.column("id").to_numpy(), queries.column("id").to_numpy()
            x, q = as_matrix(rows.column("vector")), as_matrix(queries.column("vector"))
            index = HashIndex(codes(equally_long(x, longest), directions))
            everyone = np.arange(len(x))
            for name, vector, code in zip(asked, q, codes(as_queries(q), directions)):
                reach = BITS if exact else radius
                near = everyone if exact else index.within(code, reach)
                near = near[ids[near] != name]
                while len(near) < neighbours and reach < BITS:
                    reach = min(BITS, reach + max(4, reach // 8))
                    near = index.within(code, reach)
                    near = near[ids[near] != name]
                score = x[near] @ vector
                best = _best(ids[near], score, neighbours)
                found.append((np.full(len(best), name), ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    return run


def nearest_vectors(
    vectors: DataFrame,
    id_column: str,
    vector_column: str,
    is_query: Column,
    neighbours: int = NEIGHBOURS,
    exact: bool = False,
) -> DataFrame:
    """For each query row the rows with the largest inner products: ``(query_id, rank, id, score)``.

    Every row but the query's own is a candidate; ties go to the smaller id.
    A query gets fewer than ``neighbours`` rows only if there are fewer.
    ``exact`` ranks every candidate, without the codes.  Vectors that are NULL,
    zero, or hold a NULL or a number that is not finite take no part, and
    vectors meet only those with as many components.  Rows may repeat an id: it
    takes one rank, with its best score, and is no neighbour of itself.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks")
    ).where(F.col("id").isNotNull() & usable("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    rows = rows.withColumns({"size": F.size("vector"), "norm": norm})
    rows = rows.withColumn("band", F.floor(F.log2("norm") * LENGTH_STEPS + 0.001).cast("int"))

    bands: dict[int, list] = {}
    counted = rows.groupBy("size", "band").agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.max("norm").alias("longest"))
    for r in counted.collect():
        bands.setdefault(r["size"], []).append(r)
    results = []
    for size, own_bands in sorted(bands.items()):
        own = rows.where(F.col("size") == size)
        models = {}
        for r in own_bands:
            sample = own.where(F.col("band") == r.band).orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
            models[r.band] = (*fit(as_matrix(sample.column(0)), neighbours), r.longest)
        groups = max(1, -(-sum(r.asking for r in own_bands) // QUERY_ROWS))
        parts = F.create_map(*[F.lit(v) for r in own_bands for v in (r.band, -(-r.n // INDEX_ROWS))])
        ticket = F.xxhash64("id")
        indexed = own.select(
            "id", "vector", "band", F.pmod(ticket, parts[F.col("band")]).cast("int").alias("part"),
            F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("asking"),
        )
        asking = own.where("asks").select(
            "id", "vector", F.explode(F.map_entries(parts)).alias("of"), F.pmod(ticket, F.lit(groups)).cast("int").alias("asking")
        ).select("id", "vector", "of.key", F.explode(F.sequence(F.lit(0), F.col("of.value").cast("int") - 1)).alias("part"), "asking")
        key = ["band", "part", "asking"]
        results.append(
            asking.withColumnRenamed("key", "band").groupBy(*key)
            .cogroup(indexed.groupBy(*key))
            .applyInArrow(_search(models, neighbours, exact), "query_id long, id long, score double")
        )
    if not results:
        return rows.limit(0).select(
            F.col("id").alias("query_id"), F.lit(0).alias("rank"), "id", F.lit(0.0).alias("score")
        )
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "id", "score")


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of ``embeddings`` for every row whose id is divisible by 20."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    found = nearest_vectors(embeddings, "vec_id", "embedding", F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id")
