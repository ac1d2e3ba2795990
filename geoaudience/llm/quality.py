"""Quality selection by importance resampling towards a target text.

Two generative models count hashed n-grams: one over texts known to be good,
one over all texts.  A document's importance weight is the ratio of its
likelihoods under the two.  Adding Gumbel noise to the log weights and keeping
the highest sums draws documents without replacement in proportion to their
weights.  How many are drawn follows from the corpus: as many as have a weight
typical of the good texts.

The n-grams are words and word pairs, and runs of up to three word shapes, in
which case, digits, symbols and repeated words show without the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.llm.text import Block, blocks, mix, spaces
from geoaudience.session import new_run_dir
from geoaudience.sources.tables import read_table

# Hash buckets of either kind of n-gram.
BUCKETS = 1 << 14
# At most this many labelled documents make the target and set the cut.
EXAMPLES = 20_000
_SHAPE_OF = np.full(256, 4, np.uint64)  # symbols
_SHAPE_OF[[ord("."), ord(","), ord(";"), ord(":"), ord("?"), ord("'"), ord('"'), ord("("), ord(")"), ord("-")]] = 3
_SHAPE_OF[ord("0") : ord("9") + 1] = 2
_SHAPE_OF[ord("A") : ord("Z") + 1] = 1
_SHAPE_OF[ord("a") : ord("z") + 1] = 0
_SHAPE_OF[128:] = 0


def _shapes(block: Block, words: np.ndarray) -> np.ndarray:
    """A small number for each word: its first and last kinds of byte, and if it repeats the word before."""
    first = _SHAPE_OF[block.data[block.starts]]
    second = _SHAPE_OF[block.data[np.minimum(block.starts + 1, block.ends - 1)]]
    last = _SHAPE_OF[block.data[block.ends - 1]]
    again = np.zeros(len(words), np.uint64)
    again[1:] = words[1:] == words[:-1]
    return ((first * np.uint64(5) + second) * np.uint64(5) + last) * np.uint64(2) + again


def ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For blocks of texts: the row and bucket of every n-gram, and the number of rows."""
    for block in blocks(texts, spaces()):
        owner, words = block.row_of_word(), block.words()
        shapes = mix(_shapes(block, words) + np.uint64(1))
        pair = owner[1:] == owner[:-1]
        triple = owner[2:] == owner[:-2]
        rows = [owner, owner[1:][pair]]
        found = [words, mix(words[:-1] + np.uint64(3) * words[1:])[pair]]
        two = mix(shapes[:-1] + np.uint64(3) * shapes[1:])
        runs = [shapes, two[pair], mix(two[:-1] + np.uint64(5) * shapes[2:])[triple]]
        buckets = [np.concatenate(found) % np.uint64(BUCKETS), np.concatenate(runs) % np.uint64(BUCKETS) + np.uint64(BUCKETS)]
        rows += [owner, owner[1:][pair], owner[2:][triple]]
        yield np.concatenate(rows), np.concatenate(buckets).astype(np.int64), len(block.rows) - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (text, good): n-grams of each bucket in all texts and in the good ones."""
    total = np.zeros((2, 2 * BUCKETS), np.int64)
    for batch in batches:
        good, done = batch.column(1).to_numpy(zero_copy_only=False).astype(float), 0
        for rows, buckets, n in ngram_buckets(batch.column(0)):
            total[0] += np.bincount(buckets, minlength=2 * BUCKETS)
            if good[done : done + n].any():
                total[1] += np.bincount(buckets, good[done + rows], 2 * BUCKETS).astype(np.int64)
            done += n
    yield pa.record_batch([np.arange(2 * BUCKETS), total[0], total[1]], names=["bucket", "every", "good"])


def _ratios(marked: DataFrame) -> np.ndarray:
    """Log likelihood ratio of each bucket; all zero if no text is marked as good."""
    counted = marked.select("text", F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"))
    sums = counted.mapInArrow(_count, "bucket long, every long, good long").groupBy("bucket").agg(F.sum("every"), F.sum("good"))
    every, good = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    for bucket, a, g in sums.collect():
        every[bucket], good[bucket] = a, g
    ratio = np.zeros(2 * BUCKETS)
    for kind in (slice(0, BUCKETS), slice(BUCKETS, None)):
        p = (good[kind] + 1) / (good[kind].sum() + BUCKETS)
        q = (every[kind] + 1) / (every[kind].sum() + BUCKETS)
        ratio[kind] = np.log(p / q)
    return ratio if good.any() else np.zeros(2 * BUCKETS)


def _cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The log weight that best parts good from bad examples, in the middle of the gap."""
    if not len(good):
        return -np.inf
    if not len(bad):
        return float(good.min())
    steps = np.unique(np.concatenate((good, bad)))
    middle = np.concatenate(([steps[0] - 1], (steps[1:] + steps[:-1]) / 2))
    kept = 1 - np.searchsorted(np.sort(good), middle) / len(good)
    gone = np.searchsorted(np.sort(bad), middle) / len(bad)
    return float(middle[np.argmax(kept + gone)])


def kth_largest(df: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest value of a column, found by narrowing a histogram.

    The driver sees bucket counts, and then the few values of the last bucket.
    """
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while True:
        inside = df.where((value >= F.lit(low)) & (value <= F.lit(high)))
        if low == high:
            return low
        bucket = F.least(F.lit(999), F.floor((value - F.lit(low)) / F.lit(high - low) * 1000)).alias("b")
        counts = inside.groupBy(bucket).agg(F.count("*").alias("n"), F.min(value).alias("l"), F.max(value).alias("h"))
        for row in sorted(counts.collect(), key=lambda r: -r.b):
            if k <= row.n:
                break
            k -= row.n
        low, high = row.l, row.h
        if row.n <= few:
            last = inside.where((value >= F.lit(low)) & (value <= F.lit(high)))
            return sorted((r[0] for r in last.select(column).collect()), reverse=True)[k - 1]


def resample(documents: DataFrame, labels: DataFrame, columns: list[str] | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``documents`` that are drawn, with their ``log_weight``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad); NULLs in it
    teach nothing.  ``columns`` names those to return, by default all.  As many
    rows are drawn as weigh at least what best parts good from bad examples.
    The noise comes from a hash of ``doc_id``, so reruns agree, and rows tied
    with the last one drawn stay too.  NULL and empty texts have weight 0 and
    are treated like any other.  Without good examples every row stays.
    """
    spark = documents.sparkSession
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(EXAMPLES)
    )
    texts = documents.select("doc_id", "text")
    ratios = _ratios(texts.join(F.broadcast(chosen), "doc_id", "left"))

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        sums = [np.zeros(0)]
        for rows, buckets, n in ngram_buckets(texts):
            sums.append(np.bincount(rows, ratios[buckets], n))
        return pa.array(np.concatenate(sums), pa.float64())

    examples = texts.join(F.broadcast(chosen), "doc_id").select("quality", log_weight("text").alias("w")).collect()
    cut = _cut(*(np.array([r.w for r in examples if r.quality == q]) for q in (1, 0)))

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    stored = new_run_dir(spark, "quality-weights")
    kept = [c for c in columns or documents.columns if c not in ("log_weight", "__key")]
    (
        documents.drop("log_weight", "__key")
        .withColumn("log_weight", log_weight("text"))
        .withColumn("__key", F.col("log_weight") - F.log(-F.log(uniform)))
        .select(*kept, "log_weight", "__key")
        .write.parquet(stored)
    )
    weighed = spark.read.parquet(stored)
    draws = weighed.where(F.col("log_weight") >= F.lit(cut)).count()
    if not draws:
        return weighed.drop("__key").limit(0)
    return weighed.where(F.col("__key") >= F.lit(kth_largest(weighed, "__key", draws))).drop("__key")


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for their quality, and their log weights."""
    documents = read_table(spark, tables_dir, "documents")
    return resample(documents, read_table(spark, tables_dir, "labels"), ["doc_id"])
