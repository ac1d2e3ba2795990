"""Toxicity scores from the nearest labelled examples.

A text is the vector of its words' TF-IDF weights, with document frequencies
counted over all documents.  Words that go with the toxic label weigh several
times as much, so that two texts with the same insults are near each other
whatever else they are about.  The examples stand in an inverted index in
blocks, each with the largest weight of every word in it.  These maxima bound
the cosine any example of the block can reach; once no further block can hold a
nearer example, the rest is not read.  The neighbours are exact.  Their votes,
weighted by closeness and smoothed with the share of toxic examples, give the
score, and the neighbours are the evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.llm.near_duplicates import near_duplicates
from geoaudience.llm.samples import is_held_out
from geoaudience.llm.text import blocks, non_letters, ranges
from geoaudience.operators.joins import broadcast_if_small
from geoaudience.session import new_run_dir
from geoaudience.sources.tables import read_table

# Telling words are found among at most this many labelled documents.
LABELLED = 20_000
# Of those, at most this many of at most this many bytes are the neighbours to be.
EXAMPLES = 2_000
EXAMPLE_BYTES = 1 << 14
# Likelihood ratio statistic from which a word tells: one false word in a million.
TELLING = 24.0
# How many times its TF-IDF weight a telling word weighs.
EMPHASIS = 10.0
NEIGHBOURS = 16
THRESHOLD = 0.3

_BLOCK = 256


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For blocks of texts: row and hash of every word, and the number of rows."""
    for block in blocks(texts, non_letters(), lower=True):
        yield block.row_of_word(), block.words(), len(block.rows) - 1


def _word_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (text, toxic): in how many texts, and how many toxic ones, each word occurs."""
    for batch in batches:
        toxic, done = batch.column(1).to_numpy().astype(np.int64), 0
        for rows, found, n in _words(batch.column(0)):
            names, place = np.unique(found, return_inverse=True)
            once = np.unique(place * n + rows)
            place, rows = once // max(1, n), once % max(1, n)
            seen = np.bincount(place, minlength=len(names))
            bad = np.bincount(place, toxic[done + rows], len(names)).astype(np.int64)
            done += n
            yield pa.record_batch([names.view(np.int64), seen, bad], names=["word", "texts", "toxic"])


def _telling_words(examples: DataFrame) -> np.ndarray:
    """Hashes of words that toxic examples have more often than chance explains, sorted."""
    texts, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = examples.select("text", "toxic").mapInArrow(_word_labels, "word long, texts long, toxic long")
    counts = counts.groupBy("word").agg(F.sum("texts").alias("n"), F.sum("toxic").alias("k")).where("k >= 3")
    share = F.lit(toxic / max(1, texts))

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    n, k = F.col("n"), F.col("k")
    rest, rest_k = F.lit(texts) - n, F.lit(toxic) - k
    statistic = 2 * (
        part(k, n * share) + part(n - k, n * (1 - share)) + part(rest_k, rest * share) + part(rest - rest_k, rest * (1 - share))
    )
    found = counts.where((k > n * share) & (statistic >= TELLING)).select("word").collect()
    return np.unique(np.array([r.word for r in found], np.int64).view(np.uint64))


def _counts(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word number and occurrences of each known word in each text."""
    pairs, times, done, many = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0, max(1, len(words))
    for rows, found, n in _words(texts):
        if len(words):
            at = np.minimum(np.searchsorted(words, found), len(words) - 1)
            known = words[at] == found
            own, often = np.unique((done + rows[known]) * many + at[known], return_counts=True)
            pairs.append(own)
            times.append(often)
        done += n
    both = np.concatenate(pairs)
    return both // many, both % many, np.concatenate(times)


class ExampleIndex:
    """Labelled vectors in a block-max inverted index, for exact nearest neighbours."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], words: int):
        # Examples that share their heaviest word stand together, which keeps the bounds tight.
        heaviest = [int(t[np.argmax(w)]) if len(t) else -1 for t, w in vectors]
        order = [int(k) for k in np.lexsort((ids, heaviest)) if heaviest[k] >= 0]
        self.ids, self.labels = ids[order], labels[order].astype(float)
        # As if ten clean examples had been seen as well, so that few labels accuse nobody.
        self.prior = float(labels.sum() / (len(labels) + 10))
        word = np.concatenate([np.zeros(0, np.int64), *(vectors[k][0] for k in order)])
        weight = np.concatenate([np.zeros(0), *(vectors[k][1] for k in order)])
        example = np.repeat(np.arange(len(order)), [len(vectors[k][0]) for k in order])
        by_word = np.lexsort((example, word))
        self.example, self.weight = example[by_word].astype(np.int32), weight[by_word]
        self.blocks = -(-len(order) // _BLOCK)
        # Where the postings of each word in each block begin.
        place = word[by_word] * self.blocks + self.example // _BLOCK
        self.first = np.searchsorted(place, np.arange(words * self.blocks + 1)).astype(np.int32)
        self.block_max = np.zeros((words, self.blocks), np.float32)
        # Rounded up, so that a bound is never below what it bounds.
        np.maximum.at(self.block_max, (word, example // _BLOCK), np.nextafter(weight.astype(np.float32), np.float32(2)))

    def _cosines(self, words: np.ndarray, weights: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Products with all examples, from the postings between ``begin`` and ``end`` of each word."""
        length = self.first[end] - self.first[begin]
        posting = ranges(self.first[begin], length)
        return np.bincount(self.example[posting], self.weight[posting] * np.repeat(weights, length), len(self.ids))

    def nearest(self, words: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine, ties by position, and their cosines.

        The block with the highest bound is read first, then all blocks that
        can still hold a nearer example, in one go if they are many.
        """
        if not self.blocks or not len(words):
            return np.zeros(0, np.int64), np.zeros(0)
        bound = weights.astype(np.float32) @ self.block_max[words] * np.float32(1 + 1e-5)
        best, rows = int(np.argmax(bound)), words * self.blocks
        cosines = self._cosines(words, weights, rows + best, rows + best + 1)
        found = np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0
        more = np.flatnonzero((bound >= found) & (bound > 0))
        more = more[more != best]
        if len(more) > 4:
            cosines = self._cosines(words, weights, rows, rows + self.blocks)
        else:
            for block in more:
                cosines += self._cosines(words, weights, rows + block, rows + block + 1)
        held = np.flatnonzero(cosines > 0)
        if len(held) > k:
            held = held[cosines[held] >= np.partition(cosines[held], -k)[-k]]
        held = held[np.lexsort((held, -cosines[held]))[:k]]
        return held, cosines[held]

    def vote(self, words: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """The share of toxic votes, and the ids of the voters, nearest first."""
        held, cosines = self.nearest(words, weights, NEIGHBOURS)
        votes = 1 / (1.05 - np.minimum(1, cosines))
        score = (votes @ self.labels[held] + self.prior) / (votes.sum() + 1)
        return float(score), self.ids[held]


def _weigh(rows: np.ndarray, words: np.ndarray, times: np.ndarray, worth: np.ndarray, n: int) -> list[tuple]:
    """Unit vectors of ``n`` texts, as (words, weights)."""
    weights = (1 + np.log(times)) * worth[words]
    cuts = np.searchsorted(rows, np.arange(n + 1))
    return [(words[a:b], weights[a:b] / max(1e-12, np.linalg.norm(weights[a:b]))) for a, b in zip(cuts[:-1], cuts[1:])]


def _examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, text, toxic)`` of labelled texts, one of each group of near copies with one label."""
    spark = documents.sparkSession
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED)
    )
    path = new_run_dir(spark, "toxicity-labelled")
    (
        documents.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id")
        .groupBy(F.xxhash64("text").alias("text_id"), "toxic")
        .agg(F.min_by(F.struct("doc_id", "text"), "doc_id").alias("e"))
        .select(F.struct("toxic", "text_id").alias("name"), "toxic", "e.*")
        .write.parquet(path)
    )
    texts = spark.read.parquet(path)
    groups = near_duplicates(texts, id_column="name")
    path = new_run_dir(spark, "toxicity-firsts")
    groups.groupBy("component_id", "name.toxic").agg(F.min("name").alias("name")).select("name").write.parquet(path)
    first = spark.read.parquet(path)
    path = new_run_dir(spark, "toxicity-examples")
    texts.join(broadcast_if_small(first), "name", "left_semi").select("doc_id", "text", "toxic").write.parquet(path)
    return spark.read.parquet(path)


def fit(documents: DataFrame, labels: DataFrame):
    """Learn from documents with a label; returns ``texts -> (scores, evidence)``.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a NULL in either teach
    nothing, and near copies with one label count as one.  The limits at the
    top of this module bound what is learnt from, by the lowest id hashes.
    """
    examples = _examples(documents, labels)
    telling = _telling_words(examples)
    near = (
        examples.where(F.octet_length("text") <= EXAMPLE_BYTES)
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(EXAMPLES)
        .toArrow()
    )
    found = [np.unique(w) for _, w, _ in _words(near.column("text"))]
    words = np.unique(np.concatenate([telling, *found]))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            # Some texts at a time, as their words take more room than they do.
            for at in range(0, batch.num_rows, 500):
                seen = _counts(batch.column(0).slice(at, 500), words)[1]
                total[:-1] += np.bincount(seen, minlength=len(words))[: len(words)]
            total[-1] += batch.num_rows
        some = np.flatnonzero(total)
        yield pa.record_batch([some, total[some]], names=["word", "texts"])

    counted = documents.select("text").mapInArrow(frequencies, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("n"))
    seen = np.zeros(len(words) + 1)
    totals = counted.toArrow()
    seen[totals.column("word").to_numpy()] = totals.column("n").to_numpy()
    worth = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1
    worth[np.isin(words, telling)] *= EMPHASIS

    index = ExampleIndex(
        near.column("doc_id").to_numpy(),
        near.column("toxic").to_numpy(),
        _weigh(*_counts(near.column("text"), words), worth, near.num_rows),
        len(words),
    )

    def score(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        votes = []
        for at in range(0, len(column), 500):
            part = column.slice(at, 500)
            votes += [index.vote(t, w) for t, w in _weigh(*_counts(part, words), worth, len(part))]
        return np.array([v[0] for v in votes]), [v[1] for v in votes]

    return score


def score_toxicity(documents: DataFrame, labels: DataFrame, learn_from: DataFrame | None = None) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) and ``toxic_evidence`` (ids of the examples that voted).

    Learns from the labelled rows of ``learn_from``, by default all of
    ``documents``.  NULL and empty texts, and texts that share no word with any
    example, get no evidence and about the share of toxic examples; without
    usable labels that is 0.  Columns with the names of the new ones are replaced.
    """
    score = fit(documents if learn_from is None else learn_from, labels)
    kind = "struct<score: double, evidence: array<bigint>>"

    @F.arrow_udf(kind)
    def judge(texts: pa.Array) -> pa.Array:
        scores, evidence = score(texts)
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], names=["score", "evidence"]
        )

    scored = documents.drop("toxicity", "toxic_evidence").withColumn("__judged", judge("text"))
    return scored.withColumns(
        {"toxicity": F.col("__judged.score"), "toxic_evidence": F.col("__judged.evidence")}
    ).drop("__judged")


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those not held out."""
    documents = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out())
    return score_toxicity(documents.select("doc_id", "text"), labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_evidence",
    )
