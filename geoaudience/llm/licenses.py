"""License notices in documents, found by votes along diagonals.

Every run of a few words of every document is joined with the same runs of the
templates.  A copy of a template shows as matches that keep their distance:
document position minus template position, the diagonal.  Votes are summed per
diagonal, and neighbouring diagonals, between which the copy has gained or lost
words, are merged.  What then has enough votes is compared word by word.

A template may be a phrase that has to stand word for word, or a notice that
counts with a few words changed.  Documents are named by hashes of their text,
so copies of a text are looked at once and ids may repeat or be missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoaudience.llm.text import Block, blocks, mix, non_letters
from geoaudience.operators.joins import broadcast_if_small
from geoaudience.session import new_run_dir
from geoaudience.sources.tables import read_table

# Words of a run.
RUN = 3
# Runs that one row brings from a task to the join.
SEGMENT = 4096
# A word is a run of letters, digits and characters beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words of a license text, the label they stand for, and the share of them that may differ."""

    label: str
    words: str
    changed: float = 0.0

    @property
    def edits(self) -> int:
        """The most words that may be replaced, missing or added."""
        return int(len(self.words.split()) * self.changed + 1e-9)


PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
# Opening or naming sentences of common licenses, in lower case and without punctuation.
NOTICES = tuple(
    Template(label, words, changed=0.2)
    for label, words in (
        ("agpl-3", "licensed under the gnu affero general public license version 3"),
        ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
        ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
        ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
        ("gpl-3", "this work is licensed under the gnu general public license version 3"),
        ("gpl-3", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
        ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
        ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
        ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    )
)


def _lower_blocks(texts: pa.Array) -> Iterator[Block]:
    """Blocks of words in which A-Z count as a-z and digits belong to words."""
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A") : ord("Z") + 1] += 32
    separators = non_letters()
    separators[ord("0") : ord("9") + 1] = False
    for block in blocks(texts, separators):
        yield Block(lower[block.data], block.rows, block.starts, block.ends, block.first)


def _runs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of neighbouring words."""
    count = max(0, len(words) - RUN + 1)
    found = np.zeros(count, np.uint64)
    for k in range(RUN):
        found = mix(found * np.uint64(3) + words[k : k + count])
    return found


def _word_hashes(words: str) -> np.ndarray:
    return next(_lower_blocks(pa.array([words]))).words()


def _document_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, text): the key, a first position, and the runs from there on."""
    for batch in batches:
        done = 0
        for block in _lower_blocks(batch.column(1)):
            hashes = block.words()
            runs = _runs(hashes).view(np.int64)
            rows, begins, parts = [], [], []
            for row, (first, end) in enumerate(zip(block.first[:-1].tolist(), block.first[1:].tolist())):
                for at in range(first, end - RUN + 1, SEGMENT):
                    rows.append(done + row)
                    begins.append(at - first)
                    parts.append(runs[at : min(at + SEGMENT, end - RUN + 1)])
            done += len(block.rows) - 1
            lengths = np.cumsum([0, *(len(p) for p in parts)]).astype(np.int32)
            values = pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(begins, pa.int64()), pa.ListArray.from_arrays(lengths, values)],
                names=["text_key", "begin", "runs"],
            )


def closest_span(words: np.ndarray, template: np.ndarray) -> tuple[int, int, int]:
    """The part of ``words`` with the fewest edits to ``template``: ``(edits, first, last)``.

    An edit replaces, removes or adds a word.  The earliest such part counts.
    """
    place = np.arange(len(words) + 1)
    # One number holds edits and the first word, so that one minimum chooses both.
    step = len(words) + 2
    best = place.copy()
    for word in template:
        kept = best[:-1] + np.where(words == word, 0, step)
        best = np.minimum(best + step, np.append(best[0] + step, kept))
        best = np.minimum.accumulate(best - place * step) + place * step
    end = int(np.argmin(best // step))
    return int(best[end] // step), int(best[end] % step), end - 1


def text_key(text: str = "text") -> Column:
    """Two hashes that name a text; NULL counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b"))


_KEY = "struct<a: bigint, b: bigint>"


def candidates(documents: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Spans with enough votes: ``(text_key, template, first, last)``, in words from 0.

    A template of ``m`` words with ``e`` edits keeps all but ``RUN * e`` of its
    ``m - RUN + 1`` runs, so no copy within the limits is missed, unless the
    limits allow for a copy without any common run.
    """
    spark = documents.sparkSession
    places = [
        (run, number, at)
        for number, t in enumerate(templates)
        for at, run in enumerate(_runs(_word_hashes(t.words)).view(np.int64).tolist())
    ]
    known = spark.createDataFrame(places, "run bigint, template int, place int")
    limits = spark.createDataFrame(
        [(n, t.edits, len(t.words.split()), max(1, len(t.words.split()) - RUN + 1 - RUN * t.edits)) for n, t in enumerate(templates)],
        "template int, edits int, words int, least int",
    )
    runs = documents.select(text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _document_runs, f"text_key {_KEY}, begin bigint, runs array<bigint>"
    )
    # Both tables of the templates are as small as the templates themselves.
    votes = (
        runs.select("text_key", "begin", F.posexplode("runs").alias("at", "run"))
        .join(F.broadcast(known), "run")
        .select("text_key", "template", (F.col("begin") + F.col("at")).alias("position"), "place")
        .distinct()
        .groupBy("text_key", "template", (F.col("position") - F.col("place")).alias("diagonal"))
        .agg(F.count("*").alias("votes"))
    )
    along = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("edits")
    merged = (
        votes.join(F.broadcast(limits), "template")
        .withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("text_key", "template", "span", "edits", "words", "least")
        .agg(F.sum("votes").alias("votes"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
        .where(F.col("votes") >= F.col("least"))
    )
    return merged.select(
        "text_key",
        "template",
        F.greatest(F.lit(0), F.col("low") - F.col("edits")).alias("first"),
        (F.col("high") + F.col("edits") + F.col("words") - 1).alias("last"),
    )


def _verify(templates: tuple[Template, ...]):
    """From (key, text, spans): the spans that are copies of their template."""
    wanted = [_word_hashes(t.words) for t in templates]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, done = [], [], 0
            spans = batch.column(2).to_pylist()
            for block in _lower_blocks(batch.column(1)):
                hashes = block.words()
                for row in range(len(block.rows) - 1):
                    own = hashes[block.first[row] : block.first[row + 1]]
                    for span in spans[done + row]:
                        number, start = span["template"], span["first"]
                        edits, first, last = closest_span(own[start : span["last"] + 1], wanted[number])
                        if edits <= templates[number].edits:
                            rows.append(done + row)
                            found.append((number, start + first, start + last, 1 - edits / len(wanted[number])))
                done += len(block.rows) - 1
            columns = list(zip(*found)) if found else [(), (), (), ()]
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int64()))]
                + [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.float64()))],
                names=["text_key", "template", "first_word", "last_word", "likeness"],
            )

    return run


def find_notices(documents: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """Where templates stand in the distinct texts of ``documents``.

    Returns ``(text_key, template, label, first_word, last_word, likeness)``:
    ``template`` is a position in ``templates``, words count from 0, and
    ``likeness`` is the share of the template's words that did not change.
    Templates have at least ``RUN`` words.  NULL and empty texts hold nothing.
    """
    if any(len(t.words.split()) < RUN for t in templates):
        raise ValueError(f"a template needs at least {RUN} words")
    spark = documents.sparkSession
    path = new_run_dir(spark, "license-candidates")
    spans = F.collect_list(F.struct("template", "first", "last")).alias("spans")
    candidates(documents, templates).groupBy("text_key").agg(spans).write.parquet(path)
    chosen = spark.read.parquet(path)
    texts = documents.select(text_key().alias("text_key"), "text").where(F.col("text").isNotNull())
    labels = spark.createDataFrame([(n, t.label) for n, t in enumerate(templates)], "template int, label string")
    return (
        texts.join(broadcast_if_small(chosen), "text_key")
        .select("text_key", "text", "spans")
        .mapInArrow(_verify(templates), f"text_key {_KEY}, template int, first_word bigint, last_word bigint, likeness double")
        .distinct()
        .join(F.broadcast(labels), "template")
        .select("text_key", "template", "label", "first_word", "last_word", "likeness")
    )


def scan_licenses(
    documents: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES
) -> DataFrame:
    """``documents`` with what their texts say about licenses.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word``: the number
    of places where a phrase stands, and the first words of the first and last
    of them; ``base_labels`` of the phrases and ``labels`` of phrases and
    notices, distinct, sorted and joined by commas; and ``license_score``, the
    likeness of the closest copy, 0 without any.  Columns of these names are
    replaced.  A text without labels has empty ones and NULL positions.
    """
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "license_score"]
    found = find_notices(documents, phrases + notices)
    is_phrase = F.col("template") < len(phrases)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    path = new_run_dir(documents.sparkSession, "license-findings")
    found.groupBy("text_key").agg(
        F.count_if(is_phrase).alias("n_base"),
        F.min(F.when(is_phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(is_phrase, F.col("first_word"))).alias("last_word"),
        joined(F.when(is_phrase, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"),
        F.max("likeness").alias("license_score"),
    ).write.parquet(path)
    findings = broadcast_if_small(documents.sparkSession.read.parquet(path).withColumnRenamed("text_key", "__key"))
    words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    kept = documents.drop(*added, "__key")
    return (
        kept.withColumns({"__key": text_key(), "n_words": words})
        .join(findings, "__key", "left")
        .select(
            *kept.columns,
            "n_words",
            F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
            "first_word",
            "last_word",
            F.coalesce("base_labels", F.lit("")).alias("base_labels"),
            F.coalesce("labels", F.lit("")).alias("labels"),
            F.coalesce("license_score", F.lit(0.0)).alias("license_score"),
        )
    )


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every one of ``documents`` names or quotes."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(documents).drop("text").withColumnRenamed("license_score", "score")
