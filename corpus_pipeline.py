"""From raw documents to training ids: select, clean, deduplicate, mix and encode.

Every stage takes the session, the documents its predecessor kept and the
folder of the tables, and its result is written before the next one reads it.
Documents are long rows, so the stages have Spark pass them to Python in
smaller batches than usual, which bounds the memory of its tasks.
"""

from __future__ import annotations

import os
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.llm import mixing, near_duplicates, quality, sentence_pieces, toxicity
from geoaudience.session import new_run_dir
from geoaudience.sources.tables import read_table

# Documents that Spark hands to Python at a time.
BATCH_ROWS = 1000


def in_small_batches(stage):
    """Let the session hand ``BATCH_ROWS`` rows at a time to Python from this stage on."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what reads like the documents labelled as good."""
    return quality.resample(docs, read_table(spark, sf_dir, "labels")).select(*docs.columns)


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the nearest labelled documents call toxic."""
    scored = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same five-word shingles."""
    return near_duplicates.keep_one_of_each(docs)


@in_small_batches
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight; documents of small heavy sources repeat."""
    return mixing.mixed_documents(docs)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into piece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL)
    return sentence_pieces.encode_pieces(docs, model).select("doc_id", "source", "lang", "piece_ids")


STAGES = [
    ("quality classifier", select_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is a Parquet table in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
