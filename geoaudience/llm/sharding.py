"""Rendezvous hashing of records over weighted shards.

Every record scores each shard with a hash of its key and the shard, scaled by
the shard's weight, and goes to the shard that scores highest.  The score of a
shard does not depend on the others, so a new shard only takes records into
itself, and a removed one only gives its own away.  All of it is built-in
column functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.llm.running import total_before
from geoaudience.sources.tables import read_table

SHARDS = 16


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a record by its key; all NULL keys go to one shard.

    ``weights`` gives each shard's share of the records.  With u uniform in
    (0, 1), -weight / ln(u) is largest for a shard with probability
    proportional to its weight.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a weight above zero")

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11)
        return -F.lit(float(weight)) / F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53)))

    scores = [F.struct(score(s, w).alias("score"), F.lit(s).alias("shard")) for s, w in weights.items()]
    return (F.array_max(F.array(*scores)) if len(scores) > 1 else scores[0]).getField("shard").cast("int")


def shard_records(df: DataFrame, key: str, weights: Mapping[int, float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, gapless from 0.

    The slots follow a hash of the key, so a shard's records are shuffled.
    Rows that repeat a key stay together in one shard with a slot each.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    placed = df.drop("shard", "slot").withColumn("shard", rendezvous_shard(F.col(key), weights))
    return total_before(
        placed, F.col("shard"), F.xxhash64(F.col(key)), F.lit(1).cast("long"), "slot", [F.col(key)]
    )


def document_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's shard, its slot there, and its shard once one more is added.

    ``size`` is the text's UTF-8 bytes plus a separator byte; a NULL text has
    no bytes and the checksum of an empty one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    even = {s: 1.0 for s in range(shards)}
    rows = documents.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), even | {shards: 1.0}).alias("grown_shard"),
    )
    return shard_records(rows, "doc_id", even).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def run_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` over 16 even shards."""
    return document_shards(read_table(spark, tables_dir, "documents"))
