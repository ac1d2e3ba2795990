"""A mix of sources by target weights, as weighted fair queueing serves flows.

The documents of each source stand in a shuffled queue.  A document's virtual
finish time is the number of words its source has sent once it is through,
divided by the source's target.  Taking documents by finish time until the
word budget is spent interleaves the sources at their weights from the first
document to the last, and every source reaches its target at time 1.  The targets
add up to the budget, so it is spent at that time too: each source is cut at its
own target, and only the mix itself is sorted by finish time.  A source
smaller than its target starts its queue again, up to ``MAX_PASSES`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoaudience.llm.row_keys import ROW, with_row_keys
from geoaudience.llm.running import total_before
from geoaudience.operators.joins import broadcast_if_small
from geoaudience.session import new_run_dir
from geoaudience.sources.tables import read_table

MAX_PASSES = 3
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Weigh the sources 1, 2, 3, 1, 2, ... by code point, NULL last.

    ``sources`` has one row per source, so one window over it is small
    against the documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return sources.withColumn("weight", weight)


def source_targets(sources: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Share the budget by weight, with no source above ``max_passes`` times its size.

    ``sources`` has ``source``, ``source_size`` and ``weight``; the budget is
    the sum of all sizes.  What a full source cannot take is shared again by
    weight.  All that the rounds bring to the driver are two sums: a source is
    full when its limit is at most ``level`` times its weight, and the level
    only rises, until no more sources fill.
    """
    limit = F.col("source_size") * F.lit(max_passes)
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        open_ = limit > F.lit(level) * F.col("weight")
        left, weight, now_full = sources.agg(
            F.coalesce(F.sum(F.when(~open_, limit)), F.lit(0)),
            F.coalesce(F.sum(F.when(open_, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(~open_, 1)),
        ).first()
        if now_full == full or not weight:
            break
        level, full = (budget - left) / weight, now_full
    return sources.withColumn("target", F.least(limit.cast("double"), F.lit(float(level)) * F.col("weight")))


def mix_sources(
    documents: DataFrame,
    weigh=cycling_weights,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
    row_key: str | None = None,
) -> DataFrame:
    """What the mix takes of each document, one row per row of ``documents``.

    Returns ``doc_id, source, size, source_size, target, taken, finish``: sizes
    count words, ``taken`` counts repeats, and sorting by ``finish`` gives the
    mixed order.  The document at which its source's target ends is taken in
    part.  Documents without words, and sources without any, take nothing.
    Reruns agree, since the order comes from a hash of ``doc_id``; rows that
    repeat a ``doc_id`` queue one after the other.  ``row_key`` names a unique
    column of ``documents`` that is returned as well, to find the rows again.
    """
    spark = documents.sparkSession
    sized = new_run_dir(spark, "mixing-sizes")
    keys = [row_key] if row_key else []
    documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("content"), *keys
    ).write.parquet(sized)
    sizes = spark.read.parquet(sized)

    sources = new_run_dir(spark, "mixing-sources")
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weigh(sums).write.parquet(sources)
    targets = source_targets(spark.read.parquet(sources), max_passes).drop("weight")

    ties = [F.col(c) for c in ("doc_id", "size", "content", *keys)]
    queued = total_before(sizes, F.col("source"), F.xxhash64(F.lit(seed), "doc_id"), F.col("size"), "ahead", ties)
    targets = broadcast_if_small(targets.select(F.struct("source").alias("__s"), "source_size", "target"))
    joined = queued.withColumn("__s", F.struct("source")).join(targets, "__s")
    budget = F.round("target").cast("long")
    taken = sum(
        F.greatest(
            F.lit(0).cast("long"), F.least(F.col("size"), budget - F.col("ahead") - F.col("source_size") * F.lit(done))
        )
        for done in range(max_passes)
    )
    finish = (F.col("ahead") + F.col("size")) / F.when(F.col("target") > 0, F.col("target"))
    return joined.select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), finish.alias("finish"), *keys
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``documents``, repeated and in mixed order.

    A document appears once for every time most of its words are taken; texts
    stay whole.  Rows that repeat a ``doc_id`` or have none count like others.
    """
    rows = with_row_keys(documents, "mixing-rows")
    plan = mix_sources(rows, row_key=ROW, **options).where("taken > 0")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    chosen = plan.select(ROW, "finish", (F.col("target") / F.col("source_size")).alias("__turn"), times.alias("__times"))
    repeated = chosen.where("__times > 0").select(
        ROW, F.explode(F.sequence(F.lit(0), F.col("__times") - 1)).alias("__pass"), "finish", "__turn"
    )
    timed = repeated.select(ROW, (F.col("finish") + F.col("__pass") / F.col("__turn")).alias("__finish"))
    return rows.join(broadcast_if_small(timed), ROW).orderBy("__finish", "doc_id", ROW).select(*documents.columns)


def run_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a 1 : 2 : 3 mix of the sources takes of ``documents``."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
