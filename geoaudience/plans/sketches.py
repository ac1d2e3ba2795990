"""Approximate reach, quantiles and heavy hitters with bounded memory.

* Distinct devices per cell: DataSketches HLL sketches with an error of about
  0.8%, which take only a few bytes for the many cells with few devices.
* Campaign reach: DataSketches HLL sketches per campaign and day.  Sketches
  are mergeable, so the all-days reach is a union of the daily sketches, not
  a second pass over the impressions; they can be stored and rolled up later.
* Activity quantiles: ``percentile_approx`` with a rank error of 1/10,000.
* Heavy devices: a frequent-items pass (Misra-Gries style, ``freqItems``)
  bounds the candidates to at most 1/support ids, which are then counted
  exactly in one filtered aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoaudience.sources.tables import read_table

# log2 of the number of HLL buckets of a cell's sketch (about 0.8% error).
CELL_REACH_LG_K = 14
# log2 of the number of HLL buckets of a campaign reach sketch (about 0.8% error).
REACH_SKETCH_LG_K = 14
# Rank accuracy of the activity quantiles (1 / accuracy of the count).
QUANTILE_ACCURACY = 10_000
ACTIVITY_QUANTILES = (0.5, 0.9, 0.99)
# Share of all signals from which a device counts as heavy.
HEAVY_SHARE = 0.01
# Support of the candidate pass: below the reporting share, so no heavy device is missed.
HEAVY_SUPPORT = 0.009


def approx_cell_reach(signals: DataFrame, lg_k: int = CELL_REACH_LG_K) -> DataFrame:
    """Estimated distinct devices and exact signal count per cell."""
    return (
        signals.where(F.col("grid_cell_id").isNotNull())
        .groupBy("grid_cell_id")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_k)).cast("double").alias("approx_devices"),
            F.count(F.lit(1)).alias("signals"),
        )
    )


def daily_reach_sketches(impressions: DataFrame, lg_k: int = REACH_SKETCH_LG_K) -> DataFrame:
    """One mergeable HLL sketch of devices per campaign and impression day."""
    return (
        impressions.where(F.col("campaign_id").isNotNull() & F.col("impression_date").isNotNull())
        .groupBy("campaign_id", "impression_date")
        .agg(F.hll_sketch_agg("device_id", lg_k).alias("sketch"))
    )


def approx_campaign_reach(impressions: DataFrame, lg_k: int = REACH_SKETCH_LG_K) -> DataFrame:
    """Estimated reach per campaign and day, plus one all-days row per campaign.

    The all-days row (``impression_date`` NULL) is the union of every daily
    sketch of the campaign, including impressions without a date.
    """
    dated = daily_reach_sketches(impressions, lg_k)
    undated = (
        impressions.where(F.col("campaign_id").isNotNull() & F.col("impression_date").isNull())
        .groupBy("campaign_id")
        .agg(F.hll_sketch_agg("device_id", lg_k).alias("sketch"))
    )
    per_day = dated.select(
        "campaign_id", "impression_date", F.hll_sketch_estimate("sketch").cast("double").alias("approx_reach")
    )
    all_days = (
        dated.select("campaign_id", "sketch")
        .unionByName(undated)
        .groupBy("campaign_id")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select(
            "campaign_id",
            F.lit(None).cast("date").alias("impression_date"),
            F.hll_sketch_estimate("sketch").cast("double").alias("approx_reach"),
        )
    )
    return per_day.unionByName(all_days)


def approx_activity_quantiles(
    signals: DataFrame, quantiles=ACTIVITY_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """p50, p90 and p99 of signals per device, per arrival day."""
    per_device = signals.groupBy("observation_date", "device_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", list(quantiles), accuracy)
    names = [f"p{int(round(p * 100))}" for p in quantiles]
    return per_device.groupBy("observation_date").agg(q.alias("q")).select(
        "observation_date", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    )


def approx_heavy_devices(
    signals: DataFrame, share: float = HEAVY_SHARE, support: float = HEAVY_SUPPORT
) -> DataFrame:
    """Devices emitting at least ``share`` of all signals (NULL ids excluded).

    The candidate pass keeps at most ``1/support`` ids, so the exact count
    that follows filters on a short, bounded list.
    """
    ids = signals.where(F.col("device_id").isNotNull()).select("device_id")
    candidates = ids.freqItems(["device_id"], support).first()[0] or []
    tagged = ids.select(F.when(F.col("device_id").isin(list(candidates)), F.col("device_id")).alias("cand"))
    # At most one row per candidate plus one for all other ids, so the total is cheap.
    counts = tagged.groupBy("cand").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.withColumn("approx_share", F.col("n") / total)
        .where(F.col("cand").isNotNull() & (F.col("approx_share") >= share))
        .select(F.col("cand").alias("device_id"), "approx_share")
    )


def run_approx_cell_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_cell_reach(read_table(spark, tables_dir, "device_signals"))


def run_approx_campaign_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_campaign_reach(read_table(spark, tables_dir, "impressions"))


def run_approx_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_activity_quantiles(read_table(spark, tables_dir, "device_signals"))


def run_approx_heavy_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_devices(read_table(spark, tables_dir, "device_signals"))
