"""Learnt audiences: devices that behave like visitors, and who is likely to visit for a campaign.

Both models are logistic regressions of Spark ML over one row of features per
device, or per campaign and device.  The features are aggregations, so a device
with very many rows is reduced before its rows meet.  Only the rows a model is
fitted to are limited, by a hash of their key; every row is scored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.functions import geo
from geoaudience.operators.joins import broadcast_if_small
from geoaudience.plans.delivery import AREA_ACCURACY, ZONE_ACCURACY, first_visits, geofences
from geoaudience.plans.graphs import ZEROED_DEVICE_ID
from geoaudience.sources.tables import read_table, stored

# A model is fitted to about this many rows.
FIT_ROWS = 500_000
# Share of the scored devices that make up the lookalike audience.
AUDIENCE_SHARE = 0.1
# Visits in the two weeks from the first date teach; those after the second are predicted.
TRAINING_DAY = "2024-04-01"
SCORING_DAY = "2024-04-15"
HORIZON_DAYS = 14
# Features look back equally far from either date, so that they mean the same.
LOOKBACK_DAYS = 30


def _share(condition: Column) -> Column:
    return F.avg(F.coalesce(condition, F.lit(False)).cast("double"))


def fit_and_score(known: DataFrame, rows: DataFrame, keys: list[str], label: str, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``keys`` of ``rows`` with ``score``: the probability of ``label`` being 1, learnt from ``known``.

    All columns but ``keys`` and ``label`` are features, and NULL counts as 0.
    Without anything to learn from, every score is 0.
    """
    features = [c for c in known.columns if c not in (*keys, label)]
    count = known.count()
    if not count:
        return rows.select(*keys, F.lit(0.0).alias("score"))
    ticket = F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))
    sample = known.where(ticket < fit_rows / count).fillna(0.0, features)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__features", withMean=True),
            LogisticRegression(featuresCol="__features", labelCol=label, regParam=1e-4, probabilityCol="__chances"),
        ]
    ).fit(sample if sample.limit(1).count() else known.fillna(0.0, features))
    scored = model.transform(rows.fillna(0.0, features))
    return scored.select(*keys, vector_to_array("__chances")[1].alias("score"))


def device_behaviour(signals: DataFrame, fences: DataFrame) -> DataFrame:
    """What every device does away from the fenced locations, one row of features per device.

    Signals near a location are left out, since they are what makes a visitor.
    """
    zones = broadcast_if_small(fences.select("zone_id").distinct())
    elsewhere = signals.withColumn(
        "zone_id", geo.coarser_cell("grid_cell_id", geo.DEFAULT_ACCURACY, ZONE_ACCURACY)
    ).join(zones, "zone_id", "left_anti")
    hour = F.hour("observation_ts")
    area = geo.coarser_cell("grid_cell_id", geo.DEFAULT_ACCURACY, AREA_ACCURACY)
    daily = elsewhere.groupBy("device_id", "observation_date").agg(
        F.count("*").alias("signals"),
        F.count_distinct(area).alias("areas"),
        _share((hour < 7) | (hour >= 21)).alias("night"),
        _share(F.col("source_type") == "primary").alias("primary"),
        _share(F.col("ip_address").isNotNull()).alias("addressed"),
    )
    return daily.groupBy("device_id").agg(
        F.log1p(F.sum("signals")).alias("signals"),
        F.log1p(F.count("*")).alias("days"),
        F.log1p(F.sum("areas")).alias("areas"),
        F.max("signals").cast("double").alias("busiest_day"),
        _share(F.dayofweek("observation_date").isin(1, 7)).alias("weekend"),
        *(F.avg(c).alias(c) for c in ("night", "primary", "addressed")),
    )


def lookalike_model(signals: DataFrame, fences: DataFrame, visits: DataFrame, segments: DataFrame) -> DataFrame:
    """Every device without a visit, how much it behaves like a visitor, and whether that puts it in the audience.

    Returns ``(device_id, score, in_audience)``.  Devices of ``signals`` and
    ``segments`` are scored, but for the zeroed advertising id.  The audience is
    the ``AUDIENCE_SHARE`` with the highest scores.
    """
    weeks = segments.groupBy("device_id").agg(
        F.count_distinct("week_start").cast("double").alias("segment_weeks"), F.avg("score").alias("segment_score")
    )
    devices = signals.select("device_id").union(segments.select("device_id"))
    devices = devices.where(F.col("device_id") != ZEROED_DEVICE_ID).distinct()
    visitors = visits.select("device_id", F.lit(1.0).alias("visitor")).distinct()
    described = reduce(
        lambda df, more: df.join(more, "device_id", "left"), (device_behaviour(signals, fences), weeks, visitors), devices
    )
    known = stored(described.fillna(0.0, ["visitor"]), "device_behaviour")
    others = known.where("visitor = 0").drop("visitor")
    scored = stored(fit_and_score(known, others, ["device_id"], "visitor"), "lookalike_scores")
    least = scored.agg(F.percentile_approx("score", 1 - AUDIENCE_SHARE, 10_000)).first()[0]
    return scored.withColumn("in_audience", F.col("score") >= F.lit(least))


def exposure(impressions: DataFrame, store_visits: DataFrame, segments: DataFrame, day: str) -> DataFrame:
    """Features of every campaign and device with an impression in the ``LOOKBACK_DAYS`` before ``day``."""
    until = F.lit(day).cast("date")

    def recent(date: Column) -> Column:
        return (date < until) & (date >= F.date_sub(until, LOOKBACK_DAYS))

    key = ["campaign_id", "device_id"]
    seen = impressions.where(recent(F.col("impression_date")) & F.col("campaign_id").isNotNull() & F.col("device_id").isNotNull())
    pairs = seen.groupBy(*key).agg(
        F.log1p(F.count("*")).alias("impressions"),
        F.log1p(F.datediff(until, F.max("impression_date"))).alias("days_since"),
        _share(F.lower("channel") == "mobile").alias("mobile"),
    )
    earlier = store_visits.where(recent(F.to_date("visit_ts")))
    own = earlier.groupBy(*key).agg(F.log1p(F.count("*")).alias("visits"))
    devices = (
        seen.groupBy("device_id").agg(F.log1p(F.count("*")).alias("all_impressions"))
        .join(earlier.groupBy("device_id").agg(F.log1p(F.count("*")).alias("all_visits")), "device_id", "left")
        .join(
            segments.where(recent(F.col("week_start"))).groupBy("device_id").agg(F.log1p(F.count("*")).alias("segments")),
            "device_id",
            "left",
        )
    )
    # A campaign's visits per exposed device so far, a small number of rows.
    rates = pairs.groupBy("campaign_id").agg(F.count("*").alias("__devices"))
    rates = rates.join(earlier.groupBy("campaign_id").agg(F.count("*").alias("__visits")), "campaign_id", "left").select(
        "campaign_id", F.log((F.coalesce("__visits", F.lit(0)) + 1) / (F.col("__devices") + 20)).alias("campaign_rate")
    )
    return pairs.join(own, key, "left").join(devices, "device_id", "left").join(rates, "campaign_id")


def later_visits(store_visits: DataFrame, day: str, days: int = HORIZON_DAYS) -> DataFrame:
    """Campaigns and devices with a visit in the ``days`` from ``day`` on, with ``visited`` 1."""
    since = F.datediff(F.to_date("visit_ts"), F.lit(day).cast("date"))
    return store_visits.where(since.between(0, days - 1)).select("campaign_id", "device_id", F.lit(1.0).alias("visited")).distinct()


def visit_propensity_model(
    impressions: DataFrame, store_visits: DataFrame, segments: DataFrame,
    training_day: str = TRAINING_DAY, scoring_day: str = SCORING_DAY,
) -> DataFrame:
    """The probability that a device that saw a campaign visits for it within two weeks of ``scoring_day``.

    Learns from the visits after ``training_day``, given what was known before
    it.  Returns ``(campaign_id, device_id, score)``; suppressed devices and
    the zeroed advertising id are neither learnt from nor scored.
    """
    out = segments.where("segment = 'suppressed'").select("device_id").distinct()

    def counted(df: DataFrame) -> DataFrame:
        return df.where(F.col("device_id") != ZEROED_DEVICE_ID).join(out, "device_id", "left_anti")

    key = ["campaign_id", "device_id"]
    before = counted(exposure(impressions, store_visits, segments, training_day))
    known = before.join(later_visits(store_visits, training_day), key, "left").fillna(0.0, ["visited"])
    now = counted(exposure(impressions, store_visits, segments, scoring_day))
    return fit_and_score(stored(known, "campaign_exposure"), now, key, "visited")


def run_lookalike_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    signals = read_table(spark, tables_dir, "device_signals")
    fences = stored(geofences(read_table(spark, tables_dir, "target_locations")), "geofences")
    return lookalike_model(signals, fences, first_visits(signals, fences), read_table(spark, tables_dir, "device_segments"))


def run_visit_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("impressions", "store_visits", "device_segments")
    return visit_propensity_model(*(read_table(spark, tables_dir, name) for name in names))
