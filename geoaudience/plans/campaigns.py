"""Campaign reporting: impressions, reach, attributed visits and segment checks.

Aggregates are computed before joins (per campaign and day, per campaign),
so the final joins meet one row per campaign.  Suppression is an anti join,
which keeps rows with a NULL device id (NOT EXISTS semantics) and lets a NULL
in the suppression list suppress nobody.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoaudience.plans.graphs import ZEROED_DEVICE_ID
from geoaudience.plans.parcels import device_households
from geoaudience.session import output_dir
from geoaudience.sources.tables import read_table

# Campaign status that counts as active (compared exactly).
ACTIVE_STATUS = "active"
# Segment whose members are never credited with a visit.
SUPPRESSED_SEGMENT = "suppressed"
# Report date used by the run_* helpers; the job functions default to today.
DEFAULT_AS_OF = "2024-04-15"

REPORT_COLUMNS = [
    "campaign_id",
    "campaign_name",
    "total_impressions",
    "total_reach",
    "mobile_impressions",
    "desktop_impressions",
    "attributed_visits",
    "report_date",
]


def _date(d) -> F.Column:
    """A date literal, or the current date when ``d`` is None."""
    return F.current_date() if d is None else F.lit(str(d)).cast("date")


def active_campaigns(campaigns: DataFrame, as_of=None) -> DataFrame:
    """Campaigns with status exactly 'active' that started on or before ``as_of`` (default today)."""
    return campaigns.where(
        (F.col("status") == ACTIVE_STATUS) & (F.col("start_date") <= _date(as_of))
    ).select("campaign_id", "campaign_name", "start_date", "end_date")


def daily_impressions(impressions: DataFrame, campaigns: DataFrame, as_of=None) -> DataFrame:
    """Impressions, distinct devices and mobile/desktop counts per active campaign and day."""
    active = active_campaigns(campaigns, as_of).select("campaign_id")
    kept = impressions.join(active, "campaign_id", "left_semi")
    return impression_counts(kept)


def impression_counts(impressions: DataFrame) -> DataFrame:
    """Per campaign and day (NULLs as groups): rows, distinct devices, mobile and desktop rows."""
    return impressions.groupBy("campaign_id", "impression_date").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("device_id").alias("unique_devices"),
        F.count(F.when(F.col("channel") == "mobile", F.lit(1))).alias("mobile_count"),
        F.count(F.when(F.col("channel") == "desktop", F.lit(1))).alias("desktop_count"),
    )


def suppression_list(segments: DataFrame) -> DataFrame:
    """Device ids never credited with a visit (any week)."""
    return segments.where(F.col("segment") == SUPPRESSED_SEGMENT).select("device_id")


def unsuppressed_visits(store_visits: DataFrame, segments: DataFrame) -> DataFrame:
    """Store visits of devices not on the suppression list (NULL device ids kept)."""
    return store_visits.join(suppression_list(segments), "device_id", "left_anti")


def visit_attribution(store_visits: DataFrame, segments: DataFrame) -> DataFrame:
    """Distinct unsuppressed visiting devices per campaign (NULL campaign is a group)."""
    return unsuppressed_visits(store_visits, segments).groupBy("campaign_id").agg(
        F.count_distinct("device_id").alias("attributed_visits")
    )


def campaign_performance(
    campaigns: DataFrame,
    impressions: DataFrame,
    store_visits: DataFrame,
    segments: DataFrame,
    as_of=None,
) -> DataFrame:
    """One row per active campaign: summed daily metrics, attributed visits, report date.

    ``total_reach`` sums daily distinct devices (device-days).  Metrics of a
    campaign without impressions, and visits of a campaign without
    unsuppressed visits, stay NULL.
    """
    active = active_campaigns(campaigns, as_of)
    daily = daily_impressions(impressions, campaigns, as_of)
    totals = daily.groupBy("campaign_id").agg(
        F.sum("impressions").alias("total_impressions"),
        F.sum("unique_devices").alias("total_reach"),
        F.sum("mobile_count").alias("mobile_impressions"),
        F.sum("desktop_count").alias("desktop_impressions"),
    )
    visits = visit_attribution(store_visits, segments)
    report = active.join(totals, "campaign_id", "left").join(visits, "campaign_id", "left")
    return report.select(
        "campaign_id",
        "campaign_name",
        F.col("total_impressions").cast("long"),
        F.col("total_reach").cast("long"),
        F.col("mobile_impressions").cast("long"),
        F.col("desktop_impressions").cast("long"),
        F.col("attributed_visits").cast("long"),
        _date(as_of).alias("report_date"),
    )


def append_report(report: DataFrame, path: str) -> None:
    """Append report rows to the report table by position (a rerun appends again)."""
    report.select(*REPORT_COLUMNS).write.mode("append").parquet(path)


def write_report_partition(report: DataFrame, path: str) -> None:
    """Replace only the ``report_date`` partitions present in ``report``."""
    (
        report.select(*REPORT_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report table written by :func:`write_report_partition`, columns in report order."""
    df = spark.read.parquet(path)
    return df.withColumn("report_date", F.col("report_date").cast("date")).select(*REPORT_COLUMNS)


def exposed_visit_attribution(
    store_visits: DataFrame, impressions: DataFrame, segments: DataFrame
) -> DataFrame:
    """Distinct unsuppressed devices whose visit came on or after an impression of the campaign.

    Both sides are reduced to one row per (campaign, device) first -- the
    latest visit day and the earliest impression day -- so a hot device never
    fans out in the join.
    """
    visits = (
        unsuppressed_visits(store_visits, segments)
        .where(F.col("campaign_id").isNotNull() & F.col("device_id").isNotNull())
        .groupBy("campaign_id", "device_id")
        .agg(F.max(F.to_date("visit_ts")).alias("last_visit_day"))
    )
    exposures = (
        impressions.where(
            F.col("campaign_id").isNotNull()
            & F.col("device_id").isNotNull()
            & F.col("impression_date").isNotNull()
        )
        .groupBy("campaign_id", "device_id")
        .agg(F.min("impression_date").alias("first_impression_day"))
    )
    exposed = visits.join(exposures, ["campaign_id", "device_id"]).where(
        F.col("first_impression_day") <= F.col("last_visit_day")
    )
    return exposed.groupBy("campaign_id").agg(F.count_distinct("device_id").alias("exposed_visitors"))


def campaign_frequency(impressions: DataFrame) -> DataFrame:
    """Per campaign, how many devices saw it exactly ``k`` times."""
    per_device = (
        impressions.where(F.col("campaign_id").isNotNull() & F.col("device_id").isNotNull())
        .groupBy("campaign_id", "device_id")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    return per_device.groupBy("campaign_id", "k").agg(F.count(F.lit(1)).alias("devices"))


def segment_overlap(segments: DataFrame) -> DataFrame:
    """Per week and pair of segment names (binary order), devices in both.

    Each device's distinct segments in a week form one small sorted set; the
    pairs are generated from that set, so the work is bounded by the number
    of segment names per device, never by the size of a segment.
    """
    sets = (
        segments.where(
            F.col("device_id").isNotNull() & F.col("segment").isNotNull() & F.col("week_start").isNotNull()
        )
        .groupBy("week_start", "device_id")
        .agg(F.array_sort(F.collect_set("segment")).alias("segs"))
    )
    pairs = F.flatten(
        F.transform(
            "segs",
            lambda a: F.transform(
                F.filter("segs", lambda b: b > a),
                lambda b: F.struct(a.alias("segment_1"), b.alias("segment_2")),
            ),
        )
    )
    exploded = sets.select("week_start", F.explode(pairs).alias("p"))
    return exploded.groupBy("week_start", "p.segment_1", "p.segment_2").agg(
        F.count(F.lit(1)).alias("shared_devices")
    )


# Segments counted by the weekly validation summary.
VALIDATED_SEGMENTS = ("segment_a", "segment_b", "segment_c")
DEFAULT_WEEK = "2024-03-11"


def weekly_validation(segments: DataFrame, week_start=DEFAULT_WEEK) -> DataFrame:
    """One row for the week: record count, distinct devices in segments a-c, and a message."""
    week = segments.where(F.col("week_start") == _date(week_start))
    counts = [
        F.count_distinct(F.when(F.col("segment") == s, F.col("device_id"))).alias(f"seg_{s[-1]}")
        for s in VALIDATED_SEGMENTS
    ]
    summary = week.agg(F.count(F.lit(1)).alias("total_records"), *counts)
    message = F.format_string(
        "Records: %d; seg_a: %d; seg_b: %d; seg_c: %d", "total_records", "seg_a", "seg_b", "seg_c"
    )
    return summary.select("total_records", "seg_a", "seg_b", "seg_c", message.alias("message"))


# The weekly summary as parameterized SQL over a registered table or view.
WEEKLY_VALIDATION_STATEMENT = """
SELECT count(1) AS total_records,
       count(DISTINCT CASE WHEN segment = 'segment_a' THEN device_id END) AS seg_a,
       count(DISTINCT CASE WHEN segment = 'segment_b' THEN device_id END) AS seg_b,
       count(DISTINCT CASE WHEN segment = 'segment_c' THEN device_id END) AS seg_c
FROM IDENTIFIER(:segments_table)
WHERE week_start = :week_start
"""


def weekly_validation_sql(spark: SparkSession, segments_table: str, week_start=DEFAULT_WEEK) -> DataFrame:
    """:func:`weekly_validation` for SQL users: the week and table are bound parameters.

    Binding keeps the statement text fixed, so it is parsed once and cannot be
    altered by the values passed in.
    """
    counts = spark.sql(
        WEEKLY_VALIDATION_STATEMENT,
        args={"segments_table": segments_table, "week_start": _date_value(week_start)},
    )
    message = F.format_string(
        "Records: %d; seg_a: %d; seg_b: %d; seg_c: %d", "total_records", "seg_a", "seg_b", "seg_c"
    )
    return counts.select("total_records", "seg_a", "seg_b", "seg_c", message.alias("message"))


def _date_value(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def campaign_reach_curve(impressions: DataFrame) -> DataFrame:
    """Per campaign and day: devices reached for the first time, all reached so far, and their share of the final reach.

    Each device counts on the day of its first impression of the campaign, so
    the windows see one row per campaign and day, not the devices.
    """
    days = (
        impressions.where(
            F.col("campaign_id").isNotNull() & F.col("impression_date").isNotNull() & F.col("device_id").isNotNull()
        )
        .groupBy("campaign_id", "device_id")
        .agg(F.min("impression_date").alias("first"), F.collect_set("impression_date").alias("dates"))
        .select("campaign_id", F.explode("dates").alias("impression_date"), "first")
        .groupBy("campaign_id", "impression_date")
        .agg(F.count_if(F.col("first") == F.col("impression_date")).alias("new_devices"))
    )
    campaign = Window.partitionBy("campaign_id")
    reach = F.sum("new_devices").over(campaign.orderBy("impression_date"))
    return days.withColumn("reach", reach).withColumn("reach_share", F.col("reach") / F.max("reach").over(campaign))


def household_of_device(signals: DataFrame, parcels: DataFrame) -> DataFrame:
    """The household whose parcels hold most of a device's signals (ties: lower id).

    The zeroed advertising id stands for many devices and has none.
    """
    links = device_households(signals.where(F.col("device_id") != ZEROED_DEVICE_ID), parcels)
    best = F.min(F.struct((-F.col("signals")).alias("fewer"), "household_id"))
    return links.groupBy("device_id").agg(best["household_id"].alias("household_id"))


def campaign_household_report(
    impressions: DataFrame, store_visits: DataFrame, segments: DataFrame, households: DataFrame
) -> DataFrame:
    """Reach and visits per campaign, counted by household.

    ``households`` gives each device its household.  A household is reached
    when any of its devices saw the campaign; ``cross_device_households`` are
    those visited only by devices that did not see it themselves.
    """
    saw = impressions.select("campaign_id", "device_id", F.lit(1).alias("seen"), F.lit(False).alias("visited"))
    came = unsuppressed_visits(store_visits, segments).select(
        "campaign_id", "device_id", F.lit(0).alias("seen"), F.lit(True).alias("visited")
    )
    devices = (
        saw.unionByName(came)
        .where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "device_id")
        .agg(F.sum("seen").alias("seen"), F.max("visited").alias("visited"))
    )
    reached = (
        devices.join(households, "device_id")
        .groupBy("campaign_id", "household_id")
        .agg(
            F.count_if(F.col("seen") > 0).alias("devices"),
            F.sum("seen").alias("impressions"),
            F.max("visited").alias("visited"),
            F.max(F.col("visited") & (F.col("seen") > 0)).alias("visitor_saw"),
        )
        .where(F.col("devices") > 0)
    )
    return reached.groupBy("campaign_id").agg(
        F.count("*").alias("households"),
        F.sum("devices").alias("devices"),
        F.sum("impressions").alias("impressions"),
        F.count_if("visited").alias("visiting_households"),
        F.count_if(F.col("visited") & ~F.col("visitor_saw")).alias("cross_device_households"),
    )


# ---------------------------------------------------------------------------
# Runners


def run_campaign_household_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    households = household_of_device(read_table(spark, tables_dir, "device_signals"), read_table(spark, tables_dir, "parcels"))
    names = ("impressions", "store_visits", "device_segments")
    return campaign_household_report(*(read_table(spark, tables_dir, name) for name in names), households)


def run_daily_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_impressions(
        read_table(spark, tables_dir, "impressions"), read_table(spark, tables_dir, "campaigns"), DEFAULT_AS_OF
    )


def run_visit_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_attribution(
        read_table(spark, tables_dir, "store_visits"), read_table(spark, tables_dir, "device_segments")
    )


def _performance(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return campaign_performance(
        read_table(spark, tables_dir, "campaigns"),
        read_table(spark, tables_dir, "impressions"),
        read_table(spark, tables_dir, "store_visits"),
        read_table(spark, tables_dir, "device_segments"),
        as_of,
    )


def run_campaign_performance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = output_dir(spark, "campaign_report") + "/monthly_performance"
    append_report(_performance(spark, tables_dir, DEFAULT_AS_OF), path)
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


def run_campaign_report_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = output_dir(spark, "campaign_report_partitioned") + "/monthly_performance"
    for as_of in ("2024-04-15", "2024-04-30", "2024-04-15"):
        write_report_partition(_performance(spark, tables_dir, as_of), path)
    return read_report(spark, path)


def run_exposed_visit_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposed_visit_attribution(
        read_table(spark, tables_dir, "store_visits"),
        read_table(spark, tables_dir, "impressions"),
        read_table(spark, tables_dir, "device_segments"),
    )


def run_campaign_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_frequency(read_table(spark, tables_dir, "impressions"))


def run_segment_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_overlap(read_table(spark, tables_dir, "device_segments"))


def run_weekly_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_validation(read_table(spark, tables_dir, "device_segments"))


def run_campaign_reach_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_reach_curve(read_table(spark, tables_dir, "impressions"))
