"""Household resolution: postal codes, household ids, parcels and new households.

The updates of the classic multi-pass job (fill the extended postal code,
match two providers in order, link parcels) are one projection plus two
left joins in a single plan, written once as the next snapshot.  Each lookup
is first reduced to one row per key (smallest id), so duplicated provider
rows never multiply records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoaudience.functions.text import (
    address_type,
    is_digits,
    normalize_address,
    street_number,
    strip_digits,
    trim_upper,
)
from geoaudience.operators.sequence import number_globally
from geoaudience.operators.updates import fill_from, left_join_spreading_nulls, update_where
from geoaudience.session import output_dir
from geoaudience.sources.releases import live_table, publish_release
from geoaudience.sources.tables import read_table, replace_table, stored

RECORD_COLUMNS = [
    "household_id",
    "parcel_id",
    "postal_code_ext",
    "zip5",
    "zip4",
    "zip2",
    "state",
    "city",
    "address_1",
    "address_2",
]
# Provider names, in matching order.
PRIMARY_PROVIDER = "primary"
SUPPLEMENTARY_PROVIDER = "supplementary"
# Source label of minted households.
MINTED_SOURCE = "household_quarterly"


def postal_code_extend(records: DataFrame) -> DataFrame:
    """Fill a NULL or empty ``postal_code_ext`` from valid 5-, 4- and 2-digit ZIP parts."""
    missing = F.col("postal_code_ext").isNull() | (F.col("postal_code_ext") == "")
    valid = is_digits("zip5", 5) & is_digits("zip4", 4) & is_digits("zip2", 2)
    return update_where(
        records, "postal_code_ext", F.concat("zip5", "zip4", "zip2"), missing & valid
    ).select(*RECORD_COLUMNS)


def provider_lookup(postal_households: DataFrame) -> DataFrame:
    """One row per postal code: smallest primary id and smallest supplementary id."""
    usable = postal_households.where(
        F.col("postal_code_ext").isNotNull() & F.col("household_id").isNotNull()
    )
    return usable.groupBy("postal_code_ext").agg(
        F.min(F.when(F.col("provider") == PRIMARY_PROVIDER, F.col("household_id"))).alias("__primary"),
        F.min(F.when(F.col("provider") == SUPPLEMENTARY_PROVIDER, F.col("household_id"))).alias(
            "__supplementary"
        ),
    )


def household_match(records: DataFrame, postal_households: DataFrame) -> DataFrame:
    """Fill NULL household ids by postal code: primary provider first, then supplementary."""
    joined = left_join_spreading_nulls(records, provider_lookup(postal_households), "postal_code_ext")
    return joined.withColumn(
        "household_id", F.coalesce("household_id", "__primary", "__supplementary")
    ).select(*RECORD_COLUMNS)


def parcel_link(records: DataFrame, parcels: DataFrame) -> DataFrame:
    """Fill NULL parcel ids with the smallest parcel of the record's household."""
    return fill_from(records, "household_id", "parcel_id", parcels, "household_id", "parcel_id").select(
        *RECORD_COLUMNS
    )


def resolve_records(records: DataFrame, postal_households: DataFrame, parcels: DataFrame) -> DataFrame:
    """Extend postal codes, match households, then link parcels."""
    return parcel_link(household_match(postal_code_extend(records), postal_households), parcels)


def _trim_whitespace(c) -> F.Column:
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def household_mint_ids(matched: DataFrame, postal_households: DataFrame) -> DataFrame:
    """One new household per postal code that stays unmatched.

    Ids continue after the largest provider id, in ascending code order, and
    are gap-free.  Attributes are aggregated separately (``MAX`` of state and
    city, ``MIN`` of zip5 as an integer and of both address lines).
    """
    unmatched = matched.where(
        F.col("household_id").isNull()
        & F.col("postal_code_ext").isNotNull()
        & (F.col("postal_code_ext") != "")
    )
    per_code = unmatched.groupBy("postal_code_ext").agg(
        F.max(trim_upper("state")).alias("state"),
        F.min(_trim_whitespace("zip5").try_cast("int")).alias("zip5"),
        F.max(trim_upper("city")).alias("city"),
        F.min(F.trim(F.upper("address_1"))).alias("address_primary"),
        F.min(F.trim(F.upper("address_2"))).alias("address_secondary"),
    )
    largest = postal_households.agg(F.max("household_id")).first()[0] or 0
    numbered = number_globally(per_code, [F.col("postal_code_ext")], "__rank")
    return numbered.select(
        (F.lit(int(largest)) + F.col("__rank")).alias("household_id"),
        "postal_code_ext",
        "state",
        "zip5",
        "city",
        "address_primary",
        "address_secondary",
        F.lit(MINTED_SOURCE).alias("source"),
    )


def household_graph_build(
    records: DataFrame, postal_households: DataFrame, parcels: DataFrame, out_dir: str
) -> DataFrame:
    """The whole household job; returns the updated records.

    Writes the next snapshot of the records and the new-households table
    under ``out_dir``.  Minted ids are not written back to the records.
    """
    spark = records.sparkSession
    matched = household_match(postal_code_extend(records), postal_households)
    parcel_link(matched, parcels).write.mode("overwrite").parquet(f"{out_dir}/household_records")
    replace_table(household_mint_ids(matched, postal_households), f"{out_dir}/new_households")
    return spark.read.parquet(f"{out_dir}/household_records")


def household_graph_publish(
    records: DataFrame, postal_households: DataFrame, parcels: DataFrame, root: str
) -> DataFrame:
    """Bring new households into use; return the updated records.

    Records without a household take the one minted for their postal code, and
    then a parcel.  The household reference gains the new households as
    entries of the primary provider, so later runs match their codes and mint
    nothing for them.  Records and reference are published together.
    """
    matched = stored(household_match(postal_code_extend(records), postal_households), "matched_records")
    minted = stored(household_mint_ids(matched, postal_households), "minted_households")
    housed = fill_from(matched, "postal_code_ext", "household_id", minted, "postal_code_ext", "household_id")
    added = minted.select("postal_code_ext", "household_id", F.lit(PRIMARY_PROVIDER).alias("provider"))
    tables = {
        "household_records": parcel_link(housed, parcels),
        "postal_households": postal_households.unionByName(added, allowMissingColumns=True),
    }
    return publish_release(records.sparkSession, root, tables)["household_records"]


def address_parse(raw: DataFrame, column: str = "address_1") -> DataFrame:
    """Clean and classify raw addresses; NULL and all-space values are dropped.

    The class, street number and its non-digit part are read from the raw
    text, the cleaned form from :func:`normalize_address`.
    """
    addresses = raw.select(F.col(column).alias("address_raw")).where(
        F.length(F.trim("address_raw")) > 0
    )
    number = street_number("address_raw")
    return addresses.select(
        "address_raw",
        normalize_address("address_raw").alias("address_clean"),
        address_type("address_raw").alias("address_type"),
        number.alias("street_number"),
        strip_digits(number).alias("non_numeric_check"),
    )


def address_normalize(locations: DataFrame) -> DataFrame:
    """Canonical street address of every target location."""
    return locations.select("location_id", normalize_address("address_1").alias("address_clean"))


# ---------------------------------------------------------------------------
# Runners


def _inputs(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "household_records"),
        read_table(spark, tables_dir, "postal_households"),
        read_table(spark, tables_dir, "parcels"),
    )


def run_postal_code_extend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return postal_code_extend(read_table(spark, tables_dir, "household_records"))


def run_household_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, postal, _ = _inputs(spark, tables_dir)
    return household_match(postal_code_extend(records), postal)


def run_parcel_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, postal, parcels = _inputs(spark, tables_dir)
    return resolve_records(records, postal, parcels)


def run_household_mint_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, postal, _ = _inputs(spark, tables_dir)
    minted = household_mint_ids(household_match(postal_code_extend(records), postal), postal)
    return replace_table(minted, output_dir(spark, "household_mint_ids") + "/new_households")


def run_household_graph_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, postal, parcels = _inputs(spark, tables_dir)
    return household_graph_build(records, postal, parcels, output_dir(spark, "household_graph"))


def run_household_graph_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """With an output root, the reference published by the last run is the one that is extended."""
    records, postal, parcels = _inputs(spark, tables_dir)
    root = output_dir(spark, "household_graph_publish")
    live = live_table(spark, root, "postal_households")
    return household_graph_publish(records, postal if live is None else live, parcels, root)


def run_address_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_parse(read_table(spark, tables_dir, "household_records"))


def run_address_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return address_normalize(read_table(spark, tables_dir, "target_locations"))
