"""Jobs over the keyed incident table: the monthly models, their checks, the cursor and freshness.

Each job takes a Spark session and the folder holding the tables (``<folder>/<table>.parquet``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.functions.expressions import format_iso_seconds
from kindling.operators import quality
from kindling.plans.incidents import (
    CURSOR,
    KEY,
    UPDATED,
    curated,
    monthly_aggregate,
    published_order,
    read_table,
    staging,
)
from kindling.session import prepare_session

KEYED = "incidents_current"


def keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, KEYED)


def aggregate_of(keyed: DataFrame) -> DataFrame:
    """The monthly aggregate built from the latest row per id."""
    return monthly_aggregate(staging(keyed))


def monthly_incident_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, property loss and fire fatalities per month, supervisor district, neighbourhood and
    battalion, from the latest row per id. One row per group, unordered."""
    return aggregate_of(keyed_table(spark, data_dir))


def sorted_monthly_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly aggregate in its published order: newest month first, then district and battalion."""
    return published_order(aggregate_of(keyed_table(spark, data_dir)))


def curated_monthly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer-facing view: the monthly aggregate without Treasure Island (and without NULL
    neighbourhoods), in published order.

    The exclusion is on a group key, so Catalyst pushes it below the aggregate but, correctly, not below the
    latest-row window.
    """
    return published_order(curated(aggregate_of(keyed_table(spark, data_dir))))


def blank_neighborhood_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model check: neighbourhood values of aggregate rows that are empty after trimming spaces."""
    return quality.blank_strings(aggregate_of(keyed_table(spark, data_dir)), "neighborhood_district")


def negative_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model check: aggregate rows with a negative incident count or property-loss total, per failing column."""
    agg = aggregate_of(keyed_table(spark, data_dir))
    return quality.negative_values(agg, ["total_incidents", "total_property_loss"])


def model_checks(keyed: DataFrame, aggregate: DataFrame) -> DataFrame:
    """The table and model checks written as failing-row queries, one summary row each."""
    return quality.run_checks(
        [
            ("unique", KEYED, KEY, quality.duplicate_keys(keyed, KEY)),
            ("not_null", KEYED, KEY, quality.null_rows(keyed, KEY)),
            ("string_not_empty", "monthly_aggregate", "neighborhood_district",
             quality.blank_strings(aggregate, "neighborhood_district")),
            ("negative_incidents", "monthly_aggregate", "total_incidents",
             aggregate.where(F.col("total_incidents") < 0)),
        ]
    )


def model_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail, with failing-row counts, for the keyed table's and the aggregate's checks."""
    keyed = keyed_table(spark, data_dir)
    return model_checks(keyed, aggregate_of(keyed))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table's mark, ``MAX(data_loaded_at)``, and its whole-second cursor text."""
    keyed = keyed_table(spark, data_dir)
    return keyed.agg(F.max(CURSOR).alias("last_loaded")).select(
        "last_loaded", format_iso_seconds("last_loaded").alias("mark_text")
    )


def decide_load_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """First (bulk) load when the mark is NULL, incremental load from the mark otherwise."""
    from kindling.plans.ingest import load_mode

    return load_mode(keyed_table(spark, data_dir))


def source_freshness(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Grades the keyed table's staleness from its newest update stamp: pass, warn after 30 days, error
    after 90 days or when there is no stamp at all."""
    return quality.freshness(keyed_table(spark, data_dir), UPDATED, now).select(
        "max_updated_at", "age_seconds", "status"
    )
