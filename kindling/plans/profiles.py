"""Profiling jobs over the fetched feed and the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.functions.expressions import period_start
from kindling.operators import profiling
from kindling.plans.incidents import POSITION, read_table
from kindling.session import prepare_session

FEED = "incident_feed"
KEYED = "incidents_current"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, name)


def explore_incident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory profile of a fetched batch as given ('' and 'NaN' are values): per column its position,
    type, the row count, non-NULL and distinct counts, and the most frequent value (ties to the smallest
    text) with its frequency."""
    return profiling.value_profile(_read(spark, data_dir, FEED), typed_order=False)


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column value profile of the keyed table: non-NULL count, distinct values, most frequent value
    rendered as text (ties to the smallest value in the column's own order) and its frequency."""
    profile = profiling.value_profile(_read(spark, data_dir, KEYED), typed_order=True)
    return profile.select("column_name", "non_null_count", "distinct_count", "top_value", "top_count")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column inventory of the keyed table: position, name, type and non-NULL count."""
    return profiling.profile_columns(_read(spark, data_dir, KEYED))


def approx_profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed column: exact non-NULL count and a sketch estimate of distinct values (within about 1%)."""
    return profiling.approx_distinct_profile(_read(spark, data_dir, FEED), rsd=0.01)


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every numeric column of the keyed table (values of the column)."""
    return profiling.approx_quantiles(_read(spark, data_dir, KEYED))


def typed_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every numeric column of the keyed table."""
    return profiling.numeric_summary(_read(spark, data_dir, KEYED))


def blank_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank strings (empty after trimming spaces) in every text column of the keyed table."""
    return profiling.blank_value_counts(_read(spark, data_dir, KEYED))


def infer_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type a typed read of the staged batch would infer for each text column of the feed, showing
    where inference would alter values (for example codes with leading zeros read as numbers)."""
    feed = _read(spark, data_dir, FEED)
    return profiling.infer_types(feed, [c for c in feed.columns if c not in POSITION])


def approx_distinct_incidents_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and battalion: rows, and a sketch estimate of distinct incident numbers (one incident can
    have several exposure rows)."""
    keyed = _read(spark, data_dir, KEYED)
    return (
        keyed.select(period_start("incident_date").alias("month"), "battalion", "incident_number")
        .groupBy("month", "battalion")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.approx_count_distinct("incident_number", 0.01).cast("bigint").alias("approx_incidents"),
        )
    )
