"""Operational reports: neighbourhood naming variants in the keyed table, impossible response times in the
feed, response minutes per battalion.

The monthly aggregate groups neighbourhoods by their exact text, so case and white-space variants of one
name split its totals; these reports show where that happens and how large the effect is, and measure the
response times the incident stamps imply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindling.functions.expressions import period_start, seconds_between
from kindling.plans.incidents import KEY, POSITION, read_table, staging, typed_feed
from kindling.session import prepare_session

KEYED = "incidents_current"
FEED = "incident_feed"


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, KEYED)


def normalized_name(c: Column) -> Column:
    """Lower case, white space (spaces, tabs, newlines) trimmed at both ends and collapsed inside."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def neighborhood_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of one neighbourhood that differ only in case or white space, with their row counts.

    One row per exact spelling whose normalized name has more than one spelling: ``normalized_name``,
    ``neighborhood_district`` (as stored), ``rows`` and ``spellings`` (spellings sharing the normalized name).
    """
    keyed = _keyed(spark, data_dir)
    per_spelling = (
        keyed.where(F.col("neighborhood_district").isNotNull())
        .groupBy("neighborhood_district")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .withColumn("normalized_name", normalized_name(F.col("neighborhood_district")))
    )
    # One row per distinct spelling: a window over the distinct names, not over the table's rows.
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_name")).cast("bigint")
    return (
        per_spelling.withColumn("spellings", spellings)
        .where(F.col("spellings") > 1)
        .select("normalized_name", "neighborhood_district", "rows", "spellings")
    )


def arrival_before_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose first unit is stamped as arriving before the alarm, with how many seconds early, so
    that impossible response times are seen before they are loaded. Repeats are kept; ids as given."""
    prepare_session(spark)
    feed = read_table(spark, data_dir, FEED)
    keyed = read_table(spark, data_dir, KEYED)
    typed = typed_feed(feed, keyed.schema, bad_column=None)
    return typed.where(F.col("arrival_dttm") < F.col("alarm_dttm")).select(
        *POSITION,
        F.col("raw_id").alias(KEY),
        "alarm_dttm",
        "arrival_dttm",
        seconds_between(F.col("arrival_dttm"), F.col("alarm_dttm")).cast("bigint").alias("seconds_early"),
    )


def response_minutes_by_battalion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alarm month and battalion, from the latest row per id: incidents with a usable response time
    (both stamps, arrival not before the alarm), and the approximate median and 90th percentile of the
    minutes from alarm to arrival."""
    latest = staging(_keyed(spark, data_dir))
    minutes = seconds_between(F.col("alarm_dttm"), F.col("arrival_dttm")) / F.lit(60.0)
    usable = latest.where(F.col("arrival_dttm") >= F.col("alarm_dttm")).select(
        period_start("alarm_dttm").alias("month"), "battalion", minutes.alias("minutes")
    )
    return usable.groupBy("month", "battalion").agg(
        F.count(F.lit(1)).cast("bigint").alias("incidents"),
        F.percentile_approx("minutes", [0.5, 0.9], 10000).alias("q"),
    ).select(
        "month",
        "battalion",
        "incidents",
        F.col("q")[0].cast("double").alias("median_minutes"),
        F.col("q")[1].cast("double").alias("p90_minutes"),
    )
