"""The fire-incident data model and its three derived models.

Only this module knows the incident schema. The flow is

    feed (text, position) --strict cast--> batch past the mark --upsert by id--> keyed table
    keyed table --latest row per id--> staging --monthly aggregate--> aggregate --exclusion--> curated

The keyed table holds the 66 source columns typed, plus ``created_at`` and ``updated_at`` audit stamps.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.functions.casting import MISSING_TOKENS, null_tokens, strict_cast
from kindling.functions.expressions import ntz_literal
from kindling.operators.aggregate import PeriodAggregate
from kindling.operators.dedup import last_in_order, latest_by_stamp
from kindling.operators.transforms import exclude_values, typed_columns

KEY = "id"
CURSOR = "data_loaded_at"
CREATED = "created_at"
UPDATED = "updated_at"
AUDIT_COLUMNS = (CREATED, UPDATED)
# Position of a record in the feed: daily fetch, page of that fetch, row on the page.
POSITION = ("fetch_id", "page_no", "row_in_page")

# Neighbourhoods the curated view leaves out.
CURATED_EXCLUDED = ("Treasure Island",)

LOSS = T.DecimalType(18, 2)
LOSS_TOTAL = T.DecimalType(28, 2)

MONTHLY = PeriodAggregate(
    time_col="incident_date",
    dims=("supervisor_district", "neighborhood_district", "battalion"),
    count_name="total_incidents",
    sums={"total_property_loss": "estimated_property_loss", "total_fire_fatalities": "fire_fatalities"},
    grain="month",
    period_name="month",
    sum_types={"total_property_loss": LOSS_TOTAL, "total_fire_fatalities": T.LongType()},
)

# Declared column types of the keyed table (name, type, nullable), in table order.
_TEXT, _INT, _TS = T.StringType(), T.IntegerType(), T.TimestampNTZType()
KEYED_COLUMNS: list[tuple[str, T.DataType, bool]] = [
    ("incident_number", _TEXT, True),
    ("exposure_number", _INT, True),
    ("id", _TEXT, False),
    ("address", _TEXT, True),
    ("incident_date", _TS, True),
    ("call_number", _TEXT, True),
    ("alarm_dttm", _TS, True),
    ("arrival_dttm", _TS, True),
    ("close_dttm", _TS, True),
    ("city", _TEXT, True),
    ("zipcode", _TEXT, True),
    ("battalion", _TEXT, True),
    ("station_area", _TEXT, True),
    ("box", _TEXT, True),
    ("suppression_units", _INT, True),
    ("suppression_personnel", _INT, True),
    ("ems_units", _INT, True),
    ("ems_personnel", _INT, True),
    ("other_units", _INT, True),
    ("other_personnel", _INT, True),
    ("first_unit_on_scene", _TEXT, True),
    ("estimated_property_loss", LOSS, True),
    ("estimated_contents_loss", LOSS, True),
    ("fire_fatalities", _INT, True),
    ("fire_injuries", _INT, True),
    ("civilian_fatalities", _INT, True),
    ("civilian_injuries", _INT, True),
    ("number_of_alarms", _INT, True),
    ("primary_situation", _TEXT, True),
    ("mutual_aid", _TEXT, True),
    ("action_taken_primary", _TEXT, True),
    ("action_taken_secondary", _TEXT, True),
    ("action_taken_other", _TEXT, True),
    ("detector_alerted_occupants", _TEXT, True),
    ("property_use", _TEXT, True),
    ("area_of_fire_origin", _TEXT, True),
    ("ignition_cause", _TEXT, True),
    ("ignition_factor_primary", _TEXT, True),
    ("ignition_factor_secondary", _TEXT, True),
    ("heat_source", _TEXT, True),
    ("item_first_ignited", _TEXT, True),
    ("human_factors_associated_with_ignition", _TEXT, True),
    ("structure_type", _TEXT, True),
    ("structure_status", _TEXT, True),
    ("floor_of_fire_origin", _TEXT, True),
    ("fire_spread", _TEXT, True),
    ("no_flame_spread", _TEXT, True),
    ("number_of_floors_with_minimum_damage", _INT, True),
    ("number_of_floors_with_significant_damage", _INT, True),
    ("number_of_floors_with_heavy_damage", _INT, True),
    ("number_of_floors_with_extreme_damage", _INT, True),
    ("detectors_present", _TEXT, True),
    ("detector_type", _TEXT, True),
    ("detector_operation", _TEXT, True),
    ("detector_effectiveness", _TEXT, True),
    ("detector_failure_reason", _TEXT, True),
    ("automatic_extinguishing_system_present", _TEXT, True),
    ("automatic_extinguishing_sytem_type", _TEXT, True),
    ("automatic_extinguishing_sytem_perfomance", _TEXT, True),
    ("automatic_extinguishing_sytem_failure_reason", _TEXT, True),
    ("number_of_sprinkler_heads_operating", _INT, True),
    ("supervisor_district", _INT, True),
    ("neighborhood_district", _TEXT, True),
    ("point", _TEXT, True),
    ("data_as_of", _TS, True),
    ("data_loaded_at", _TS, True),
    ("created_at", T.TimestampType(), True),
    ("updated_at", T.TimestampType(), True),
]

KEYED_SCHEMA = T.StructType([T.StructField(n, t, nullable) for n, t, nullable in KEYED_COLUMNS])
SOURCE_COLUMNS = [n for n, _, _ in KEYED_COLUMNS if n not in AUDIT_COLUMNS]


def source_schema(keyed: T.StructType) -> T.StructType:
    """The keyed table's types for the source columns (everything but the audit stamps)."""
    return T.StructType([f for f in keyed.fields if f.name not in AUDIT_COLUMNS])


# ---------------------------------------------------------------------------------------------- reading


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# ------------------------------------------------------------------------------------- feed preparation


def typed_feed(feed: DataFrame, keyed_schema: T.StructType, bad_column: str | None = "bad_column") -> DataFrame:
    """Feed rows with missing-value tokens made NULL and values cast to the keyed table's types.

    Keeps the feed position, the id as given (``raw_id``) and, with ``bad_column``, the first column whose
    value did not fit.
    """
    with_raw = feed.withColumn("raw_id", F.col(KEY))
    return typed_columns(
        with_raw,
        source_schema(keyed_schema),
        MISSING_TOKENS,
        bad_column=bad_column,
        keep=[*POSITION, "raw_id"],
    )


def cursor_mark(keyed: DataFrame) -> dt.datetime | None:
    """The high-water mark, ``MAX(data_loaded_at)``, collected as one scalar (NULL on an empty table)."""
    return keyed.agg(F.max(CURSOR).alias("m")).first()["m"]


def cut_to_seconds(mark: dt.datetime | None) -> dt.datetime | None:
    return None if mark is None else mark.replace(microsecond=0)


def feed_after_mark(feed: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Feed rows whose load instant is above the mark cut to whole seconds (all rows when there is no mark).

    The feed's load instant is fixed-width text, so a text comparison against the whole-second mark keeps
    every row that can qualify; it is pushed into the Parquet scan and skips row groups of old fetches.
    The exact typed comparison follows.
    """
    cut = cut_to_seconds(mark)
    if cut is None:
        return feed
    mark_text = cut.strftime("%Y-%m-%dT%H:%M:%S")
    typed = strict_cast(null_tokens(F.col(CURSOR)), T.TimestampNTZType())
    return feed.where(F.col(CURSOR) >= F.lit(mark_text)).where(typed > ntz_literal(cut))


def latest_offer_per_id(typed: DataFrame, set_aside_bad: bool = False) -> DataFrame:
    """One row per non-NULL id: the last one in feed order.

    With ``set_aside_bad`` it is the last one whose values all fit their columns; an id without such a row is left out.
    """
    named = typed.where(F.col(KEY).isNotNull())
    if not set_aside_bad:
        return last_in_order(named, KEY, POSITION)
    # Rows that fit rank above all others, and misfits are dropped from what is left. Dropping them first would put a
    # filter made from the casts of all columns below the ranking, which is planned for a very long time.
    ranked = last_in_order(named.withColumn("fits", F.col("bad_column").isNull()), KEY, ("fits", *POSITION))
    return ranked.where("fits").drop("fits")


def incremental_batch(
    feed: DataFrame,
    keyed: DataFrame,
    set_aside_bad: bool = False,
    mark: dt.datetime | None = None,
    carry: Sequence[Column] | None = None,
) -> DataFrame:
    """The next incremental batch: feed rows past the keyed table's mark, typed, one row per id.

    With ``set_aside_bad`` rows holding an uncastable value are dropped before choosing the last row per id. ``carry``
    replaces the source columns by others made from them before that choice, so that only these are shuffled.
    """
    if mark is None:
        mark = cursor_mark(keyed)
    typed = typed_feed(feed_after_mark(feed, mark), keyed.schema)
    if carry is not None:
        typed = typed.select(KEY, *POSITION, "bad_column", *carry)
    return latest_offer_per_id(typed, set_aside_bad)


# ---------------------------------------------------------------------------------------------- models


def staging(keyed: DataFrame) -> DataFrame:
    """Latest row per id by ``updated_at`` (a NULL stamp first)."""
    return latest_by_stamp(keyed, KEY, UPDATED)


def monthly_aggregate(rows: DataFrame, with_value_counts: bool = False) -> DataFrame:
    """Incidents, property loss and fire fatalities per month, district, neighbourhood and battalion.

    With ``with_value_counts`` each total keeps its non-NULL input count, which incremental updates need.
    """
    agg = MONTHLY.aggregate(rows, with_value_counts=with_value_counts)
    if with_value_counts:
        return MONTHLY.finish(agg, keep_helpers=True)
    return MONTHLY.cast_published(agg)


def empty_aggregate(spark: SparkSession) -> DataFrame:
    """An aggregate with no groups, in the published schema."""
    schema = T.StructType(
        [
            T.StructField("month", T.TimestampNTZType()),
            T.StructField("supervisor_district", T.IntegerType()),
            T.StructField("neighborhood_district", T.StringType()),
            T.StructField("battalion", T.StringType()),
            T.StructField("total_incidents", T.LongType()),
            T.StructField("total_property_loss", LOSS_TOTAL),
            T.StructField("total_fire_fatalities", T.LongType()),
        ]
    )
    return spark.createDataFrame([], schema)


def curated(aggregate: DataFrame) -> DataFrame:
    """The published view: the aggregate without the excluded neighbourhoods (NULL ones drop too)."""
    return exclude_values(aggregate, "neighborhood_district", CURATED_EXCLUDED)


def published_order(df: DataFrame) -> DataFrame:
    """Newest month first (NULL first), then district and battalion (NULL last), then neighbourhood."""
    return df.orderBy(
        F.col("month").desc_nulls_first(),
        F.col("supervisor_district").asc_nulls_last(),
        F.col("battalion").asc_nulls_last(),
        F.col("neighborhood_district").asc_nulls_last(),
    )
