"""The layered incident jobs: create the keyed table, refresh the derived layers, and the daily run.

Layers are catalog namespaces: ``raw`` holds the keyed table, ``refined`` the staging view and the stored
monthly aggregate, ``curated`` the customer view. The daily run ingests the next batch into the keyed table and
rebuilds the derived layers only when rows were loaded; a failed check blocks what follows it.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.functions.expressions import is_blank
from kindling.operators import quality
from kindling.operators.merge import merge_by_key
from kindling.plans.feed_reports import suite_expectations
from kindling.plans.incidents import (
    CURSOR,
    KEY,
    MONTHLY,
    POSITION,
    SOURCE_COLUMNS,
    UPDATED,
    curated,
    cursor_mark,
    cut_to_seconds,
    empty_aggregate,
    feed_after_mark,
    latest_offer_per_id,
    monthly_aggregate,
    published_order,
    read_table,
    typed_feed,
)
from kindling.plans.ingest import set_applied_batch
from kindling.session import prepare_session
from kindling.sources.open_data import read_open_data
from kindling.sources.staging import staged
from kindling.sources.values import values_frame
from kindling.sources.tables import (
    LAYERS,
    attach_table,
    create_layers,
    create_table,
    materialize_view,
    publish_table,
    required_columns,
)

log = logging.getLogger(__name__)

RAW_TABLE = "raw.fire_incidents"
STAGING_VIEW = "refined.fire_incidents_stg"
AGGREGATE_TABLE = "refined.aggregated_fire_incidents"
CURATED_VIEW = "curated.customer_aggregated_fire_incidents"
CURATED_TABLE = "curated.published_fire_incidents"
# Where a refresh of given files finds them; the live keyed table stays as it is.
GIVEN_TABLE = "raw.given_fire_incidents"
CHECK_FAILURES_TABLE = "refined.aggregated_fire_incidents_check_failures"

# Declared type names of the keyed table and the Spark types they load as.
DECLARED_TYPES = {
    "TEXT": "string",
    "INTEGER": "int",
    "NUMERIC": "decimal(18,2)",
    "TIMESTAMP": "timestamp_ntz",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}
# Declared defaults take the current UTC instant.
CURRENT_INSTANT = "current_timestamp()"


# ------------------------------------------------------------------------------------- table creation


def declared_columns(target_columns: DataFrame, table: str = RAW_TABLE) -> DataFrame:
    """The declared columns of ``table`` in position order, with Spark types, nullability and defaults."""
    mapping = F.create_map(*[x for k, v in DECLARED_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return (
        target_columns.where(F.col("table_name") == table)
        .select(
            F.col("position").cast("int").alias("position"),
            "column_name",
            mapping[F.col("data_type")].alias("column_type"),
            F.coalesce(F.col("is_nullable"), F.lit(True)).alias("nullable"),
            F.col("column_default").isNotNull().alias("has_default"),
        )
        .orderBy("position")
    )


def create_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates the raw, refined and curated layers and the empty keyed incident table from its declared
    schema, if absent (a rerun changes nothing and keeps existing rows). Returns the columns of the table."""
    prepare_session(spark)
    declared = declared_columns(read_table(spark, data_dir, "target_columns"))
    # The declared schema is a few dozen rows of configuration.
    rows = declared.collect()
    schema = T.StructType(
        [T.StructField(r["column_name"], T._parse_datatype_string(r["column_type"]), r["nullable"]) for r in rows]
    )
    create_layers(spark, LAYERS)
    create_table(spark, RAW_TABLE, schema, {r["column_name"]: CURRENT_INSTANT for r in rows if r["has_default"]})
    required = required_columns(spark, RAW_TABLE)
    fields = spark.table(RAW_TABLE).schema.fields
    found = [(i, f.name, f.dataType.simpleString(), f.name not in required, "CURRENT_DEFAULT" in f.metadata) for i, f in enumerate(fields, 1)]
    return values_frame(spark, found, "position int, column_name string, column_type string, nullable boolean, has_default boolean")


# ------------------------------------------------------------------------------------------- refresh

STAGING_SQL = (
    "SELECT * EXCEPT (__rank_in_key) FROM ("
    "SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {stamp} DESC NULLS FIRST) AS __rank_in_key "
    "FROM {raw}) WHERE __rank_in_key = 1"
)


def refresh_layers(
    spark: SparkSession, raw_table: str = RAW_TABLE, now: dt.datetime | None = None
) -> tuple[DataFrame, dict]:
    """Rebuilds the derived layers from the keyed table.

    1. Freshness of ``MAX(updated_at)``: an error (above 90 days, or no stamp at all) builds nothing.
    2. Staging: a view in ``refined`` keeping the latest row per id.
    3. The monthly aggregate, written in full to ``refined`` (with helper counts for incremental updates).
    4. Model checks on the aggregate: neighbourhood not blank, incident count not negative; failing rows
       are written to a check-failures table in ``refined``.
    5. The curated view in ``curated``, published only if the checks pass; else it keeps its last rows.

    The keyed table's ids are checked first: a NULL or repeated one stops the refresh before the aggregate.

    Returns the aggregate in published order and a report of what happened.
    """
    prepare_session(spark)
    report: dict = {"freshness": None, "built": False, "checks_passed": None, "curated_published": False}
    fresh = quality.freshness(spark.table(raw_table), UPDATED, now, whole_seconds=False).first()
    report["freshness"] = fresh["status"]
    if fresh["status"] == "error":
        log.error("source %s is stale (newest update %s); nothing built", raw_table, fresh["max_updated_at"])
        return empty_aggregate(spark), report
    if fresh["status"] == "warn":
        log.warning("source %s is getting stale (newest update %s)", raw_table, fresh["max_updated_at"])

    ids = quality.primary_key_violations(spark.table(raw_table).select(KEY), KEY).first()
    report["null_ids"], report["repeated_ids"] = ids["null_ids"], ids["repeated_ids"]
    if not ids["ok"]:
        log.error("%s has %d NULL and %d repeated ids; nothing built", raw_table, ids["null_ids"], ids["repeated_ids"])
        return empty_aggregate(spark), report

    materialize_view(spark, STAGING_SQL.format(key=KEY, stamp=UPDATED, raw=raw_table), STAGING_VIEW)
    stored = publish_table(monthly_aggregate(spark.table(STAGING_VIEW), with_value_counts=True), AGGREGATE_TABLE)
    set_applied_batch(spark, AGGREGATE_TABLE, "")
    report["built"] = True

    failing = stored.agg(
        F.count_if(is_blank("neighborhood_district")).alias("blank"),
        F.count_if(F.col("total_incidents") < 0).alias("negative"),
    ).first()
    report["blank_neighborhood_rows"] = failing["blank"]
    report["negative_incident_rows"] = failing["negative"]
    report["checks_passed"] = failing["blank"] == 0 and failing["negative"] == 0
    if report["checks_passed"]:
        # A table of its own: the aggregate is replaced by every refresh, also by one whose checks fail.
        publish_table(curated(MONTHLY.published(stored)), CURATED_TABLE)
        materialize_view(spark, f"SELECT * FROM {CURATED_TABLE}", CURATED_VIEW)
        report["curated_published"] = True
    else:
        failures = MONTHLY.published(stored).where(is_blank("neighborhood_district")).withColumn(
            "check_name", F.lit("string_not_empty")
        ).unionByName(
            MONTHLY.published(stored).where(F.col("total_incidents") < 0).withColumn("check_name", F.lit("negative_incidents"))
        )
        publish_table(failures, CHECK_FAILURES_TABLE)
        report["failing_rows_table"] = CHECK_FAILURES_TABLE
        log.error(
            "aggregate checks failed (%d blank neighbourhood rows, %d negative counts, rows in %s); "
            "curated view not published",
            failing["blank"], failing["negative"], CHECK_FAILURES_TABLE,
        )
    return published_order(MONTHLY.published(stored)), report


def refresh_incident_layers(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Refreshes the derived layers from the keyed table stored in ``data_dir`` (attached read-only under
    a name of its own) and returns the aggregate table in published order."""
    prepare_session(spark)
    attach_table(spark, GIVEN_TABLE, f"{data_dir.rstrip('/')}/incidents_current.parquet")
    aggregate, _ = refresh_layers(spark, GIVEN_TABLE, now)
    return aggregate


# ------------------------------------------------------------------------------------------ daily run

RUN_SCHEMA = (
    "mark timestamp_ntz, first_load boolean, offered_rows bigint, loaded_ids bigint, status string, "
    "refreshed boolean, freshness string"
)


def ingest_cycle(
    spark: SparkSession,
    keyed: DataFrame,
    feed: DataFrame,
    suites: DataFrame | None = None,
    now: dt.datetime | None = None,
    raw_table: str = RAW_TABLE,
) -> dict:
    """One ingestion cycle: mark, fetch past the mark, type, validate, then load or reject.

    A NULL id or a value that does not fit rejects the whole batch (nothing is written); otherwise the last
    offer per id is upserted and published as the keyed table's next version, all or nothing. An empty batch
    writes nothing. Returns the cycle's facts, including the table as it now stands (``current``).
    """
    prepare_session(spark)
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    mark = cursor_mark(keyed)
    # Landed once: the checks, the counts and the load all see the same rows.
    fetched = staged(feed_after_mark(feed, mark), "fetched-batch")
    offered = staged(typed_feed(fetched, keyed.schema), "typed-batch")
    stats = offered.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(KEY).isNull()).alias("null_ids"),
        F.count_if(F.col("bad_column").isNotNull()).alias("bad_rows"),
    ).first()
    cycle = {"mark": mark, "first_load": mark is None, "offered_rows": stats["rows"], "loaded_ids": 0,
             "status": "no_new_rows", "current": keyed}
    if stats["rows"] == 0:
        return cycle
    if suites is not None:
        quality.validate(fetched, suite_expectations(suites, "incident_feed"), on_failure="warn")
    if stats["null_ids"] or stats["bad_rows"]:
        log.error("batch rejected: %d NULL id row(s), %d row(s) with misfit values", stats["null_ids"], stats["bad_rows"])
        cycle["status"] = "rejected"
        return cycle
    batch = staged(latest_offer_per_id(offered).drop("raw_id", "bad_column", *POSITION), "loaded-batch")
    cycle["current"] = publish_table(merge_by_key(keyed, batch, KEY, now), raw_table)
    # One batch row per id; counting the batch costs the batch, not the keyed table.
    cycle["loaded_ids"] = batch.count()
    cycle["status"] = "loaded"
    return cycle


def fetch_and_load(
    spark: SparkSession,
    domain: str,
    dataset: str,
    fetch_id: int,
    raw_table: str = RAW_TABLE,
    suites: DataFrame | None = None,
    now: dt.datetime | None = None,
    **options: str,
) -> dict:
    """Fetches what a remote dataset has past the keyed table's mark, and runs one ingestion cycle on it.

    ``fetch_id`` numbers the fetch and must be larger than earlier ones. ``options`` go to the connector. Returns the
    cycle's facts.
    """
    keyed = spark.table(raw_table)
    mark = cut_to_seconds(cursor_mark(keyed))
    where = None if mark is None else f"{CURSOR} > '{mark.isoformat()}'"
    fetched = read_open_data(spark, domain, dataset, SOURCE_COLUMNS, where=where, **options)
    return ingest_cycle(spark, keyed, fetched.withColumn("fetch_id", F.lit(fetch_id).cast("bigint")), suites, now, raw_table)


def daily_run(
    spark: SparkSession,
    keyed: DataFrame,
    feed: DataFrame,
    suites: DataFrame | None = None,
    now: dt.datetime | None = None,
    raw_table: str = RAW_TABLE,
) -> DataFrame:
    """One scheduled cycle: ingest the feed rows past the keyed table's mark, then refresh the layers only if
    rows were loaded. Freshness is reported even when nothing was loaded. One summary row."""
    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    cycle = ingest_cycle(spark, keyed, feed, suites, now, raw_table)
    refreshed = False
    if cycle["loaded_ids"] > 0:
        _, report = refresh_layers(spark, raw_table, now)
        refreshed = bool(report["built"])
    fresh = quality.freshness(cycle["current"], UPDATED, now).first()["status"]
    row = (cut_to_seconds(cycle["mark"]), cycle["first_load"], cycle["offered_rows"], cycle["loaded_ids"], cycle["status"], refreshed, fresh)
    return values_frame(spark, [row], RUN_SCHEMA)


def daily_incident_run(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The scheduled daily run over the tables in ``data_dir``: one summary row."""
    prepare_session(spark)
    return daily_run(
        spark,
        read_table(spark, data_dir, "incidents_current"),
        read_table(spark, data_dir, "incident_feed"),
        read_table(spark, data_dir, "check_suites"),
        now,
    )
