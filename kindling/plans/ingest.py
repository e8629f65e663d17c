"""Ingestion jobs: the next incremental batch, what it would change, quarantine, key enforcement, casts.

The next batch is always derived the same way: feed rows whose load instant is above the keyed table's
high-water mark cut to whole seconds, missing-value tokens made NULL, values cast to the keyed table's types,
rows with a NULL id dropped, and per id the last row in feed order. The mark is one scalar collected from the
keyed table; everything else stays distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.functions.casting import MISSING_TOKENS, cast_failed, null_tokens, strict_cast
from kindling.functions.expressions import null_safe_differs, period_start, row_digest, utc_now
from kindling.operators import quality
from kindling.operators.aggregate import compare_aggregates
from kindling.operators.dedup import deduplicate
from kindling.operators.merge import change_summary
from kindling.plans.incidents import (
    AUDIT_COLUMNS,
    CURSOR,
    KEY,
    MONTHLY,
    POSITION,
    SOURCE_COLUMNS,
    curated,
    cursor_mark,
    incremental_batch,
    monthly_aggregate,
    published_order,
    read_table,
    staging,
    typed_feed,
)
from kindling.session import prepare_session
from kindling.sources.csv_io import parse_csv_pages
from kindling.sources.staging import staged
from kindling.sources.tables import publish_table
from kindling.sources.values import values_frame

FEED = "incident_feed"
KEYED = "incidents_current"
PAGES = "api_pages"
QUARANTINE_TABLE = "raw.fire_incidents_quarantine"
AGGREGATE_TABLE = "refined.aggregated_fire_incidents"


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    return read_table(spark, data_dir, FEED), read_table(spark, data_dir, KEYED)


def load_mode(keyed: DataFrame) -> DataFrame:
    """One row: ``first_load`` when the keyed table has no mark (empty, or no load instant at all), and the
    mark ``last_updated`` an incremental load starts from."""
    return keyed.agg(F.max(CURSOR).alias("last_updated")).select(
        F.col("last_updated").isNull().alias("first_load"), "last_updated"
    )


# ------------------------------------------------------------------------------------------ quarantine


def invalid_rows(typed: DataFrame) -> DataFrame:
    """Rows that cannot be loaded, with the reason: ``null_id``, else ``bad_value:<first bad column>``."""
    reason = F.when(F.col(KEY).isNull(), F.lit("null_id")).when(
        F.col("bad_column").isNotNull(), F.concat(F.lit("bad_value:"), F.col("bad_column"))
    )
    return typed.select(*POSITION, F.col("raw_id").alias(KEY), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits out feed rows that cannot be loaded (a NULL id or a value that does not fit its column) and
    writes them, with the reason, to the quarantine table. Returns the quarantined rows."""
    feed, keyed = _tables(spark, data_dir)
    bad = invalid_rows(typed_feed(feed, keyed.schema))
    return publish_table(bad, QUARANTINE_TABLE)


# ------------------------------------------------------------------------------------ batch analytics


def curated_incidents_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated monthly view computed straight from the fetched feed, the load instant standing in for the
    update stamp (latest load instant per id, a NULL one first; then the last offer in feed order)."""
    feed, keyed = _tables(spark, data_dir)
    typed = typed_feed(feed, keyed.schema, bad_column=None).where(F.col(KEY).isNotNull())
    latest = deduplicate(
        typed,
        [KEY],
        [F.col(CURSOR).desc_nulls_first(), *[F.col(c).desc() for c in POSITION]],
    )
    return published_order(curated(monthly_aggregate(latest)))


def merge_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the next incremental batch would do to the keyed table: new ids, changed ids and replays that
    change nothing (all 66 source columns equal, NULL equal to NULL)."""
    feed, keyed = _tables(spark, data_dir)
    # Rows are compared by a digest of their columns, so that no shuffle carries the columns themselves.
    digest = row_digest(f for f in keyed.schema if f.name in SOURCE_COLUMNS and f.name != KEY).alias("digest")
    batch = staged(incremental_batch(feed, keyed, carry=[digest]).select(KEY, "digest"), "incident-batch")
    return change_summary(keyed.select(KEY, digest), batch, KEY, ["digest"])


def incidents_changing_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose incident month moves with the next incremental load (NULL versus a month counts)."""
    feed, keyed = _tables(spark, data_dir)
    batch = incremental_batch(feed, keyed).select(KEY, period_start("incident_date").alias("new_month"))
    old = keyed.select(KEY, period_start("incident_date").alias("old_month"))
    return (
        old.join(batch, KEY, "inner")
        .where(null_safe_differs(F.col("old_month"), F.col("new_month")))
        .select(KEY, "old_month", "new_month")
    )


def _rows_replaced(keyed: DataFrame, batch: DataFrame) -> DataFrame:
    """The keyed table's rows for ids the batch replaces."""
    return keyed.join(batch.select(KEY), KEY, "left_semi")


def aggregate_delta_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly groups whose incident count or property-loss total changes with the next incremental load,
    with totals before and after (an absent group has 0 incidents and a NULL total).

    Only the replaced rows and the batch are aggregated as signed contributions; the keyed table itself is
    scanned once for its current aggregate.
    """
    feed, keyed = _tables(spark, data_dir)
    # Only what the aggregate needs is read from the feed, shuffled and stored.
    batch = staged(incremental_batch(feed, keyed).select(KEY, *MONTHLY.input_columns), "incident-batch")
    before = monthly_aggregate(keyed, with_value_counts=True)
    delta = MONTHLY.delta(_rows_replaced(keyed, batch), batch)
    changed = compare_aggregates(MONTHLY, before, delta, "total_property_loss")
    return changed.select(
        *MONTHLY.keys,
        F.col("old_rows").alias("old_incidents"),
        F.col("new_rows").alias("new_incidents"),
        F.col("old_total").alias("old_property_loss"),
        F.col("new_total").alias("new_property_loss"),
    )


def update_stored_aggregate(
    spark: SparkSession, keyed: DataFrame, feed: DataFrame, table: str = AGGREGATE_TABLE
) -> DataFrame:
    """Brings the stored monthly aggregate up to date with the next incremental batch, without rebuilding it
    from the keyed table: replaced rows are retracted, batch rows added, and the result published as the
    table's next version. Rows with a NULL id or a value that does not fit are set aside first.

    The stored table must carry the helper non-NULL counts that ``monthly_aggregate(with_value_counts=True)``
    writes. Applying the same batch again changes nothing. Once the keyed table has taken the batch, rebuild or mark
    the aggregate with ``set_applied_batch(spark, table, "")``. Returns the published aggregate (without helpers).
    """
    batch = staged(incremental_batch(feed, keyed, set_aside_bad=True), "incident-batch")
    newest = batch.agg(F.count(F.lit(1)), F.max(CURSOR), F.max(F.struct(*POSITION))).first()
    applied = f"{cursor_mark(keyed)} {newest[0]} {newest[1]} {tuple(newest[2] or ())}"
    before = applied_batch(spark, table)
    if before == applied:
        return MONTHLY.published(spark.table(table))
    # Another batch was applied, but the keyed table has not taken it: start again from the keyed table.
    stored = store_aggregate(keyed, table) if before else spark.table(table)
    delta = MONTHLY.delta(_rows_replaced(staging(keyed), batch), batch)
    updated = publish_table(MONTHLY.apply_delta(stored, delta), table)
    set_applied_batch(spark, table, applied)
    return MONTHLY.published(updated)


# The batch that a stored aggregate has taken in addition to the keyed table; empty after a full rebuild.
APPLIED = "kindling.applied_batch"


def applied_batch(spark: SparkSession, table: str) -> str:
    found = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == APPLIED).first()
    return found["value"] if found else ""


def set_applied_batch(spark: SparkSession, table: str, batch: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{APPLIED}' = '{batch}')")


def store_aggregate(keyed: DataFrame, table: str = AGGREGATE_TABLE) -> DataFrame:
    """Rebuilds the stored monthly aggregate (with helper counts) from the keyed table in full."""
    stored = publish_table(monthly_aggregate(staging(keyed), with_value_counts=True), table)
    set_applied_batch(keyed.sparkSession, table, "")
    return stored


# ------------------------------------------------------------------------------------------ key checks


def first_fetch_batch(feed: DataFrame, keyed: DataFrame, fetch_id: int = 1) -> DataFrame:
    """One fetch of the feed, typed for the keyed table."""
    return typed_feed(feed.where(F.col("fetch_id") == fetch_id), keyed.schema, bad_column=None)


def bulk_load(
    current: DataFrame, batch: DataFrame, table: str, key: str = KEY, now: dt.datetime | None = None
) -> DataFrame:
    """Appends ``batch`` to the keyed table only if the keys of both together stay non-NULL and unique.

    ``current`` holds the rows of ``table``, which is created from them if it is absent. Both audit stamps of the new rows
    are the run instant. Returns the one-row check (``ok, null_ids, repeated_ids``). On refusal nothing is written.
    """
    columns = current.columns
    check = quality.primary_key_violations(current.select(key).unionByName(batch.select(key)), key).first()
    spark = current.sparkSession
    result = values_frame(spark, [tuple(check)], "ok boolean, null_ids bigint, repeated_ids bigint")
    if check["ok"]:
        given = {c: F.col(c) for c in batch.columns} | dict.fromkeys(AUDIT_COLUMNS, utc_now(now))
        aligned = batch.select(*[given.get(c, F.lit(None)).cast(current.schema[c].dataType).alias(c) for c in columns])
        if spark.catalog.tableExists(table):
            aligned.write.insertInto(table)
        else:
            publish_table(current.unionByName(aligned), table)
    return result


def enforce_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refuses a bulk append of the first fetch that would leave a NULL or repeated id in the keyed table;
    the table is left unchanged on refusal."""
    feed, keyed = _tables(spark, data_dir)
    return bulk_load(keyed, first_fetch_batch(feed, keyed), "raw.fire_incidents_bulk")


# ------------------------------------------------------------------------------------------ raw pages


def cast_failures(records: DataFrame, keyed_schema: T.StructType, columns: list[str]) -> DataFrame:
    """One row per (column, value) that does not fit the column's type, with the number of records holding it.

    Each record contributes an array of its misfits (usually empty), so the scan is one pass and the count
    is one ``groupBy`` with partial aggregation.
    """
    fields = {f.name: f.dataType for f in keyed_schema.fields}
    misfits = []
    for c in columns:
        value = null_tokens(F.col(c), MISSING_TOKENS)
        failed = cast_failed(value, strict_cast(value, fields[c]))
        misfits.append(F.when(failed, F.struct(F.lit(c).alias("column_name"), value.alias("bad_value"))))
    exploded = records.select(F.explode(F.filter(F.array(*misfits), lambda x: x.isNotNull())).alias("m"))
    return exploded.groupBy("m.column_name", "m.bad_value").agg(F.count(F.lit(1)).alias("records")).select(
        "column_name", "bad_value", "records"
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of the raw API pages that cannot be cast to the keyed table's type, by column and value,
    with the number of records holding it, so that nothing is lost silently on load."""
    prepare_session(spark)
    pages = read_table(spark, data_dir, PAGES)
    keyed = read_table(spark, data_dir, KEYED)
    columns = [c for c in SOURCE_COLUMNS if c in keyed.columns]
    records = parse_csv_pages(pages, columns)
    return cast_failures(records, keyed.schema, columns)
