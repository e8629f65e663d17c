"""Physical plans: the cursor filter reaches the scan, latest-row windows limit before the shuffle, the
models need no Python, and only the needed columns are read."""

from __future__ import annotations

import datetime as dt

from kindling.plans.incidents import incremental_batch, read_table, staging
from kindling.plans.models import aggregate_of, curated_monthly_incidents


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_is_pushed_to_the_feed_scan(spark, sf001):
    feed = read_table(spark, sf001, "incident_feed")
    keyed = read_table(spark, sf001, "incidents_current")
    plan = _plan(incremental_batch(feed, keyed, mark=dt.datetime(2026, 1, 30, 2, 33, 17, 900000)))
    assert "GreaterThanOrEqual(data_loaded_at,2026-01-30T02:33:17)" in plan


def test_latest_row_window_limits_on_both_sides_of_the_shuffle(spark, sf001):
    plan = _plan(staging(read_table(spark, sf001, "incidents_current")))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_models_have_no_python_and_prune_columns(spark, sf001):
    plan = _plan(curated_monthly_incidents(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "ReadSchema" in line]
    read = " ".join(scan)
    assert "address" not in read and "estimated_contents_loss" not in read


def test_aggregate_is_partial_then_final(spark, sf001):
    plan = _plan(aggregate_of(read_table(spark, sf001, "incidents_current")))
    assert plan.count("HashAggregate") >= 2 and "partial_" in plan


def test_response_minutes_within_rank_tolerance(spark, sf001):
    from pyspark.sql import functions as F

    from kindling.plans.operations import response_minutes_by_battalion

    got = response_minutes_by_battalion(spark, sf001)
    latest = staging(read_table(spark, sf001, "incidents_current")).where(F.col("arrival_dttm") >= F.col("alarm_dttm"))
    minutes = (F.unix_timestamp(F.col("arrival_dttm").cast("timestamp")) - F.unix_timestamp(F.col("alarm_dttm").cast("timestamp"))) / 60.0
    exact = latest.select(F.date_trunc("month", "alarm_dttm").cast("timestamp_ntz").alias("month"), "battalion", minutes.alias("m"))
    groups = {(r.month, r.battalion): sorted(r.ms) for r in exact.groupBy("month", "battalion").agg(F.collect_list("m").alias("ms")).collect()}
    rows = got.collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.month, r.battalion)]
        assert r.incidents == len(values)
        assert r.median_minutes in values and r.p90_minutes in values
        rank = values.index(r.median_minutes)
        assert abs(rank - (len(values) + 1) // 2 + 1) <= max(1, len(values) // 100 + 1)


def test_late_rows_broadcast_the_per_fetch_side(spark, sf001):
    from kindling.plans.feed_reports import late_feed_rows

    plan = _plan(late_feed_rows(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_typed_feed_reads_only_the_columns_a_job_uses(spark, sf001):
    import re

    from kindling.plans.ingest import incidents_changing_month

    plan = _plan(incidents_changing_month(spark, sf001))
    feed_scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*incident_feed\.parquet", plan)
    assert feed_scans
    for columns in feed_scans:
        names = {c.split("#")[0] for c in columns.split(",")}
        assert names == {"fetch_id", "page_no", "row_in_page", "id", "incident_date", "data_loaded_at"}
