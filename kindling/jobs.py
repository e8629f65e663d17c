"""The jobs a scheduler or a person can run by name, each taking ``(spark, data_dir)``.

Jobs that depend on the run instant also accept ``now``. The incremental update of the stored aggregate is
not a stand-alone job: it belongs to the upsert of the same batch (``kindling.plans.ingest.update_stored_aggregate``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kindling.plans import feed_reports, history, ingest, layers, models, operations, profiles, repairs, timelines
from kindling.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    "monthly_incident_aggregate": models.monthly_incident_aggregate,
    "sorted_monthly_aggregate": models.sorted_monthly_aggregate,
    "curated_monthly_incidents": models.curated_monthly_incidents,
    "blank_neighborhood_rows": models.blank_neighborhood_rows,
    "negative_total_rows": models.negative_total_rows,
    "model_check_results": models.model_check_results,
    "high_water_mark": models.high_water_mark,
    "decide_load_mode": models.decide_load_mode,
    "source_freshness": models.source_freshness,
    "refresh_incident_layers": layers.refresh_incident_layers,
    "daily_incident_run": layers.daily_incident_run,
    "create_incident_table": layers.create_incident_table,
    "quarantine_invalid_rows": ingest.quarantine_invalid_rows,
    "curated_incidents_from_feed": ingest.curated_incidents_from_feed,
    "merge_change_summary": ingest.merge_change_summary,
    "incidents_changing_month": ingest.incidents_changing_month,
    "aggregate_delta_after_ingest": ingest.aggregate_delta_after_ingest,
    "enforce_primary_key": ingest.enforce_primary_key,
    "cast_failure_report": ingest.cast_failure_report,
    "expect_id_column": feed_reports.expect_id_column,
    "expect_id_not_null": feed_reports.expect_id_not_null,
    "expect_id_unique": feed_reports.expect_id_unique,
    "duplicate_incident_ids": feed_reports.duplicate_incident_ids,
    "validate_fetches_with_suites": feed_reports.validate_fetches_with_suites,
    "repeated_feed_rows": feed_reports.repeated_feed_rows,
    "late_feed_rows": feed_reports.late_feed_rows,
    "refetched_at_mark": feed_reports.refetched_at_mark,
    "incident_version_counts": feed_reports.incident_version_counts,
    "fetch_volume_report": feed_reports.fetch_volume_report,
    "feed_schema_drift": feed_reports.feed_schema_drift,
    "profile_shape": feed_reports.profile_shape,
    "explore_incident_feed": profiles.explore_incident_feed,
    "profile_values": profiles.profile_values,
    "profile_columns": profiles.profile_columns,
    "approx_profile_values": profiles.approx_profile_values,
    "approx_numeric_quantiles": profiles.approx_numeric_quantiles,
    "typed_numeric_summary": profiles.typed_numeric_summary,
    "blank_value_counts": profiles.blank_value_counts,
    "infer_feed_types": profiles.infer_feed_types,
    "approx_distinct_incidents_per_month": profiles.approx_distinct_incidents_per_month,
    "stream_latest_aggregate": streams.stream_latest_aggregate,
    "stream_key_checks": streams.stream_key_checks,
    "stream_quarantine_bad_rows": streams.stream_quarantine_bad_rows,
    "neighborhood_variants": operations.neighborhood_variants,
    "arrival_before_alarm": operations.arrival_before_alarm,
    "response_minutes_by_battalion": operations.response_minutes_by_battalion,
    "district_incident_trend": history.district_incident_trend,
    "incident_revision_history": history.incident_revision_history,
    "paged_fetch_plan": history.paged_fetch_plan,
    "replay_daily_loads": history.replay_daily_loads,
    "upsert_replay_changes": history.upsert_replay_changes,
    "json_round_trip": history.json_round_trip,
    "curated_view_after_refresh": history.curated_view_after_refresh,
    "aggregate_check_blocking": history.aggregate_check_blocking,
    "ingest_landed_feed": streams.ingest_landed_feed,
    "freshness_timeline": timelines.freshness_timeline,
    "month_end_figures": timelines.month_end_figures,
    "peak_open_incidents": timelines.peak_open_incidents,
    "rolling_column_profile": timelines.rolling_column_profile,
    "backfill_missed_rows": repairs.backfill_missed_rows,
    "load_keeping_misfits": repairs.load_keeping_misfits,
    "staged_csv_changes": repairs.staged_csv_changes,
}

# Jobs whose result depends on the run instant.
CLOCKED = {"source_freshness", "refresh_incident_layers", "daily_incident_run"}


def run(spark: SparkSession, name: str, data_dir: str, now=None) -> DataFrame:
    job = JOBS[name]
    if name in CLOCKED:
        return job(spark, data_dir, now)
    return job(spark, data_dir)
