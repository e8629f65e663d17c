"""Loads into the keyed table: stamps of a bulk append, the mark of a daily run, and an aggregate update that is repeated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kindling.plans import ingest, layers
from kindling.plans.incidents import read_table
from tests.fake_pages import RECORDS

NOW = dt.datetime(2026, 7, 1, 6, tzinfo=dt.timezone.utc)


def test_bulk_load_appends_with_both_stamps(spark, sf0001):
    keyed = read_table(spark, sf0001, "incidents_current")
    first, second = keyed.where("pmod(hash(id), 2) = 0"), keyed.where("pmod(hash(id), 2) = 1").drop("created_at", "updated_at")
    ingest.bulk_load(first.limit(0), first.drop("created_at", "updated_at"), "raw.bulk_incidents", now=NOW)
    assert ingest.bulk_load(spark.table("raw.bulk_incidents"), second, "raw.bulk_incidents", now=NOW).first().ok
    spark.catalog.refreshTable("raw.bulk_incidents")
    loaded = spark.table("raw.bulk_incidents")
    assert loaded.count() == keyed.count() and loaded.where("created_at is null or updated_at is null").count() == 0
    assert not ingest.bulk_load(loaded, second, "raw.bulk_incidents", now=NOW).first().ok
    assert spark.table("raw.bulk_incidents").count() == keyed.count()


def test_daily_run_reports_the_mark_in_whole_seconds(spark, sf0001):
    mark = read_table(spark, sf0001, "incidents_current").agg(F.max("data_loaded_at")).first()[0]
    assert mark.microsecond
    assert layers.daily_incident_run(spark, sf0001, NOW).first().mark == mark.replace(microsecond=0)


def test_repeated_aggregate_update_changes_nothing(spark, sf0001):
    keyed, feed = read_table(spark, sf0001, "incidents_current"), read_table(spark, sf0001, "incident_feed")
    ingest.store_aggregate(keyed, "refined.repeated_aggregate")
    once = sorted(map(str, ingest.update_stored_aggregate(spark, keyed, feed, "refined.repeated_aggregate").collect()))
    twice = sorted(map(str, ingest.update_stored_aggregate(spark, keyed, feed, "refined.repeated_aggregate").collect()))
    assert once == twice
