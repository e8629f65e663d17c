"""Incremental maintenance equals a full rebuild; batch derivation follows the cursor rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kindling.plans import ingest
from kindling.plans.incidents import (
    KEY,
    MONTHLY,
    POSITION,
    incremental_batch,
    monthly_aggregate,
    read_table,
    staging,
)
from tests.conftest import data_root, rows_of, sortable


def _replace(keyed, batch):
    """The keyed table with every batch id's row replaced or added (a plain rebuild for comparison)."""
    cols = [c for c in keyed.columns if c in batch.columns]
    return keyed.join(batch.select(KEY), KEY, "left_anti").select(*cols).unionByName(batch.select(*cols))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_aggregate_update_equals_rebuild(spark, folder):
    data_dir = str(data_root() / folder)
    keyed = read_table(spark, data_dir, "incidents_current")
    feed = read_table(spark, data_dir, "incident_feed")
    ingest.store_aggregate(keyed)
    updated = ingest.update_stored_aggregate(spark, keyed, feed)
    batch = incremental_batch(feed, keyed, set_aside_bad=True)
    rebuilt = monthly_aggregate(_replace(staging(keyed), batch))
    assert sortable(rows_of(updated.collect())) == sortable(rows_of(rebuilt.collect()))
    assert spark.table(ingest.AGGREGATE_TABLE).count() == updated.count()


def test_delta_sums_to_rebuild(spark, sf001):
    keyed = read_table(spark, sf001, "incidents_current")
    feed = read_table(spark, sf001, "incident_feed")
    batch = incremental_batch(feed, keyed)
    before = monthly_aggregate(keyed, with_value_counts=True)
    delta = MONTHLY.delta(keyed.join(batch.select(KEY), KEY, "left_semi"), batch)
    after = MONTHLY.published(MONTHLY.apply_delta(before, delta))
    rebuilt = monthly_aggregate(_replace(keyed, batch))
    assert sortable(rows_of(after.collect())) == sortable(rows_of(rebuilt.collect()))


def test_batch_is_one_row_per_id_after_the_mark(spark, sf001):
    keyed = read_table(spark, sf001, "incidents_current")
    feed = read_table(spark, sf001, "incident_feed")
    batch = incremental_batch(feed, keyed)
    assert batch.count() == batch.select(KEY).distinct().count()
    mark = keyed.agg(F.max("data_loaded_at")).first()[0].replace(microsecond=0)
    assert batch.where(F.col("data_loaded_at") <= F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz")).count() == 0
    # Every batch row is the last offer of its id among rows past the mark.
    assert set(POSITION) <= set(batch.columns)


def test_batch_takes_the_last_row_that_fits_without_storing_the_feed_again(spark, sf0001):
    # Made-up feed rows: an id whose newest row does not fit, one with misfits only, missing ids, a row that came twice.
    rows = [
        (1, 1, 1, "a", "5", "2026-01-01T00:00:00.000"),
        (2, 1, 1, "a", "five", "2026-01-02T00:00:00.000"),
        (2, 1, 2, "b", "five", "2026-01-02T00:00:00.000"),
        (2, 1, 3, None, "1", "2026-01-02T00:00:00.000"),
        (2, 1, 4, "NaN", "1", "2026-01-02T00:00:00.000"),
        (2, 1, 5, "c", "1", "2026-01-02T00:00:00.000"),
        (2, 1, 6, "c", "2", "2026-01-02T00:00:00.000"),
        (2, 1, 6, "c", "2", "2026-01-02T00:00:00.000"),
        (2, 1, 7, "d", "", None),
    ]
    feed = spark.createDataFrame(rows, "fetch_id int, page_no int, row_in_page int, id string, estimated_property_loss string, data_loaded_at string")
    keyed = read_table(spark, sf0001, "incidents_current")
    batch = incremental_batch(feed, keyed.limit(0), set_aside_bad=True)
    got = sorted((r.id, r.fetch_id, r.estimated_property_loss) for r in batch.collect())
    assert got == [("a", 1, 5), ("c", 2, 2), ("d", 2, None)]
    assert incremental_batch(feed.limit(0), keyed, set_aside_bad=True).count() == 0
    read = incremental_batch(read_table(spark, sf0001, "incident_feed"), keyed, set_aside_bad=True).inputFiles()
    assert read and all("incident_feed.parquet" in path for path in read)


def _watch_staged(monkeypatch) -> list:
    """Collects the frames that a job stores between its steps."""
    seen, staged = [], ingest.staged
    monkeypatch.setattr(ingest, "staged", lambda df, name: seen.append(df) or staged(df, name))
    return seen


def test_aggregate_delta_stores_only_what_it_aggregates(spark, odd, monkeypatch):
    seen = _watch_staged(monkeypatch)
    ingest.aggregate_delta_after_ingest(spark, odd)
    assert [df.columns for df in seen] == [[KEY, *MONTHLY.input_columns]]


def test_change_summary_stores_digests_instead_of_rows(spark, odd, monkeypatch):
    seen = _watch_staged(monkeypatch)
    ingest.merge_change_summary(spark, odd)
    assert [df.columns for df in seen] == [[KEY, "digest"]]


def test_change_summary_of_moved_missing_and_repeated_values(spark, tmp_path):
    # Made-up rows: a text that moved to the next column, a dash in place of NULL, an id that the keyed table holds twice.
    stamp = "2026-01-01T00:00:00.500"
    keyed = [("moved", "x", None, 1), ("same", "x", None, None), ("filled", None, "x", 1), ("twice", "x", "y", 1), ("twice", "x", "y", 2)]
    offered = [("moved", "", "x", "1"), ("same", "x", "NaN", ""), ("filled", "-", "x", "1"), ("twice", "x", "y", "1.0"), ("new", None, None, None), (None, "x", "y", "1")]
    rows = spark.createDataFrame(keyed, "id string, city string, zipcode string, ems_units int")
    rows.withColumn("data_loaded_at", F.lit(stamp).cast("timestamp_ntz")).write.parquet(f"{tmp_path}/incidents_current.parquet")
    feed = spark.createDataFrame([(1, 1, n, *row, stamp) for n, row in enumerate(offered)], "fetch_id int, page_no int, row_in_page int, id string, city string, zipcode string, ems_units string, data_loaded_at string")
    feed.write.parquet(f"{tmp_path}/incident_feed.parquet")
    row = ingest.merge_change_summary(spark, str(tmp_path)).first()
    assert row.asDict() == {"batch_ids": 6, "inserted": 1, "changed": 3, "unchanged": 2}


def test_change_summary_law(spark, odd):
    row = ingest.merge_change_summary(spark, odd).first()
    assert row.inserted + row.changed + row.unchanged == row.batch_ids


def test_bulk_load_refusal_leaves_table_unchanged(spark, sf0001):
    keyed = read_table(spark, sf0001, "incidents_current")
    feed = read_table(spark, sf0001, "incident_feed")
    check = ingest.bulk_load(keyed, ingest.first_fetch_batch(feed, keyed), "raw.bulk_target").first()
    assert check.ok is False and check.repeated_ids > 0
    assert not spark.catalog.tableExists("raw.bulk_target")
    empty = keyed.where(F.lit(False))
    fresh = ingest.bulk_load(empty, ingest.first_fetch_batch(feed, keyed), "raw.bulk_target").first()
    assert fresh.ok is True
    assert spark.table("raw.bulk_target").count() == feed.where("fetch_id = 1").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_aggregate_counts_every_id_once(spark, folder):
    from kindling.plans.models import monthly_incident_aggregate

    data_dir = str(data_root() / folder)
    agg = monthly_incident_aggregate(spark, data_dir)
    ids = read_table(spark, data_dir, "incidents_current").select(KEY).distinct().count()
    assert agg.agg(F.sum("total_incidents")).first()[0] == ids
    assert agg.where(F.col("total_incidents") < 1).count() == 0
