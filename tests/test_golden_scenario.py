"""Two daily loads of a made-up batch pin the cursor, upsert, dedup, aggregate and curated semantics."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kindling.plans.incidents import KEYED_SCHEMA, POSITION, SOURCE_COLUMNS, monthly_aggregate, published_order, staging
from kindling.plans.layers import daily_run, refresh_layers

T1 = dt.datetime(2025, 5, 25, 6, 0, 0, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 5, 26, 6, 0, 0, tzinfo=dt.timezone.utc)
BLANK = "  "
SHOWN = ["id", "incident_date", "supervisor_district", "neighborhood_district", "battalion",
         "estimated_property_loss", "fire_fatalities", "data_loaded_at"]

# Invented incidents, as the feed would offer them on two days (text values, unshown columns missing).
FIRST = [
    ("a", "2025-04-03T00:00:00.000", "6", "Mission", "B02", "1000.50", "0", "2025-05-25T02:00:00.000"),
    ("b", "2025-04-30T23:59:59.000", "6", "Mission", "B02", None, "1", "2025-05-25T02:00:00.000"),
    ("c", "2025-05-01T00:00:00.000", "6", "Treasure Island", "B03", "500.00", "0", "2025-05-25T02:00:00.000"),
    ("d", "2025-05-02T00:00:00.000", None, None, "B03", None, None, "2025-05-25T02:00:00.000"),
    ("e", "2025-05-03T00:00:00.000", "3", BLANK, "B01", "20.00", "0", "2025-05-25T02:00:00.000"),
]
SECOND = [
    ("a", "2025-05-04T00:00:00.000", "6", "Mission", "B02", "2000.00", "0", "2025-05-26T02:00:00.000"),
    ("e", "2025-05-03T00:00:00.000", "3", BLANK, "B01", None, "0", "2025-05-26T02:00:00.000"),
    ("f", "2025-05-20T00:00:00.000", "6", "Mission", "B02", "10.00", "0", "2025-05-26T02:00:00.000"),
    ("f", "2025-05-20T00:00:00.000", "6", "Mission", "B02", "30.25", "2", "2025-05-26T02:00:00.000"),
    ("g", None, "3", "Marina", "B04", "5.00", "0", "2025-05-26T02:00:00.000"),
    ("h", "2025-05-21T00:00:00.000", "3", "Marina", "B04", "99.00", "0", "2025-05-25T02:00:00.000"),
]


def _feed(spark, batches):
    rows = []
    for fetch_id, batch in batches:
        for seq, values in enumerate(batch, start=1):
            shown = dict(zip(SHOWN, values))
            rows.append((fetch_id, 1, seq, *[shown.get(c) for c in SOURCE_COLUMNS]))
    schema = "fetch_id bigint, page_no bigint, row_in_page int, " + ", ".join(f"`{c}` string" for c in SOURCE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_two_loads(spark):
    empty = spark.createDataFrame([], KEYED_SCHEMA)
    first = daily_run(spark, empty, _feed(spark, [(1, FIRST)]), now=T1, raw_table="raw.golden_incidents").first()
    assert (first.first_load, first.offered_rows, first.loaded_ids, first.status, first.refreshed) == (True, 5, 5, "loaded", True)

    both = _feed(spark, [(1, FIRST), (2, SECOND)])
    second = daily_run(spark, spark.table("raw.golden_incidents"), both, now=T2, raw_table="raw.golden_incidents").first()
    # Row h ties with the whole-second mark and is never offered; the second f wins.
    assert (second.first_load, second.offered_rows, second.loaded_ids, second.status) == (False, 5, 4, "loaded")
    assert second.mark == dt.datetime(2025, 5, 25, 2, 0, 0)

    raw = spark.table("raw.golden_incidents")
    stamps = {r.id: (r.created_at, r.updated_at) for r in raw.select("id", "created_at", "updated_at").collect()}
    t1, t2 = T1.replace(tzinfo=None), T2.replace(tzinfo=None)
    assert stamps == {"a": (t1, t2), "e": (t1, t2), "b": (t1, t1), "c": (t1, t1), "d": (t1, t1), "f": (t2, t2), "g": (t2, t2)}
    e = raw.where(F.col("id") == "e").first()
    assert e.estimated_property_loss is None

    aggregate = [tuple(r) for r in published_order(monthly_aggregate(staging(raw))).collect()]
    may, april = dt.datetime(2025, 5, 1), dt.datetime(2025, 4, 1)
    assert aggregate == [
        (None, 3, "Marina", "B04", 1, Decimal("5.00"), 0),
        (may, 3, BLANK, "B01", 1, None, 0),
        (may, 6, "Mission", "B02", 2, Decimal("2030.25"), 2),
        (may, 6, "Treasure Island", "B03", 1, Decimal("500.00"), 0),
        (may, None, None, "B03", 1, None, None),
        (april, 6, "Mission", "B02", 1, None, 1),
    ]

    # The blank neighbourhood fails the model check, so the curated view is not published this time.
    refreshed, report = refresh_layers(spark, "raw.golden_incidents", now=T2)
    assert [tuple(r) for r in refreshed.collect()] == aggregate
    assert report["checks_passed"] is False and report["curated_published"] is False
    failing = [tuple(r) for r in spark.table(report["failing_rows_table"]).collect()]
    assert failing == [(may, 3, BLANK, "B01", 1, None, 0, "string_not_empty")]

    # Offering the same batch again loads nothing.
    third = daily_run(spark, raw, both, now=T2, raw_table="raw.golden_incidents").first()
    assert (third.offered_rows, third.loaded_ids, third.status, third.refreshed) == (0, 0, "no_new_rows", False)


def test_rejected_batch_leaves_table_unchanged(spark):
    keyed = spark.createDataFrame([], KEYED_SCHEMA)
    bad = list(FIRST) + [(None, "2025-05-03T00:00:00.000", "3", "Marina", "B01", "1", "0", "2025-05-25T02:00:00.000")]
    run = daily_run(spark, keyed, _feed(spark, [(1, bad)]), now=T1, raw_table="raw.rejected_incidents").first()
    assert (run.status, run.loaded_ids, run.refreshed, run.freshness) == ("rejected", 0, False, "error")
    assert not spark.catalog.tableExists("raw.rejected_incidents")
    misfit = list(FIRST[:1]) + [("z", "2025-05-03T00:00:00.000", "three", "Marina", "B01", "1", "0", "2025-05-25T02:00:00.000")]
    run = daily_run(spark, keyed, _feed(spark, [(1, misfit)]), now=T1, raw_table="raw.rejected_incidents").first()
    assert run.status == "rejected"


def test_positions_are_the_feed_order():
    assert POSITION == ("fetch_id", "page_no", "row_in_page")
