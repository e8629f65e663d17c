"""Replayed loads, revisions and trends against plain Python over the same typed rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kindling.functions.casting import strict_cast
from kindling.operators.quality import Expectation, evaluate
from kindling.plans import history
from kindling.plans.incidents import read_table, typed_feed


@pytest.fixture(scope="module")
def typed(spark, sf0001):
    feed, keyed = read_table(spark, sf0001, "incident_feed"), read_table(spark, sf0001, "incidents_current")
    rows = typed_feed(feed, keyed.schema).select("fetch_id", "page_no", "row_in_page", "id", "data_loaded_at", "bad_column", *history.TRACKED)
    return sorted(rows.collect(), key=lambda r: (r.fetch_id, r.page_no, r.row_in_page))


def test_replay_daily_loads(spark, sf0001, typed):
    table, expected = {}, []
    for fetch in sorted({r.fetch_id for r in typed}):
        stamps = [x for x in table.values() if x]
        mark = max(stamps).replace(microsecond=0) if stamps else None
        own = [r for r in typed if r.fetch_id == fetch]
        valid = [r for r in own if r.id is not None and r.bad_column is None]
        loaded = {r.id: r.data_loaded_at for r in valid if mark is None or (r.data_loaded_at and r.data_loaded_at > mark)}
        missed = sum(not (mark is None or (r.data_loaded_at and r.data_loaded_at > mark)) for r in valid)
        new = len(loaded.keys() - table.keys())
        table |= loaded
        expected.append((fetch, mark, len(own) - len(valid), missed, new, len(loaded) - new, len(table)))
    assert sorted(map(tuple, history.replay_daily_loads(spark, sf0001).collect())) == expected
    assert spark.table(history.REPLAYED_TABLE).count() == len(table)


def test_revision_history(spark, sf0001, typed):
    states = defaultdict(dict)
    for r in typed:
        if r.id is not None and r.bad_column is None:
            states[r.id][r.fetch_id] = tuple(r[c] for c in history.TRACKED)
    expected = []
    for key, by_fetch in states.items():
        versions = []
        for fetch, state in sorted(by_fetch.items()):
            if not versions or versions[-1][1] != state:
                versions.append((fetch, state))
        ends = [fetch for fetch, _ in versions[1:]] + [None]
        expected += [(key, fetch, end, *state) for (fetch, state), end in zip(versions, ends)]
    assert Counter(map(tuple, history.incident_revision_history(spark, sf0001).collect())) == Counter(expected)


def test_trend_adds_up(spark, sf0001):
    dated = read_table(spark, sf0001, "incidents_current").where("incident_date is not null")
    rows = history.district_incident_trend(spark, sf0001).collect()
    assert sum(r.total_incidents for r in rows) == dated.count()
    months = {(r.supervisor_district, r.month.year * 12 + r.month.month): r.total_incidents for r in rows}
    for r in rows:
        own = r.month.year * 12 + r.month.month
        assert r.incidents_year_ago == months.get((r.supervisor_district, own - 12), 0)
        assert r.incidents_12_months == sum(months.get((r.supervisor_district, own - i), 0) for i in range(12))


def test_page_plan_and_upsert_replay(spark, sf0001):
    plan = sorted(history.paged_fetch_plan(spark, sf0001).collect())
    assert [r.page_offset for r in plan] == [1000 * i for i in range(len(plan))]
    assert all(r.expected_rows == 1000 for r in plan[:-1])
    changes = history.upsert_replay_changes(spark, sf0001)
    assert changes.count() > 0 and changes.where(F.col("changed_columns") != F.array(F.lit("updated_at"))).count() == 0


def test_versions_are_compared_in_their_own_types(spark):
    schema = "id string, n int, loss decimal(18,2), at timestamp_ntz"
    before = spark.createDataFrame([("same", 1, None, None), ("filled", None, None, None), ("moved", 1, None, None), ("gone", 1, None, None)], schema)
    day = dt.datetime(2026, 1, 2)
    after = spark.createDataFrame([("same", 1, None, None), ("filled", 2, None, day), ("moved", None, Decimal("1.00"), None), ("new", 1, None, None)], schema)
    found = history.changed_columns(before, after)
    assert dict(map(tuple, found.collect())) == {"filled": ["n", "at"], "moved": ["n", "loss"], "gone": None, "new": None}
    assert "as string" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_refreshes_block_what_follows_a_failed_check(spark, sf0001):
    steps = defaultdict(list)
    for r in sorted(history.aggregate_check_blocking(spark, sf0001).collect()):
        steps[r.run_no].append(r.status)
    for own in steps.values():
        assert own.count("error") <= 1
        assert "error" not in own or set(own[own.index("error") + 1 :]) <= {"blocked"}
    shown = {r.run_no for r in history.curated_view_after_refresh(spark, sf0001).select("run_no").distinct().collect()}
    passed = [run for run, own in steps.items() if own[-1] == "pass"]
    assert shown == ({run for run in steps if run >= min(passed)} if passed else set())


def test_values_are_tested_to_their_true_end(spark):
    df = spark.createDataFrame([("3\n",), ("3",), ("12d",), (" 5 ",), ("nan",), ("1e3",)], "x string")
    assert df.where(strict_cast(F.col("x"), spark.range(1).selectExpr("cast(id as int) x").schema["x"].dataType).isNotNull()).count() == 1
    found = evaluate(df, [Expectation("expect_column_values_to_be_between", "x", 0, None)]).first()
    assert found.unexpected_count == 4
