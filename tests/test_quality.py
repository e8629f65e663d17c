"""Quality checks, each with passing and failing input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kindling.operators import quality

# Made-up ids: one repeated three times, one single, two NULLs.
IDS = ["a", "a", "a", "b", None, None]


@pytest.fixture()
def ids(spark):
    return spark.createDataFrame([(i,) for i in IDS], "id string")


def test_column_exists(spark, ids):
    assert tuple(quality.expect_column(ids, "id").first()) == ("expect_column_to_exist", "id", True, 6, 0)
    missing = quality.expect_column(ids.withColumnRenamed("id", "key"), "id").first()
    assert (missing.success, missing.unexpected_count) == (False, None)


def test_not_null_and_unique_count_differently(spark, ids):
    assert quality.expect_not_null(ids, "id").first().unexpected_count == 2
    assert quality.expect_unique(ids, "id").first().unexpected_count == 3
    assert [tuple(r) for r in quality.duplicate_keys(ids, "id").collect()] == [("a", 3)]
    assert quality.null_rows(ids, "id").count() == 2
    clean = spark.createDataFrame([("x",), ("y",)], "id string")
    assert quality.expect_unique(clean, "id").first().success is True
    assert quality.expect_not_null(clean, "id").first().success is True


def test_blank_strings(spark):
    df = spark.createDataFrame([("",), ("  ",), ("\t",), (None,), ("x",)], "n string")
    assert sorted(r.n for r in quality.blank_strings(df, "n").collect()) == ["", "  "]


def test_negative_values(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (None,)], "v int")
    got = [tuple(r) for r in quality.negative_values(df, ["v"]).collect()]
    assert got == [(-1, "v")]


@pytest.mark.parametrize(
    "age, status",
    [
        (dt.timedelta(days=30), "pass"),
        (dt.timedelta(days=30, seconds=1), "warn"),
        (dt.timedelta(days=90), "warn"),
        (dt.timedelta(days=90, seconds=1), "error"),
    ],
)
def test_freshness_grades(spark, age, status):
    now = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(now - age,), (None,)], "updated_at timestamp")
    row = quality.freshness(df, "updated_at", now).first()
    assert row.status == status
    assert row.age_seconds == int(age.total_seconds())


def test_freshness_of_empty_table_is_error(spark):
    df = spark.createDataFrame([], "updated_at timestamp")
    row = quality.freshness(df, "updated_at", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)).first()
    assert (row.max_updated_at, row.age_seconds, row.status) == (None, None, "error")


def test_primary_key(spark, ids):
    assert tuple(quality.primary_key_violations(ids, "id").first()) == (False, 2, 1)
    with pytest.raises(quality.PrimaryKeyViolation):
        quality.enforce_primary_key(ids, "id")
    clean = spark.createDataFrame([("x",), ("y",)], "id string")
    quality.enforce_primary_key(clean, "id")


def test_suite_per_group_matches_brute_force(spark):
    rows = [(1, "a", "5"), (1, "a", "-1"), (1, None, "x"), (2, "b", "3"), (2, "c", None)]
    df = spark.createDataFrame(rows, "g int, id string, v string")
    exps = [
        quality.Expectation(quality.COLUMN_EXISTS, "id", suite="s", position=1),
        quality.Expectation(quality.NOT_NULL, "id", suite="s", position=2),
        quality.Expectation(quality.UNIQUE, "id", suite="s", position=3),
        quality.Expectation(quality.BETWEEN, "v", 0.0, None, suite="s", position=4),
        quality.Expectation(quality.BETWEEN, "nope", 0.0, 1.0, suite="s", position=5),
        quality.Expectation("expect_column_values_to_match_regex", "v", suite="s", position=6),
    ]
    got = {(r.g, r.position): (r.success, r.element_count, r.unexpected_count)
           for r in quality.evaluate(df, exps, group_by=["g"]).collect()}
    assert got == {
        (1, 1): (True, 3, 0), (1, 2): (False, 3, 1), (1, 3): (False, 3, 2), (1, 4): (False, 3, 2),
        (1, 5): (False, 3, None), (1, 6): (None, 3, None),
        (2, 1): (True, 2, 0), (2, 2): (True, 2, 0), (2, 3): (True, 2, 0), (2, 4): (True, 2, 0),
        (2, 5): (False, 2, None), (2, 6): (None, 2, None),
    }


def test_validate_raises_on_request(spark, ids):
    with pytest.raises(ValueError):
        quality.validate(ids, [{"expectation_type": quality.NOT_NULL, "kwargs": {"column": "id"}}], on_failure="raise")
    result = quality.validate(ids, [{"expectation_type": quality.NOT_NULL, "kwargs": {"column": "id"}}])
    assert result.first().unexpected_count == 2


def test_custom_check_summary(spark, ids):
    summary = quality.run_checks([("has_a", "m", "id", ids.where(F.col("id") == "a")), ("none", "m", None, ids.where("false"))])
    assert [tuple(r) for r in summary.collect()] == [("has_a", "m", "id", 3, False), ("none", "m", None, 0, True)]


def test_exact_freshness_counts_a_fraction_of_a_second(spark):
    import datetime as dt

    from kindling.operators.quality import freshness

    now = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    for late, rounded, exact in ((0, "pass", "pass"), (500_000, "pass", "warn"), (1_000_000, "warn", "warn")):
        stamp = now - dt.timedelta(days=30, microseconds=late)
        df = spark.createDataFrame([(stamp,)], "updated_at timestamp")
        assert freshness(df, "updated_at", now).first().status == rounded
        assert freshness(df, "updated_at", now, whole_seconds=False).first().status == exact
