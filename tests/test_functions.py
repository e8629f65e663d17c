"""Column expressions and strict casts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.functions import (
    format_iso_seconds,
    is_blank,
    null_tokens,
    period_start,
    row_digest,
    seconds_between,
    strict_cast,
    whole_seconds,
)
from kindling.operators.transforms import ConformError, conform, normalize_nulls, typed_columns


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_row_digests_are_equal_only_for_equal_rows(spark):
    at, loss = dt.datetime(2026, 1, 1, 0, 0, 0, 1), Decimal("1.00")
    rows = [
        ("a", None, 1, loss, at), (None, "a", 1, loss, at), ("a", "", 1, loss, at), ("a", "-", 1, loss, at), ("a,1:b", "c", 1, loss, at),
        ("a", "b,1:c", 1, loss, at), ("é", None, 1, loss, at), ("a", None, None, loss, at), ("a", None, 1, None, at), ("a", None, 1, loss, None),
        ("a", None, 1, loss, at.replace(microsecond=2)), (None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows + rows, "a string, b string, n int, loss decimal(18,2), at timestamp_ntz")
    digests = [bytes(r.d) for r in df.select(row_digest(df.schema).alias("d")).collect()]
    assert digests[: len(rows)] == digests[len(rows) :] and len(set(digests)) == len(rows)


def test_integer_forms(spark):
    values = ["3", "+3", "-3", "3.0", "3.00", "3.5", "3.", "abc", " 3", "2147483648", None]
    got = [r.x for r in _one_column(spark, values).select(strict_cast(F.col("v"), T.IntegerType()).alias("x")).collect()]
    assert got == [3, 3, -3, 3, 3, None, None, None, None, None, None]


def test_decimal_rounds_half_away_from_zero(spark):
    values = ["12.345", "-12.345", "12.344", "7", ".5", "1e3", "N/A", "99999999999999999.99"]
    df = _one_column(spark, values).select(strict_cast(F.col("v"), T.DecimalType(18, 2)).alias("x"))
    got = [r.x for r in df.collect()]
    assert got == [Decimal("12.35"), Decimal("-12.35"), Decimal("12.34"), Decimal("7.00"), Decimal("0.50"), None, None, None]


def test_timestamp_forms(spark):
    values = ["2025-05-25T02:21:08.000", "2025-05-25T02:21:08", "2025-05-25 02:21:08", "05/14/2026 11:02 PM", "2025-13-01T00:00:00"]
    df = _one_column(spark, values).select(strict_cast(F.col("v"), T.TimestampNTZType()).alias("x"))
    got = [r.x for r in df.collect()]
    assert got == [dt.datetime(2025, 5, 25, 2, 21, 8), dt.datetime(2025, 5, 25, 2, 21, 8), None, None, None]


def test_tokens_become_null_without_trimming(spark):
    # Empty string, NaN, two spaces, None, 007: the first two become NULL, the rest stay.
    values = ["", "NaN", "  ", "None", "007"]
    got = [r.v for r in normalize_nulls(_one_column(spark, values)).collect()]
    assert got == [None, None, "  ", "None", "007"]
    got = [r.x for r in _one_column(spark, values).select(null_tokens(F.col("v")).alias("x")).collect()]
    assert got == [None, None, "  ", "None", "007"]


def test_typed_columns_reports_first_bad_column(spark):
    schema = T.StructType(
        [T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()), T.StructField("c", T.DecimalType(18, 2))]
    )
    rows = [("1.0", "007", "x"), ("abc", "", "1"), ("NaN", "b", "2.5"), (None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [tuple(r) for r in typed_columns(df, schema).collect()]
    assert got == [(1, "007", None, "c"), (None, None, Decimal("1.00"), "a"), (None, "b", Decimal("2.50"), None), (None, None, None, None)]


def test_conform_names_the_column(spark):
    schema = T.StructType([T.StructField("n", T.IntegerType())])
    with pytest.raises(ConformError, match="column n"):
        conform(spark.createDataFrame([("abc",)], "n string"), schema)
    with pytest.raises(ConformError, match="not in the table"):
        conform(spark.createDataFrame([("1", "x")], "n string, other string"), schema)
    assert conform(spark.createDataFrame([("4",)], "n string"), schema).collect()[0].n == 4


def test_blank_trims_spaces_only(spark):
    values = ["", "  ", "\t", None, "x"]
    got = [r.x for r in _one_column(spark, values).select(is_blank("v").alias("x")).collect()]
    assert got == [True, True, False, None, False]


def test_period_and_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 4, 30, 23, 59, 59, 500000),)], "t timestamp_ntz")
    row = df.select(
        period_start("t").alias("m"), whole_seconds("t").alias("s"), format_iso_seconds("t").alias("txt")
    ).first()
    assert row.m == dt.datetime(2025, 4, 1)
    assert row.s == dt.datetime(2025, 4, 30, 23, 59, 59)
    assert row.txt == "2025-04-30T23:59:59"
    assert df.select(period_start("t").alias("m")).dtypes == [("m", "timestamp_ntz")]


def test_seconds_between_truncates(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 1, 0, 0, 1, 999999, tzinfo=dt.timezone.utc))],
        "a timestamp, b timestamp",
    )
    assert df.select(seconds_between(F.col("a"), F.col("b")).alias("s")).first().s == 1


def test_sql_text_casts_agree_with_column_casts(spark):
    # Odd inputs on purpose: signs, fractions, exponents, padding, impossible dates.
    values = ["3", "-3.0", "3.5", " 3", "1e3", "12.345", "-0.005", ".5", "5.", "2025-05-25T02:21:08.123",
              "2025-02-30T00:00:00", "2025-05-25 02:21:08", "", "NaN", "N/A", None, "99999999999"]
    schema = T.StructType(
        [T.StructField("i", T.IntegerType()), T.StructField("d", T.DecimalType(18, 2)), T.StructField("t", T.TimestampNTZType())]
    )
    df = spark.createDataFrame([(v, v, v) for v in values], "i string, d string, t string")
    via_sql = [tuple(r)[:3] for r in typed_columns(df, schema).collect()]
    via_columns = [
        tuple(r)
        for r in df.select(
            *[strict_cast(null_tokens(F.col(f.name)), f.dataType).alias(f.name) for f in schema.fields]
        ).collect()
    ]
    assert via_sql == via_columns
