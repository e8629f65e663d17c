"""Profiles against brute-force counts over small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from kindling.operators import profiling

# Made-up rows with ties, NULLs, a tab, a non-ASCII letter and blanks.
ROWS = [
    ("b", 2, Decimal("-50.00"), dt.datetime(2026, 1, 1, 0, 0, 0), ""),
    ("a", 10, Decimal("5.00"), dt.datetime(2026, 1, 1, 0, 0, 0, 500000), "NaN"),
    ("a", 2, None, None, "x"),
    ("b", 10, Decimal("5.00"), dt.datetime(2026, 1, 1, 0, 0, 0), None),
    ("Ñ", None, Decimal("-50.00"), None, " "),
    ("\t", 9, Decimal("100.00"), dt.datetime(2026, 1, 1, 0, 0, 0, 500000), " "),
]
SCHEMA = "s string, i int, d decimal(18,2), t timestamp_ntz, raw string"


def test_value_profile_typed_order(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.column_name: tuple(r) for r in profiling.value_profile(df, typed_order=True).collect()}
    # Ties go to the smallest value in the column's own order: 2 before 10, -50.00 before 5.00.
    assert got["s"][3:] == (6, 6, 4, "a", 2)
    assert got["i"][3:] == (6, 5, 3, "2", 2)
    assert got["d"][3:] == (6, 5, 3, "-50.00", 2)
    assert got["t"][3:] == (6, 4, 2, "2026-01-01 00:00:00", 2)
    assert got["raw"][3:] == (6, 5, 4, " ", 2)
    assert got["i"][:3] == (2, "i", "int")


def test_value_profile_text_order(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.column_name: r for r in profiling.value_profile(df, typed_order=False).collect()}
    # As text "10" sorts before "2".
    assert (got["i"].top_value, got["i"].top_count) == ("10", 2)


def test_value_profile_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.column_name: r for r in profiling.value_profile(df, typed_order=False).collect()}
    for name, idx in (("s", 0), ("raw", 4)):
        counts = Counter(r[idx] for r in ROWS if r[idx] is not None)
        best = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        assert (got[name].distinct_count, got[name].top_value, got[name].top_count) == (len(counts), *best)


def test_columns_of_a_wide_table_are_counted_in_parts(spark, tmp_path):
    # Made-up columns, each with other counts.
    spark.range(40).selectExpr(*[f"id % {i + 1} as c{i}" for i in range(30)]).write.parquet(str(tmp_path / "wide"))
    profile = profiling.value_profile(spark.read.parquet(str(tmp_path / "wide")), typed_order=False)
    assert profile._jdf.queryExecution().optimizedPlan().toString().count("] parquet") == 3
    found = [(r.position, r.column_name, r.distinct_count, r.top_value, r.top_count) for r in profile.collect()]
    assert found == [(i + 1, f"c{i}", i + 1, "0", -(-40 // (i + 1))) for i in range(30)]


def test_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x string")
    row = profiling.value_profile(df).first()
    assert (row.row_count, row.non_null_count, row.distinct_count, row.top_value, row.top_count) == (2, 0, 0, None, None)


def test_profile_columns_and_shape(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    cols = [tuple(r) for r in profiling.profile_columns(df).collect()]
    assert cols[:3] == [(1, "s", "string", 6), (2, "i", "int", 5), (3, "d", "decimal(18,2)", 5)]
    assert tuple(profiling.profile_shape(df).first()) == (6, 5)


def test_numeric_summary_and_quantiles(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, None]] , "v int")
    row = profiling.numeric_summary(df).first()
    assert (row.non_null, row.mean, row.min_value, row.max_value) == (4, 2.5, 1.0, 4.0)
    assert abs(row.stddev - 1.2909944487358056) < 1e-9
    q = profiling.approx_quantiles(df).first()
    assert (q.n, q.p25, q.p50, q.p75) == (4, 1.0, 2.0, 3.0)
    one = profiling.numeric_summary(spark.createDataFrame([(7,)], "v int")).first()
    assert one.stddev is None


def test_infer_types(spark):
    rows = [("1", "3000000000", "1.0", "2026-01-01T00:00:00.000", "007", " 5", ""), ("-2", "1", "NaN", "2026-01-01T00:00:00", "x", "5", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    got = {r.column_name: (r.inferred_type, r.values_seen) for r in profiling.infer_types(df).collect()}
    assert got == {"a": ("int", 2), "b": ("bigint", 2), "c": ("double", 2), "d": ("timestamp", 2),
                   "e": ("string", 2), "f": ("string", 2), "g": ("string", 0)}


def test_blank_counts(spark):
    df = spark.createDataFrame([("", " "), ("\t", None), ("x", "  ")], "a string, b string")
    assert sorted(tuple(r) for r in profiling.blank_value_counts(df).collect()) == [("a", 1), ("b", 2)]


def test_approx_distinct_within_tolerance(spark):
    df = spark.range(0, 20000).selectExpr("cast(id as string) as k", "cast(id % 7 as string) as small")
    got = {r.column_name: r.approx_distinct for r in profiling.approx_distinct_profile(df).collect()}
    assert abs(got["k"] - 20000) <= 1000
    assert got["small"] == 7
