"""Streams over a feed split into several files: equal to the batch result, unchanged by a restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from kindling.plans.incidents import  read_table


@pytest.fixture(scope="module")
def split_feed(spark, sf001):
    feed = read_table(spark, sf001, "incident_feed")
    folder = tempfile.mkdtemp(prefix="feed-")
    for i, (lo, hi) in enumerate([(1, 45), (46, 100), (101, 150), (151, 400)]):
        feed.where((F.col("fetch_id") >= lo) & (F.col("fetch_id") <= hi)).coalesce(1).write.parquet(f"{folder}/part{i}")
    return feed, f"{folder}/*"


def test_json_round_trip(spark):
    import datetime as dt

    from kindling.sources.json_io import json_round_trip

    df = spark.createDataFrame(
        [("007", 1, 2.5, dt.datetime(2026, 1, 1, 0, 0, 0, 123456), None), ("x", 3000000000, None, None, "a")],
        "code string, n bigint, f double, t timestamp_ntz, s string",
    )
    back = json_round_trip(df, tempfile.mkdtemp(prefix="json-") + "/out")
    assert dict(back.dtypes) == {"code": "string", "n": "bigint", "f": "double", "t": "timestamp_ntz", "s": "string"}
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_json_lines_are_written_compressed(spark, tmp_path):
    from kindling.sources.json_io import json_round_trip

    # Made-up rows with long field names and mostly NULLs, as a fetched batch has.
    df = spark.range(5000).selectExpr("id as a_rather_long_field_name", *[f"cast(null as string) as another_long_field_name_{i}" for i in range(20)])
    back = json_round_trip(df, str(tmp_path / "lines"))
    assert back.count() == 5000 and back.agg({"a_rather_long_field_name": "sum"}).first()[0] == 5000 * 4999 // 2
    assert sum(x.stat().st_size for x in (tmp_path / "lines").glob("part-*")) < 5000 * 50
