"""CSV pages, staged CSV round trips, and versioned catalog tables."""

from __future__ import annotations

import tempfile

from kindling.plans.layers import RAW_TABLE, create_incident_table
from kindling.sources.csv_io import parse_csv_pages, read_csv_text, stage_csv

# A made-up page: quoted comma, doubled quote, embedded newline, a short record and an empty field.
PAGE = 'id,address,n\n1,"12 Main St, Apt 3",5\n2,"say ""hi""\nthere",\n3\n'


def test_parse_csv_pages(spark):
    pages = spark.createDataFrame([(7, 1, PAGE)], "fetch_id bigint, page_no bigint, body string")
    got = [tuple(r) for r in parse_csv_pages(pages, ["id", "address", "n", "absent"]).orderBy("record_no").collect()]
    assert got == [
        (7, 1, 1, "1", "12 Main St, Apt 3", "5", None),
        (7, 1, 2, "2", 'say "hi"\nthere', None, None),
        (7, 1, 3, "3", None, None, None),
    ]


def test_stage_csv_round_trip(spark):
    values = [("a,b",), ('q"uote',), ("line\nbreak",), ("   ",), ("x",)]
    df = spark.createDataFrame(values, "v string")
    path = tempfile.mkdtemp(prefix="stage-") + "/batch"
    assert stage_csv(df, path) is True
    assert sorted(r.v for r in read_csv_text(spark, path).collect()) == sorted(v for (v,) in values)
    assert stage_csv(df.where("false"), tempfile.mkdtemp(prefix="stage-") + "/empty") is False


def test_create_incident_table_is_idempotent(spark, sf0001):
    if spark.catalog.tableExists(RAW_TABLE):
        spark.sql(f"DROP TABLE {RAW_TABLE}")
    declared = create_incident_table(spark, sf0001).collect()
    assert len(declared) == 68 and spark.table(RAW_TABLE).count() == 0
    id_row = [r for r in declared if r.column_name == "id"][0]
    assert id_row.nullable is False
    assert {r.column_name for r in declared if r.has_default} == {"created_at", "updated_at"}
    spark.sql(f"INSERT INTO {RAW_TABLE} (id) VALUES ('kept')")
    create_incident_table(spark, sf0001)
    assert [r.id for r in spark.table(RAW_TABLE).collect()] == ["kept"]
    assert spark.table(RAW_TABLE).first().created_at is not None


def test_open_data_pages_equal_plain_read(spark):
    from kindling.sources.open_data import read_open_data
    from tests import fake_pages

    df = read_open_data(spark, "data.example.org", "abcd-1234", ["id", "address", "n", "absent"],
                        fetcher="tests.fake_pages:fetch", page_size="10")
    rows = df.orderBy("page_no", "row_in_page").collect()
    assert df.rdd.getNumPartitions() == 3
    assert [(r.id, r.address, r.n, r.absent) for r in rows] == [(*rec, None) for rec in fake_pages.RECORDS]
    assert [(r.page_no, r.row_in_page) for r in rows][:2] == [(1, 1), (1, 2)] and rows[-1].page_no == 3


def test_audit_stamps_cap_and_cursor(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from kindling.operators.transforms import add_audit_columns, cap_rows, newer_than

    now = dt.datetime(2025, 5, 25, 6, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, dt.datetime(2025, 5, 25, 2, 0, 0, 500000 * (i % 2))) for i in range(6)],
                               "k int, loaded timestamp_ntz")
    stamped = add_audit_columns(df, now).collect()
    assert {(r.created_at, r.updated_at) for r in stamped} == {(now.replace(tzinfo=None), now.replace(tzinfo=None))}
    assert [r.k for r in cap_rows(df, 2, [F.col("k").desc()]).collect()] == [5, 4]
    mark = dt.datetime(2025, 5, 25, 2, 0, 0)
    kept = newer_than(df, "loaded", F.lit("2025-05-25 02:00:00").cast("timestamp_ntz")).collect()
    assert sorted(r.k for r in kept) == [1, 3, 5]
    assert newer_than(df, "loaded", None).count() == 6 and mark.microsecond == 0


def test_open_data_pushes_comparisons_into_where():
    from pyspark.sql.datasource import GreaterThan, IsNotNull
    from pyspark.sql.types import StringType, StructField, StructType

    from kindling.sources.open_data import PushdownOpenDataReader

    schema = StructType([StructField("id", StringType()), StructField("data_loaded_at", StringType())])
    reader = PushdownOpenDataReader({"domain": "d", "dataset": "x", "where": "id IS NOT NULL"}, schema)
    cursor = GreaterThan(("data_loaded_at",), "2026-01-30T02:33:17")
    other = IsNotNull(("id",))
    kept = list(reader.pushFilters([cursor, other]))
    assert kept == [cursor, other]
    assert reader.options["where"] == "(id IS NOT NULL) AND (data_loaded_at > '2026-01-30T02:33:17')"


def test_period_aggregate_sort_and_inferred_csv(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from kindling.operators.aggregate import period_aggregate
    from kindling.operators.transforms import sort_rows
    from kindling.sources.csv_io import read_csv_inferred

    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 5), "x", 1), (dt.datetime(2025, 1, 9), "x", None), (None, None, 3), (dt.datetime(2025, 2, 1), "x", None)],
        "t timestamp_ntz, k string, v int",
    )
    out = sort_rows(period_aggregate(df, "t", ["k"], {"total_v": "v"}), [F.col("period").desc_nulls_first()])
    assert [tuple(r) for r in out.collect()] == [
        (None, None, 1, 3), (dt.datetime(2025, 2, 1), "x", 1, None), (dt.datetime(2025, 1, 1), "x", 2, 1)
    ]
    path = tempfile.mkdtemp(prefix="csv-") + "/typed"
    spark.createDataFrame([("007", "1.5")], "code string, x string").write.option("header", True).csv(path)
    inferred = read_csv_inferred(spark, path)
    # Inference turns the code 007 into the number 7: the reason staged batches are read as text.
    assert dict(inferred.dtypes) == {"code": "int", "x": "double"} and inferred.first().code == 7


def test_command_line(spark, sf0001, capsys):
    from kindling.__main__ import main
    from kindling.jobs import JOBS

    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split("\n")
    assert "daily_incident_run (takes --now)" in listed and len(JOBS) == 62
    assert main(["run", "source_freshness", sf0001, "--now", "2026-03-15T00:00:00"]) == 0
    assert "status" in capsys.readouterr().out
