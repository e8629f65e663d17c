"""Jobs without a fixed SQL statement, checked on the real tables against brute-force computations."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import pyarrow.parquet as pq
import pytest

from kindling.plans import ingest, profiles
from tests.conftest import data_root, run_duckdb


def _render(value) -> str:
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = value.strftime("%Y-%m-%d %H:%M:%S")
        return text + (f".{value.microsecond:06d}" if value.microsecond else "")
    return str(value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_values_brute_force(spark, folder):
    data_dir = str(data_root() / folder)
    table = pq.read_table(f"{data_dir}/incidents_current.parquet").to_pydict()
    got = {r.column_name: tuple(r)[1:] for r in profiles.profile_values(spark, data_dir).collect()}
    for name, values in table.items():
        present = [v for v in values if v is not None]
        counts = Counter(present)
        if counts:
            top, top_count = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))
            expected = (len(present), len(counts), _render(top), top_count)
        else:
            expected = (0, 0, None, None)
        assert got[name] == expected, name


def test_numeric_summary_against_duckdb(spark, sf001):
    got = {r.column_name: r for r in profiles.typed_numeric_summary(spark, sf001).collect()}
    for name, r in got.items():
        _, rows = run_duckdb(
            f'SELECT count("{name}"), avg("{name}"::DOUBLE), stddev_samp("{name}"::DOUBLE), min("{name}")::DOUBLE, '
            f'max("{name}")::DOUBLE FROM incidents_current',
            sf001,
        )
        n, mean, sd, lo, hi = rows[0]
        assert r.non_null == n and r.min_value == lo and r.max_value == hi
        assert r.mean == pytest.approx(mean, rel=1e-9, abs=1e-6)
        assert (r.stddev is None and sd is None) or r.stddev == pytest.approx(sd, rel=1e-9, abs=1e-9)


def _typed_sql(name: str, dtype: str) -> str:
    v = f"CASE WHEN \"{name}\" IN ('', 'NaN') THEN NULL ELSE \"{name}\" END"
    if dtype == "int":
        return (f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+([.]0+)?') "
                f"THEN TRY_CAST(regexp_extract({v}, '^([+-]?[0-9]+)', 1) AS INTEGER) END")
    if dtype.startswith("decimal"):
        return f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({v} AS DECIMAL(18, 2)) END"
    if dtype == "timestamp_ntz":
        return (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?') "
                f"THEN TRY_CAST(replace({v}, 'T', ' ') AS TIMESTAMP) END")
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_change_summary_against_generated_sql(spark, folder):
    data_dir = str(data_root() / folder)
    keyed = spark.read.parquet(f"{data_dir}/incidents_current.parquet")
    feed_cols = set(spark.read.parquet(f"{data_dir}/incident_feed.parquet").columns)
    source = [(f.name, f.dataType.simpleString()) for f in keyed.schema.fields
              if f.name not in ("created_at", "updated_at") and f.name in feed_cols]
    typed = ", ".join(f'{_typed_sql(n, t)} AS "{n}"' for n, t in source)
    differs = " OR ".join(f'b."{n}" IS DISTINCT FROM t."{n}"' for n, _ in source if n != "id")
    sql = f"""
    WITH mark AS (SELECT date_trunc('second', max(data_loaded_at)) AS c FROM incidents_current),
    typed AS (SELECT fetch_id, page_no, row_in_page, {typed} FROM incident_feed),
    batch AS (SELECT * FROM typed WHERE id IS NOT NULL
              AND ((SELECT c FROM mark) IS NULL OR data_loaded_at > (SELECT c FROM mark))),
    latest AS (SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (
               PARTITION BY id ORDER BY fetch_id DESC, page_no DESC, row_in_page DESC) AS r FROM batch) WHERE r = 1)
    SELECT count(*), count(*) FILTER (WHERE t.id IS NULL),
           count(*) FILTER (WHERE t.id IS NOT NULL AND ({differs})),
           count(*) FILTER (WHERE t.id IS NOT NULL AND NOT ({differs}))
    FROM latest AS b LEFT JOIN incidents_current AS t ON t.id = b.id
    """
    _, rows = run_duckdb(sql, data_dir)
    got = ingest.merge_change_summary(spark, data_dir).first()
    assert tuple(got) == tuple(rows[0])


INT_RE = r"[+-]?[0-9]+(\.0+)?"
DEC_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"


def _fits(text: str, dtype: str) -> bool:
    import re

    if dtype == "int":
        return bool(re.fullmatch(INT_RE, text)) and -(2**31) <= int(text.split(".")[0]) < 2**31
    if dtype.startswith("decimal"):
        if not re.fullmatch(DEC_RE, text):
            return False
        rounded = decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        return abs(rounded) < decimal.Decimal(10) ** 16
    if dtype == "timestamp_ntz":
        if not re.fullmatch(TS_RE, text):
            return False
        try:
            dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S")
            return True
        except ValueError:
            return False
    return True


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cast_failure_report_brute_force(spark, folder):
    import csv
    import io

    data_dir = str(data_root() / folder)
    types = {f.name: f.dataType.simpleString() for f in spark.read.parquet(f"{data_dir}/incidents_current.parquet").schema.fields}
    expected: Counter = Counter()
    for body in pq.read_table(f"{data_dir}/api_pages.parquet").column("body").to_pylist():
        rows = list(csv.reader(io.StringIO(body, newline="")))
        header = rows[0]
        for record in rows[1:]:
            if not record:
                continue
            for i, name in enumerate(header):
                value = record[i] if i < len(record) else None
                if value in (None, "", "NaN") or name not in types:
                    continue
                if not _fits(value, types[name]):
                    expected[(name, value)] += 1
    got = {(r.column_name, r.bad_value): r.records for r in ingest.cast_failure_report(spark, data_dir).collect()}
    assert got == dict(expected)


def test_infer_feed_types_brute_force(spark, sf001):
    import re

    table = pq.read_table(f"{sf001}/incident_feed.parquet").to_pydict()
    got = {r.column_name: (r.position, r.inferred_type, r.values_seen) for r in profiles.infer_feed_types(spark, sf001).collect()}
    names = [n for n in table if n not in ("fetch_id", "page_no", "row_in_page")]
    for position, name in enumerate(names, start=1):
        values = [v for v in table[name] if v not in (None, "")]
        tests = {
            "int": lambda v: bool(re.fullmatch(r"[+-]?[0-9]+", v)) and -(2**31) <= int(v) < 2**31,
            "bigint": lambda v: bool(re.fullmatch(r"[+-]?[0-9]+", v)) and -(2**63) <= int(v) < 2**63,
            "double": lambda v: v == "NaN" or bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v)),
            "timestamp": lambda v: bool(re.fullmatch(TS_RE, v)),
        }
        inferred = next((t for t, ok in tests.items() if values and all(ok(v) for v in values)), "string")
        assert got[name] == (position, inferred, len(values)), name


def test_enforce_primary_key_brute_force(spark, sf001):
    keyed_ids = pq.read_table(f"{sf001}/incidents_current.parquet", columns=["id"]).column("id").to_pylist()
    feed = pq.read_table(f"{sf001}/incident_feed.parquet", columns=["fetch_id", "id"]).to_pydict()
    batch_ids = [None if i in ("", "NaN") else i for f, i in zip(feed["fetch_id"], feed["id"]) if f == 1]
    ids = keyed_ids + batch_ids
    counts = Counter(i for i in ids if i is not None)
    nulls, repeated = sum(1 for i in ids if i is None), sum(1 for n in counts.values() if n > 1)
    row = ingest.enforce_primary_key(spark, sf001).first()
    assert tuple(row) == (nulls == 0 and repeated == 0, nulls, repeated)
