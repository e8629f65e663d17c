"""Approximate jobs against exact counts over the same tables."""

from __future__ import annotations

import math

import pytest

from kindling.plans import profiles
from tests.conftest import data_root, run_duckdb


def _within(estimate: int, exact: int, small: int, slack: int) -> bool:
    if exact < small:
        return abs(estimate - exact) <= slack
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_profile_values(spark, folder):
    data_dir = str(data_root() / folder)
    got = {r.column_name: r for r in profiles.approx_profile_values(spark, data_dir).collect()}
    cols, _ = run_duckdb("SELECT * FROM incident_feed LIMIT 0", data_dir)
    assert set(got) == set(cols)
    sql = "SELECT " + ", ".join(f'count("{c}"), count(DISTINCT "{c}")' for c in cols) + " FROM incident_feed"
    _, rows = run_duckdb(sql, data_dir)
    exact = rows[0]
    for i, c in enumerate(cols):
        assert got[c].non_null_count == exact[2 * i]
        assert _within(got[c].approx_distinct, exact[2 * i + 1], 100, 5), c


def test_approx_distinct_incidents_per_month(spark, sf001):
    got = {(r.month, r.battalion): r for r in profiles.approx_distinct_incidents_per_month(spark, sf001).collect()}
    _, rows = run_duckdb(
        "SELECT CAST(date_trunc('month', incident_date) AS TIMESTAMP), battalion, count(*), count(DISTINCT incident_number) "
        "FROM incidents_current GROUP BY ALL",
        sf001,
    )
    assert len(got) == len(rows)
    for month, battalion, n, distinct in rows:
        r = got[(month, battalion)]
        assert r.rows == n
        assert _within(r.approx_incidents, distinct, 20, 1)


def test_approx_numeric_quantiles(spark, sf001):
    got = {r.column_name: r for r in profiles.approx_numeric_quantiles(spark, sf001).collect()}
    for name, r in got.items():
        _, rows = run_duckdb(f'SELECT "{name}" FROM incidents_current WHERE "{name}" IS NOT NULL ORDER BY 1', sf001)
        values = [float(v) for (v,) in rows]
        assert r.n == len(values)
        for q, p in ((r.p25, 25), (r.p50, 50), (r.p75, 75)):
            target = math.ceil(p / 100 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= len(values) / 100 + 1, (name, p)
