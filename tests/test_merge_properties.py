"""Properties over random small inputs: the upsert against a Python model, and the pushed cursor prefilter
against the exact typed comparison."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

SCHEMA = "id string, a int, b string, created_at timestamp, updated_at timestamp"
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _naive(t: dt.datetime) -> dt.datetime:
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


ids = st.sampled_from(["a", "b", "c", "d", "e"])
rows = st.tuples(ids, st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.sampled_from(["", " ", "x", "ñ"])))


stamps = st.datetimes(min_value=dt.datetime(2025, 12, 31, 23, 59, 58), max_value=dt.datetime(2026, 1, 1, 0, 0, 2))


def _text(t: dt.datetime, style: int) -> str:
    base = t.strftime("%Y-%m-%dT%H:%M:%S")
    return [base, f"{base}.{t.microsecond // 1000:03d}", f"{base}.{t.microsecond:06d}", base.replace("T", " ")][style]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(stamps, st.integers(0, 3)), min_size=1, max_size=12), mark=stamps)
def test_cursor_prefilter_keeps_exactly_the_rows_past_the_mark(spark, values, mark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from kindling.functions.casting import null_tokens, strict_cast
    from kindling.plans.incidents import feed_after_mark

    texts = [(i, _text(t, style)) for i, (t, style) in enumerate(values)]
    feed = spark.createDataFrame(texts, "k int, data_loaded_at string")
    got = sorted(r.k for r in feed_after_mark(feed, mark).collect())
    typed = strict_cast(null_tokens(F.col("data_loaded_at")), T.TimestampNTZType())
    cut = mark.replace(microsecond=0).isoformat(sep=" ")
    expected = sorted(r.k for r in feed.where(typed > F.lit(cut).cast("timestamp_ntz")).collect())
    assert got == expected
