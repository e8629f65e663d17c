"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.functions.casting import quote_name

ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_start(c: Column | str, grain: str = "month") -> Column:
    """First instant of the period holding a wall-clock timestamp, kept as ``timestamp_ntz``.

    ``date_trunc`` returns a zoned timestamp; casting back keeps the value a wall-clock time
    (exact in a UTC session, which every job pins).
    """
    return F.date_trunc(grain, _col(c)).cast("timestamp_ntz")


def whole_seconds(c: Column | str) -> Column:
    """Drops the fraction of a second (truncation, never rounding), keeping ``timestamp_ntz``."""
    return F.date_trunc("second", _col(c)).cast("timestamp_ntz")


def format_iso_seconds(c: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` text of a timestamp; the fraction is dropped, not rounded."""
    return F.date_format(_col(c), ISO_SECONDS)


def utc_now(now: dt.datetime | None = None) -> Column:
    """The run's instant as a ``timestamp`` literal.

    A run takes ``now`` once and passes it down, so every stamp written by one run is the same instant and a
    test can inject it. Without it, ``current_timestamp()`` is used (one value per query).
    """
    if now is None:
        return F.current_timestamp()
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.lit(now.astimezone(dt.timezone.utc)).cast("timestamp")


def ntz_literal(value: dt.datetime | None) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, independent of the driver's local time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty after trimming the space character (U+0020) only; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(" ")) == F.lit("")


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL counting as equal to NULL."""
    return ~a.eqNullSafe(b)


def row_digest(fields: Iterable[T.StructField]) -> Column:
    """SHA-256 digest of a row's values: rows share it when all values of ``fields`` are equal, NULL equal to NULL.

    For text, whole numbers, decimals and times. Text goes in after its length, since it may hold the separator, and NULL
    as a dash, so different rows never give the same input.
    """
    values = []
    for f in fields:
        name = quote_name(f.name)
        text = f"concat(octet_length({name}), ':', {name})" if isinstance(f.dataType, T.StringType) else f"string({name})"
        values.append(f"coalesce({text}, '-')")
    return F.expr(f"unhex(sha2(concat_ws(',', {', '.join(values)}), 256))")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated."""
    return F.timestamp_diff("SECOND", start, end)
