"""Column expressions: periods, cursor text, blank test, row digest, clock and strict casts."""

from kindling.functions.casting import (
    MISSING_TOKENS,
    cast_failed,
    null_tokens,
    strict_cast,
)
from kindling.functions.expressions import (
    format_iso_seconds,
    is_blank,
    null_safe_differs,
    ntz_literal,
    period_start,
    row_digest,
    seconds_between,
    utc_now,
    whole_seconds,
)

__all__ = [
    "MISSING_TOKENS",
    "cast_failed",
    "format_iso_seconds",
    "is_blank",
    "null_safe_differs",
    "null_tokens",
    "ntz_literal",
    "period_start",
    "row_digest",
    "seconds_between",
    "strict_cast",
    "utc_now",
    "whole_seconds",
]
