"""Strict text-to-type casts, as the keyed table's column types accept values on load.

Every feed value arrives as text. Loading means: turn the missing-value tokens into NULL, then cast each
value to its column's type. A value that does not fit is reported, never silently lost, so each cast yields
the typed value and a flag that says whether a non-NULL text failed.

Accepted forms (anchored, no trimming):

* integers: optional sign, digits, optional all-zero fraction (``3.0`` is 3, ``3.5`` fails), within 32 bits
* ``decimal(p,s)``: optional sign and decimal digits, rounded half away from zero to the scale
* ``timestamp_ntz``: ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction, read as wall-clock time
* text: kept verbatim
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tokens the source uses for a missing value; matched on the whole value, no trimming.
MISSING_TOKENS = ("", "NaN")

# The true end of a text; ``$`` would also match before a final newline.
TEXT_END = "(?!(?s:.))"
# Accepted text forms, written without backslashes so that they read the same in SQL string literals.
INTEGER_TEXT = "^[+-]?[0-9]+([.]0+)?" + TEXT_END
DECIMAL_TEXT = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)" + TEXT_END
TIMESTAMP_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?" + TEXT_END


def null_tokens(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL where the whole value is one of ``tokens``; other values unchanged."""
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens), c)


def strict_cast(text: Column, data_type: T.DataType) -> Column:
    """Cast text to ``data_type`` by the accepted forms above; NULL when the text does not fit."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        # Once the form is checked, the whole part is everything before the (all-zero) fraction.
        whole = F.substring_index(text, ".", 1)
        return F.when(text.rlike(INTEGER_TEXT), whole.try_cast(data_type))
    if isinstance(data_type, T.DecimalType):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(data_type))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return text.try_cast(data_type)
    if isinstance(data_type, T.TimestampNTZType):
        return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast(T.TimestampNTZType()))
    if isinstance(data_type, T.TimestampType):
        return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast(T.TimestampType()))
    if isinstance(data_type, T.BooleanType):
        return text.try_cast(data_type)
    return text.try_cast(data_type)


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def null_tokens_sql(expr: str, tokens: Iterable[str] = MISSING_TOKENS) -> str:
    """SQL text of :func:`null_tokens` for a SQL expression."""
    tokens = list(tokens)
    if not tokens:
        return expr
    return f"CASE WHEN {expr} IN ({', '.join(sql_literal(t) for t in tokens)}) THEN NULL ELSE {expr} END"


def strict_cast_sql(expr: str, data_type: T.DataType) -> str:
    """SQL text of :func:`strict_cast` for a SQL expression (same forms, same results).

    Wide projections are built as text and handed to Spark in one call, instead of one call per
    expression node.
    """
    type_name = data_type.simpleString()
    if isinstance(data_type, T.StringType):
        return expr
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        whole = f"substring_index({expr}, '.', 1)"
        return f"CASE WHEN {expr} RLIKE {sql_literal(INTEGER_TEXT)} THEN try_cast({whole} AS {type_name}) END"
    if isinstance(data_type, T.DecimalType):
        return f"CASE WHEN {expr} RLIKE {sql_literal(DECIMAL_TEXT)} THEN try_cast({expr} AS {type_name}) END"
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return f"CASE WHEN {expr} RLIKE {sql_literal(TIMESTAMP_TEXT)} THEN try_cast({expr} AS {type_name}) END"
    return f"try_cast({expr} AS {type_name})"


def cast_failed(text: Column, typed: Column) -> Column:
    """True when a non-NULL text produced a NULL value."""
    return text.isNotNull() & typed.isNull()
