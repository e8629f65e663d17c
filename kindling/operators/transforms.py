"""Row-level transforms: cursor filter, audit stamps, missing-value tokens, typing, exclusion, ordering."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.functions.casting import MISSING_TOKENS, null_tokens, null_tokens_sql, quote_name, sql_literal, strict_cast_sql
from kindling.functions.expressions import utc_now


def newer_than(df: DataFrame, col: str | Column, mark: dt.datetime | Column | None) -> DataFrame:
    """Rows whose cursor is strictly above ``mark``; no mark means no filter (a first load takes everything).

    With a literal mark on a typed column the comparison reaches the Parquet scan as a pushed filter.
    """
    if mark is None:
        return df
    c = F.col(col) if isinstance(col, str) else col
    m = mark if isinstance(mark, Column) else F.lit(mark)
    return df.where(c > m)


def add_audit_columns(
    df: DataFrame, now: dt.datetime | None = None, created: str = "created_at", updated: str = "updated_at"
) -> DataFrame:
    """Appends creation and update stamps, one instant for the whole batch."""
    stamp = utc_now(now)
    return df.withColumns({created: stamp, updated: stamp})


def normalize_nulls(df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Missing values become NULL: text equal to a token (whole value, no trimming) and float NaN."""
    tokens = list(tokens)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = null_tokens(c, tokens)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def typed_columns(
    df: DataFrame,
    schema: T.StructType,
    tokens: Iterable[str] = MISSING_TOKENS,
    bad_column: str | None = "bad_column",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Casts the text columns named in ``schema`` to their types after turning ``tokens`` into NULL.

    Only columns present in both are cast (a batch may omit columns). ``keep`` columns pass through
    untouched. With ``bad_column`` set, that column holds the name of the first column, in schema order,
    whose non-NULL text did not fit its type, or NULL when the row is clean.

    The work is split into three projections (tokens, casts, first misfit); each intermediate value is used
    more than once, so Catalyst keeps them apart and each generated method stays small. The projections
    are written as SQL text, one call each, since a wide table would otherwise cost a call per expression.
    """
    present = set(df.columns)
    fields = [f for f in schema.fields if f.name in present and f.name not in keep]
    tokens = list(tokens)
    kept = [quote_name(k) for k in keep]
    normalized = df.selectExpr(
        *kept, *[f"{null_tokens_sql(quote_name(f.name), tokens)} AS {quote_name(f.name)}" for f in fields]
    )
    checked = [f for f in fields if bad_column and not isinstance(f.dataType, T.StringType)]
    typed = normalized.selectExpr(
        *kept,
        *[f"{strict_cast_sql(quote_name(f.name), f.dataType)} AS {quote_name(f.name)}" for f in fields],
        *[f"{quote_name(f.name)} IS NOT NULL AS `__given_{i}`" for i, f in enumerate(checked)],
    )
    if not bad_column:
        return typed
    failures = [
        f"CASE WHEN `__given_{i}` AND {quote_name(f.name)} IS NULL THEN {sql_literal(f.name)} END" for i, f in enumerate(checked)
    ]
    first_bad = f"coalesce({', '.join(failures)})" if failures else "CAST(NULL AS STRING)"
    return typed.selectExpr(
        *kept, *[quote_name(f.name) for f in fields], f"CAST({first_bad} AS STRING) AS {quote_name(bad_column)}"
    )


class ConformError(ValueError):
    """A batch holds a value or column the table cannot take."""


def conform(df: DataFrame, schema: T.StructType, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Coerces a text batch to the table's types; a bad value or an unknown column is an error.

    Runs one aggregate to find the first offending column; on success returns the typed batch (lazy).
    """
    unknown = [c for c in df.columns if c not in set(schema.fieldNames())]
    if unknown:
        raise ConformError(f"columns not in the table: {', '.join(unknown)}")
    typed = typed_columns(df, schema, tokens, bad_column="__bad")
    offenders = typed.where(F.col("__bad").isNotNull()).agg(
        F.min("__bad").alias("col"), F.count(F.lit(1)).alias("n")
    ).first()
    if offenders and offenders["n"]:
        raise ConformError(
            f"{offenders['n']} row(s) hold values that do not fit their column, e.g. column {offenders['col']}"
        )
    return typed.drop("__bad")


def exclude_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """``col NOT IN (values)``; like SQL this also drops rows where ``col`` is NULL."""
    return df.where(~F.col(col).isin(list(values)))


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """A total order over the whole result (range-partitioned sort)."""
    return df.orderBy(*keys)


def cap_rows(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """At most ``n`` rows; with ``order_by`` the kept rows are the first ``n`` in that order (repeatable)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
