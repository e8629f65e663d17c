"""Data-quality checks.

Two shapes of check exist:

* **Expectations** evaluate a batch and report one result row each
  (``check_name, column_name, success, element_count, unexpected_count``). Row-level expectations of a suite
  are fused into one aggregate pass; each uniqueness expectation adds one ``groupBy``. With ``group_by`` the
  whole suite is evaluated per group (for example per daily fetch) in the same passes.
* **Failing-row checks** are queries that return offending rows and pass when they return none; a summary
  counts them into ``check_name, model, column_name, failing_rows, success``.

Only these summaries reach the Spark driver, never rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.functions.expressions import is_blank, seconds_between, utc_now

log = logging.getLogger(__name__)

COLUMN_EXISTS = "expect_column_to_exist"
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
BETWEEN = "expect_column_values_to_be_between"
# A decimal number with an optional exponent; nothing before or after it.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SUPPORTED = (COLUMN_EXISTS, NOT_NULL, UNIQUE, BETWEEN)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("element_count", T.LongType()),
        T.StructField("unexpected_count", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Expectation:
    expectation_type: str
    column: str | None
    min_value: float | None = None
    max_value: float | None = None
    suite: str | None = None
    position: int | None = None

    @classmethod
    def from_mapping(cls, m: Mapping, suite: str | None = None, position: int | None = None) -> Expectation:
        """From ``{expectation_type, column, min_value, max_value}`` or the nested
        ``{expectation_type, kwargs: {column, ...}}`` form of a suite file."""
        kwargs = m.get("kwargs") or {}

        def get(key: str):
            return m.get(key, kwargs.get(key))

        return cls(get("expectation_type"), get("column"), get("min_value"), get("max_value"), suite, position)


def _unexpected_expr(df_columns: set[str], e: Expectation) -> Column | None:
    """Count of unexpected rows for a row-level expectation, or None when not a row-level aggregate."""
    if e.column not in df_columns:
        return None
    c = F.col(e.column)
    if e.expectation_type == NOT_NULL:
        return F.count_if(c.isNull())
    if e.expectation_type == BETWEEN:
        text = c.cast("string")
        number = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
        outside = number.isNull()
        if e.min_value is not None:
            outside = outside | (number < F.lit(float(e.min_value)))
        if e.max_value is not None:
            outside = outside | (number > F.lit(float(e.max_value)))
        return F.count_if(c.isNotNull() & outside)
    return None


def evaluate(
    df: DataFrame,
    expectations: Sequence[Expectation],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Evaluates expectations on ``df`` (per ``group_by`` group when given).

    Output: ``*group_by, suite_name, position, check_name, column_name, success, element_count,
    unexpected_count``. A missing column fails with a NULL count; an unsupported type gives NULL success
    and count.
    """
    cols = set(df.columns)
    group_cols = [F.col(g) for g in group_by]
    aggs: list[Column] = [F.count(F.lit(1)).alias("__rows")]
    for i, e in enumerate(expectations):
        if e.expectation_type in (NOT_NULL, BETWEEN):
            expr = _unexpected_expr(cols, e)
            if expr is not None:
                aggs.append(expr.alias(f"__u{i}"))
    base = df.groupBy(*group_cols).agg(*aggs) if group_by else df.agg(*aggs)

    for i, e in enumerate(expectations):
        if e.expectation_type == UNIQUE and e.column in cols:
            repeated = (
                df.where(F.col(e.column).isNotNull())
                .groupBy(*group_cols, F.col(e.column))
                .agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
            )
            if group_by:
                per_group = repeated.groupBy(*group_cols).agg(F.sum("n").alias(f"__u{i}"))
                base = base.join(per_group, list(group_by), "left")
            else:
                # Both sides are single-row global aggregates; join them on a constant key.
                per_group = repeated.agg(F.sum("n").alias(f"__u{i}")).withColumn("__one", F.lit(0))
                base = base.withColumn("__one", F.lit(0)).join(per_group, "__one", "left").drop("__one")

    results = []
    for i, e in enumerate(expectations):
        supported = e.expectation_type in SUPPORTED
        exists = e.column in cols
        if not supported:
            success, unexpected = F.lit(None).cast("boolean"), F.lit(None).cast("bigint")
        elif e.expectation_type == COLUMN_EXISTS:
            success = F.lit(exists)
            unexpected = F.lit(0 if exists else None).cast("bigint")
        elif not exists:
            success, unexpected = F.lit(False), F.lit(None).cast("bigint")
        else:
            unexpected = F.coalesce(F.col(f"__u{i}").cast("bigint"), F.lit(0).cast("bigint"))
            success = unexpected == 0
        results.append(
            F.struct(
                F.lit(e.suite).cast("string").alias("suite_name"),
                F.lit(e.position if e.position is not None else i + 1).cast("int").alias("position"),
                F.lit(e.expectation_type).cast("string").alias("check_name"),
                F.lit(e.column).cast("string").alias("column_name"),
                success.alias("success"),
                F.col("__rows").cast("bigint").alias("element_count"),
                unexpected.alias("unexpected_count"),
            )
        )
    if not results:
        empty = T.StructType(
            [*[df.schema[g] for g in group_by], *[T.StructField("suite_name", T.StringType()),
                                                  T.StructField("position", T.IntegerType())], *RESULT_SCHEMA.fields]
        )
        return df.sparkSession.createDataFrame([], empty)
    exploded = base.select(*group_by, F.explode(F.array(*results)).alias("r"))
    return exploded.select(*group_by, "r.*")


def validate(
    df: DataFrame,
    expectations: Iterable[Mapping | Expectation],
    on_failure: str = "warn",
    group_by: Sequence[str] = (),
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Evaluates a suite and logs each outcome; ``on_failure='raise'`` stops on a failure.

    By default a failing batch only logs and goes on to the load. ``store`` writes the outcomes and returns a reader
    for them, so that they are computed once; there is one outcome for each group and expectation.
    """
    exps = [e if isinstance(e, Expectation) else Expectation.from_mapping(e) for e in expectations]
    result = evaluate(df, exps, group_by)
    if store is not None:
        result = store(result)
    failures = 0
    for row in result.toLocalIterator():
        where = "".join(f" in {g} {row[g]}" for g in group_by)
        if row["success"]:
            log.info("check %s on %s%s passed", row["check_name"], row["column_name"], where)
        elif row["success"] is None:
            log.warning("check %s on %s%s is not supported", row["check_name"], row["column_name"], where)
        else:
            failures += 1
            log.warning("check %s on %s%s failed: %s unexpected", row["check_name"], row["column_name"], where, row["unexpected_count"])
    if failures and on_failure == "raise":
        raise ValueError(f"{failures} expectation outcome(s) failed")
    return result


def _single(df: DataFrame, expectation: Expectation) -> DataFrame:
    return evaluate(df, [expectation]).select(*RESULT_SCHEMA.fieldNames())


def expect_column(df: DataFrame, col: str) -> DataFrame:
    """Result row: does the column exist (a missing column is a failed result, not an error)."""
    return _single(df, Expectation(COLUMN_EXISTS, col))


def expect_not_null(df: DataFrame, col: str) -> DataFrame:
    """Result row counting NULL values of ``col``."""
    return _single(df, Expectation(NOT_NULL, col))


def expect_unique(df: DataFrame, col: str) -> DataFrame:
    """Result row counting every row whose non-NULL value repeats (ids a, a, a count 3)."""
    return _single(df, Expectation(UNIQUE, col))


# --------------------------------------------------------------------------------- failing-row checks


def duplicate_keys(df: DataFrame, col: str, count_name: str = "n_records") -> DataFrame:
    """One row per repeated non-NULL value with its count (ids a, a, a give one row (a, 3))."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def null_rows(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNull())


def blank_strings(df: DataFrame, col: str) -> DataFrame:
    """``col`` of rows that are empty after trimming spaces; NULL and a tab pass."""
    return df.where(is_blank(col)).select(col)


def negative_values(df: DataFrame, cols: Sequence[str], label: str = "failed_column") -> DataFrame:
    """Rows with a negative value in any of ``cols``, once per failing column; NULL is not negative."""
    parts = [df.where(F.col(c) < 0).withColumn(label, F.lit(c)) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def custom_check(name: str, model: str, column: str | None, failing_rows: DataFrame) -> DataFrame:
    """Summary row of a failing-row query: it passes when the query returns no rows."""
    return failing_rows.agg(F.count(F.lit(1)).alias("failing_rows")).select(
        F.lit(name).alias("check_name"),
        F.lit(model).alias("model"),
        F.lit(column).cast("string").alias("column_name"),
        F.col("failing_rows").cast("bigint").alias("failing_rows"),
        (F.col("failing_rows") == 0).alias("success"),
    )


def run_checks(checks: Sequence[tuple[str, str, str | None, DataFrame | Callable[[], DataFrame]]]) -> DataFrame:
    """Summaries of several failing-row checks, one row each."""
    parts = [custom_check(n, m, c, q() if callable(q) else q) for n, m, c, q in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------------------------------ freshness

# Source freshness limits: warn when the newest update is older than 30 days, error beyond 90 days.
WARN_AFTER = dt.timedelta(days=30)
ERROR_AFTER = dt.timedelta(days=90)


def freshness(
    df: DataFrame,
    col: str,
    now: dt.datetime | None = None,
    warn_after: dt.timedelta = WARN_AFTER,
    error_after: dt.timedelta = ERROR_AFTER,
    whole_seconds: bool = True,
) -> DataFrame:
    """One row grading the age of ``MAX(col)``: pass, warn above ``warn_after``, error above ``error_after``.

    Age is whole seconds, truncated; without ``whole_seconds`` the limits are compared with exact instants instead, so
    that half a second too much counts. An empty table or an all-NULL column is an error.
    """
    def within(limit: dt.timedelta) -> Column:
        seconds = int(limit.total_seconds())
        if whole_seconds:
            return F.col("age_seconds") <= seconds
        return F.col("max_updated_at") + F.expr(f"INTERVAL {seconds} SECONDS") >= utc_now(now)

    age = seconds_between(F.col("max_updated_at"), utc_now(now))
    graded = df.agg(F.max(col).alias("max_updated_at")).withColumn("age_seconds", age.cast("bigint"))
    status = (
        F.when(F.col("age_seconds").isNull(), "error")
        .when(within(warn_after), "pass")
        .when(within(error_after), "warn")
        .otherwise("error")
    )
    return graded.withColumn("status", status)


# --------------------------------------------------------------------------------------- primary key


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row: ``ok``, ``null_ids`` (rows with a NULL key) and ``repeated_ids`` (distinct keys in >1 row)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_ids"),
    ).select(
        ((F.col("null_ids") == 0) & (F.col("repeated_ids") == 0)).alias("ok"), "null_ids", "repeated_ids"
    )


class PrimaryKeyViolation(ValueError):
    """A write would leave a NULL or repeated key."""


def enforce_primary_key(df: DataFrame, key: str) -> None:
    """Raises unless every key is non-NULL and unique."""
    row = primary_key_violations(df, key).first()
    if not row["ok"]:
        raise PrimaryKeyViolation(
            f"key {key}: {row['null_ids']} NULL row(s), {row['repeated_ids']} repeated value(s)"
        )
