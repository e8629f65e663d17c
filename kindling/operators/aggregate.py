"""Period aggregates and their exact incremental maintenance.

A period aggregate groups rows by the start of their period plus some dimensions, counts rows and sums
measures; NULL keys form groups and a sum over only NULL inputs stays NULL.

To update a stored aggregate without rebuilding it from the whole keyed table, every measure keeps a helper
count of its non-NULL inputs next to its sum. A change to the keyed table is then a set of signed
contributions (-1 for a replaced row, +1 for its new version); adding them to the stored groups is exact,
including the return of a sum to NULL when its last non-NULL input leaves. Both the combination and the
delta are plain ``union`` + ``groupBy`` (partial aggregation before the shuffle, NULL-safe keys), so no join
on nullable keys is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.functions.expressions import period_start


def high_water_mark(df: DataFrame, col: str, alias: str = "last_loaded") -> DataFrame:
    """One row: ``MAX(col)``, NULLs ignored; NULL on an empty table or an all-NULL column."""
    return df.agg(F.max(col).alias(alias))


def _values_name(measure: str) -> str:
    return f"{measure}_values"


@dataclass(frozen=True)
class PeriodAggregate:
    """Describes a period aggregate: ``period`` of ``time_col`` plus ``dims``, a row count and sums.

    ``sums`` maps an output name to the input column it totals.
    """

    time_col: str
    dims: Sequence[str]
    count_name: str
    sums: Mapping[str, str]
    grain: str = "month"
    period_name: str = "month"
    sum_types: Mapping[str, T.DataType] = field(default_factory=dict)

    @property
    def keys(self) -> list[str]:
        return [self.period_name, *self.dims]

    @property
    def input_columns(self) -> list[str]:
        """The columns that rows need to be aggregated."""
        return [self.time_col, *self.dims, *self.sums.values()]

    @property
    def value_columns(self) -> list[str]:
        return [self.count_name, *self.sums]

    @property
    def helper_columns(self) -> list[str]:
        return [_values_name(m) for m in self.sums]

    def group_frame(self, df: DataFrame) -> DataFrame:
        """The input reduced to the group keys and the measures' inputs (column pruning happens here)."""
        return df.select(
            period_start(self.time_col, self.grain).alias(self.period_name),
            *[F.col(d) for d in self.dims],
            *[F.col(src).alias(f"__in_{name}") for name, src in self.sums.items()],
        )

    def aggregate(self, df: DataFrame, with_value_counts: bool = False) -> DataFrame:
        """Groups ``df``; with ``with_value_counts`` keeps each measure's non-NULL input count as a helper."""
        frame = self.group_frame(df)
        aggs: list[Column] = [F.count(F.lit(1)).alias(self.count_name)]
        for name in self.sums:
            aggs.append(F.sum(f"__in_{name}").alias(name))
        if with_value_counts:
            for name in self.sums:
                aggs.append(F.count(f"__in_{name}").alias(_values_name(name)))
        return frame.groupBy(*self.keys).agg(*aggs)

    def signed_contributions(self, rows: DataFrame, sign: int) -> DataFrame:
        """Each row as a +1 (added) or -1 (removed) contribution, in the helper-count layout."""
        frame = self.group_frame(rows)
        cols: list[Column] = [F.col(k) for k in self.keys]
        cols.append(F.lit(sign).cast("bigint").alias(self.count_name))
        for name in self.sums:
            value = F.col(f"__in_{name}")
            cols.append((value if sign > 0 else -value).alias(name))
        for name in self.sums:
            present = F.when(F.col(f"__in_{name}").isNotNull(), F.lit(sign)).otherwise(F.lit(0))
            cols.append(present.cast("bigint").alias(_values_name(name)))
        return frame.select(*cols)

    def delta(self, removed: DataFrame, added: DataFrame) -> DataFrame:
        """Per-group change caused by removing ``removed`` rows and adding ``added`` rows."""
        signed = self.signed_contributions(removed, -1).unionByName(self.signed_contributions(added, +1))
        return self._combine(signed)

    def _combine(self, parts: DataFrame) -> DataFrame:
        aggs: list[Column] = [F.sum(self.count_name).alias(self.count_name)]
        aggs += [F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in self.sums]
        aggs += [F.sum(_values_name(m)).alias(_values_name(m)) for m in self.sums]
        return parts.groupBy(*self.keys).agg(*aggs)

    def sum_parts(self, parts: DataFrame) -> DataFrame:
        """Adds up aggregate parts in the helper-count layout (stored groups and signed deltas alike);
        groups left with no rows disappear."""
        cols = [*self.keys, *self.value_columns, *self.helper_columns]
        combined = self._combine(parts.select(*cols))
        return self.finish(combined.where(F.col(self.count_name) > 0), keep_helpers=True)

    def apply_delta(self, stored: DataFrame, delta: DataFrame) -> DataFrame:
        """Stored aggregate (with helper counts) plus a delta; groups left with no rows disappear."""
        cols = [*self.keys, *self.value_columns, *self.helper_columns]
        return self.sum_parts(stored.select(*cols).unionByName(delta.select(*cols)))

    def finish(self, df: DataFrame, keep_helpers: bool = False) -> DataFrame:
        """Restores NULL sums where no input was non-NULL and casts the sums to their published types."""
        cols: list[Column] = [F.col(k) for k in self.keys]
        cols.append(F.col(self.count_name).cast("bigint").alias(self.count_name))
        for name in self.sums:
            total = F.when(F.col(_values_name(name)) > 0, F.col(name))
            if name in self.sum_types:
                total = total.cast(self.sum_types[name])
            cols.append(total.alias(name))
        if keep_helpers:
            cols += [F.col(h).cast("bigint").alias(h) for h in self.helper_columns]
        return df.select(*cols)

    def cast_published(self, df: DataFrame) -> DataFrame:
        """Casts a plain aggregate (no helper counts) to the published types."""
        cols: list[Column] = [F.col(k) for k in self.keys]
        cols.append(F.col(self.count_name).cast("bigint").alias(self.count_name))
        for name in self.sums:
            total = F.col(name)
            if name in self.sum_types:
                total = total.cast(self.sum_types[name])
            cols.append(total.alias(name))
        return df.select(*cols)

    def published(self, df: DataFrame) -> DataFrame:
        """Drops the helper counts."""
        return df.select(*self.keys, *self.value_columns)


def period_aggregate(
    df: DataFrame,
    time_col: str,
    dims: Sequence[str],
    measures: Mapping[str, str],
    grain: str = "month",
    count_name: str = "total_rows",
    period_name: str = "period",
) -> DataFrame:
    """Rows and sums per period start of ``time_col`` and ``dims``; NULL keys form groups and a sum over only
    NULL inputs is NULL. ``measures`` maps an output name to the column it totals."""
    spec = PeriodAggregate(time_col, tuple(dims), count_name, dict(measures), grain, period_name)
    return spec.cast_published(spec.aggregate(df))


def compare_aggregates(spec: PeriodAggregate, before: DataFrame, delta: DataFrame, measure: str) -> DataFrame:
    """Groups whose row count or ``measure`` total changes when ``delta`` is applied to ``before``.

    ``before`` carries helper counts. Returns the keys with old and new counts and totals; an absent group
    has count 0 and a NULL total.
    """
    values = _values_name(measure)
    old = before.select(
        *spec.keys,
        F.col(spec.count_name).alias("o_rows"),
        F.coalesce(F.col(measure), F.lit(0)).alias("o_sum"),
        F.col(values).alias("o_n"),
        F.lit(0).cast("bigint").alias("d_rows"),
        F.lit(0).alias("d_sum"),
        F.lit(0).cast("bigint").alias("d_n"),
    )
    change = delta.select(
        *spec.keys,
        F.lit(0).cast("bigint").alias("o_rows"),
        F.lit(0).alias("o_sum"),
        F.lit(0).cast("bigint").alias("o_n"),
        F.col(spec.count_name).alias("d_rows"),
        F.coalesce(F.col(measure), F.lit(0)).alias("d_sum"),
        F.col(values).alias("d_n"),
    )
    grouped = old.unionByName(change).groupBy(*spec.keys).agg(
        *[F.sum(c).alias(c) for c in ("o_rows", "o_sum", "o_n", "d_rows", "d_sum", "d_n")]
    )
    out_type = spec.sum_types.get(measure)
    old_total = F.when(F.col("o_n") > 0, F.col("o_sum"))
    new_total = F.when(F.col("o_n") + F.col("d_n") > 0, F.col("o_sum") + F.col("d_sum"))
    if out_type is not None:
        old_total, new_total = old_total.cast(out_type), new_total.cast(out_type)
    result = grouped.select(
        *spec.keys,
        F.col("o_rows").cast("bigint").alias("old_rows"),
        (F.col("o_rows") + F.col("d_rows")).cast("bigint").alias("new_rows"),
        old_total.alias("old_total"),
        new_total.alias("new_total"),
    )
    return result.where(
        (F.col("old_rows") != F.col("new_rows")) | ~F.col("old_total").eqNullSafe(F.col("new_total"))
    )
