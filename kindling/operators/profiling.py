"""Column profiles of a table.

Exact per-column value profiles (distinct count, most frequent value) unpivot the table into ``(column, value)`` pairs
and count them by ``groupBy``, a few columns at a time, so that no task of the scan holds the values of all columns:
partial aggregation collapses a hot value (say a neighbourhood holding a third of all rows) on the map side, and the
per-column pick of the top value is an aggregate (``min_by`` over ``(-count, order key)``), so no column's values are
ever gathered into one task.
Everything that is a plain per-column aggregate (non-NULL counts, blanks, statistics, sketches, type tests) is
fused into one ``agg`` over the table and then unpivoted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.functions.expressions import is_blank
from kindling.sources.values import values_frame

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)


def _unpivot_single_row(row_df: DataFrame, names: Sequence[str], fields: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Turns a one-row wide aggregate into one row per column name.

    ``fields`` maps an output field to a function giving, for a column name, its expression on the wide row.
    """
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(n).alias("column_name"),
            *[fn(n).alias(out) for out, fn in fields.items()],
        )
        for i, n in enumerate(names)
    ]
    return row_df.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


def _slot(name: str, i: int) -> str:
    return f"__c{i}_{name}"


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Position, name, type name and non-NULL count of every column, from one aggregate pass."""
    names = df.columns
    wide = df.agg(*[F.count(F.col(f"`{n}`")).alias(_slot("nn", i)) for i, n in enumerate(names)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    idx = {n: i for i, n in enumerate(names)}
    return _unpivot_single_row(
        wide,
        names,
        {
            "data_type": lambda n: F.lit(types[n]),
            "non_null_count": lambda n: F.col(_slot("nn", idx[n])).cast("bigint"),
        },
    ).select(F.col("position").cast("int"), "column_name", "data_type", "non_null_count")


def blank_value_counts(df: DataFrame) -> DataFrame:
    """Per text column: values that are empty after trimming spaces (NULL not counted; zero counts kept)."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    wide = df.agg(*[F.count_if(is_blank(F.col(f"`{n}`"))).alias(_slot("b", i)) for i, n in enumerate(names)])
    idx = {n: i for i, n in enumerate(names)}
    return _unpivot_single_row(
        wide, names, {"blank_count": lambda n: F.col(_slot("b", idx[n])).cast("bigint")}
    ).select("column_name", "blank_count")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def numeric_summary(df: DataFrame) -> DataFrame:
    """Per numeric column: non-NULL count, mean, sample standard deviation, min and max, as doubles."""
    names = numeric_columns(df)
    aggs = []
    for i, n in enumerate(names):
        c = F.col(f"`{n}`")
        aggs += [
            F.count(c).alias(_slot("n", i)),
            F.avg(c.cast("double")).alias(_slot("mean", i)),
            F.stddev_samp(c).cast("double").alias(_slot("sd", i)),
            F.min(c).cast("double").alias(_slot("min", i)),
            F.max(c).cast("double").alias(_slot("max", i)),
        ]
    wide = df.agg(*aggs)
    idx = {n: i for i, n in enumerate(names)}
    return _unpivot_single_row(
        wide,
        names,
        {
            "non_null": lambda n: F.col(_slot("n", idx[n])).cast("bigint"),
            "mean": lambda n: F.col(_slot("mean", idx[n])),
            "stddev": lambda n: F.when(F.col(_slot("n", idx[n])) >= 2, F.col(_slot("sd", idx[n]))),
            "min_value": lambda n: F.col(_slot("min", idx[n])),
            "max_value": lambda n: F.col(_slot("max", idx[n])),
        },
    ).select("column_name", "non_null", "mean", "stddev", "min_value", "max_value")


def approx_quantiles(
    df: DataFrame, probabilities: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10000
) -> DataFrame:
    """Per numeric column: exact non-NULL count and approximate quantiles (values of the column).

    ``percentile_approx`` keeps a mergeable sketch per column; its rank error is at most n / ``accuracy``.
    """
    names = numeric_columns(df)
    probs = [float(p) for p in probabilities]
    aggs = []
    for i, n in enumerate(names):
        c = F.col(f"`{n}`")
        aggs += [
            F.count(c).alias(_slot("n", i)),
            F.percentile_approx(c, probs, accuracy).alias(_slot("q", i)),
        ]
    wide = df.agg(*aggs)
    idx = {n: i for i, n in enumerate(names)}
    labels = [f"p{int(round(p * 100)):02d}" for p in probs]
    fields: dict[str, Callable[[str], Column]] = {"n": lambda n: F.col(_slot("n", idx[n])).cast("bigint")}
    for k, label in enumerate(labels):
        fields[label] = lambda n, k=k: F.col(_slot("q", idx[n]))[k].cast("double")
    return _unpivot_single_row(wide, names, fields).select("column_name", "n", *labels)


def _long_text(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every cell of ``names``, values as text (NULLs kept), via ``unpivot``."""
    text = df.select(*[F.col(f"`{n}`").cast("string").alias(n) for n in names])
    return text.unpivot([], list(names), "column_name", "value")


def _column_table(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per column: position (1-based), name, type name and whether it is an exact number.

    Its size is the schema's width, so it is broadcast into joins with per-column results.
    """
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)
    rows = [
        (i + 1, n, df.schema[n].dataType.simpleString(), isinstance(df.schema[n].dataType, numeric))
        for i, n in enumerate(names)
    ]
    table = values_frame(df.sparkSession, rows, "position int, column_name string, data_type string, numeric boolean")
    return F.broadcast(table)


def approx_distinct_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact non-NULL count and a HyperLogLog++ estimate of distinct non-NULL values.

    The table is unpivoted and grouped by column, so each column keeps one sketch (a few kB at 1% relative
    error) and partial sketches merge after the shuffle; a single wide aggregate would carry every column's
    sketch in one buffer row.
    """
    names = df.columns
    per_column = _long_text(df, names).groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("non_null_count"),
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"),
    )
    return _column_table(df, names).join(per_column, "column_name", "left").select(
        "column_name",
        F.coalesce("non_null_count", F.lit(0).cast("bigint")).alias("non_null_count"),
        F.coalesce("approx_distinct", F.lit(0).cast("bigint")).alias("approx_distinct"),
    )


# ------------------------------------------------------------------------------------- value profiles

#: Columns whose values one task counts together; tasks for other columns read only theirs.
COUNTED_TOGETHER = 12


def render_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: integers in plain decimal, decimals with their scale, timestamps as
    ``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` when the fraction is not zero (zoned ones in UTC)."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        micros = F.date_format(c, "SSSSSS")
        return F.when(c.isNotNull(), F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros)))
    return c.cast("string")


def _value_counts(df: DataFrame, places: Sequence[int]) -> DataFrame:
    """How often each value, as text, occurs in the columns at ``places``. Columns are named by their position from 1 on,
    which takes less memory beside each value than their names."""
    fields = df.schema.fields
    text = df.select(*[render_text(F.col(f"`{fields[i].name}`"), fields[i].dataType).alias(str(i + 1)) for i in places])
    long = text.unpivot([], [str(i + 1) for i in places], "column", "value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))


def value_profile(df: DataFrame, typed_order: bool = True) -> DataFrame:
    """Per column: row count, non-NULL count, distinct non-NULL values, most frequent value (as text) and
    its count.

    Ties for the top value go to the smallest value: in the column's own order with ``typed_order`` (numbers
    by value; instants by value, which their fixed-width text also gives; text by code point), by text
    otherwise. The order key is computed after counting, on distinct values only. A column of only NULLs
    has NULL top value and count.
    """
    fields = df.schema.fields
    names = [f.name for f in fields]
    parts = -(-len(fields) // COUNTED_TOGETHER)
    # Neighbouring columns are often alike, such as keys and times with many values, so they are dealt to different parts.
    counted = reduce(DataFrame.unionAll, [_value_counts(df, range(i, len(fields), parts)) for i in range(parts)])
    columns = _column_table(df, names).withColumn("column", F.col("position").cast("string"))
    if typed_order:
        counted = counted.join(columns.select("column", "numeric"), "column")
    else:
        counted = counted.withColumn("numeric", F.lit(False))
    present = F.col("value").isNotNull()
    as_number = F.when(F.col("numeric"), F.col("value").try_cast("decimal(38,6)"))
    # min_by skips rows whose ordering is NULL, so the NULL value never becomes the top value.
    ranking = F.when(present, F.struct((-F.col("cnt")).alias("neg"), as_number.alias("num"), F.col("value").alias("txt")))
    per_col = counted.groupBy("column").agg(
        F.sum("cnt").cast("bigint").alias("row_count"),
        F.sum(F.when(present, F.col("cnt"))).cast("bigint").alias("non_null_count"),
        F.count_if(present).cast("bigint").alias("distinct_count"),
        F.min_by("value", ranking).alias("top_value"),
        F.max(F.when(present, F.col("cnt"))).cast("bigint").alias("top_count"),
    )
    zero = F.lit(0).cast("bigint")
    return columns.join(per_col, "column", "left").select(
        "position",
        "column_name",
        "data_type",
        F.coalesce("row_count", zero).alias("row_count"),
        F.coalesce("non_null_count", zero).alias("non_null_count"),
        F.coalesce("distinct_count", zero).alias("distinct_count"),
        "top_value",
        "top_count",
    ).orderBy("position")


# ------------------------------------------------------------------------------------- type inference

INT_TEXT = r"^[+-]?[0-9]+\z"
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
INFERRED_ORDER = ("int", "bigint", "double", "timestamp")


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: the narrowest type every value fits (NULL and '' ignored, no trimming).

    Candidates in order: ``int`` (sign and digits within 32 bits), ``bigint`` (64 bits), ``double``
    (decimal number with optional exponent, or ``NaN``), ``timestamp`` (``YYYY-MM-DDTHH:MM:SS`` with optional
    fraction), else ``string``. A column with no values left is ``string``. The table is unpivoted once and
    the value tests are aggregated per column.
    """
    names = list(columns) if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    v = F.col("value")
    integral = v.rlike(INT_TEXT)
    tests = {
        "int": integral & v.try_cast("int").isNotNull(),
        "bigint": integral & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(DOUBLE_TEXT) | (v == "NaN"),
        "timestamp": v.rlike(TIMESTAMP_FORM),
    }
    seen = _long_text(df, names).where(v.isNotNull() & (v != ""))
    per_column = seen.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("seen"), *[F.count_if(~test).alias(f"misfit_{t}") for t, test in tests.items()]
    )
    inferred = F.lit("string")
    for t in reversed(INFERRED_ORDER):
        inferred = F.when(F.col(f"misfit_{t}") == 0, F.lit(t)).otherwise(inferred)
    return _column_table(df, names).join(per_column, "column_name", "left").select(
        F.col("position").cast("int"),
        "column_name",
        F.when(F.col("seen").isNull(), F.lit("string")).otherwise(inferred).alias("inferred_type"),
        F.coalesce(F.col("seen"), F.lit(0)).cast("bigint").alias("values_seen"),
    ).orderBy("position")
