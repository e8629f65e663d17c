"""JSON Lines round trip with an explicit choice of column types.

Writing a frame as JSON and reading it back must not lose NULL fields or sub-millisecond time, and the types
read back are chosen from the values (narrowest of bigint, double, timestamp, string per column) in one
aggregate pass, instead of whatever a reader happens to infer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.operators.profiling import DOUBLE_TEXT, INT_TEXT

MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def write_json(df: DataFrame, path: str) -> None:
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", False)
        # Every line repeats all field names, of which compression leaves next to nothing.
        .option("compression", "gzip")
        .option("timestampFormat", MICROS)
        .option("timestampNTZFormat", MICROS)
        .json(path)
    )


def _fits(value: F.Column) -> dict[str, F.Column]:
    """For each type, narrowest first, whether a text can be read as it without losing anything."""
    whole, decimal, instant = value.rlike(INT_TEXT), value.rlike(DOUBLE_TEXT), value.rlike(INSTANT_TEXT)
    return {
        "bigint": whole & value.try_cast("bigint").isNotNull(),
        "double": decimal | (value == "NaN"),
        "timestamp_ntz": instant & value.try_cast("timestamp_ntz").isNotNull(),
    }


def choose_types(text: DataFrame, columns: list[str]) -> dict[str, str]:
    """The first type that all non-NULL values of each text column fit; blank text and empty columns are strings."""
    tests = [
        F.struct(F.count(F.col(f"`{c}`")).alias("seen"), *(F.count_if(fits).alias(t) for t, fits in _fits(F.col(f"`{c}`")).items())).alias(f"c{i}")
        for i, c in enumerate(columns)
    ]
    found = text.agg(*tests).first()
    return {c: next((t for t in _fits(F.lit("")) if own["seen"] and own[t] == own["seen"]), "string") for c, own in zip(columns, found)}


def read_json_typed(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads JSON Lines with every field as text, then casts each column to the type that its values fit."""
    text = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).json(path)
    types = choose_types(text, columns)
    return text.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in columns])


def json_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as JSON Lines at ``path`` (NULL fields kept, microseconds kept) and reads it back typed."""
    write_json(df, path)
    return read_json_typed(df.sparkSession, path, df.columns)
