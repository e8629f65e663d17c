"""Small DataFrames made from values known on the Spark driver (schema metadata, one-row summaries).

They are written as a SQL ``VALUES`` relation, which Spark keeps in the JVM, instead of a Python-side
collection that would start Python workers just to hand over a few rows.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kindling.functions.casting import quote_name, sql_literal


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, decimal.Decimal)):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return f"TIMESTAMP_NTZ {sql_literal(value.isoformat(sep=' '))}"
        return f"TIMESTAMP {sql_literal(value.astimezone(dt.timezone.utc).isoformat(sep=' '))}"
    if isinstance(value, dt.date):
        return f"DATE {sql_literal(value.isoformat())}"
    return sql_literal(str(value))


def values_frame(spark: SparkSession, rows: Sequence[Sequence], schema: str | T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema`` (DDL text or a struct), built JVM-side."""
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.createDataFrame([], struct)
    names = [f.name for f in struct.fields]
    body = ", ".join("(" + ", ".join(_literal(v) for v in row) + ")" for row in rows)
    inline = [f"col{i + 1}" for i in range(len(names))]
    select = ", ".join(
        f"CAST({c} AS {f.dataType.simpleString()}) AS {quote_name(f.name)}" for c, f in zip(inline, struct.fields)
    )
    return spark.sql(f"SELECT {select} FROM VALUES {body} AS t({', '.join(inline)})")
