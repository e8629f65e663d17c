"""CSV sources and sinks.

A fetched page is CSV text: a header line naming the columns, then records; fields are quoted with ``"`` when
they hold a comma, quote or newline (quotes doubled) and an empty field means missing. Pages are parsed on the
executors, one page at a time, each page becoming its records; Spark spreads the pages over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_NO = "record_no"
# Parsed records are handed back to Spark in chunks of at most this many rows.
_CHUNK_ROWS = 20_000


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Staged CSV files: the first record names the columns and every value stays text (no inference)."""
    return spark.read.csv(path, header=True, multiLine=True, escape='"', inferSchema=False)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Staged CSV files with column types inferred from the values (exploration only)."""
    return spark.read.csv(path, header=True, multiLine=True, escape='"', inferSchema=True)


def stage_csv(df: DataFrame, path: str, batches: Sequence[str] = ()) -> bool:
    """Writes a non-empty batch as CSV with a header; whitespace is kept exactly. Returns False when empty.

    With ``batches``, each combination of these columns is a batch with a folder of its own.
    """
    if df.isEmpty():
        return False
    (
        (df.repartition(*batches) if batches else df).write.partitionBy(*batches).mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return True


def parse_csv_pages(
    pages: DataFrame, columns: Sequence[str], body_col: str = "body", keep: Sequence[str] = ("fetch_id", "page_no")
) -> DataFrame:
    """One row per record of each page's CSV text: ``keep`` columns, ``record_no`` (1-based) and ``columns``.

    Values bind to ``columns`` by header name; a column absent from the header, or a short record's missing
    trailing fields, are NULL.
    """
    keep = list(keep)
    columns = list(columns)
    out_schema = T.StructType(
        [pages.schema[k] for k in keep]
        + [T.StructField(RECORD_NO, T.IntegerType())]
        + [T.StructField(c, T.StringType()) for c in columns]
    )
    names = [*keep, RECORD_NO, *columns]

    chunk_rows = _CHUNK_ROWS

    # Defined here so that it ships to the Python workers by value, without importing this package there.
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import csv
        import io

        import pandas

        def page_records(body: str):
            reader = csv.reader(io.StringIO(body, newline=""))
            header = next(reader, None)
            if header is None:
                return
            where = [header.index(c) if c in header else -1 for c in columns]
            for record in reader:
                if not record:
                    continue
                yield [record[i] if 0 <= i < len(record) and record[i] != "" else None for i in where]

        rows: list[list] = []
        for pdf in batches:
            for rec in pdf.itertuples(index=False):
                head = [getattr(rec, k) for k in keep]
                body = getattr(rec, body_col)
                if body is None:
                    continue
                for n, values in enumerate(page_records(body), start=1):
                    rows.append([*head, n, *values])
                    if len(rows) >= chunk_rows:
                        yield pandas.DataFrame(rows, columns=names)
                        rows = []
        if rows:
            yield pandas.DataFrame(rows, columns=names)

    return pages.select(*keep, body_col).mapInPandas(parse, out_schema)
