"""A paged remote-dataset connector (Spark Python Data Source).

An open-data API serves a dataset as CSV pages selected by ``$limit``/``$offset`` in a stable ``$order``, with
an optional server-side ``$where`` predicate (the incremental cursor). The reader plans one input partition
per page and fetches pages on the executors, so a large fetch spreads over the cluster instead of arriving
through one process; rows keep their position (``page_no``, ``row_in_page``) for "last offer wins" merges.

Usage::

    spark.dataSource.register(OpenDataSource)
    df = (spark.read.format("open_data")
          .option("domain", "data.example.org").option("dataset", "abcd-1234")
          .option("columns", "id,incident_date,...").option("order", ":id")
          .option("where", "data_loaded_at > '2026-01-30T02:33:17'")
          .option("total_rows", "250000").option("page_size", "50000")
          .load())

With ``spark.sql.python.filterPushdown.enabled`` set, simple comparisons on a column (such as the cursor
filter) are added to ``$where`` and still re-checked by Spark. ``total_rows`` bounds the scan; without it the reader asks the service for the matching row count once.
``fetcher`` names a function ``module:function`` taking ``(url, params, token)`` and returning CSV text;
the default uses HTTPS. The package must be importable on the executors.
"""

from __future__ import annotations

import csv
import importlib
import io
import math
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

DEFAULT_PAGE_SIZE = 50_000


def http_fetch(url: str, params: dict[str, str], token: str | None) -> str:
    """GET ``url`` with query ``params``; the app token, if any, goes in a header."""
    request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}")
    if token:
        request.add_header("X-App-Token", token)
    with urllib.request.urlopen(request, timeout=300) as response:
        return response.read().decode("utf-8")


def _fetcher(spec: str | None):
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class PagePartition(InputPartition):
    def __init__(self, page_no: int, offset: int, limit: int):
        super().__init__(page_no)
        self.page_no, self.offset, self.limit = page_no, offset, limit


class OpenDataReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.options = options
        self.schema = schema
        self.columns = [f.name for f in schema.fields if f.name not in ("page_no", "row_in_page")]
        self.url = f"https://{options['domain']}/resource/{options['dataset']}.csv"
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))

    def _base_params(self) -> dict[str, str]:
        params = {"$order": self.options.get("order", ":id")}
        if self.options.get("where"):
            params["$where"] = self.options["where"]
        return params

    def _total_rows(self) -> int:
        if self.options.get("total_rows"):
            return int(self.options["total_rows"])
        params = {"$select": "count(*) AS n"}
        if self.options.get("where"):
            params["$where"] = self.options["where"]
        text = _fetcher(self.options.get("fetcher"))(self.url, params, self.options.get("token"))
        rows = list(csv.reader(io.StringIO(text, newline="")))
        return int(rows[1][0]) if len(rows) > 1 else 0

    def partitions(self) -> list[PagePartition]:
        total = self._total_rows()
        if self.options.get("limit"):
            total = min(total, int(self.options["limit"]))
        pages = math.ceil(total / self.page_size) if total else 0
        sizes = [min(self.page_size, total - p * self.page_size) for p in range(pages)]
        if not self.options.get("limit"):
            # The count may be out of date: the last part reads on until the service has no more rows.
            sizes = [*sizes[:-1], 0] if sizes else [0]
        return [PagePartition(p + 1, p * self.page_size, size) for p, size in enumerate(sizes)]

    def read(self, partition: PagePartition) -> Iterator[tuple]:
        """The rows of one part: ``partition.limit`` of them, or all that are left where it is 0.

        A service may return fewer rows than it was asked for, so requests go on from the last row received until
        the part is complete or a response is empty.
        """
        done = 0
        while not partition.limit or done < partition.limit:
            wanted = partition.limit - done if partition.limit else self.page_size
            params = {**self._base_params(), "$limit": str(wanted), "$offset": str(partition.offset + done)}
            text = _fetcher(self.options.get("fetcher"))(self.url, params, self.options.get("token"))
            reader = csv.reader(io.StringIO(text, newline=""))
            header = next(reader, None) or []
            where = [header.index(c) if c in header else -1 for c in self.columns]
            records = [r for r in reader if r]
            if not records:
                return
            for record in records:
                done += 1
                yield (partition.page_no, done, *(record[i] if 0 <= i < len(record) and record[i] != "" else None for i in where))


class PushdownOpenDataReader(OpenDataReader):
    """The reader with filter pushdown, used when the session enables Python data source pushdown."""

    _OPERATORS = {GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<=", EqualTo: "="}

    def pushFilters(self, filters: list[Filter]):
        """Sends simple comparisons on a column to the service as part of its ``$where`` predicate.

        Every filter is also returned to Spark, which evaluates it again on the fetched rows: the service
        only narrows what is fetched, Spark keeps the exact semantics. Active when the session enables
        ``spark.sql.python.filterPushdown.enabled``.
        """
        clauses = [self.options["where"]] if self.options.get("where") else []
        for f in filters:
            op = self._OPERATORS.get(type(f))
            if op and len(f.attribute) == 1 and f.attribute[0] in self.columns and isinstance(f.value, (str, int, float)):
                value = "'" + str(f.value).replace("'", "''") + "'" if isinstance(f.value, str) else repr(f.value)
                clauses.append(f"{f.attribute[0]} {op} {value}")
            yield f
        if clauses:
            self.options["where"] = " AND ".join(f"({c})" for c in clauses) if len(clauses) > 1 else clauses[0]


class OpenDataSource(DataSource):
    """``spark.read.format("open_data")``: a remote dataset read page by page on the executors."""

    @classmethod
    def name(cls) -> str:
        return "open_data"

    def schema(self) -> StructType:
        columns = [c.strip() for c in self.options["columns"].split(",") if c.strip()]
        return StructType(
            [StructField("page_no", LongType()), StructField("row_in_page", IntegerType())]
            + [StructField(c, StringType()) for c in columns]
        )

    def reader(self, schema: StructType) -> OpenDataReader:
        if str(self.options.get("filter_pushdown", "false")).lower() == "true":
            return PushdownOpenDataReader(dict(self.options), schema)
        return OpenDataReader(dict(self.options), schema)


def read_open_data(spark, domain: str, dataset: str, columns: list[str], token: str | None = None,
                   where: str | None = None, limit: int | None = None, **options: str):
    """Reads a remote dataset as text columns plus page positions (see the module documentation)."""
    spark.dataSource.register(OpenDataSource)
    pushdown = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")
    reader = spark.read.format("open_data").option("domain", domain).option("dataset", dataset)
    reader = reader.option("filter_pushdown", pushdown)
    reader = reader.option("columns", ",".join(columns))
    for key, value in {"token": token, "where": where, "limit": limit, **options}.items():
        if value is not None:
            reader = reader.option(key, str(value))
    return reader.load()
