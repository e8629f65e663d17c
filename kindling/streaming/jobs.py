"""Streaming jobs over the tables in a folder: the feed file (or folder of files) is the stream's source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindling.plans.incidents import KEY, read_table
from kindling.session import prepare_session, stable_tag, warehouse_root
from kindling.sources.keyed_table import KeyedTable
from kindling.streaming import feed_stream


def _source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/incident_feed.parquet"


def stream_quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diverts unloadable feed rows to a quarantine table as the feed streams in (exactly once)."""
    keyed = read_table(spark, data_dir, "incidents_current")
    return feed_stream.quarantine_stream(spark, _source(data_dir), keyed.schema)


def stream_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running id checks over the feed read as a stream: NULL ids, rows with repeated ids, repeated values."""
    return feed_stream.key_checks_stream(spark, _source(data_dir))


def stream_latest_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly aggregate over the latest version of every incident, maintained as the feed streams in."""
    keyed = read_table(spark, data_dir, "incidents_current")
    return feed_stream.latest_aggregate_stream(spark, _source(data_dir), keyed.schema)


def ingest_landed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the landed feed as a stream into a copy of the keyed table, and reports for each fetch how many rows were
    offered and how many were set aside. A rerun loads only what has landed since."""
    prepare_session(spark)
    landing = f"{data_dir.rstrip('/')}/landed_feed.parquet"
    table = f"raw.landed_incidents_{stable_tag(data_dir, warehouse_root(spark))}"
    keyed = read_table(spark, data_dir, "incidents_current")
    if not KeyedTable(spark, table, KEY).exists():
        KeyedTable(spark, table, KEY).replace(keyed)
    feed_stream.ingest_stream(spark, landing, table, keyed.schema)
    bad = feed_stream.set_aside_rows(spark, landing, table).groupBy("fetch_id").agg(F.count("*").alias("set_aside_rows"))
    offered = spark.read.parquet(landing).groupBy("fetch_id").agg(F.count("*").alias("offered_rows"))
    return offered.join(bad, "fetch_id", "left").select("fetch_id", "offered_rows", F.coalesce("set_aside_rows", F.lit(0)).alias("set_aside_rows"))
