"""Monitoring of the fetched feed: batch checks, repeated landings, late rows, revisions, volumes, schema.

The feed is read as given (text values, repeats included) unless a job says otherwise. Per-fetch results are
aggregated per ``fetch_id`` with partial aggregation; per-fetch values to compare against (such as the greatest load
instant so far) are computed on the fetch-level aggregate, one row per fetch, and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindling.functions.casting import MISSING_TOKENS, null_tokens, strict_cast
from kindling.functions.expressions import ntz_literal
from kindling.operators import quality
from kindling.plans.incidents import CURSOR, KEY, POSITION, cursor_mark, cut_to_seconds, read_table
from kindling.session import prepare_session
from kindling.sources.tables import publish_table
from kindling.sources.values import values_frame

FEED = "incident_feed"
KEYED = "incidents_current"
SUITES = "check_suites"
TARGET_COLUMNS = "target_columns"
KEYED_TABLE_NAME = "raw.fire_incidents"
OUTCOMES_TABLE = "raw.feed_check_outcomes"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, data_dir, FEED)


def _loaded_at(c: str = CURSOR):
    """The feed's load instant read as a wall-clock timestamp (tokens and misfits are NULL)."""
    return strict_cast(null_tokens(F.col(c)), T.TimestampNTZType())


# ---------------------------------------------------------------------------------------- batch checks


def expect_id_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch check: the fetched feed has an ``id`` column (a missing column fails, never errors)."""
    return quality.expect_column(_feed(spark, data_dir), KEY)


def expect_id_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch check: feed rows whose id is NULL (``''`` and ``' '`` are values here)."""
    return quality.expect_not_null(_feed(spark, data_dir), KEY)


def expect_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch check: every feed row whose non-NULL id also appears in another row counts as unexpected."""
    return quality.expect_unique(_feed(spark, data_dir), KEY)


def duplicate_incident_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table check: each id value that occurs more than once in the feed, with its number of rows."""
    return quality.duplicate_keys(_feed(spark, data_dir), KEY, "n_records")


def suite_expectations(suites: DataFrame, target_table: str) -> list[quality.Expectation]:
    """The expectations of every suite aimed at ``target_table``, with their 1-based place in the suite.

    Suites are configuration (a handful of rows), so they are read on the Spark driver.
    """
    exploded = suites.where(F.col("target_table") == target_table).select(
        "suite_name", F.posexplode("expectations").alias("pos", "e")
    )
    rows = exploded.select(
        "suite_name",
        (F.col("pos") + 1).alias("position"),
        "e.expectation_type",
        "e.column",
        "e.min_value",
        "e.max_value",
    ).collect()
    return [
        quality.Expectation(r["expectation_type"], r["column"], r["min_value"], r["max_value"], r["suite_name"], r["position"])
        for r in sorted(rows, key=lambda r: (r["suite_name"], r["position"]))
    ]


def validate_fetches(feed: DataFrame, expectations: list[quality.Expectation]) -> DataFrame:
    """Runs the expectations on each daily fetch as its own batch (missing-value tokens count as NULL), writes the
    outcomes to a table and logs each of them."""
    cleaned = feed.select(
        *[null_tokens(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
          for f in feed.schema.fields]
    )
    store = lambda outcomes: publish_table(outcomes, OUTCOMES_TABLE)
    result = quality.validate(cleaned, expectations, on_failure="warn", group_by=["fetch_id"], store=store)
    return result.select(
        "fetch_id", "suite_name", "position", "check_name", "column_name", "success", "element_count",
        "unexpected_count",
    )


def validate_fetches_with_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every validation suite aimed at the feed, run on each daily fetch: one outcome per fetch and
    expectation. Outcomes are logged; failures do not stop a load."""
    feed = _feed(spark, data_dir)
    expectations = suite_expectations(read_table(spark, data_dir, SUITES), FEED)
    return validate_fetches(feed, expectations)


# ------------------------------------------------------------------------------------ landing problems


def repeated_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that landed more than once (for example a retried page), with the number of copies.

    Rows at the same feed position are copies of each other, so the position identifies a group of equal
    rows and grouping needs only the three position columns.
    """
    feed = _feed(spark, data_dir)
    return (
        feed.groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows stamped earlier than some row of an earlier fetch, which a load-time cursor can miss, with
    how many milliseconds they lag the greatest earlier stamp."""
    feed = _feed(spark, data_dir).withColumn("__loaded", _loaded_at())
    per_fetch = feed.groupBy("fetch_id").agg(F.max("__loaded").alias("fetch_max"))
    earlier = Window.orderBy("fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row per fetch: the running maximum over fetches is small and needs no partitioning. Adaptive
    # execution broadcasts it by its measured size.
    earlier_stamps = per_fetch.select("fetch_id", F.max("fetch_max").over(earlier).alias("earlier_max"))
    return (
        feed.where(F.col("__loaded").isNotNull())
        .join(earlier_stamps, "fetch_id")
        .where(F.col("__loaded") < F.col("earlier_max"))
        .select(
            *POSITION,
            KEY,
            F.col("__loaded").alias(CURSOR),
            F.timestamp_diff("MILLISECOND", F.col("__loaded"), F.col("earlier_max")).cast("bigint").alias("lag_ms"),
        )
    )


def refetched_at_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows inside the mark's final second, which the whole-second cursor offers again on every run.

    The mark is one scalar read from the keyed table; empty when it is NULL or has no fraction.
    """
    feed = _feed(spark, data_dir)
    mark = cursor_mark(read_table(spark, data_dir, KEYED))
    loaded = _loaded_at()
    rows = feed.select(*POSITION, KEY, loaded.alias(CURSOR))
    if mark is None:
        return rows.where(F.lit(False))
    cut = cut_to_seconds(mark)
    return rows.where((F.col(CURSOR) > ntz_literal(cut)) & (F.col(CURSOR) <= ntz_literal(mark)))


def incident_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision history per id: versions (rows), distinct fetches, first and last fetch and load instant."""
    feed = _feed(spark, data_dir)
    ids = null_tokens(F.col(KEY), MISSING_TOKENS)
    per_fetch = (
        feed.select(ids.alias(KEY), "fetch_id", _loaded_at().alias("loaded"))
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, "fetch_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("loaded").alias("lo"), F.max("loaded").alias("hi"))
    )
    return per_fetch.groupBy(KEY).agg(
        F.sum("n").cast("bigint").alias("versions"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_fetches"),
        F.min("fetch_id").alias("first_fetch_id"),
        F.max("fetch_id").alias("last_fetch_id"),
        F.min("lo").alias("first_loaded"),
        F.max("hi").alias("last_loaded"),
    )


def fetch_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily fetch: rows, distinct positions, NULL ids, distinct ids, rows whose id repeats within the
    fetch, and the fetch's most common load instant (ties to the smallest text)."""
    feed = _feed(spark, data_dir)
    per_id = feed.groupBy("fetch_id", KEY).agg(F.count(F.lit(1)).alias("n"))
    has_id = F.col(KEY).isNotNull()
    ids = per_id.groupBy("fetch_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~has_id, F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count_if(has_id).cast("bigint").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(has_id & (F.col("n") > 1), F.col("n"))), F.lit(0)).cast("bigint").alias("repeated_id_rows"),
    )
    positions = (
        feed.select(*POSITION).distinct()
        .groupBy("fetch_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_positions"))
    )
    stamps = (
        feed.where(F.col(CURSOR).isNotNull())
        .groupBy("fetch_id", CURSOR)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("fetch_id")
        .agg(F.min_by(CURSOR, F.struct((-F.col("n")).alias("neg"), F.col(CURSOR).alias("text"))).alias("loaded_at"))
    )
    return (
        ids.join(positions, "fetch_id", "left")
        .join(stamps, "fetch_id", "left")
        .select("fetch_id", "rows", "distinct_positions", "null_ids", "distinct_ids", "repeated_id_rows", "loaded_at")
    )


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the fetched feed."""
    from kindling.operators.profiling import profile_shape as shape

    return shape(_feed(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetched batch's columns against the keyed table's declared columns: match, missing in the batch
    (kept on update) or unknown in the batch (an error for a load). Names compare exactly."""
    feed = _feed(spark, data_dir)
    declared = (
        read_table(spark, data_dir, TARGET_COLUMNS)
        .where(F.col("table_name") == KEYED_TABLE_NAME)
        .select("column_name")
        .distinct()
        .withColumn("in_table", F.lit(True))
    )
    batch_names = [c for c in feed.columns if c not in POSITION]
    batch = values_frame(spark, [(c,) for c in batch_names], "column_name string").withColumn("in_batch", F.lit(True))
    both = batch.join(declared, "column_name", "full_outer")
    in_batch = F.coalesce("in_batch", F.lit(False))
    in_table = F.coalesce("in_table", F.lit(False))
    status = F.when(in_batch & in_table, "match").when(in_table, "missing_in_batch").otherwise("unknown_in_batch")
    return both.select("column_name", in_batch.alias("in_batch"), in_table.alias("in_table"), status.alias("status"))
