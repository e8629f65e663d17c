"""The feed and the keyed table over time: past states, replayed loads, repeated refreshes and trends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindling.functions.expressions import period_start, utc_now
from kindling.operators.dedup import deduplicate
from kindling.operators.merge import merge_by_key
from kindling.plans import layers
from kindling.plans.incidents import (
    AUDIT_COLUMNS,
    CURSOR,
    KEY,
    POSITION,
    SOURCE_COLUMNS,
    cursor_mark,
    feed_after_mark,
    incremental_batch,
    read_table,
    typed_feed,
)
from kindling.session import prepare_session
from kindling.sources.json_io import read_json_typed, write_json
from kindling.sources.staging import staged, staging_path
from kindling.sources.tables import publish_table
from kindling.sources.values import values_frame

FEED, KEYED = "incident_feed", "incidents_current"
PAGE_ROWS = 1000
TRACKED = ["incident_date", "supervisor_district", "neighborhood_district", "battalion", "estimated_property_loss", "fire_fatalities"]
REPLAYED_TABLE, UPSERTED_TABLE, SNAPSHOT_TABLE = "raw.replayed_incidents", "raw.upserted_incidents", "raw.snapshot_incidents"


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    return read_table(spark, data_dir, FEED), read_table(spark, data_dir, KEYED)


def district_incident_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incidents and property loss per supervisor district, beside the same month a year earlier and the sum of
    the last twelve months. Months without incidents count as zero and have no row."""
    _, keyed = _tables(spark, data_dir)
    months = keyed.where("incident_date is not null").groupBy(period_start("incident_date").alias("month"), "supervisor_district").agg(
        F.count("*").alias("total_incidents"), F.sum("estimated_property_loss").alias("total_property_loss")
    )
    number = F.year("month") * 12 + F.month("month")
    by_month = Window.partitionBy("supervisor_district").orderBy(number)
    total = F.sum("total_incidents")
    return months.withColumns(
        {
            "incidents_year_ago": F.coalesce(total.over(by_month.rangeBetween(-12, -12)), F.lit(0)),
            "incidents_12_months": total.over(by_month.rangeBetween(-11, 0)),
        }
    )


def incident_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The past states of every incident with the fetches they were valid for, so that figures can be reported as known at
    any earlier fetch. A version begins where one of the tracked attributes changes."""
    feed, keyed = _tables(spark, data_dir)
    valid = typed_feed(feed, keyed.schema).where(F.col(KEY).isNotNull() & F.col("bad_column").isNull())
    last = F.max_by(F.struct(*TRACKED), F.struct(*POSITION[1:])).alias("state")
    states = valid.groupBy(KEY, "fetch_id").agg(last)
    by_fetch = Window.partitionBy(KEY).orderBy("fetch_id")
    before = F.lag("state").over(by_fetch)
    versions = states.withColumn("changed", before.isNull() | ~before.eqNullSafe(F.col("state"))).where("changed")
    return versions.select(KEY, F.col("fetch_id").alias("valid_from_fetch"), F.lead("fetch_id").over(by_fetch).alias("valid_to_fetch"), "state.*")


def paged_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page requests that fetch every feed row past the keyed table's mark, a thousand at a time.

    Only the number of rows of each fetch is needed to tell which fetches a request spans, so rows are not numbered.
    """
    feed, keyed = _tables(spark, data_dir)
    rows = feed_after_mark(feed, cursor_mark(keyed)).select(*POSITION).distinct().groupBy("fetch_id").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("fetch_id").rowsBetween(Window.unboundedPreceding, -1))
    spans = rows.withColumn("first", F.coalesce(before, F.lit(0))).withColumn("end", F.col("first") + F.col("n"))
    requests = spans.withColumn("request", F.explode(F.expr(f"sequence(first div {PAGE_ROWS}, (end - 1) div {PAGE_ROWS})")))
    own = F.least("end", (F.col("request") + 1) * PAGE_ROWS) - F.greatest("first", F.col("request") * PAGE_ROWS)
    return requests.groupBy("request").agg(F.sum(own).alias("expected_rows"), F.min("fetch_id").alias("first_fetch_id"), F.max("fetch_id").alias("last_fetch_id")).select(
        (F.col("request") + 1).alias("request_no"), (F.col("request") * PAGE_ROWS).alias("page_offset"), F.lit(PAGE_ROWS).alias("page_limit"),
        "expected_rows", "first_fetch_id", "last_fetch_id",
    )


def _marks(valid: DataFrame) -> dict[int, dt.datetime | None]:
    """The keyed table's mark, in whole seconds, before each fetch is loaded into a table that starts empty.

    A load takes rows stamped after the mark, and of these the last for each id. So a row counts towards the next mark if
    it is after this mark and all later rows of its id in the fetch are not. That needs, for each fetch, only the distinct
    pairs of a stamp and the greatest later one, few since a fetch's rows share their stamp.
    """
    in_fetch = Window.partitionBy("fetch_id", KEY).orderBy(*[F.desc(c) for c in POSITION[1:]]).rowsBetween(Window.unboundedPreceding, -1)
    pairs = valid.select("fetch_id", F.date_trunc("second", CURSOR).cast("timestamp_ntz").alias("cut"), CURSOR, F.max(CURSOR).over(in_fetch).alias("later"), F.count("*").over(in_fetch).alias("after"))
    pairs = pairs.groupBy("fetch_id", "later", (F.col("after") == 0).alias("last")).agg(F.max(CURSOR).alias("newest"), F.max("cut").alias("cut"))
    by_fetch: dict[int, list] = {}
    for row in pairs.collect():
        by_fetch.setdefault(row["fetch_id"], []).append(row)
    mark, marks = None, {}
    for fetch in sorted(by_fetch):
        marks[fetch] = mark
        if mark is None:
            new = [r["cut"] for r in by_fetch[fetch] if r["last"] and r["cut"]]
        else:
            new = [r["cut"] for r in by_fetch[fetch] if r["newest"] and r["newest"] > mark and (r["later"] is None or r["later"] <= mark)]
        mark = max([*new, *([mark] if mark else [])], default=None)
    return marks


def replay_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the keyed table from the retained feed, one load for each fetch, and report what each load took and what its
    cursor missed. All loads are computed together once their marks are known."""
    feed, keyed = _tables(spark, data_dir)
    typed = staged(typed_feed(feed, keyed.schema), "typed-feed")
    is_valid = F.col(KEY).isNotNull() & F.col("bad_column").isNull()
    valid = typed.where(is_valid)
    fetches = typed.groupBy("fetch_id").agg(F.count_if(~is_valid).alias("rejected_rows"))
    marks = _marks(valid)
    for_fetch = values_frame(spark, list(marks.items()), "fetch_id bigint, mark timestamp_ntz")
    stamped = valid.join(F.broadcast(for_fetch), "fetch_id")
    loads = F.col("mark").isNull() | F.coalesce(F.col(CURSOR) > F.col("mark"), F.lit(False))
    missed = stamped.where(~loads).groupBy("fetch_id").agg(F.count("*").alias("missed_rows"))
    loaded = stamped.where(loads)
    ids = loaded.select("fetch_id", KEY).distinct()
    first = ids.groupBy(KEY).agg(F.min("fetch_id").alias("fetch_id")).groupBy("fetch_id").agg(F.count("*").alias("inserted_ids"))
    all_ids = ids.groupBy("fetch_id").agg(F.count("*").alias("ids"))
    current = deduplicate(loaded, [KEY], [F.desc(c) for c in POSITION])
    publish_table(current.select(*SOURCE_COLUMNS, *[utc_now(None).alias(c) for c in AUDIT_COLUMNS]), REPLAYED_TABLE)
    report = fetches.join(for_fetch, "fetch_id", "left")
    for part in (missed, first, all_ids):
        report = report.join(part, "fetch_id", "left")
    zero = lambda c: F.coalesce(c, F.lit(0))
    so_far = Window.orderBy("fetch_id").rowsBetween(Window.unboundedPreceding, 0)
    # Fetches without a valid row load nothing and leave the mark as it was.
    mark = F.coalesce("mark", F.max("mark").over(so_far))
    return report.select(
        "fetch_id", mark.alias("mark"), "rejected_rows", zero("missed_rows").alias("missed_rows"), zero("inserted_ids").alias("inserted_ids"),
        (zero("ids") - zero("inserted_ids")).alias("updated_ids"), F.sum(zero("inserted_ids")).over(so_far).alias("table_rows"),
    )


FIRST_UPSERT, SECOND_UPSERT = (dt.datetime(2026, 7, day, 6, tzinfo=dt.timezone.utc) for day in (1, 2))


def changed_columns(before: DataFrame, after: DataFrame) -> DataFrame:
    """The ids whose rows differ between two versions of a table, with the names of the columns that do; these are NULL for
    an id that only one version has."""
    columns = [c for c in before.columns if c != KEY]
    # Values keep their types: as text, most of the time would go into formatting both versions.
    row = lambda side: F.struct(*columns).alias(side)
    both = before.select(KEY, row("a")).join(after.select(KEY, row("b")), KEY, "full").where("not (a <=> b)")
    names = F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns])
    return both.select(KEY, F.when(F.expr("a is not null and b is not null"), F.array_compact(names)).alias("changed_columns"))


def upsert_replay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next batch twice, a day apart, and list the columns that differ between the two written versions of the
    keyed table. A sound merge changes the update stamp alone."""
    feed, keyed = _tables(spark, data_dir)
    batch = staged(incremental_batch(feed, keyed, set_aside_bad=True).drop("raw_id", "bad_column", *POSITION), "incident-batch")
    once = publish_table(merge_by_key(keyed, batch, KEY, FIRST_UPSERT), UPSERTED_TABLE)
    twice = publish_table(merge_by_key(once, batch, KEY, SECOND_UPSERT), UPSERTED_TABLE)
    return changed_columns(once, twice)


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fetched batch as JSON Lines, read it back with types chosen from the values, and show what each column
    became, with its NULLs and distinct values."""
    feed, _ = _tables(spark, data_dir)
    path = staging_path(spark, "feed-json")
    write_json(feed.select(*SOURCE_COLUMNS), path)
    back = read_json_typed(spark, path, SOURCE_COLUMNS)
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("string").alias("value")) for i, c in enumerate(SOURCE_COLUMNS, 1)])
    counts = back.select(F.explode(cells).alias("cell")).groupBy("cell.position", "cell.value").agg(F.count("*").alias("n"))
    counts = counts.groupBy("position").agg(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"), F.count("value").alias("distinct_count"))
    named = values_frame(spark, [(i, name, kind) for i, (name, kind) in enumerate(back.dtypes, 1)], "position int, column_name string, column_type string")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return named.join(counts, "position", "left").select("position", "column_name", "column_type", zero("null_count"), zero("distinct_count"))


def _refreshes(spark: SparkSession, data_dir: str):
    """Refresh the layers once for each planned run, from the keyed table as that run found it."""
    prepare_session(spark)
    snapshots = read_table(spark, data_dir, "keyed_snapshots")
    # A handful of rows: one for each run of the schedule.
    for run in read_table(spark, data_dir, "refresh_runs").withColumn("started", F.unix_micros("started_at")).orderBy("run_no").collect():
        publish_table(snapshots.where(F.col("run_no") == run["run_no"]).drop("run_no"), SNAPSHOT_TABLE)
        started = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=run["started"])
        yield run["run_no"], layers.refresh_layers(spark, SNAPSHOT_TABLE, started)[1]


def curated_view_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated view as customers read it after each refresh: new rows when all checks pass, else the last published."""
    seen, published = None, False
    for run_no, report in _refreshes(spark, data_dir):
        published = published or report["curated_published"]
        if published:
            spark.catalog.refreshTable(layers.CURATED_VIEW)
            rows = staged(spark.table(layers.CURATED_VIEW).select(F.lit(run_no).cast("bigint").alias("run_no"), "*"), "curated-view")
            seen = rows if seen is None else seen.unionByName(rows)
    if seen is None:
        return layers.empty_aggregate(spark).select(F.lit(0).cast("bigint").alias("run_no"), "*")
    return seen


STEPS = ("freshness", "id_checks", "staging", "aggregate", "checks", "curated")


def aggregate_check_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each refresh, which steps passed, which check failed and which steps it blocked."""
    rows = []
    for run_no, report in _refreshes(spark, data_dir):
        failing = {
            "id_checks": None if report.get("null_ids") is None else report["null_ids"] + report["repeated_ids"],
            "checks": None if report["checks_passed"] is None else report["blank_neighborhood_rows"] + report["negative_incident_rows"],
        }
        blocked = False
        for position, step in enumerate(STEPS, 1):
            status = "blocked" if blocked else report["freshness"] if step == "freshness" else "error" if failing.get(step) else "pass"
            rows.append((run_no, position, step, status, None if blocked else failing.get(step)))
            blocked = blocked or status == "error"
    return values_frame(spark, rows, "run_no bigint, position int, step string, status string, failing_rows bigint")
