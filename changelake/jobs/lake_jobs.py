"""Jobs over the lake: registration, current state, history, repair and reports.

Each job takes ``(spark, data_dir)`` with the tables as ``{name}.parquet`` and
returns a DataFrame. ``lake_events`` is the lake as earlier loads left it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.jobs import common
from changelake.operators import analytics, audit, catalog, offsets, state
from changelake.operators.catalog import ensure_database, ensure_lake_table, partition_rows, recover_partitions
from changelake.plans import maintain
from changelake.schemas import LAKE_COLUMNS
from changelake.session import remove_own_folder
from changelake.sinks.files import append_lake
from changelake.sources.tables import read_lake


def _registered_lake(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write lake_events as a date-partitioned lake, declare it and register its dates."""
    paths = common.workspace(spark, name)
    append_lake(common.lake_events(spark, data_dir), paths.lake)
    ensure_database(spark, "changelake")
    table = ensure_lake_table(spark, "changelake", f"{name.replace('-', '_')}_{uuid.uuid4().hex[:10]}", paths.lake)
    recover_partitions(spark, table)
    return table


def register_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the lake table over its folder, register every date, count rows per date."""
    table = _registered_lake(spark, data_dir, "registered-lake")
    recover_partitions(spark, table)
    return partition_rows(spark, table)


def daily_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and exact price total per event date and event type, on the registered table."""
    table = _registered_lake(spark, data_dir, "daily-summary")
    return analytics.daily_summary(spark.table(table), "changes")


def compact_lake(spark: SparkSession, data_dir: str, dates: list[str | None] | None = None, max_rows: int = 1_000_000) -> DataFrame:
    """A lake left in many small files by repeated loads, rewritten into few; its rows with their date's number of files."""
    paths = common.workspace(spark, "compacted-lake", f"changelake.compacted_{uuid.uuid4().hex[:10]}")
    rows = common.lake_events(spark, data_dir)
    for part in range(3):
        append_lake(rows.where(F.pmod("kafka_offset", F.lit(3)) == part), paths.lake)
    # This job made the lake, so it also removes the replaced files.
    remove_own_folder(spark, maintain.compact_lake(spark, paths.lake, paths.table, dates, max_rows))
    lake = spark.table(paths.table)
    files = lake.select("date", F.col("_metadata.file_path").alias("file")).groupBy("date").agg(F.count_distinct("file").alias("files"))
    counted = lake.alias("rows").join(files.alias("files"), F.col("rows.date").eqNullSafe(F.col("files.date")))
    return counted.select("rows.*", "files.files").select(*LAKE_COLUMNS, "files")


#: Changes and distinct ids and products per category over a range of event dates; ``lake`` names the table.
CATEGORY_ACTIVITY = """
SELECT category_code, count(*) AS changes, count(DISTINCT id) AS ids, count(DISTINCT product_id) AS products
FROM IDENTIFIER(:lake)
WHERE date BETWEEN CAST(:first_day AS DATE) AND CAST(:last_day AS DATE)
GROUP BY category_code
"""


def query_lake(
    spark: SparkSession, data_dir: str, query: str = CATEGORY_ACTIVITY, first_day: str = "2024-03-01", last_day: str = "2024-03-31", **values
) -> DataFrame:
    """The rows of a caller's SQL on the registered lake, all of which it can read. Named values are bound as data, never as SQL."""
    table = _registered_lake(spark, data_dir, "queried-lake")
    return catalog.query_lake(spark, query, lake=table, first_day=first_day, last_day=last_day, **values)


def lake_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows in the lake, repeats and null dates included."""
    return analytics.count_rows(common.lake_events(spark, data_dir))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest stored log offset per log partition."""
    return state.high_water_marks(common.lake_events(spark, data_dir))


def resume_offsets(spark: SparkSession, data_dir: str, num_partitions: int = 6) -> DataFrame:
    """Start offset per partition when adopting the lake: stored maximum + 1, or -2 (earliest)."""
    return offsets.resume_offsets(common.lake_events(spark, data_dir), num_partitions).drop("__seen")


def offsets_json(spark: SparkSession, data_dir: str, num_partitions: int = 6) -> DataFrame:
    """The resume offsets as the start-offsets JSON a Kafka reader takes; 'earliest' for an empty lake."""
    return offsets.offsets_json(common.lake_events(spark, data_dir), common.TOPIC, num_partitions)


def progress_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current committed position per source and partition, from the append-only progress table."""
    return offsets.progress_positions(common.table(spark, data_dir, "ingest_progress"))


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log positions stored more than once, with copy counts and whether the copies differ."""
    return state.duplicate_positions(common.lake_events(spark, data_dir))


def deduplicate_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the lake at a new location with exactly one row per log position."""
    paths = common.workspace(spark, "dedup")
    append_lake(state.distinct_positions(common.lake_events(spark, data_dir)), paths.lake)
    return read_lake(spark, paths.lake).select(*LAKE_COLUMNS)


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per id: the newest version by offset, without deleted ids."""
    return state.latest_state(common.lake_events(spark, data_dir))


def point_in_time_state(spark: SparkSession, data_dir: str, as_of_ms: int = 1_710_460_800_000) -> DataFrame:
    """State of every id as of a capture time (milliseconds since epoch)."""
    return state.point_in_time_state(common.lake_events(spark, data_dir), as_of_ms)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval of every stored version of every id, with a current flag."""
    return state.version_history(common.lake_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: rows, rows captured a day or more later, and the greatest lateness."""
    return audit.late_arrivals(common.lake_events(spark, data_dir))


def change_rate_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per UTC hour of capture time and operation."""
    return audit.change_rate(common.lake_events(spark, data_dir))


def odd_event_times(
    spark: SparkSession, data_dir: str, range_start: str = "2024-01-01 00:00:00", range_end: str = "2025-01-01 00:00:00"
) -> DataFrame:
    """Positions whose event time is missing or outside the expected range."""
    return audit.odd_event_times(common.lake_events(spark, data_dir), range_start + "Z", range_end + "Z")


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current rows with the named columns only, so that the scan and the shuffle carry no others."""
    needed = dict.fromkeys(["id", "kafka_offset", "op", *columns])
    return state.latest_state(common.lake_events(spark, data_dir).select(*needed))


def current_state_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows and exact price total per event date and event type."""
    return analytics.daily_summary(_current(spark, data_dir, "date", "event_type", "price"), "rows")


def distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users with changes per event date."""
    return analytics.distinct_users_per_day(common.lake_events(spark, data_dir))


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct users per event date, for large lakes."""
    return analytics.approx_distinct_users_per_day(common.lake_events(spark, data_dir))


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 50th, 90th and 99th price percentiles of current rows per event type."""
    return analytics.exact_quantiles(_current(spark, data_dir, "event_type", "price"), "event_type", "price")


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price percentiles of current rows per event type, for large lakes."""
    return analytics.approx_quantiles(_current(spark, data_dir, "event_type", "price"), "event_type", "price")


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _current(spark, data_dir, "event_type", "product_id")
    return cur.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())


def top_products_by_views(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most viewed products among current rows, ties by smaller id."""
    return analytics.top_counts(_views(spark, data_dir), "product_id", k, "views")


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Approximate most viewed products from a frequent-items sketch, for large lakes."""
    return analytics.approx_top_counts(_views(spark, data_dir), "product_id", k, "views")


def purchase_revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and exact revenue per brand among current rows."""
    cur = _current(spark, data_dir, "event_type", "brand", "price")
    return analytics.revenue_by(cur.where(F.col("event_type") == "purchase"), "brand")


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users come back, by the date they were first seen and the days since then, over current rows."""
    return analytics.user_retention(_current(spark, data_dir, "user_id", "date"))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date, how many sessions viewed, added to cart and purchased."""
    return analytics.session_funnel(_current(spark, data_dir, "date", "user_session", "event_type"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: rows, users, first and last event time and purchases, over current rows."""
    return analytics.session_summary(_current(spark, data_dir, "user_session", "user_id", "event_time", "event_type"))


def products_seen_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every product, those most often in the same shopping sessions."""
    return analytics.products_seen_together(state.latest_state(common.lake_events(spark, data_dir)), k)
