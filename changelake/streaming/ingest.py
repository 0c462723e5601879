"""Structured Streaming jobs over the change log and over arriving CSV files.

``foreachBatch`` gives at-least-once delivery of each micro-batch; every sink
here is idempotent under a replayed micro-batch:

* the lake ingest reuses the batch plan, whose anti-joins on log position skip
  what an earlier attempt already appended;
* state and report tables have one version per epoch, built from the last complete
  version before it and the micro-batch's changes staged on shared storage, so a
  replay gives the same version and a lost executor re-reads files instead of
  recomputing stateful output (see ``changelake.streaming.tables``);
* the CSV load skips records up to each file's committed position.

Stateful steps (latest version per id, counts per window or per day) are
Structured Streaming aggregations, kept in the checkpointed state store. Late
data is never dropped: no watermark is set, so every window and day stays
updatable, and the state grows with the number of distinct groups.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changelake.functions.frames import exact_price
from changelake.operators.offsets import progress_positions, resume_points, unread
from changelake.operators.state import is_delete
from changelake.operators.validate import Contracts, classify, flatten_events
from changelake.plans.ingest import TOPIC, LakePaths, load_classified, next_batch_id
from changelake.plans.load import SourcePaths, load_event_files
from changelake.schemas import LAKE_COLUMNS, LAKE_SCHEMA, PROGRESS_SCHEMA
from changelake.session import path_exists
from changelake.sinks.files import commit_positions, commit_progress
from changelake.sources.csv import number_lines, split_lines
from changelake.sources.tables import read_progress
from changelake.streaming.tables import KeyedTable

VERDICT_COUNTS = StructType().add("window_start", "timestamp").add("verdict", "string").add("messages", "long")
DAILY_TOTALS = StructType().add("date", "date").add("event_type", "string").add("changes", "long").add("price_total", "decimal(20,2)")


def start_query(df: DataFrame, checkpoint: str, fn: Callable, trigger: dict | None, output_mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def ingest_stream(
    spark: SparkSession,
    log_stream: DataFrame,
    contracts: Contracts,
    paths: LakePaths,
    checkpoint: str,
    source: str = TOPIC,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest the log as a stream, one micro-batch at a time, into the lake.

    The stream starts at the resume points committed when its ``checkpoint`` was new; each
    micro-batch runs the batch ingest's validate, quarantine, append and register
    steps. Restart it with the same ``checkpoint`` after a stop. Files may arrive in
    any order of offsets, so a micro-batch commits no progress: once the stream has
    ended, ``commit_streamed`` commits what it read.
    """
    started = f"{paths.staging}/start-{checkpoint.rstrip('/').rpartition('/')[2].strip('_')}"
    if not path_exists(spark, f"{started}/_SUCCESS"):
        points = progress_positions(read_progress(spark, paths.progress).where(F.col("source") == source))
        points.write.mode("overwrite").parquet(started)
    lower = resume_points(spark.read.schema(PROGRESS_SCHEMA).parquet(started), source)
    stream = unread(log_stream, lower)

    def each(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        run_dir = f"{paths.staging}/epoch-{epoch:010d}-{uuid.uuid4().hex[:8]}"
        classified = classify(batch, contracts)
        _, _, next_pos, _, n = load_classified(session, classified, paths, run_dir)
        if n:
            commit_progress(session, _streamed(paths), [(source, p, pos) for p, pos in sorted(next_pos.items())], epoch)

    return start_query(stream, checkpoint, each, trigger)


def _streamed(paths: LakePaths) -> str:
    return f"{paths.staging}/streamed"


def commit_streamed(spark: SparkSession, paths: LakePaths, source: str = TOPIC) -> None:
    """Commit the positions that a stream reached, after it has read all that was there."""
    read = read_progress(spark, _streamed(paths)).where(F.col("source") == source)
    reached = read.groupBy("source", "partition").agg(F.max("position").alias("position"))
    commit_positions(reached, paths.progress, next_batch_id(spark, paths.progress, source))


#: Ids in one range of the table of current rows.
ID_RANGE = 1 << 20


def state_table(path: str, id_range: int = ID_RANGE) -> KeyedTable:
    """The table of current rows under ``path``. New ids follow each other, so a micro-batch touches few ranges of them."""
    return KeyedTable(path, LAKE_SCHEMA, ["id"], F.floor(F.col("id") / id_range))


def verdict_table(path: str) -> KeyedTable:
    """The table of verdict counts under ``path``, by day."""
    return KeyedTable(path, VERDICT_COUNTS, ["window_start", "verdict"], F.floor(F.unix_seconds("window_start") / 86_400))


def daily_table(path: str) -> KeyedTable:
    """The table of daily totals under ``path``, by stretches of 64 days."""
    return KeyedTable(path, DAILY_TOTALS, ["date", "event_type"], F.floor(F.unix_date("date") / 64))


def stream_latest_state(
    spark: SparkSession,
    log_stream: DataFrame,
    contracts: Contracts,
    state_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    id_range: int = ID_RANGE,
) -> StreamingQuery:
    """Keep the current row per id as an upserted table, from the log stream.

    A streaming aggregation keeps, per id, the version with the greatest
    offset (deletes included) in the state store; each micro-batch emits the
    ids it changed, which replace their rows in the table, and ids whose newest
    version is a delete leave it. Only the ranges of ids that it touches are rewritten
    (``id_range``, the same at every start); read the table with ``state_table``.
    """
    rows = flatten_events(classify(log_stream, contracts, keep=["partition", "offset"]))
    latest = rows.groupBy("id").agg(F.max_by(F.struct(*LAKE_COLUMNS), F.col("kafka_offset")).alias("__row"))
    changed = latest.select("__row.*")

    table = state_table(state_dir, id_range)

    def each(batch: DataFrame, epoch: int) -> None:
        table.upsert(batch, epoch, keep=~is_delete())

    return start_query(changed, checkpoint, each, trigger, output_mode="update")


def stream_verdict_counts(
    spark: SparkSession, log_stream: DataFrame, contracts: Contracts, table_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Messages per verdict and one-minute window of log append time, kept current."""
    verdicts = classify(log_stream, contracts, decode=False, keep=["timestamp"])
    counts = verdicts.groupBy(F.window("timestamp", "1 minute").alias("w"), "verdict").agg(F.count(F.lit(1)).alias("messages"))
    out = counts.select(F.col("w.start").alias("window_start"), "verdict", "messages")
    return start_query(out, checkpoint, verdict_table(table_dir).upsert, trigger, output_mode="update")


def stream_daily_summary(
    spark: SparkSession, log_stream: DataFrame, contracts: Contracts, table_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Changes and exact price total per event date and event type, kept current."""
    rows = flatten_events(classify(log_stream, contracts, ["event_time", "event_type", "price"], keep=["partition", "offset"]))
    agg = rows.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias("changes"), F.sum(exact_price("price")).cast("decimal(20,2)").alias("price_total")
    )
    return start_query(agg, checkpoint, daily_table(table_dir).upsert, trigger, output_mode="update")


def csv_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of arriving CSV files with the splits that they come from."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return split_lines(reader, folder)


def stream_event_files(
    spark: SparkSession,
    folder: str,
    paths: SourcePaths,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Load CSV export files into the source table as they arrive.

    Large files are read in splits by several tasks. Each micro-batch is loaded exactly like the bulk load: records before a
    file's committed position are skipped, ok records get the next ids in
    (file, line) order, bad ones are quarantined, and progress is committed per
    file. Files are expected to arrive in file-name order.
    """
    files = csv_file_stream(spark, folder, max_files_per_trigger)

    def each(batch: DataFrame, epoch: int) -> None:
        lines = number_lines(batch, f"{paths.staging}/lines-{epoch:010d}-{uuid.uuid4().hex[:8]}")
        load_event_files(batch.sparkSession, lines, paths)

    return start_query(files, checkpoint, each, trigger)
