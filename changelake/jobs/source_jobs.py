"""Jobs on the source side: CSV loads, snapshot changes, updates, publishing.

Each job takes ``(spark, data_dir)`` with the tables as ``{name}.parquet`` and
returns a DataFrame. ``event_lines`` holds raw export files one line per row,
``table_snapshots`` two full reads of the source table, ``price_updates``
requested row updates, ``change_envelopes`` captured change events, ``wal_changes``
and ``wal_transactions`` the source database's own log.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.frames import wall_clock_millis
from changelake.jobs import common
from changelake.operators import changes, loading, state, wal
from changelake.plans.ingest import LakePaths, ingest_increment
from changelake.plans.load import SourcePaths, load_event_files, load_event_files_batched, loaded_by_run, next_load_id, reset_source_table
from changelake.plans.publish import frame_changes, write_log
from changelake.schemas import PROGRESS_SCHEMA, SOURCE_COLUMNS
from changelake.session import new_run_dir
from changelake.sinks.files import stage
from changelake.sources.log import read_log_files
from changelake.sources.tables import spread

LISTED_TABLES = ["public.f_events"]
LOG_PARTITIONS = 6


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(common.table(spark, data_dir, "event_lines").select("file_name", "line_no", "line"))


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.table(spark, data_dir, "table_snapshots")


def _source_workspace(spark: SparkSession, data_dir: str, name: str) -> SourcePaths:
    """A fresh source-table workspace whose progress starts as ingest_progress."""
    paths = SourcePaths.under(new_run_dir(spark, name))
    progress = common.table(spark, data_dir, "ingest_progress").select(*[f.name for f in PROGRESS_SCHEMA.fields])
    progress.write.mode("append").parquet(paths.progress)
    return paths


def parse_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV data line parsed by position, with its load verdict."""
    parsed = loading.parse_lines(loading.data_lines(_lines(spark, data_dir)))
    return parsed.select("file_name", "line_no", "verdict", *[c for c in SOURCE_COLUMNS if c != "id"])


def event_file_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines per file and parse verdict."""
    return loading.verdict_summary(loading.parse_lines(loading.data_lines(_lines(spark, data_dir))))


def repeated_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that occur more than once across all files."""
    return loading.repeated_lines(_lines(spark, data_dir))


def load_event_files_job(spark: SparkSession, data_dir: str, first_id: int = 1) -> DataFrame:
    """Resumable load of the export files into the source table; the rows loaded."""
    paths = _source_workspace(spark, data_dir, "load-files")
    return load_event_files(spark, _lines(spark, data_dir), paths, first_id)


def load_event_files_batched_job(spark: SparkSession, data_dir: str, batch_size: int = 10_000, max_batches: int = 1) -> DataFrame:
    """The load in fixed-size batches, a few per run, until done; rows with run number."""
    paths = _source_workspace(spark, data_dir, "load-batched")
    first = next_load_id(spark, paths)
    load_event_files_batched(spark, _lines(spark, data_dir), paths, batch_size, max_batches)
    return loaded_by_run(spark, paths, first, max_batches)


def reset_source_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, then empty the source table and the file progress together."""
    paths = _source_workspace(spark, data_dir, "reset-source")
    load_event_files(spark, _lines(spark, data_dir), paths)
    return reset_source_table(spark, paths)


def capture_snapshot_changes(spark: SparkSession, data_dir: str, old: str = common.SNAPSHOT_OLD, new: str = common.SNAPSHOT_NEW) -> DataFrame:
    """Net changes between two reads of the source table."""
    snaps = _snapshots(spark, data_dir)
    return changes.capture_changes(changes.snapshot(snaps, old), changes.snapshot(snaps, new))


def snapshot_as_changes(spark: SparkSession, data_dir: str, taken_at: str = common.SNAPSHOT_NEW) -> DataFrame:
    """Every row of one read as a snapshot change record."""
    return changes.snapshot_as_changes(changes.snapshot(_snapshots(spark, data_dir), taken_at), taken_at)


def apply_changes_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the net changes onto the older read to rebuild the newer one."""
    snaps = _snapshots(spark, data_dir)
    old = changes.snapshot(snaps, common.SNAPSHOT_OLD)
    diff = changes.capture_changes(old, changes.snapshot(snaps, common.SNAPSHOT_NEW))
    return changes.apply_changes(old, diff)


def apply_price_updates(spark: SparkSession, data_dir: str, taken_at: str = common.SNAPSHOT_NEW) -> DataFrame:
    """Apply the requested price and event-type updates; write the table anew."""
    target = changes.snapshot(_snapshots(spark, data_dir), taken_at)
    updated = changes.apply_updates(target, common.table(spark, data_dir, "price_updates"))
    out = new_run_dir(spark, "price-updates") + "/source"
    updated.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*SOURCE_COLUMNS)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    """An exact-size seeded sample of the newer read's rows."""
    return changes.sample_exact(changes.snapshot(_snapshots(spark, data_dir), common.SNAPSHOT_NEW), n, seed)


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change envelopes of listed tables flattened to row images."""
    return changes.unwrap_envelopes(common.table(spark, data_dir, "change_envelopes"), LISTED_TABLES)


def _fields(spark: SparkSession, data_dir: str):
    return common.schema_fields(spark, data_dir, common.VALUE_SCHEMA_ID), common.schema_fields(spark, data_dir, common.KEY_SCHEMA_ID)


def publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes of the listed table as framed log messages (deletes not published)."""
    rows = changes.unwrap_envelopes(common.table(spark, data_dir, "change_envelopes"), LISTED_TABLES).where(F.col("op") != "d")
    value_fields, key_fields = _fields(spark, data_dir)
    return frame_changes(rows, value_fields, key_fields, common.TOPIC, keep=["lsn"])


def publish_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net changes between the two reads, published as framed messages on a log."""
    diff = capture_snapshot_changes(spark, data_dir).where(F.col("op") != "d")
    rows = diff.withColumn("ts_ms", wall_clock_millis(F.lit(common.SNAPSHOT_NEW).cast("timestamp_ntz")))
    value_fields, key_fields = _fields(spark, data_dir)
    root = new_run_dir(spark, "publish-diff")
    framed = stage(frame_changes(rows, value_fields, key_fields, common.TOPIC, keep=["id"]), root + "/messages")
    write_log(spark, framed, root + "/log", LOG_PARTITIONS, "id", "id")
    return framed


def source_lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids missing from the source or the lake's current state, or different."""
    source = changes.snapshot(_snapshots(spark, data_dir), common.SNAPSHOT_NEW)
    return changes.reconcile(source, state.latest_state(common.lake_events(spark, data_dir)))


def capture_every_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every committed change of the source table, from the database's own log."""
    return wal.committed_changes(common.table(spark, data_dir, "wal_changes"), common.table(spark, data_dir, "wal_transactions"))


def source_log_lag(spark: SparkSession, data_dir: str, threshold: int = 104_857_600) -> DataFrame:
    """Per transaction end, how much of the database's log open transactions hold back."""
    return wal.held_log(common.table(spark, data_dir, "wal_changes"), common.table(spark, data_dir, "wal_transactions"), threshold)


def replicate_source_table(spark: SparkSession, data_dir: str, taken_at: str = common.SNAPSHOT_OLD) -> DataFrame:
    """A full read of the source table and every change committed after it, in a new lake; the current rows there.

    The read covers all that was committed up to its moment, so changes are taken from the first later commit on, whenever
    they were written. Messages of the read come first on the log, and an id's changes follow in their order in one log
    partition, so the greatest offset is an id's newest version.
    """
    root = new_run_dir(spark, "replicate")
    paths = LakePaths.under(root, f"changelake.replica_{uuid.uuid4().hex[:10]}")
    read_ms = wall_clock_millis(F.lit(taken_at).cast("timestamp_ntz"))
    commits = common.table(spark, data_dir, "wal_transactions").where(F.unix_micros("ended_at") > read_ms * 1000)
    later = wal.committed_changes(common.table(spark, data_dir, "wal_changes"), commits)
    value_fields, key_fields = _fields(spark, data_dir)
    for name, rows, order in (("read", snapshot_as_changes(spark, data_dir, taken_at), "id"), ("changes", later, "lsn")):
        keep = list(dict.fromkeys(["id", order]))
        framed = stage(frame_changes(rows, value_fields, key_fields, common.TOPIC, keep=keep), f"{root}/messages-{name}")
        write_log(spark, framed, root + "/log", LOG_PARTITIONS, "id", order)
    ingest_increment(spark, read_log_files(spark, root + "/log"), common.contracts(spark, data_dir), paths)
    lake = spark.table(paths.table)
    newest = F.max_by(F.struct(*SOURCE_COLUMNS[1:], "op", "ts_ms"), "kafka_offset")
    current = lake.groupBy("id").agg(newest.alias("row"), F.count(F.lit(1)).alias("versions"))
    return current.where(F.col("row.op") != "d").select("id", "row.*", "versions")


def _publish_and_ingest(spark: SparkSession, data_dir: str, rows: DataFrame, paths: LakePaths, root: str) -> DataFrame:
    value_fields, key_fields = _fields(spark, data_dir)
    framed = stage(frame_changes(rows, value_fields, key_fields, common.TOPIC, keep=["id"]), root + "/messages")
    write_log(spark, framed, root + "/log", LOG_PARTITIONS, "id", "id")
    log = read_log_files(spark, root + "/log")
    ingest_increment(spark, log, common.contracts(spark, data_dir), paths)
    return spark.table(paths.table)


def snapshot_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial lake load from a full read, published as snapshot changes and ingested."""
    root = new_run_dir(spark, "snapshot-lake")
    paths = LakePaths.under(root, f"changelake.snapshot_{uuid.uuid4().hex[:10]}")
    rows = snapshot_as_changes(spark, data_dir)
    return _publish_and_ingest(spark, data_dir, rows, paths, root)


def event_files_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files loaded, captured as creates, published and ingested into an empty lake."""
    source = _source_workspace(spark, data_dir, "files-lake")
    loaded = load_event_files(spark, _lines(spark, data_dir), source, 1)
    root = source.table.rsplit("/", 1)[0]
    # The log written here is new, so its read positions start a progress table of their own.
    paths = LakePaths.under(root, f"changelake.files_{uuid.uuid4().hex[:10]}")
    created = loaded.select(F.lit("c").alias("op"), F.lit(int(time.time() * 1000)).cast("bigint").alias("ts_ms"), *SOURCE_COLUMNS)
    return _publish_and_ingest(spark, data_dir, created, paths, root)

