"""Streaming jobs over the log table, run until they have consumed it.

Each job takes ``(spark, data_dir)``, reads ``change_log`` as a stream of files,
runs with ``availableNow`` so it stops once everything present is processed,
and returns the table it maintained. Checkpoints live in the run's workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.jobs import common
from changelake.plans.ingest import POSITION
from changelake.plans.load import SourcePaths, read_source
from changelake.schemas import LAKE_COLUMNS, LAKE_SCHEMA, PROGRESS_SCHEMA
from changelake.session import folder_names, new_run_dir, path_exists
from changelake.sources.log import stream_log_files
from changelake.sources.tables import empty_frame
from changelake.streaming import current
from changelake.streaming import ingest as streams


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_log_files(spark, f"{data_dir.rstrip('/')}/change_log.parquet")


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log ingested as a stream into the lake; the rows the stream appended."""
    paths = common.seeded_workspace(spark, data_dir, "ingest-stream", None)
    q = streams.ingest_stream(spark, _log_stream(spark, data_dir), common.contracts(spark, data_dir), paths, paths.staging + "/_checkpoint")
    q.awaitTermination()
    streams.commit_streamed(spark, paths)
    increments = [f"{paths.staging}/{name}/increment" for name in folder_names(spark, paths.staging) if name.startswith("epoch-")]
    increments = [path for path in increments if path_exists(spark, path)]
    if not increments:
        return empty_frame(spark, LAKE_SCHEMA)
    return spark.read.schema(LAKE_SCHEMA).parquet(*increments).select(*LAKE_COLUMNS).dropDuplicates(POSITION)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row per id, maintained from the log stream."""
    root = new_run_dir(spark, "stream-state")
    q = streams.stream_latest_state(spark, _log_stream(spark, data_dir), common.contracts(spark, data_dir), root + "/state", root + "/_checkpoint")
    q.awaitTermination()
    return streams.state_table(root + "/state").read(spark).select(*LAKE_COLUMNS)


def stream_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict counts per minute of log append time, maintained from the stream."""
    root = new_run_dir(spark, "stream-verdicts")
    q = streams.stream_verdict_counts(spark, _log_stream(spark, data_dir), common.contracts(spark, data_dir), root + "/counts", root + "/_checkpoint")
    q.awaitTermination()
    return streams.verdict_table(root + "/counts").read(spark)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and price totals per event date and type, maintained from the stream."""
    root = new_run_dir(spark, "stream-daily")
    q = streams.stream_daily_summary(spark, _log_stream(spark, data_dir), common.contracts(spark, data_dir), root + "/daily", root + "/_checkpoint")
    q.awaitTermination()
    return streams.daily_table(root + "/daily").read(spark)


def stream_current_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and price total of the current state per event date and type, corrected from the stream."""
    root = new_run_dir(spark, "stream-current")
    q = current.stream_current_summary(spark, _log_stream(spark, data_dir), common.contracts(spark, data_dir), root + "/totals", root + "/_checkpoint")
    q.awaitTermination()
    return current.current_summary(spark, root + "/totals")


def stream_event_files_from(spark: SparkSession, folder: str, progress: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the CSV files in ``folder`` as a stream; the source table afterwards.

    ``progress`` seeds the loader's progress (files already partly loaded).
    """
    paths = SourcePaths.under(new_run_dir(spark, "stream-files"))
    progress.select(*[f.name for f in PROGRESS_SCHEMA.fields]).write.mode("append").parquet(paths.progress)
    q = streams.stream_event_files(spark, folder, paths, paths.staging + "/_checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return read_source(spark, paths)
