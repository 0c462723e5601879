"""Jobs over the change log: validation, decoding, quarantine, audits and ingest.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``{name}.parquet``, and returns a DataFrame. Jobs that write do so in a fresh
workspace under the session's checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.frames import frame_schema_id
from changelake.jobs import common
from changelake.operators import audit, offsets, state
from changelake.operators.encode import encode_frames, lake_rows_as_records
from changelake.operators.validate import classify, dead_letter_rows, flatten_events, reject_by_contract, tag_frames, verdict_counts
from changelake.plans.ingest import IngestStopped, appended_by_run, ingest_increment, ingest_until_caught_up, store_run_counts
from changelake.plans.maintain import expire_dates, repair_from_log
from changelake.schemas import LAKE_COLUMNS
from changelake.sinks.files import append_partitioned, append_quarantine, stage
from changelake.session import remove_own_folder
from changelake.sources.tables import read_lake, read_open_quarantine, read_quarantine


def split_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log message with its frame's schema id, payload bytes and position."""
    return tag_frames(common.log(spark, data_dir))


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log message's schema id and validation verdict."""
    return common.classified(spark, data_dir, decode=False, keep=["partition", "offset"])


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per verdict over the whole log, in one pass."""
    return verdict_counts(common.classified(spark, data_dir, decode=False, keep=[]))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every failing message once per position; return the quarantine."""
    paths = common.workspace(spark, "dead-letters")
    rejects = dead_letter_rows(common.classified(spark, data_dir, decode=False))
    fresh = rejects.join(read_quarantine(spark, paths.quarantine).select("kafka_partition", "kafka_offset"), ["kafka_partition", "kafka_offset"], "left_anti")
    append_quarantine(fresh, paths.quarantine)
    return read_quarantine(spark, paths.quarantine)


def decode_accepted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted message as a flat lake row with position and event date."""
    return flatten_events(common.classified(spark, data_dir))


def decode_multiple_contracts(spark: SparkSession, data_dir: str, accepted_ids: tuple[int, ...] = (7, 8)) -> DataFrame:
    """Decode under several accepted schemas at once; fields combine by name."""
    return flatten_events(common.classified(spark, data_dir, list(accepted_ids)), extra_fields=["channel"])


def encode_lake_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows encoded back into framed key and value messages under schema 7."""
    rows = lake_rows_as_records(state.distinct_positions(common.lake_events(spark, data_dir)))
    value_fields = common.schema_fields(spark, data_dir, common.VALUE_SCHEMA_ID)
    key_fields = common.schema_fields(spark, data_dir, common.KEY_SCHEMA_ID)
    framed = encode_frames(rows, value_fields, common.VALUE_SCHEMA_ID, key_fields, common.KEY_SCHEMA_ID)
    return framed.select("kafka_partition", "kafka_offset", "key", "value")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per partition, verdict and schema id, with their offset span."""
    rejects = reject_by_contract(common.classified(spark, data_dir, decode=False, keep=["partition", "offset"]))
    return audit.quarantine_summary(rejects.withColumnsRenamed({"partition": "kafka_partition", "offset": "kafka_offset"}))


def schema_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per schema id and log partition, with their share of the partition."""
    return audit.schema_usage(common.log(spark, data_dir).withColumn("schema_id", frame_schema_id("value")))


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, bytes, offsets and share per log partition."""
    return audit.partition_skew(common.log(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ids with the most log messages."""
    return audit.hot_keys(common.log(spark, data_dir), k)


def capture_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, delay from capture to log append of accepted messages."""
    ok = common.classified(spark, data_dir, decode=["__ts_ms"], keep=["partition", "timestamp"]).where(F.col("verdict") == "ok")
    return audit.capture_latency(ok)


def lake_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition, accepted messages versus positions stored in the lake."""
    classified = common.classified(spark, data_dir, decode=False, keep=["partition", "offset"])
    return audit.lake_log_reconciliation(common.table(spark, data_dir, "change_log"), classified, common.lake_events(spark, data_dir))


def consumer_lag_report(spark: SparkSession, data_dir: str, threshold: int = 104_857_600) -> DataFrame:
    """Per log partition, unread messages and bytes above a byte threshold."""
    lower = offsets.resume_points(common.table(spark, data_dir, "ingest_progress"), common.TOPIC)
    return offsets.consumer_lag(common.log(spark, data_dir), lower, threshold)


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One restartable ingest pass from the log into the lake; the rows it appended."""
    paths = common.seeded_workspace(spark, data_dir, "ingest", "changelake.lake_" + _suffix())
    run = ingest_increment(spark, common.log(spark, data_dir), common.contracts(spark, data_dir), paths)
    return run.appended


def expire_lake_dates(spark: SparkSession, data_dir: str, cutoff: str = "2024-03-05") -> DataFrame:
    """Old event dates removed from the lake, then one ingest, which must not bring their rows back; the lake's rows."""
    paths = common.seeded_workspace(spark, data_dir, "expired-lake", "changelake.lake_" + _suffix())
    # This job made the lake, so it also removes the expired files.
    remove_own_folder(spark, expire_dates(spark, paths.lake, cutoff, paths.table))
    ingest_increment(spark, common.log(spark, data_dir), common.contracts(spark, data_dir), paths)
    return spark.table(paths.table).select(*LAKE_COLUMNS)


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest stopped after its lake append, then run again; both runs' appends."""
    paths = common.seeded_workspace(spark, data_dir, "ingest-restart", "changelake.lake_" + _suffix())
    log, contracts = common.log(spark, data_dir), common.contracts(spark, data_dir)
    try:
        first = ingest_increment(spark, log, contracts, paths, stop_after="append").appended  # nothing to read, no stop
    except IngestStopped as stop:
        first = stop.appended
    second = ingest_increment(spark, log, contracts, paths)
    return first.unionByName(second.appended)


def ingest_until_caught_up_job(spark: SparkSession, data_dir: str, limit: int = 10_000) -> DataFrame:
    """Bounded ingest runs until caught up; every appended row with its run number."""
    paths = common.seeded_workspace(spark, data_dir, "ingest-bounded", "changelake.lake_" + _suffix())
    runs = ingest_until_caught_up(spark, common.log(spark, data_dir), common.contracts(spark, data_dir), paths, limit)
    return appended_by_run(spark, runs)


def ingest_metrics(spark: SparkSession, data_dir: str, limit: int = 10_000) -> DataFrame:
    """Per bounded ingest run: messages read, appended, quarantined and skipped as already stored.

    Each run's staging is released once its counts are stored; its progress is committed by then.
    """
    paths = common.seeded_workspace(spark, data_dir, "ingest-metrics")
    runs = ingest_until_caught_up(spark, common.log(spark, data_dir), common.contracts(spark, data_dir), paths, limit)
    counts = store_run_counts(spark, paths)
    for run in runs:
        remove_own_folder(spark, run.staging)
    return counts.withColumn("run_no", F.row_number().over(Window.orderBy("batch_id")).cast("bigint")).select(
        "run_no", "messages_read", "appended", "quarantined", "already_stored"
    )


def rebuild_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole lake from the log into a new table, ignoring progress."""
    paths = common.workspace(spark, "rebuild", "changelake.rebuilt_" + _suffix())
    ingest_increment(spark, common.log(spark, data_dir), common.contracts(spark, data_dir), paths, ignore_progress=True)
    return spark.table(paths.table)


def repair_lake_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole lake after missing, wrong and repeated rows were put right from what the log still holds."""
    paths = common.seeded_workspace(spark, data_dir, "repair-lake", "changelake.repaired_" + _suffix())
    read = stage(classify(common.log(spark, data_dir), common.contracts(spark, data_dir)), f"{paths.staging}/classified")
    repair_from_log(spark, flatten_events(read), read, paths.lake, paths.table)
    remove_own_folder(spark, f"{paths.staging}/classified")
    return spark.table(paths.table)


def merge_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new ingest increment into the current-state table."""
    paths = common.seeded_workspace(spark, data_dir, "merge-state", "changelake.lake_" + _suffix())
    before = state.latest_versions(read_lake(spark, paths.lake))
    before_path = paths.staging + "/state-before"
    before.write.mode("overwrite").parquet(before_path)
    run = ingest_increment(spark, common.log(spark, data_dir), common.contracts(spark, data_dir), paths)
    merged = state.merge_state(spark.read.parquet(before_path), run.appended)
    current = merged.where(~state.is_delete())
    state_path = paths.staging + "/current-state"
    current.write.mode("overwrite").parquet(state_path)
    return spark.read.parquet(state_path).select(*LAKE_COLUMNS)


def reprocess_dead_letters(spark: SparkSession, data_dir: str, accepted_ids: tuple[int, ...] = (7, 8)) -> DataFrame:
    """Decode quarantined messages that pass once a newer contract is accepted.

    Their lake rows keep the newer contract's field, and the quarantine no longer counts them as open.
    """
    paths = common.workspace(spark, "reprocess")
    first = dead_letter_rows(common.classified(spark, data_dir, [common.VALUE_SCHEMA_ID], decode=False))
    append_quarantine(first, paths.quarantine)
    quarantined = read_open_quarantine(spark, paths.quarantine)
    as_log = quarantined.select(
        "key", "value", "topic", F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset")
    )
    again = classify(as_log, common.contracts(spark, data_dir, list(accepted_ids)))
    recovered = flatten_events(again, extra_fields=["channel"])
    lake = read_lake(spark, paths.lake)
    fresh = recovered.join(lake.select("kafka_partition", "kafka_offset"), ["kafka_partition", "kafka_offset"], "left_anti")
    staged_path = paths.staging + "/recovered"
    fresh.write.mode("overwrite").parquet(staged_path)
    recovered_rows = spark.read.parquet(staged_path)
    append_partitioned(recovered_rows, paths.lake)
    resolved = recovered_rows.select("kafka_partition", "kafka_offset")
    resolved.write.mode("append").parquet(paths.quarantine + "_resolved")
    return recovered_rows


def _suffix() -> str:
    import uuid

    return uuid.uuid4().hex[:10]

