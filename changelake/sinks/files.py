"""Writers: the date-partitioned lake, the quarantine, progress commits, staging.

All writes go to shared storage by path. Appends that must not repeat a
position are guarded by an anti-join against what is already stored (see
``changelake.plans.ingest``); these writers only place the files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.schemas import LAKE_COLUMNS, PROGRESS_SCHEMA, QUARANTINE_COLUMNS
from changelake.sources.tables import literal_rows


def append_partitioned(df: DataFrame, path: str, column: str = "date") -> None:
    """Append rows under one folder per ``column`` value (null in the default folder).

    The rebalance hint shuffles by the partition value so each task writes few
    folders, and lets adaptive execution split a value that holds most rows.
    """
    df.hint("rebalance", column).write.mode("append").partitionBy(column).parquet(path)


def append_lake(df: DataFrame, path: str) -> None:
    append_partitioned(df.select(*LAKE_COLUMNS), path)


def append_quarantine(df: DataFrame, path: str) -> None:
    df.select(*QUARANTINE_COLUMNS).write.mode("append").parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` once under ``path`` and return it read back.

    This cuts the lineage: later steps read the files instead of recomputing the
    source, and a lost executor re-reads them from shared storage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_by(df: DataFrame, path: str, *columns: str) -> DataFrame:
    """``stage`` with a folder for each value of ``columns``, so that later steps can move each part into place."""
    df.hint("rebalance", *columns).write.partitionBy(*columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_commits(positions: DataFrame, path: str, batch_id: Column) -> None:
    """Write the commits of many batches under ``path``, one file in a folder ``batch=<batch>`` for each, to be moved into the progress.

    ``positions`` holds source, partition, position and batch. A single file makes each commit take effect at once;
    its ``committed_at`` is when it was written here.
    """
    rows = positions.withColumns({"batch_id": batch_id, "committed_at": F.current_timestamp()})
    fields = [F.col(f.name).cast(f.dataType) for f in PROGRESS_SCHEMA.fields]
    rows.select(*fields, "batch").repartition("batch").write.partitionBy("batch").parquet(path)


def commit_positions(positions: DataFrame, path: str, batch_id: int) -> None:
    """Append one commit row for each row of ``positions`` (source, partition, position)."""
    rows = positions.withColumns({"batch_id": F.lit(int(batch_id)), "committed_at": F.current_timestamp()})
    rows.select(*[F.col(f.name).cast(f.dataType) for f in PROGRESS_SCHEMA.fields]).write.mode("append").parquet(path)


def commit_progress(spark: SparkSession, path: str, source_positions: list[tuple[str, int, int]], batch_id: int) -> None:
    """Append one commit row per (source, partition, next position)."""
    if not source_positions:
        return
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(s, int(p), int(pos), int(batch_id), now) for s, p, pos in source_positions]
    literal_rows(spark, rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(path)
