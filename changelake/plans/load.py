"""Resumable bulk load of CSV export lines into the source table.

A run skips each file's records up to its committed position, parses and judges
the rest, gives ok records consecutive ids in (file, line) order, writes them to
the source table, quarantines the others with file, line and reason, and then
commits per file the number of records consumed.

The source table is a folder of loads: each run (or batch) writes its rows to
``load=<batch id>`` with overwrite, where the batch id follows the committed
progress. A run that stopped before committing is therefore redone into the
same folder, so no record is loaded twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.frames import floor_div
from changelake.operators.loading import assign_ids, parse_lines, quarantined_lines, remaining_records, slice_batches, source_rows
from changelake.operators.sequence import number_rows
from changelake.schemas import CSV_QUARANTINE_SCHEMA, SOURCE_COLUMNS, SOURCE_SCHEMA
from changelake.plans.ingest import TOPIC
from changelake.session import folder_names, has_data_files, move_folder, place_files, place_folder
from changelake.sinks.files import commit_positions, stage, stage_by, stage_commits
from changelake.sources.tables import empty_frame, read_or_empty, read_progress

# Stands for the source table in its progress; its latest commit is the last reset.
WHOLE_TABLE = "*"


@dataclass(frozen=True)
class SourcePaths:
    """Where the source table, its quarantine, progress and staging live.

    ``topics`` names the logs whose positions stand in the same progress table; every other source there is a file.
    """

    table: str
    quarantine: str
    progress: str
    staging: str
    topics: tuple[str, ...] = (TOPIC,)

    @staticmethod
    def under(root: str, topics: tuple[str, ...] = (TOPIC,)) -> SourcePaths:
        root = root.rstrip("/")
        return SourcePaths(f"{root}/source", f"{root}/source_quarantine", f"{root}/source_progress", f"{root}/source_staging", topics)


def _load_number() -> Column:
    """The load that a row's file belongs to; files outside any load come first."""
    return F.coalesce(F.regexp_extract("_metadata.file_path", r"/load=([0-9]+)/", 1).try_cast("bigint"), F.lit(0))


def _rows_since_reset(spark: SparkSession, paths: SourcePaths) -> DataFrame:
    resets = read_progress(spark, paths.progress).where(F.col("source") == WHOLE_TABLE)
    last = resets.agg(F.max("batch_id")).first()[0]
    rows = read_or_empty(spark, paths.table, SOURCE_SCHEMA)
    return rows if last is None else rows.where(_load_number() > last)


def read_source(spark: SparkSession, paths: SourcePaths) -> DataFrame:
    """The source table: all loads since its last reset, ten columns."""
    if not has_data_files(spark, paths.table):
        return empty_frame(spark, SOURCE_SCHEMA)
    return _rows_since_reset(spark, paths).select(*SOURCE_COLUMNS)


def next_id(spark: SparkSession, paths: SourcePaths, first_id: int = 1) -> int:
    """One past the greatest id of the committed loads; a load that never committed is written again."""
    if not has_data_files(spark, paths.table):
        return int(first_id)
    rows = _rows_since_reset(spark, paths)
    top = rows.where(_load_number() < next_load_id(spark, paths)).agg(F.max("id")).first()[0]
    return int(top) + 1 if top is not None else int(first_id)


def file_progress(spark: SparkSession, paths: SourcePaths) -> DataFrame:
    return read_progress(spark, paths.progress).where(~F.col("source").isin(*paths.topics))


def next_load_id(spark: SparkSession, paths: SourcePaths) -> int:
    top = file_progress(spark, paths).agg(F.max("batch_id")).first()[0]
    return int(top or 0) + 1


def _write_load(rows: DataFrame, bad: DataFrame, paths: SourcePaths, load_id: int) -> DataFrame:
    folder = f"{paths.table}/load={load_id:08d}"
    rows.select(*SOURCE_COLUMNS).write.mode("overwrite").parquet(folder)
    bad.select(*[f.name for f in CSV_QUARANTINE_SCHEMA.fields]).write.mode("overwrite").parquet(
        f"{paths.quarantine}/load={load_id:08d}"
    )
    return rows.sparkSession.read.schema(SOURCE_SCHEMA).parquet(folder)


def _commit_files(spark: SparkSession, consumed: DataFrame, paths: SourcePaths, load_id: int) -> None:
    positions = consumed.groupBy(F.col("file_name").alias("source")).agg(F.max("record").alias("position"))
    commit_positions(positions.withColumn("partition", F.lit(0)), paths.progress, load_id)


def load_event_files(spark: SparkSession, lines: DataFrame, paths: SourcePaths, first_id: int | None = None) -> DataFrame:
    """One resumable load of every remaining record; returns the rows it loaded.

    Ids continue after the table's greatest id, or start at ``first_id`` when
    the table is empty (default 1); an explicit ``first_id`` always wins.
    """
    start = int(first_id) if first_id is not None else next_id(spark, paths)
    load_id = next_load_id(spark, paths)
    parsed = stage(parse_lines(remaining_records(lines, read_progress(spark, paths.progress))), f"{paths.staging}/load-{load_id:08d}")
    if parsed.isEmpty():
        return empty_frame(spark, SOURCE_SCHEMA)
    loaded = _write_load(source_rows(assign_ids(parsed, start)), quarantined_lines(parsed), paths, load_id)
    _commit_files(spark, parsed, paths, load_id)
    return loaded


def load_event_files_batched(
    spark: SparkSession,
    lines: DataFrame,
    paths: SourcePaths,
    batch_size: int = 10_000,
    max_batches: int = 1,
    first_id: int = 1,
) -> list[list[DataFrame]]:
    """Runs of at most ``max_batches`` batches of ``batch_size`` records each.

    Remaining records are parsed, numbered in (file, line) order, cut and written once. Batch b holds numbers
    (b-1)*batch_size+1 to b*batch_size, bad records included. Each batch then moves its rows into place and commits its
    files' positions before the next one starts, so a stop costs no more than one batch. Returns the
    loaded rows per run and batch.
    """
    first_load = next_load_id(spark, paths)
    name = f"run-{first_load:08d}-{uuid.uuid4().hex[:8]}"
    folder = f"{paths.staging}/{name}"
    parsed = stage(parse_lines(remaining_records(lines, read_progress(spark, paths.progress))), f"{folder}/parsed")
    cut = slice_batches(number_rows(parsed, "file_name", "line_no", "__n"), batch_size)
    placed = stage_by(assign_ids(cut, next_id(spark, paths, first_id)), f"{folder}/batches", "batch")
    last = int(placed.agg(F.max("batch")).first()[0] or 0)
    if not last:
        return []
    stage_by(source_rows(placed, ["batch"]), f"{folder}/rows", "batch")
    stage_by(quarantined_lines(placed, ["batch"]), f"{folder}/bad", "batch")
    positions = placed.groupBy("batch", F.col("file_name").alias("source")).agg(F.max("record").alias("position"))
    stage_commits(positions.withColumn("partition", F.lit(0)), f"{folder}/progress", F.col("batch") + (first_load - 1))
    unfinished = {f"{kind}/{load}" for kind in (paths.table, paths.quarantine) for load in folder_names(spark, kind)}
    runs: list[list[DataFrame]] = []
    for batch in range(1, last + 1):
        load = f"load={first_load + batch - 1:08d}"
        for part, kind in (("rows", paths.table), ("bad", paths.quarantine)):
            if f"{kind}/{load}" in unfinished:  # left by a load that stopped before its commit
                move_folder(spark, f"{kind}/{load}", f"{kind}_retired/{name}/{load}")
            place_folder(spark, f"{folder}/{part}/batch={batch}", f"{kind}/{load}")
        place_files(spark, f"{folder}/progress/batch={batch}", paths.progress, f"{name}-{batch:08d}")
        if (batch - 1) % max_batches == 0:
            runs.append([])
        runs[-1].append(spark.read.schema(SOURCE_SCHEMA).parquet(f"{paths.table}/{load}"))
    return runs


def loaded_by_run(spark: SparkSession, paths: SourcePaths, first_load: int, max_batches: int) -> DataFrame:
    """The rows of all batches from load ``first_load`` on, with ``run_no``, the number of their run from 1."""
    run = (floor_div(_load_number() - first_load, max_batches) + 1).cast("bigint").alias("run_no")
    if not has_data_files(spark, paths.table):
        return empty_frame(spark, SOURCE_SCHEMA).withColumn("run_no", F.lit(0).cast("bigint"))
    return read_or_empty(spark, paths.table, SOURCE_SCHEMA).select(*SOURCE_COLUMNS, run).where(F.col("run_no") > 0)


def reset_source_table(spark: SparkSession, paths: SourcePaths) -> DataFrame:
    """Empty the source table and restart every file's progress, together.

    One commit, written as one file, does both: it puts every file's position at 0 and marks the table as reset, and
    readers and loads ignore rows of earlier loads from then on. So a stop before it changes nothing, and one after it leaves
    only files that nobody reads. Those move to a folder beside the table, for their owner to remove. Log progress is untouched.
    """
    reset = next_load_id(spark, paths)
    sources = file_progress(spark, paths).select("source").union(spark.range(1).select(F.lit(WHOLE_TABLE))).distinct()
    commit_positions(sources.withColumns({"partition": F.lit(0), "position": F.lit(0)}).coalesce(1), paths.progress, reset)
    for load in folder_names(spark, paths.table):
        move_folder(spark, f"{paths.table}/{load}", f"{paths.table}_retired/{reset:08d}/{load}")
    return read_source(spark, paths)
