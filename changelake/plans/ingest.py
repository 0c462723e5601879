"""Restartable ingest from a change log into a date-partitioned lake.

One run:

1. Resume: the committed next position of every log partition (partitions with
   no commit start at their first message).
2. Read everything from there (optionally at most ``limit_per_partition`` per
   partition), classify and decode it once, and stage the result on shared
   storage, so no later step reads the log again.
3. Anti-join accepted rows on their log position against the lake, read by path
   (so unregistered dates count) and narrowed to the batch's dates and offset
   range; the same for rejected messages against the quarantine. Positions of
   rows that a retention period has removed count as stored.
4. Append the rejects to the quarantine and the new rows to the lake.
5. Register the dates the batch touched, the null date included.
6. Commit progress for every message read, last.

A stop anywhere leaves a state from which the next run appends nothing twice:
progress only moves after both appends, and the anti-joins skip whatever an
earlier, interrupted run already wrote. One writer at a time per lake.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.functions.frames import floor_div
from changelake.operators.catalog import ensure_database, ensure_lake_table, register_dates
from changelake.operators.offsets import offset_window, progress_positions, unread
from changelake.operators.sequence import number_rows
from changelake.operators.validate import Contracts, classify, dead_letter_rows, flatten_events
from changelake.plans.maintain import finish_compaction, without_expired
from changelake.schemas import LAKE_COLUMNS, LAKE_SCHEMA, QUARANTINE_COLUMNS, QUARANTINE_SCHEMA
from changelake.session import folder_names, path_exists, place_files, place_folder, remove_own_folder
from changelake.sinks.files import append_lake, append_quarantine, commit_progress, stage, stage_by, stage_commits
from changelake.sources.tables import empty_frame, read_lake, read_or_empty, read_progress, read_quarantine

TOPIC = "cdc.public.f_events"
POSITION = ["kafka_partition", "kafka_offset"]
# Offsets of a log partition that one task numbers, when the log is cut into runs.
NUMBERED_TOGETHER = 1 << 16


class IngestStopped(RuntimeError):
    """Raised when a run is told to stop at a step, to rehearse recovery.

    ``appended`` holds the rows the run had appended to the lake before stopping.
    """

    def __init__(self, message: str, appended: DataFrame | None = None):
        super().__init__(message)
        self.appended = appended


@dataclass(frozen=True)
class LakePaths:
    """Where one lake keeps its files. ``table`` is ``db.table`` to register, if any."""

    lake: str
    quarantine: str
    progress: str
    staging: str
    table: str | None = None

    @staticmethod
    def under(root: str, table: str | None = None) -> LakePaths:
        root = root.rstrip("/")
        return LakePaths(f"{root}/lake", f"{root}/quarantine", f"{root}/progress", f"{root}/staging", table)


@dataclass
class IngestRun:
    """What one run read and wrote."""

    batch_id: int
    messages_read: int
    appended: DataFrame
    dead_letters: DataFrame
    next_positions: dict[int, int] = field(default_factory=dict)
    dates: list = field(default_factory=list)
    staging: str | None = None


def next_batch_id(spark: SparkSession, progress_path: str, source: str, progress: DataFrame | None = None) -> int:
    progress = progress if progress is not None else read_progress(spark, progress_path)
    row = progress.where(F.col("source") == source).agg(F.max("batch_id")).first()
    return int(row[0] or 0) + 1


def resume_points_and_batch(progress: DataFrame, source: str) -> dict[int, tuple[int, int]]:
    """(latest batch id, next position) per partition of ``source``, in one small collect."""
    rows = (
        progress_positions(progress.where(F.col("source") == source))
        .select("partition", "batch_id", "position")
        .collect()
    )
    return {int(r["partition"]): (int(r["batch_id"]), int(r["position"])) for r in rows}


def cutoffs(batch: DataFrame, limit: int) -> dict[int, int]:
    """Exclusive upper offset per partition that keeps the first ``limit`` messages.

    ``row_number() <= limit`` lets Spark cut each partition's rows to ``limit``
    inside every task before the shuffle, so only the positions near the front
    of each partition move.
    """
    w = Window.partitionBy("partition").orderBy("offset")
    first = batch.select("partition", "offset").withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= limit)
    rows = first.groupBy("partition").agg(F.max("offset").alias("__m")).collect()
    return {int(r["partition"]): int(r["__m"]) + 1 for r in rows}


def _date_filter(dates: list) -> F.Column:
    known = [d for d in dates if d is not None]
    cond = F.col("date").isin(*[F.expr(f"DATE'{d}'") for d in known]) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col("date").isNull()
    return cond


def not_yet_stored(rows: DataFrame, stored: DataFrame, lo: dict[int, int], hi: dict[int, int], dates: list | None = None) -> DataFrame:
    """``rows`` whose log position is not among ``stored``'s.

    ``stored`` is narrowed first to the batch's partitions and offset range (and
    dates, for the lake), which Parquet statistics and partition pruning use.
    """
    near = stored.where(offset_window(lo, hi, "kafka_partition", "kafka_offset", others=False))
    if dates is not None:
        near = near.where(_date_filter(dates))
    return rows.join(near.select(*POSITION).distinct(), POSITION, "left_anti")


def _declare(spark: SparkSession, paths: LakePaths) -> str | None:
    """The lake's table, declared if it is absent, so that it can be queried before anything is loaded."""
    if not paths.table:
        return None
    db, _, name = paths.table.partition(".")
    ensure_database(spark, db)
    return ensure_lake_table(spark, db, name, paths.lake)


def load_classified(
    spark: SparkSession,
    classified: DataFrame,
    paths: LakePaths,
    run_dir: str,
    extra_fields: list[str] | None = None,
    stop_after: str | None = None,
) -> tuple[DataFrame, DataFrame, dict[int, int], list, int]:
    """Steps 2 to 5 for a classified batch; returns what was appended and read.

    Returns (appended rows, dead letters, next position per partition, dates,
    messages read). Progress is not committed here.
    """
    staged = stage(classified, f"{run_dir}/classified")
    flat = flatten_events(staged, extra_fields)
    table = _declare(spark, paths)
    # Both results are small: one row for each log partition, and the calendar days of the batch. Dates travel as
    # text, because Python has none after the year 9999.
    spans = staged.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count(F.lit(1)).alias("n")).collect()
    if not spans:
        return empty_frame(spark, LAKE_SCHEMA), empty_frame(spark, QUARANTINE_SCHEMA), {}, [], 0
    read_count = sum(r["n"] for r in spans)
    lo, hi = {r["partition"]: r["lo"] for r in spans}, {r["partition"]: r["hi"] + 1 for r in spans}
    days = flat.select(F.col("date").cast("string").alias("date")).distinct()
    dates = sorted((r["date"] for r in days.collect()), key=lambda d: (d is None, d or ""))
    lake = read_lake(spark, paths.lake)
    new_rows = without_expired(not_yet_stored(flat, lake, lo, hi, dates), paths.lake)
    out_cols = LAKE_COLUMNS + list(extra_fields or [])
    increment = stage(new_rows.select(*out_cols), f"{run_dir}/increment")
    # The anti-join is planned against the quarantine as it stands before this
    # append, so rejects can be appended straight from it.
    quarantine = read_quarantine(spark, paths.quarantine)
    append_quarantine(not_yet_stored(dead_letter_rows(staged), quarantine, lo, hi), paths.quarantine)
    dead = read_quarantine(spark, paths.quarantine).where(offset_window(lo, hi, "kafka_partition", "kafka_offset", others=False))
    if stop_after == "quarantine":
        raise IngestStopped("stopped after the quarantine append", increment.limit(0))
    append_lake(increment, paths.lake)
    if stop_after == "append":
        raise IngestStopped("stopped after the lake append", increment)
    if table:
        register_dates(spark, table, dates)
    if stop_after == "register":
        raise IngestStopped("stopped after registering partitions", increment)
    return increment, dead, hi, dates, read_count


def ingest_increment(
    spark: SparkSession,
    log: DataFrame,
    contracts: Contracts,
    paths: LakePaths,
    source: str = TOPIC,
    *,
    ignore_progress: bool = False,
    limit_per_partition: int | None = None,
    stop_after: str | None = None,
) -> IngestRun:
    """One restartable pass from ``log`` to the lake; see the module docstring.

    ``ignore_progress`` reads the whole log (a rebuild). ``stop_after`` names a
    step (``quarantine``, ``append``, ``register``) after which the run raises
    ``IngestStopped``, to rehearse recovery.
    """
    finish_compaction(spark, paths.lake)
    committed = resume_points_and_batch(read_progress(spark, paths.progress), source)
    lower = {} if ignore_progress else {p: pos for p, (_, pos) in committed.items()}
    batch_id = max([b for b, _ in committed.values()], default=0) + 1
    batch = unread(log, lower)
    if limit_per_partition:
        upper = cutoffs(batch, limit_per_partition)
        if not upper:
            batch = batch.limit(0)
        else:
            batch = unread(log, lower, upper).where(F.col("partition").isin(list(upper)))
    run_dir = _run_dir(paths, batch_id, uuid.uuid4().hex[:8])
    classified = classify(batch, contracts)
    increment, dead, next_pos, dates, n = load_classified(spark, classified, paths, run_dir, stop_after=stop_after)
    if n:
        commit_progress(spark, paths.progress, [(source, p, pos) for p, pos in sorted(next_pos.items())], batch_id)
    return IngestRun(batch_id, n, increment, dead, next_pos, dates, run_dir)


def ingest_until_caught_up(
    spark: SparkSession,
    log: DataFrame,
    contracts: Contracts,
    paths: LakePaths,
    limit: int = 10_000,
    source: str = TOPIC,
) -> list[IngestRun]:
    """Bounded runs of at most ``limit`` messages per partition until nothing is left to read.

    What is unread is cut into runs, classified, decoded and compared with the lake once. The runs then take effect
    one after the other, each by moving its own files, and each commits its progress before the next one starts.
    """
    runs: list[IngestRun] = []
    while found := _bounded_runs(spark, log, contracts, paths, limit, source):
        runs += found
    return runs


def _bounded_runs(spark: SparkSession, log: DataFrame, contracts: Contracts, paths: LakePaths, limit: int, source: str) -> list[IngestRun]:
    """The runs over all messages that are unread now. A stop loses at most the run it falls into, which the next call repeats."""
    finish_compaction(spark, paths.lake)
    committed = resume_points_and_batch(read_progress(spark, paths.progress), source)
    first = max([b for b, _ in committed.values()], default=0) + 1
    name = uuid.uuid4().hex[:8]
    prepared = f"{paths.staging}/runs-{first:08d}-{name}"
    numbered = number_rows(unread(log, {p: pos for p, (_, pos) in committed.items()}), "partition", "offset", "__n", 0, within_group=True, bucket=NUMBERED_TOGETHER)
    cut = numbered.withColumn("batch", floor_div(F.col("__n"), limit) + first).drop("__n")
    staged = stage_by(classify(cut, contracts), f"{prepared}/classified", "batch")
    # One row for each run and log partition, and one for each run with its calendar days.
    spans = staged.groupBy("batch", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"), F.count(F.lit(1)).alias("n")).collect()
    table = _declare(spark, paths)
    if not spans:
        remove_own_folder(spark, prepared)
        return []
    lo, hi = {}, {}
    for r in spans:
        lo[r["partition"]] = min(r["lo"], lo.get(r["partition"], r["lo"]))
        hi[r["partition"]] = max(r["hi"] + 1, hi.get(r["partition"], 0))
    flat = flatten_events(staged, ["batch"])
    days = flat.groupBy("batch").agg(F.collect_set(F.coalesce(F.col("date").cast("string"), F.lit(""))).alias("days")).collect()
    dates = {r["batch"]: [day or None for day in sorted(r["days"], key=lambda d: (d == "", d))] for r in days}
    new_rows = without_expired(not_yet_stored(flat, read_lake(spark, paths.lake), lo, hi, list({d for some in dates.values() for d in some})), paths.lake)
    increment = stage_by(new_rows.select(*LAKE_COLUMNS, "batch"), f"{prepared}/increment", "batch")
    stage_by(increment, f"{prepared}/lake", "batch", "date")
    rejects = not_yet_stored(dead_letter_rows(staged, ["batch"]), read_quarantine(spark, paths.quarantine), lo, hi)
    stage_by(rejects.select(*QUARANTINE_COLUMNS, "batch"), f"{prepared}/quarantine", "batch")
    positions = staged.groupBy("batch", "partition").agg((F.max("offset") + 1).alias("position"))
    stage_commits(positions.withColumn("source", F.lit(source)), f"{prepared}/progress", F.col("batch"))
    registered: set = set()
    batches = sorted({r["batch"] for r in spans})
    for batch in batches:
        own, prefix = f"batch={batch}", f"{name}-{batch:08d}"
        for part in ("classified", "increment"):
            place_folder(spark, f"{prepared}/{part}/{own}", f"{_run_dir(paths, batch, name)}/{part}")
        place_files(spark, f"{prepared}/quarantine/{own}", paths.quarantine, prefix)
        place_files(spark, f"{prepared}/lake/{own}", paths.lake, prefix)
        if table:
            register_dates(spark, table, [d for d in dates.get(batch, []) if d not in registered])
            registered |= set(dates.get(batch, []))
            spark.catalog.refreshTable(table)
        place_files(spark, f"{prepared}/progress/{own}", paths.progress, prefix)
    remove_own_folder(spark, prepared)
    quarantine = read_quarantine(spark, paths.quarantine)
    runs = {batch: IngestRun(batch, 0, None, None, {}, dates.get(batch, []), _run_dir(paths, batch, name)) for batch in batches}
    starts: dict[int, dict[int, int]] = {batch: {} for batch in batches}
    for r in spans:
        runs[r["batch"]].messages_read += r["n"]
        runs[r["batch"]].next_positions[r["partition"]] = r["hi"] + 1
        starts[r["batch"]][r["partition"]] = r["lo"]
    for batch, run in runs.items():
        run.appended = spark.read.schema(LAKE_SCHEMA).parquet(f"{run.staging}/increment")
        run.dead_letters = quarantine.where(offset_window(starts[batch], run.next_positions, "kafka_partition", "kafka_offset", others=False))
    return list(runs.values())


def _run_dir(paths: LakePaths, batch_id: int, name: str) -> str:
    return f"{paths.staging}/batch-{batch_id:08d}-{name}"


def _batch_of_file() -> F.Column:
    """The batch_id of the run that staged a row's file."""
    return F.regexp_extract("_metadata.file_path", "/batch-([0-9]+)-[^/]*/", 1).cast("long")


def appended_by_run(spark: SparkSession, runs: list[IngestRun]) -> DataFrame:
    """The rows that consecutive ``runs`` appended, with ``run_no``, the number of their run from 1."""
    if not runs:
        return empty_frame(spark, LAKE_SCHEMA).withColumn("run_no", F.lit(0).cast("bigint"))
    rows = spark.read.schema(LAKE_SCHEMA).parquet(*[f"{run.staging}/increment" for run in runs])
    return rows.select(*LAKE_COLUMNS, (_batch_of_file() - runs[0].batch_id + 1).alias("run_no"))


def store_run_counts(spark: SparkSession, paths: LakePaths, source: str = TOPIC) -> DataFrame:
    """Store the counts of every committed run that is still staged, once; returns all stored counts.

    One row for each batch_id: messages_read, appended, quarantined, already_stored. They are taken from what a run staged
    before it wrote anything. A run that stopped and was repeated left two stagings under one batch_id, and what
    either of them found new is what the run added, wherever it stopped.
    """
    schema = "batch_id long, messages_read long, appended long, quarantined long, already_stored long"
    folder = f"{paths.progress}_counts"
    batches = [name for name in folder_names(spark, paths.staging) if name.startswith("batch-") and path_exists(spark, f"{paths.staging}/{name}/increment")]
    if batches:
        batch = _batch_of_file().alias("batch_id")
        read = spark.read.schema("partition int, offset long, verdict string").parquet(*[f"{paths.staging}/{name}/classified" for name in batches])
        new = spark.read.schema("kafka_partition int, kafka_offset long").parquet(*[f"{paths.staging}/{name}/increment" for name in batches])
        read = read.select(batch, "partition", "offset", (F.col("verdict") == "ok").alias("ok")).distinct()
        new = new.select(batch, F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"), F.lit(True).alias("new")).distinct()
        counts = read.join(new, ["batch_id", "partition", "offset"], "left").groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("messages_read"),
            F.count_if(F.col("ok") & F.col("new").isNotNull()).alias("appended"),
            F.count_if(~F.col("ok")).alias("quarantined"),
            F.count_if(F.col("ok") & F.col("new").isNull()).alias("already_stored"),
        )
        committed = read_progress(spark, paths.progress).where(F.col("source") == source).select("batch_id").distinct()
        counts = counts.join(committed, "batch_id", "left_semi")
        if path_exists(spark, folder):
            counts = counts.join(spark.read.schema(schema).parquet(folder), "batch_id", "left_anti")
        counts.coalesce(1).write.mode("append").parquet(folder)
    return read_or_empty(spark, folder, StructType.fromDDL(schema))
