"""Upkeep of a lake that repeated loads append to: fewer files, a retention period, and repair from the log.

All jobs work on whole date folders of the lake itself. Nothing is deleted: what they replace or expire moves to a
folder beside the lake (``retired``), which its owner removes when no reader needs it any more. One writer
at a time, as for the ingest, on a file system that moves a folder in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.catalog import ensure_database, ensure_lake_table, recover_partitions
from changelake.operators.sequence import number_rows
from changelake.schemas import LAKE_COLUMNS
from changelake.session import folder_names, has_data_files, move_folder, path_exists
from changelake.sinks.files import append_partitioned
from changelake.sources.tables import read_lake

NULL_DATE = "date=__HIVE_DEFAULT_PARTITION__"


class MaintenanceStopped(RuntimeError):
    """Raised when a run is told to stop at a step, to rehearse recovery."""


def _folder(date: str | None) -> str:
    return NULL_DATE if date is None else f"date={date}"


def _in_dates(dates: list[str | None]) -> Column:
    return F.coalesce(F.col("date").cast("string"), F.lit("")).isin([date or "" for date in dates])


def finish_compaction(spark: SparkSession, lake: str) -> None:
    """Put back what a stopped compaction had taken out of ``lake``.

    A date whose old files are retired while its new ones still wait was stopped between two moves. Dates not
    yet begun are left as they are, because later loads may have added rows to them.
    """
    for run in folder_names(spark, f"{lake}_compacted"):
        old, new = f"{lake}_retired/{run}", f"{lake}_compacted/{run}"
        for folder in set(folder_names(spark, new)) & set(folder_names(spark, old)):
            move_folder(spark, f"{new}/{folder}", f"{lake}/{folder}")


def compact_lake(
    spark: SparkSession, lake: str, table: str | None = None, dates: list[str | None] | None = None, max_rows: int = 1_000_000, stop_after: str | None = None
) -> str:
    """Rewrite ``dates`` of the lake (all by default, None is the null date) into files of ``max_rows`` rows, the last one shorter.

    Rows keep their values and repeats. They are ordered by log position, so the files' offset ranges are
    narrow and the ingest's search for stored positions skips most of them. Rows are numbered in bounded stretches
    of offsets, so a date with most rows is written by many tasks. New files are written beside the
    lake; then each date's old folder moves out and the new one in.

    A stop at any step loses and repeats nothing once this or the ingest runs again (``finish_compaction``). ``stop_after``
    names a step, ``write`` or ``retire``. Returns the folder that holds the replaced files.
    """
    finish_compaction(spark, lake)
    run = uuid.uuid4().hex[:12]
    new, old = f"{lake}_compacted/{run}", f"{lake}_retired/{run}"
    rows = read_lake(spark, lake)
    if dates is not None:
        rows = rows.where(_in_dates(dates))
    day = F.coalesce(F.unix_date("date"), F.lit(-(1 << 31)))  # numbering joins on the day, which must not be null
    placed = rows.withColumns({"__day": day, "__at": F.coalesce("kafka_offset", F.lit(0))})
    numbered = number_rows(placed, "__day", "__at", "__n", start=0, within_group=True, tie_col="kafka_partition")
    # A task may get several files of a date. All but a date's last one are full, so cutting at max_rows keeps their number.
    files = numbered.repartition("__day", F.floor(F.col("__n") / max_rows))
    files.select(*LAKE_COLUMNS).write.option("maxRecordsPerFile", max_rows).partitionBy("date").parquet(new)
    _swap(spark, lake, new, old, folder_names(spark, new), stop_after)
    _register(spark, lake, table)
    return old


def _swap(spark: SparkSession, lake: str, new: str, old: str, folders: list[str], stop_after: str | None) -> None:
    """Replace the date ``folders`` of the lake by those under ``new``, if there; the old ones move to ``old``."""
    if stop_after == "write":
        raise MaintenanceStopped("stopped before any date was replaced")
    present, written = set(folder_names(spark, lake)), set(folder_names(spark, new))
    for folder in folders:
        if folder in present:
            move_folder(spark, f"{lake}/{folder}", f"{old}/{folder}")
        if stop_after == "retire":
            raise MaintenanceStopped("stopped between taking old files out and new ones in")
        if folder in written:
            move_folder(spark, f"{new}/{folder}", f"{lake}/{folder}")


def _register(spark: SparkSession, lake: str, table: str | None) -> None:
    if table:
        db, _, name = table.partition(".")
        ensure_database(spark, db)
        recover_partitions(spark, ensure_lake_table(spark, db, name, lake))
        spark.catalog.refreshTable(table)


def _bit(offset: Column) -> tuple[Column, Column]:
    """The bitmap that holds an offset, and its bit there. Spark's bitmaps count from 1."""
    return F.bitmap_bucket_number(offset + 1), F.bitmap_bit_position(offset + 1)


def expire_dates(spark: SparkSession, lake: str, cutoff: str, table: str | None = None) -> str:
    """Take all dates before ``cutoff`` out of the lake; the null date stays. Returns the folder that holds them.

    Their log positions are kept as bitmaps, one bit for each offset, so that a later load does not take the rows
    for new ones. They are written first: a stop in between leaves rows that are only marked, and running again completes it.
    """
    finish_compaction(spark, lake)
    old = f"{lake}_retired/{uuid.uuid4().hex[:12]}"
    expired = read_lake(spark, lake).where(F.col("date") < F.lit(cutoff).cast("date"))
    dates = [row[0] for row in expired.select(F.col("date").cast("string")).distinct().collect()]
    bitmap, bit = _bit(F.col("kafka_offset"))
    positions = expired.groupBy("kafka_partition", bitmap.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    positions.write.mode("append").parquet(f"{lake}_expired")
    for date in dates:
        if table:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (date = DATE'{date}')")
        move_folder(spark, f"{lake}/{_folder(date)}", f"{old}/{_folder(date)}")
    if table:
        spark.catalog.refreshTable(table)
    return old


def without_expired(rows: DataFrame, lake: str) -> DataFrame:
    """``rows`` (kafka_partition, kafka_offset, ...) whose position is not that of a row that was expired from the lake."""
    spark = rows.sparkSession
    path = f"{lake}_expired"
    if not (path_exists(spark, path) and has_data_files(spark, path)):
        return rows
    bitmaps = spark.read.schema("kafka_partition int, bitmap long, bits binary").parquet(path)
    bitmap, bit = _bit(F.col("kafka_offset"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.select("kafka_partition", "kafka_offset").distinct().withColumn("bitmap", bitmap).join(bitmaps, ["kafka_partition", "bitmap"])
    gone = marked.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select("kafka_partition", "kafka_offset")
    return rows.join(gone, ["kafka_partition", "kafka_offset"], "left_anti")


def _print() -> Column:
    """A row's values as two hashes, with its date in front. Hashes pass over nulls, so these are marked."""
    values = [part for name in LAKE_COLUMNS for part in (F.col(name).isNull(), F.col(name))]
    return F.struct("date", F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def repair_from_log(
    spark: SparkSession, log_rows: DataFrame, read: DataFrame, lake: str, table: str | None = None, stop_after: str | None = None
) -> list[str | None]:
    """Make the lake hold what the log says, wherever the log still reaches; returns the dates that were rewritten.

    ``read`` (partition, offset) lists the messages that the log holds and ``log_rows`` the lake rows of those that are valid. At
    these positions the lake ends with exactly these rows, whatever it held before. Other positions keep their
    row, and repeated rows stay once; of differing ones, that with the smallest date. Expired rows do not come back.

    Lake and log are compared by position, date and a hash of the row. Only dates with a difference are read in full and
    written again. They are replaced as in ``compact_lake``; after a stop at any step, running again completes the repair.
    """
    finish_compaction(spark, lake)
    position = ["kafka_partition", "kafka_offset"]
    rows = read_lake(spark, lake).select(*LAKE_COLUMNS)
    right = without_expired(log_rows.select(*LAKE_COLUMNS), lake)
    nothing = F.lit(None)
    held = read.select(F.col("partition").alias(position[0]), F.col("offset").alias(position[1]), nothing.alias("is"), nothing.alias("should"), F.lit(True).alias("held"))
    is_now = rows.select(*position, _print().alias("is"), nothing.alias("should"), nothing.alias("held"))
    should = right.select(*position, nothing.alias("is"), _print().alias("should"), nothing.alias("held"))
    places = is_now.unionByName(should).unionByName(held).groupBy(*position).agg(
        F.count("is").alias("copies"), F.min("is").alias("is"), F.min("should").alias("should"),
        F.collect_set(F.coalesce(F.col("is.date").cast("string"), F.when(F.col("is").isNotNull(), ""))).alias("dates"), F.max("held").alias("held"),
    )
    differs = (F.col("copies") > 1) | (F.col("held") & ~F.col("is").eqNullSafe(F.col("should")))
    target = F.when(F.col("should").isNotNull(), F.array(F.coalesce(F.col("should.date").cast("string"), F.lit("")))).otherwise(F.array().cast("array<string>"))
    dates = sorted(row[0] for row in places.where(differs).select(F.explode(F.concat("dates", target))).distinct().collect())
    dates = [date or None for date in dates]
    if dates:
        run = uuid.uuid4().hex[:12]
        new, old = f"{lake}_compacted/{run}", f"{lake}_retired/{run}"
        log_positions = read.select(F.col("partition").alias(position[0]), F.col("offset").alias(position[1]))
        lost = rows.where(_in_dates(dates)).join(log_positions, position, "left_anti")
        whole = right.where(_in_dates(dates)).unionByName(lost).withColumn("__print", _print())
        once = whole.groupBy(*position).agg(F.min_by(F.struct(*LAKE_COLUMNS), "__print").alias("row")).select("row.*")
        append_partitioned(once, new)
        _swap(spark, lake, new, old, [_folder(date) for date in dates], stop_after)
    _register(spark, lake, table)
    if table:
        # Dates that lost all their rows leave the table.
        spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    return dates
