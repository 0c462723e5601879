"""Reading raw CSV export files as lines: one row per (file_name, line_no, line).

Files are read in splits, so several tasks share a large one. A split does not know how many lines lie before it. So the
lines are staged with their order first; the splits' line counts, one small row each, then give
every split the number of its first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.session import new_run_dir
from changelake.sinks.files import stage


def split_lines(reader, folder: str) -> DataFrame:
    """Lines of all files under ``folder`` (batch or streaming ``reader``) with the split they come from.

    Files may sit directly in ``folder`` or in ``file_name=<name>`` sub-folders, the layout Spark's partitioned
    writer produces; several files in such a folder are parts of one export, in the order of their names.
    """
    raw = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", True).load(folder)
    path = F.col("_metadata.file_path")
    folder_name = F.url_decode(F.regexp_extract(path, r"/file_name=([^/]+)/[^/]+$", 1))
    name = F.when(folder_name != "", folder_name).otherwise(F.col("_metadata.file_name"))
    return raw.select(
        name.alias("file_name"), path.alias("path"), F.col("_metadata.file_block_start").alias("split"), F.regexp_replace("value", "\r$", "").alias("line")
    )


def number_lines(lines: DataFrame, staging: str) -> DataFrame:
    """``split_lines`` as (file_name, line_no, line); line_no counts from 1 in each export. ``staging`` is a new folder.

    Rows must come straight from the reader, because their order within a split is that of the file.
    """
    staged = stage(lines.withColumn("row", F.monotonically_increasing_id()), staging)
    splits = staged.groupBy("file_name", "path", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("path", "split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return staged.join(starts, ["path", "split"]).select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def read_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every CSV export file under ``folder``."""
    return number_lines(split_lines(spark.read, folder), new_run_dir(spark, "file-lines"))
