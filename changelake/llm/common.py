"""Steps that the training-data operators share: words, stored results, positions in a global order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.session import new_run_dir

#: The six ASCII white-space characters; a word is a maximal run of any others.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def has_word(text: Column) -> Column:
    return F.length(F.btrim(text, F.lit(BLANKS))) > 0


def words(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(inner) > 0, F.split(inner, BLANK_RUN)).otherwise(F.array().cast("array<string>"))


#: More elements than an array can hold, small enough to add to a position.
ALL = 1 << 30


def byte_slices(batches: Iterable[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that ``column`` holds about ``size`` bytes in each slice, or a single longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        piece = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def windows(hashes: str, size: int) -> Column:
    """Hashes of each ``size`` neighbours in the array column ``hashes``, in order.

    The column is used several times, so Spark computes it once for a row beforehand.
    """
    found = F.col(hashes)
    for n in range(2, size + 1):
        found = F.zip_with(found, F.slice(hashes, n, ALL), lambda a, b: F.xxhash64(a, b))
    return F.slice(found, 1, F.greatest(F.lit(0), F.size(hashes) - (size - 1)))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Cuts the lineage with files that every executor can reach, so a lost
    executor costs no recomputation, and fixes results that would differ
    between two runs of the same plan (sampled range bounds, for example).
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def positioned(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: each row's place from 0 in the global order, without one task seeing all rows.

    A range-partitioned sort splits even a single hot key over tasks. Each row's
    place within its partition is kept, and the partitions' sizes (one row for
    each partition) give the place where each partition starts.
    """
    ids = F.monotonically_increasing_id()
    table = stored(df.orderBy(*order).withColumn("__id", ids), "ordered")
    part = F.shiftright("__id", 33)
    sizes = table.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("__part", F.coalesce(before, F.lit(0)).alias("__start"))
    placed = table.withColumn("__part", part).join(F.broadcast(starts), "__part")
    place = F.col("__start") + F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn(name, place).drop("__part", "__start", "__id")
