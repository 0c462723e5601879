"""Readers for Parquet tables kept by path: lake, quarantine, progress, staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.schemas import LAKE_SCHEMA, PROGRESS_SCHEMA, QUARANTINE_SCHEMA
from changelake.session import path_exists


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the cluster's parallelism).

    A large input already has many file splits and passes through untouched; only
    an input with fewer splits than that, such as one small file, is repartitioned,
    so CPU-heavy steps after it use every core.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def read_table_folder(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame with ``schema``, planned on the JVM alone."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def literal_rows(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A small DataFrame of literal ``rows``, built on the JVM without a Python RDD.

    For bounded driver-side tables such as progress commits or a list of names.
    """
    if not rows:
        return empty_frame(spark, schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet data under ``path`` with ``schema``; empty when nothing is there yet."""
    if not path_exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """The lake by path, every date folder included, registered or not."""
    return read_or_empty(spark, path, LAKE_SCHEMA)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, QUARANTINE_SCHEMA)


def read_open_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The dead letters that no later run has recovered; recovered positions are kept beside the quarantine."""
    position = [QUARANTINE_SCHEMA[c] for c in ("kafka_partition", "kafka_offset")]
    resolved = read_or_empty(spark, f"{path}_resolved", StructType(position))
    return read_quarantine(spark, path).join(resolved, [f.name for f in position], "left_anti")


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, PROGRESS_SCHEMA)

