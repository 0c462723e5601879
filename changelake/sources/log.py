"""Readers for the change log: Kafka when the connector is present, else Parquet.

Both give the Kafka source's seven columns, so every operator downstream works
the same on either. A Parquet log is any folder (or glob) of files with those
columns; offset bounds are applied as literal predicates that reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.schemas import LOG_SCHEMA


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """A bounded read of a Parquet log with Kafka's columns."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest", ending: str = "latest") -> DataFrame:
    """A bounded read of a Kafka topic (needs the spark-sql-kafka connector).

    ``starting`` is ``earliest`` or a JSON document of per-partition offsets, as
    produced by ``changelake.operators.offsets.offsets_json``.
    """
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .load()
    )


def stream_log_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet log read as a stream of arriving files.

    A single file is read through a one-file glob, since a file stream source
    needs a folder or a pattern.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def stream_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic read as a stream (needs the spark-sql-kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()
