"""Publish source changes as framed Avro messages on a log.

Changes (from envelopes, snapshot diffs or fresh loads) become records in wire
types, are encoded under the value contract with a key frame carrying the row's
id, and are appended to a Parquet log with Kafka's columns. All changes of one
id go to one log partition (a hash of the id), and offsets continue each
partition's sequence, so version order by offset holds downstream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.avro import AvroField
from changelake.operators.encode import encode_frames, source_rows_as_records
from changelake.operators.sequence import number_rows
from changelake.schemas import LOG_SCHEMA
from changelake.session import path_exists

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def frame_changes(
    changes: DataFrame,
    value_fields: tuple[AvroField, ...],
    key_fields: tuple[AvroField, ...],
    topic: str,
    value_schema_id: int = 7,
    key_schema_id: int = 6,
    keep: list[str] | None = None,
) -> DataFrame:
    """Source-shaped change rows (with ``op`` and ``ts_ms``) as framed messages.

    Output: the ``keep`` columns, then ``topic``, ``key`` and ``value``.
    """
    keep = list(keep or [])
    records = source_rows_as_records(changes, F.col("op"), F.col("ts_ms"), keep)
    framed = encode_frames(records, value_fields, value_schema_id, key_fields, key_schema_id)
    return framed.select(*keep, F.lit(topic).alias("topic"), "key", "value")


def write_log(
    spark: SparkSession,
    messages: DataFrame,
    path: str,
    num_partitions: int,
    partition_key: str,
    order_col: str,
) -> DataFrame:
    """Append messages to a Parquet log and return what was appended.

    The log partition is a hash of ``partition_key``; offsets continue after the
    partition's current greatest offset in ``order_col`` order, numbered without
    a single-task sort.
    """
    placed = messages.withColumn("partition", F.pmod(F.xxhash64(F.col(partition_key)), F.lit(num_partitions)).cast("int"))
    if path_exists(spark, path):
        tops = spark.read.schema(LOG_SCHEMA).parquet(path).groupBy("partition").agg((F.max("offset") + 1).alias("__start"))
        placed = placed.join(F.broadcast(tops), "partition", "left")
    else:
        placed = placed.withColumn("__start", F.lit(None).cast("bigint"))
    placed = placed.withColumn("__start", F.coalesce(F.col("__start"), F.lit(0)))
    numbered = number_rows(placed, "partition", order_col, "offset", start=F.col("__start"), within_group=True)
    now = dt.datetime.now(dt.timezone.utc)
    out = numbered.select(
        "key", "value", "topic", "partition", "offset", F.lit(now).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType")
    )
    out.write.mode("append").parquet(path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)
