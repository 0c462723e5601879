"""Audits of the log and the lake: skew, hot keys, latency, lateness, gaps.

All of them are aggregations with map-side partial aggregation, so a hot key or a
hot partition costs one row per task before the shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from changelake.functions.avro import AvroField, decode_records, has_prefix
from changelake.functions.frames import (
    frame_header,
    timestamp_millis_floor,
    utc_date_from_millis,
    utc_hour_from_millis,
)
from changelake.operators.state import distinct_positions

# The key frame of a change message: schema id 6, a record with the row's long id.
KEY_SCHEMA_ID = 6
KEY_FIELDS = (AvroField("id", "long", None),)

PARTITION_SKEW_SQL = """
SELECT partition, count(*) AS messages,
       CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) / sum(count(*)) OVER () AS share
FROM change_log GROUP BY partition
"""

LATE_ARRIVAL_SQL = """
WITH p AS (SELECT DISTINCT kafka_partition, kafka_offset, date, ts_ms FROM lake_events),
     l AS (SELECT date, CAST(to_timestamp(ts_ms / 1000.0) AT TIME ZONE 'UTC' AS DATE) - date AS lateness FROM p)
SELECT date, count(*) AS rows, count(*) FILTER (WHERE lateness >= 1) AS late_rows,
       CAST(max(lateness) AS INTEGER) AS max_lateness_days
FROM l GROUP BY date
"""

CHANGE_RATE_SQL = """
WITH p AS (SELECT DISTINCT kafka_partition, kafka_offset, op, ts_ms FROM lake_events)
SELECT make_timestamp(CAST((ts_ms - (ts_ms % 3600000 + 3600000) % 3600000) * 1000 AS BIGINT)) AS hour,
       op, count(*) AS changes
FROM p GROUP BY 1, 2
"""

ODD_EVENT_TIMES_SQL = """
WITH p AS (SELECT DISTINCT kafka_partition, kafka_offset, id, event_time, date FROM lake_events),
     r AS (SELECT *, CASE WHEN event_time IS NULL THEN 'missing'
                          WHEN event_time < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 'before_range'
                          WHEN event_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'after_range' END AS reason
           FROM p)
SELECT kafka_partition, kafka_offset, id, event_time, date, reason FROM r WHERE reason IS NOT NULL
"""


def partition_skew(log: DataFrame) -> DataFrame:
    """Messages, bytes, offset range and share of all messages per log partition."""
    per = log.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.length("key"), F.lit(0)) + F.coalesce(F.length("value"), F.lit(0))).cast("bigint").alias("bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )
    # One row per partition here, so an unpartitioned window over it is tiny.
    total = F.sum("messages").over(Window.partitionBy())
    return per.select("partition", "messages", "bytes", "min_offset", "max_offset", (F.col("messages") / total).alias("share"))


def _key_decoder(value_index: int):
    header = frame_header(KEY_SCHEMA_ID)

    def decode(batches):
        for batch in batches:
            keys = batch.column(value_index)
            ok, cols = decode_records(keys, 5, KEY_FIELDS, has_prefix(keys, header), exact=False)
            ids = cols["id"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(batch.num_columns)] + [ids], names=list(batch.schema.names) + ["id"]
            )

    return decode


def decode_key_ids(keys: DataFrame, key_col: str = "key") -> DataFrame:
    """Add ``id``: the Avro long after a schema-6 key frame header, else null."""
    schema = StructType(list(keys.schema.fields) + [StructField("id", LongType())])
    return keys.mapInArrow(_key_decoder(keys.columns.index(key_col)), schema)


def hot_keys(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most messages, ties by smaller id, null id last.

    Messages are counted per raw key bytes first (partial aggregation), so only
    distinct keys are decoded, not every message.
    """
    per_key = log.groupBy("key").agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_key.select(F.col("key").cast(BinaryType()).alias("key"), "__n")
    ids = decode_key_ids(per_key)
    per_id = ids.groupBy("id").agg(F.sum("__n").alias("messages"))
    top = per_id.orderBy(F.desc("messages"), F.asc_nulls_last("id")).limit(k)
    order = Window.orderBy(F.desc("messages"), F.asc_nulls_last("id"))
    return top.select(F.row_number().over(order).alias("rank"), "id", F.col("messages").cast("bigint").alias("messages"))


def capture_latency(ok_messages: DataFrame) -> DataFrame:
    """Per partition, delay from capture (``__ts_ms``) to log append (``timestamp``)."""
    lat = ok_messages.where(F.col("__ts_ms").isNotNull()).select(
        "partition", (timestamp_millis_floor("timestamp") - F.col("__ts_ms")).alias("latency_ms")
    )
    return lat.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("latency_ms").alias("min_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def late_arrivals(lake: DataFrame) -> DataFrame:
    """Per event date: rows, rows captured a day or more later, and the worst lateness."""
    rows = distinct_positions(lake.select("kafka_partition", "kafka_offset", "date", "ts_ms"))
    late = rows.select("date", F.datediff(utc_date_from_millis("ts_ms"), F.col("date")).alias("__late"))
    return late.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("__late") >= 1, F.lit(1))).alias("late_rows"),
        F.max("__late").cast("int").alias("max_lateness_days"),
    )


def change_rate(lake: DataFrame) -> DataFrame:
    """Changes per UTC hour of capture time and operation."""
    rows = distinct_positions(lake.select("kafka_partition", "kafka_offset", "op", "ts_ms"))
    return rows.groupBy(utc_hour_from_millis("ts_ms").alias("hour"), "op").agg(F.count(F.lit(1)).alias("changes"))


def odd_event_times(lake: DataFrame, range_start: str, range_end: str) -> DataFrame:
    """Positions whose event time is missing or outside [range_start, range_end)."""
    rows = distinct_positions(lake.select("kafka_partition", "kafka_offset", "id", "event_time", "date"))
    start = F.to_timestamp(F.lit(range_start))
    end = F.to_timestamp(F.lit(range_end))
    reason = (
        F.when(F.col("event_time").isNull(), F.lit("missing"))
        .when(F.col("event_time") < start, F.lit("before_range"))
        .when(F.col("event_time") >= end, F.lit("after_range"))
    )
    return rows.select("kafka_partition", "kafka_offset", "id", "event_time", "date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def lake_log_reconciliation(log: DataFrame, classified: DataFrame, lake: DataFrame) -> DataFrame:
    """Per log partition: ok messages, how many the lake holds, and lake-only positions.

    ``classified`` is ``log`` with verdicts. It is read once; offset ranges come from the raw log.

    Lake positions only count when their offset lies within the partition's
    offset range on the log. The range table has one row per log partition.
    """
    ranges = log.groupBy("partition").agg(F.min("offset").alias("__lo"), F.max("offset").alias("__hi"))
    ok = classified.where(F.col("verdict") == "ok").select("partition", "offset", F.lit(True).alias("__log"))
    stored = (
        lake.select(F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"))
        .join(F.broadcast(ranges), "partition")
        .where((F.col("offset") >= F.col("__lo")) & (F.col("offset") <= F.col("__hi")))
        .select("partition", "offset")
        .distinct()
        .withColumn("__lake", F.lit(True))
    )
    both = ok.join(stored, ["partition", "offset"], "full_outer")
    per = both.groupBy("partition").agg(
        F.count(F.when(F.col("__log"), F.lit(1))).alias("log_ok"),
        F.count(F.when(F.col("__log") & F.col("__lake"), F.lit(1))).alias("in_both"),
        F.count(F.when(F.col("__lake") & F.col("__log").isNull(), F.lit(1))).alias("lake_only"),
    )
    out = ranges.select("partition").join(per, "partition", "left").fillna(0, ["log_ok", "in_both", "lake_only"])
    return out.select(
        "partition",
        F.col("log_ok").cast("bigint").alias("log_ok"),
        F.col("in_both").cast("bigint").alias("in_both"),
        (F.col("log_ok") - F.col("in_both")).cast("bigint").alias("log_only"),
        F.col("lake_only").cast("bigint").alias("lake_only"),
    )


def quarantine_summary(dead_letters: DataFrame) -> DataFrame:
    """Dead letters per log partition, verdict and schema id, with their offset span."""
    return dead_letters.groupBy("kafka_partition", "verdict", "schema_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )


def schema_usage(classified: DataFrame) -> DataFrame:
    """Messages per schema id (null for unreadable frames) and log partition, with their share."""
    per = classified.groupBy("schema_id", "partition").agg(F.count(F.lit(1)).alias("messages"))
    # One row per (schema id, partition): small, so an unpartitioned window is cheap.
    in_partition = F.sum("messages").over(Window.partitionBy("partition"))
    return per.select("schema_id", "partition", "messages", (F.col("messages") / in_partition).alias("share_of_partition"))
