"""Schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The log as a Kafka reader returns it.
LOG_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The nine columns of a shop-event export line, in file order.
EVENT_FIELDS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# The source table: an id, then the nine event columns.
SOURCE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("event_time", TimestampNTZType()),
        StructField("event_type", StringType()),
        StructField("product_id", LongType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
        StructField("price", DecimalType(10, 2)),
        StructField("user_id", LongType()),
        StructField("user_session", StringType()),
    ]
)
SOURCE_COLUMNS = [f.name for f in SOURCE_SCHEMA.fields]

# The lake: one row per decoded change, partitioned by the event's UTC date.
LAKE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("event_time", TimestampType()),
        StructField("event_type", StringType()),
        StructField("product_id", LongType()),
        StructField("category_id", LongType()),
        StructField("category_code", StringType()),
        StructField("brand", StringType()),
        StructField("price", DoubleType()),
        StructField("user_id", LongType()),
        StructField("user_session", StringType()),
        StructField("op", StringType()),
        StructField("ts_ms", LongType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_partition", IntegerType()),
        StructField("date", DateType()),
    ]
)
LAKE_COLUMNS = [f.name for f in LAKE_SCHEMA.fields]

# Quarantined messages: the message unchanged, with its position and reason.
QUARANTINE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("schema_id", LongType()),
        StructField("verdict", StringType()),
    ]
)
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE_SCHEMA.fields]

# Append-only progress: one row per commit of a (source, partition) read position.
PROGRESS_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("partition", IntegerType()),
        StructField("position", LongType()),
        StructField("batch_id", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

# Registered schema contracts.
CONTRACT_SCHEMA = StructType(
    [
        StructField("schema_id", LongType()),
        StructField("subject", StringType()),
        StructField("version", IntegerType()),
        StructField("schema_json", StringType()),
        StructField("accepted", BooleanType()),
    ]
)

# Quarantined CSV records.
CSV_QUARANTINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("verdict", StringType()),
    ]
)
