"""Encode rows into framed Avro log messages (key and value).

The record body is written by the Arrow-batch codec in ``mapInArrow``; the
5-byte frame header is prepended natively with ``concat``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from changelake.functions.avro import AvroField, encode_records
from changelake.functions.frames import frame_header, wall_clock_micros


def _encoder(specs: list[tuple[str, tuple[AvroField, ...]]], names: list[str]):
    def encode(batches):
        for batch in batches:
            cols = {name: batch.column(i) for i, name in enumerate(names)}
            out = [batch.column(i) for i in range(batch.num_columns)]
            for _, fields in specs:
                out.append(encode_records(cols, fields, batch.num_rows))
            yield pa.RecordBatch.from_arrays(out, names=names + [f"__body_{i}" for i in range(len(specs))])

    return encode


def encode_bodies(rows: DataFrame, specs: list[tuple[str, tuple[AvroField, ...]]]) -> DataFrame:
    """Add one Avro body column per (name, fields) spec, from same-named columns."""
    names = rows.columns
    schema = StructType(list(rows.schema.fields) + [StructField(f"__body_{i}", BinaryType()) for i in range(len(specs))])
    encoded = rows.mapInArrow(_encoder(specs, names), schema)
    return encoded.withColumnsRenamed({f"__body_{i}": name for i, (name, _) in enumerate(specs)})


def frame(body_col: str, schema_id: int) -> F.Column:
    """Prefix an Avro body with the frame header of ``schema_id``."""
    return F.concat(F.lit(frame_header(schema_id)), F.col(body_col))


def encode_frames(
    records: DataFrame,
    value_fields: tuple[AvroField, ...],
    value_schema_id: int,
    key_fields: tuple[AvroField, ...],
    key_schema_id: int,
) -> DataFrame:
    """Add framed ``key`` and ``value`` columns to rows holding the record fields.

    ``records`` carries one column per Avro field name, already in wire types
    (microseconds for times, doubles for prices). The key record is built from
    the same columns (normally just ``id``).
    """
    bodies = encode_bodies(records, [("__value_body", value_fields), ("__key_body", key_fields)])
    return bodies.withColumns(
        {"key": frame("__key_body", key_schema_id), "value": frame("__value_body", value_schema_id)}
    ).drop("__key_body", "__value_body")


def lake_rows_as_records(lake: DataFrame) -> DataFrame:
    """Lake rows in wire form: microsecond times and the ``__op``/``__ts_ms`` names."""
    return lake.select(
        "id",
        F.unix_micros("event_time").alias("event_time"),
        "event_type",
        "product_id",
        "category_id",
        "category_code",
        "brand",
        "price",
        "user_id",
        "user_session",
        F.col("op").alias("__op"),
        F.col("ts_ms").alias("__ts_ms"),
        "kafka_partition",
        "kafka_offset",
    )


def source_rows_as_records(rows: DataFrame, op: F.Column, ts_ms: F.Column, keep: list[str] | None = None) -> DataFrame:
    """Source-table rows in wire form: wall-clock time read as UTC, price as double.

    ``keep`` names further columns carried through unchanged, ahead of the
    record fields.
    """
    record_names = {"id", "event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session"}
    return rows.select(
        *[k for k in keep or [] if k not in record_names],
        "id",
        wall_clock_micros("event_time").alias("event_time"),
        "event_type",
        "product_id",
        "category_id",
        "category_code",
        "brand",
        F.col("price").cast("double").alias("price"),
        "user_id",
        "user_session",
        op.alias("__op"),
        ts_ms.alias("__ts_ms"),
    )
