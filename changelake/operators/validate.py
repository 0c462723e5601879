"""Validate framed log messages against schema contracts and decode the good ones.

Every message gets exactly one verdict, the first that applies:

``null_value``      the value is null
``short_frame``     the value has fewer than 5 bytes
``bad_magic``       the first byte is not 00
``unknown_schema``  the schema id is not an accepted contract
``bad_payload``     the body is not exactly one record under that contract
``ok``              otherwise

so that accepted plus rejected always equals what was read. Header checks are
native Spark expressions. The body check and decode is one ``mapInArrow`` pass
(see ``changelake.functions.avro``) that only parses structure; UTF-8 validity of
string fields and the cast to strings are native again, after the pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from changelake.functions.avro import AvroField, arrow_type, decode_records, parse_flat_schema
from changelake.sources.tables import literal_rows
from changelake.functions.frames import (
    VERDICTS,
    frame_payload,
    frame_schema_id,
    header_verdict,
    micros_to_timestamp,
    utc_date_from_micros,
)

# A contract registry is small by nature; refuse to ship more than this to tasks.
MAX_ACCEPTED_CONTRACTS = 1000

_SPARK_TYPES: dict[str, DataType] = {
    "null": BinaryType(),
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": BinaryType(),
    "bytes": BinaryType(),
}


@dataclass(frozen=True)
class Contracts:
    """Accepted schema ids with their parsed flat-record fields."""

    schemas: dict[int, tuple[AvroField, ...]]

    @property
    def ids(self) -> list[int]:
        return sorted(self.schemas)

    def fields(self) -> list[AvroField]:
        """The union of all accepted schemas' fields, by name, in first-seen order."""
        seen: dict[str, AvroField] = {}
        for sid in self.ids:
            for f in self.schemas[sid]:
                prev = seen.get(f.name)
                if prev is None:
                    seen[f.name] = f
                elif prev.type != f.type:
                    raise ValueError(f"field {f.name} has type {prev.type} in one contract and {f.type} in another")
        return list(seen.values())


def load_contracts(contracts: DataFrame, accepted_ids: list[int] | None = None) -> Contracts:
    """Collect the accepted contracts (by flag, or the given ids) and parse them.

    The registry is bounded (one row per registered schema); its size is checked
    before it is collected.
    """
    rows = contracts.select("schema_id", "schema_json", "accepted")
    if accepted_ids is None:
        rows = rows.where(F.col("accepted"))
    else:
        rows = rows.where(F.col("schema_id").isin([int(i) for i in accepted_ids]))
    picked = rows.limit(MAX_ACCEPTED_CONTRACTS + 1).collect()
    if len(picked) > MAX_ACCEPTED_CONTRACTS:
        raise ValueError(f"more than {MAX_ACCEPTED_CONTRACTS} accepted contracts")
    schemas = {int(r["schema_id"]): parse_flat_schema(r["schema_json"]) for r in picked}
    return Contracts(schemas)


def tag_frames(log: DataFrame) -> DataFrame:
    """Add ``schema_id``, ``avro_payload``, ``kafka_offset`` and ``kafka_partition``."""
    return log.withColumns(
        {
            "schema_id": frame_schema_id("value"),
            "avro_payload": frame_payload("value"),
            "kafka_offset": F.col("offset"),
            "kafka_partition": F.col("partition"),
        }
    )


# Rows per decode call: Arrow batches are gathered up to this size so that the
# fixed cost of each vectorised pass is spread over many rows. A pass needs about
# twenty times the memory of its messages, so their bytes are bounded too.
DECODE_CHUNK_ROWS = 16_384
DECODE_CHUNK_BYTES = 8 << 20


def chunked(batches, rows: int = DECODE_CHUNK_ROWS, most_bytes: int = DECODE_CHUNK_BYTES):
    """Regroup an iterator of Arrow record batches into batches of about ``rows`` rows, or fewer once they hold ``most_bytes``.

    A binary column beyond 2 GiB cannot be one array, so such a group stays several batches.
    """
    pending, size, held = [], 0, 0
    for batch in batches:
        pending.append(batch)
        size += batch.num_rows
        held += batch.nbytes
        if size >= rows or held >= most_bytes:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending, size, held = [], 0, 0
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()


def _valid_text(values: pa.Array) -> np.ndarray:
    """Which of the binary ``values`` are null or valid UTF-8."""
    try:
        values.cast(pa.string())
        return np.ones(len(values), bool)
    except pa.ArrowInvalid:  # at least one is not; look at each

        def valid(value: bytes | None) -> bool:
            try:
                return value is None or value.decode() is not None
            except UnicodeDecodeError:
                return False

        return np.fromiter(map(valid, values.to_pylist()), bool, len(values))


def _decoder(schemas: dict[int, tuple[AvroField, ...]], fields: list[AvroField], returned: list[str], kept: list[str]):
    """Adds to the ``kept`` columns the ``returned`` fields of each body and whether it could be decoded."""
    types = {f.name: f for f in fields}
    texts = [f.name for f in fields if f.type == "string"]

    def decode(batches):
        for batch in chunked(batches):
            n = batch.num_rows
            values = batch.column("value")
            sids = batch.column("schema_id").fill_null(-1).to_numpy(zero_copy_only=False)
            cand = batch.column("__hv").is_null().to_numpy(zero_copy_only=False)
            present = [sid for sid in schemas if (cand & (sids == sid)).any()]
            ok, place, found = np.zeros(n, bool), np.full(n, -1, np.int64), []
            for sid in present:
                rows = cand & (sids == sid)
                # Bodies of a single schema, the usual case, are read where they are.
                idx = np.arange(n) if len(present) == 1 else np.flatnonzero(rows)
                good, cols = decode_records(values if len(present) == 1 else values.take(pa.array(idx)), 5, schemas[sid], rows[idx])
                for name in texts:
                    if name in cols:
                        good = good & _valid_text(cols[name])
                ok[idx] = good
                place[idx] = sum(size for size, _ in found) + np.arange(len(idx))
                found.append((len(idx), cols))
            out = [batch.column(name) for name in kept]
            for name in returned:
                none = arrow_type(types[name].type)
                parts = [cols[name] if name in cols else pa.nulls(size, none) for size, cols in found]
                if len(parts) == 1:
                    out.append(parts[0])
                else:
                    out.append(pa.concat_arrays(parts or [pa.nulls(0, none)]).take(pa.array(place, mask=place < 0)))
            out.append(pa.array(ok, pa.bool_()))
            yield pa.RecordBatch.from_arrays(out, names=[*kept, *[f"__f_{x}" for x in returned], "__body_ok"])

    return decode


def classify(log: DataFrame, contracts: Contracts, decode: bool | list[str] = True, keep: list[str] | None = None) -> DataFrame:
    """Give every message ``schema_id`` and ``verdict``; decoded fields when ``decode``.

    ``keep`` names the columns of ``log`` that the result needs, all by default. ``decode`` gives one column for each field of
    the accepted contracts (strings as strings), or for the listed ones, null unless the verdict is ``ok``.
    Header checks run natively; only messages whose header passes are parsed, in one Arrow-batched pass. Spark cannot
    prune columns across that pass, so only the message's value and the named columns go in, and only the asked ones return.
    """
    fields = contracts.fields()
    names = [f.name for f in fields]
    returned = names if decode is True else [name for name in names if name in (decode or [])]
    kept = list(log.columns) if keep is None else list(keep)
    staged = log.select(*dict.fromkeys([*kept, "value"]))
    staged = staged.withColumns({"schema_id": frame_schema_id("value"), "__hv": header_verdict("value", contracts.ids)})
    through = [*kept, "schema_id", "__hv"]
    types = {f.name: _SPARK_TYPES[f.type] for f in fields}
    out_schema = StructType(
        [staged.schema[name] for name in through] + [StructField(f"__f_{name}", types[name]) for name in returned] + [StructField("__body_ok", BooleanType())]
    )
    parsed = staged.mapInArrow(_decoder(contracts.schemas, fields, returned, through), out_schema)
    verdict = F.coalesce(F.col("__hv"), F.when(F.col("__body_ok"), F.lit("ok")).otherwise(F.lit("bad_payload")))
    text = {f.name for f in fields if f.type in ("string", "null")}
    column = lambda name: F.col(f"__f_{name}").cast("string") if name in text else F.col(f"__f_{name}")
    decoded = [F.when(F.col("verdict") == "ok", column(name)).alias(name) for name in returned]
    return parsed.withColumn("verdict", verdict).select(*kept, "schema_id", "verdict", *decoded)


def flatten_events(classified: DataFrame, extra_fields: list[str] | None = None) -> DataFrame:
    """Decoded ok messages as lake rows: the record's fields plus position and date.

    ``__op`` becomes ``op``, ``__ts_ms`` becomes ``ts_ms``, ``event_time`` turns
    from epoch microseconds into an exact TIMESTAMP and ``date`` is its UTC day.
    """
    cols = classified.columns

    def field(name: str, typ: str) -> Column:
        return F.col(name) if name in cols else F.lit(None).cast(typ)

    out = [
        field("id", "bigint").alias("id"),
        micros_to_timestamp(field("event_time", "bigint")).alias("event_time"),
        field("event_type", "string").alias("event_type"),
        field("product_id", "bigint").alias("product_id"),
        field("category_id", "bigint").alias("category_id"),
        field("category_code", "string").alias("category_code"),
        field("brand", "string").alias("brand"),
        field("price", "double").alias("price"),
        field("user_id", "bigint").alias("user_id"),
        field("user_session", "string").alias("user_session"),
        field("__op", "string").alias("op"),
        field("__ts_ms", "bigint").alias("ts_ms"),
        F.col("offset").alias("kafka_offset"),
        F.col("partition").alias("kafka_partition"),
        utc_date_from_micros(field("event_time", "bigint")).alias("date"),
    ]
    out += [field(name, "string").alias(name) for name in extra_fields or []]
    return accept_by_contract(classified).select(*out)


def accept_by_contract(classified: DataFrame) -> DataFrame:
    """Messages whose verdict is ok (the verdict is never null)."""
    return classified.where(F.col("verdict") == "ok")


def reject_by_contract(classified: DataFrame) -> DataFrame:
    """Every other message: the exact complement of ``accept_by_contract``."""
    return classified.where(F.col("verdict") != "ok")


def dead_letter_rows(classified: DataFrame, extra_fields: list[str] | None = None) -> DataFrame:
    """Every non-ok message unchanged, with its position, schema id and verdict."""
    return reject_by_contract(classified).select(
        "key",
        "value",
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        "schema_id",
        "verdict",
        *(extra_fields or []),
    )


def verdict_counts(classified: DataFrame) -> DataFrame:
    """Messages per verdict, one row for each of the six verdicts, 0 when none."""
    counts = classified.groupBy("verdict").agg(F.count(F.lit(1)).alias("messages"))
    spark = classified.sparkSession
    names = literal_rows(spark, [(v,) for v in VERDICTS], StructType([StructField("verdict", StringType())]))
    return names.join(F.broadcast(counts), "verdict", "left").select(
        "verdict", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages")
    )
