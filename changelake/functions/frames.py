"""Column expressions over framed messages, times and money; all JVM-native.

A frame is one magic byte ``00``, a 4-byte big-endian schema id, then an Avro
body. These helpers read and write the header with built-in Spark functions so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000
MILLIS_PER_HOUR = 3_600_000

# Verdicts in order of precedence: the first that applies is a message's verdict.
VERDICTS = ["null_value", "short_frame", "bad_magic", "unknown_schema", "bad_payload", "ok"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_div(a: Column, b: int) -> Column:
    """Exact integer division rounding toward negative infinity."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def frame_schema_id(value: Column | str) -> Column:
    """Bytes 2 to 5 of a frame as an unsigned big-endian integer; NULL under 5 bytes."""
    v = _c(value)
    return F.when(F.length(v) >= 5, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint"))


def frame_payload(value: Column | str) -> Column:
    """Everything after the 5-byte header; empty at exactly 5 bytes; NULL when shorter."""
    v = _c(value)
    return F.when(F.length(v) >= 5, F.substring(v, 6, 2147483647))


def frame_magic_ok(value: Column | str) -> Column:
    """True when the first byte is the frame's magic byte 00."""
    v = _c(value)
    return F.substring(v, 1, 1) == F.lit(bytes([0]))


def frame_header(schema_id: int) -> bytes:
    """The 5-byte header of a frame under ``schema_id``."""
    return bytes([0]) + int(schema_id).to_bytes(4, "big")


def header_verdict(value: Column | str, accepted_ids: list[int]) -> Column:
    """Verdict from the frame header alone; ``None`` means the body still needs a check."""
    v = _c(value)
    sid = frame_schema_id(v)
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.length(v) < 5, F.lit("short_frame"))
        .when(~frame_magic_ok(v), F.lit("bad_magic"))
        .when(~sid.isin(list(accepted_ids)) if accepted_ids else F.lit(True), F.lit("unknown_schema"))
        .otherwise(F.lit(None).cast("string"))
    )


def micros_to_timestamp(micros: Column | str) -> Column:
    """Epoch microseconds to an exact TIMESTAMP; NULL stays NULL."""
    return F.timestamp_micros(_c(micros))


def utc_date_from_micros(micros: Column | str) -> Column:
    """UTC calendar date of epoch microseconds, independent of the session zone."""
    m = _c(micros)
    return F.date_from_unix_date(floor_div(m, MICROS_PER_DAY).cast("int"))


def partition_date(micros: Column | str) -> Column:
    """The lake's partition value: the event's UTC calendar day; NULL stays NULL."""
    return utc_date_from_micros(micros)


def utc_date_from_millis(millis: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    m = _c(millis)
    return F.date_from_unix_date(floor_div(m, MILLIS_PER_DAY).cast("int"))


def utc_hour_from_millis(millis: Column | str) -> Column:
    """Epoch milliseconds truncated to the UTC hour, as a TIMESTAMP."""
    m = _c(millis)
    return F.timestamp_millis(m - F.pmod(m, F.lit(MILLIS_PER_HOUR)))


def wall_clock_micros(ntz: Column | str) -> Column:
    """A TIMESTAMP_NTZ wall-clock time read as UTC, in epoch microseconds.

    Computed from the calendar fields, so the session time zone plays no part.
    """
    t = _c(ntz)
    frac = F.date_part(F.lit("SECOND"), t)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(MICROS_PER_DAY)
        + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(t).cast("bigint") * F.lit(60_000_000)
        + (frac * F.lit(1_000_000)).cast("bigint")
    )


def wall_clock_as_utc(ntz: Column | str) -> Column:
    """A TIMESTAMP_NTZ wall-clock time taken as UTC, as a TIMESTAMP."""
    return F.timestamp_micros(wall_clock_micros(ntz))


def wall_clock_millis(ntz: Column | str) -> Column:
    """A TIMESTAMP_NTZ wall-clock time read as UTC, in epoch milliseconds (floored)."""
    return floor_div(wall_clock_micros(ntz), 1000)


def timestamp_millis_floor(ts: Column | str) -> Column:
    """A TIMESTAMP as epoch milliseconds, truncated toward the earlier millisecond."""
    return floor_div(F.unix_micros(_c(ts)), 1000)


def exact_price(price: Column | str) -> Column:
    """A double price as an exact 2-place decimal, from its shortest decimal text.

    Summing these instead of doubles keeps money totals exact.
    """
    return _c(price).try_cast("decimal(20,2)")


def scale_price(price: Column | str, factor: Column | str) -> Column:
    """Price times factor, rounded to 2 places half away from zero, in decimals."""
    return F.round(_c(price).cast("decimal(12,2)") * _c(factor).cast("decimal(6,4)"), 2).cast("decimal(10,2)")


def format_bytes(n: Column | str) -> Column:
    """Byte count as text in the largest 1024-based unit where it is at least 10.

    Units are bytes, kB, MB, GB and TB; the number is rounded half up to a whole
    number, for example ``10239 bytes`` or ``10 kB``.
    """
    b = _c(n).cast("decimal(38,0)")
    units = [("TB", 4), ("GB", 3), ("MB", 2), ("kB", 1)]
    expr = None
    for unit, power in units:
        scaled = b / F.lit(1024**power)
        text = F.concat(F.round(scaled, 0).cast("bigint").cast("string"), F.lit(" " + unit))
        expr = F.when(scaled >= 10, text) if expr is None else expr.when(scaled >= 10, text)
    return expr.otherwise(F.concat(b.cast("bigint").cast("string"), F.lit(" bytes")))
