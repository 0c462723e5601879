"""Parse raw CSV export lines into typed source rows, with a verdict per line.

A data line holds nine fields by position, comma-separated, with ``"`` quoting
and ``""`` for a quote inside quotes. The first verdict that applies:

``field_count``  not nine fields (an empty line has one)
``bad_time``     event_time is not ``YYYY-MM-DD HH:MM:SS``, optionally + `` UTC``
``bad_number``   a non-empty id is not a BIGINT, or a non-empty price not a decimal
``price_range``  the price, rounded to 2 places, exceeds 99999999.99 in size
``ok``           otherwise

For ok lines text stays exactly as written ('' kept), empty numbers are null and
prices are rounded half away from zero to DECIMAL(10,2). Parsing is native:
``split`` on commas outside quotes, then per-field expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.frames import floor_div
from changelake.operators.sequence import number_rows
from changelake.schemas import EVENT_FIELDS, SOURCE_COLUMNS

# The header line of an export file.
CSV_HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"

# Marks the commas outside quotes; text lines hold no NUL characters.
FIELD_SEPARATOR = "\x00,\x00"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]( UTC)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
PRICE_LIMIT = "99999999.99"

LOAD_VERDICTS = ["field_count", "bad_time", "bad_number", "price_range", "ok"]

REPEATED_EVENT_LINES_SQL = """
WITH r AS (SELECT * FROM event_lines WHERE line_no >= 2 AND line <> ''),
     g AS (SELECT line, count(*) AS copies FROM r GROUP BY line HAVING count(*) > 1),
     f AS (SELECT line, file_name, line_no, row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) AS rn FROM r)
SELECT g.line, g.copies, f.file_name AS first_file, f.line_no AS first_line_no
FROM g JOIN f ON g.line = f.line AND f.rn = 1
"""


def split_fields(line: Column) -> Column:
    """The line's fields: split on commas outside quotes, quotes removed.

    Lines without a quote take a plain split. In others every second piece between
    quotes is inside them, counted from the left, and only commas in the rest separate.
    """
    outside = lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(FIELD_SEPARATOR))).otherwise(piece)
    marked = F.array_join(F.transform(F.split(line, '"', -1), outside), '"')
    quoted = F.transform(
        F.split(marked, FIELD_SEPARATOR, -1),
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def _time(text: Column) -> Column:
    """Event time as written; fields sit at fixed places once the shape matches."""
    parts = [F.substring(text, start, width).cast("int") for start, width in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(text.rlike(TIME_PATTERN), F.try_make_timestamp_ntz(*parts))


def _integer(text: Column) -> tuple[Column, Column]:
    """(value, bad) for an optional BIGINT field."""
    empty = text == ""
    value = F.when(~empty & text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    return value, ~empty & value.isNull()


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``verdict`` and the nine typed event columns (null unless ok)."""
    f = F.col("__fields")
    raw = {name: F.get(f, i) for i, name in enumerate(EVENT_FIELDS)}
    event_time = _time(raw["event_time"])
    product_id, product_bad = _integer(raw["product_id"])
    category_id, category_bad = _integer(raw["category_id"])
    user_id, user_bad = _integer(raw["user_id"])
    price_text = raw["price"]
    price_empty = price_text == ""
    price_bad = ~price_empty & ~price_text.rlike(DECIMAL_PATTERN)
    price_exact = F.when(~price_empty & ~price_bad, price_text.try_cast("decimal(38,18)"))
    price = F.round(price_exact, 2)
    price_range = ~price_empty & ~price_bad & (price_exact.isNull() | (F.abs(price) > F.lit(PRICE_LIMIT).cast("decimal(38,18)")))
    verdict = (
        F.when(F.size(f) != 9, F.lit("field_count"))
        .when(event_time.isNull(), F.lit("bad_time"))
        .when(product_bad | category_bad | user_bad | price_bad, F.lit("bad_number"))
        .when(price_range, F.lit("price_range"))
        .otherwise(F.lit("ok"))
    )
    typed = {
        "event_time": event_time,
        "event_type": raw["event_type"],
        "product_id": product_id,
        "category_id": category_id,
        "category_code": raw["category_code"],
        "brand": raw["brand"],
        "price": price.cast("decimal(10,2)"),
        "user_id": user_id,
        "user_session": raw["user_session"],
    }
    staged = lines.withColumn("__fields", split_fields(F.col(line_col))).withColumn("verdict", verdict)
    ok = F.col("verdict") == "ok"
    return staged.select(*lines.columns, "verdict", *[F.when(ok, typed[c]).alias(c) for c in EVENT_FIELDS])


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines only (line 1 of a file is its header), with ``record`` = line_no - 1."""
    return lines.where(F.col("line_no") >= 2).withColumn("record", F.col("line_no") - 1)


def file_positions(progress: DataFrame) -> DataFrame:
    """Records already loaded per file: the position of each file's latest commit."""
    from changelake.operators.offsets import progress_positions

    return progress_positions(progress).select(F.col("source").alias("file_name"), F.col("position").alias("__done"))


def remaining_records(lines: DataFrame, progress: DataFrame) -> DataFrame:
    """Data records after each file's committed position."""
    recs = data_lines(lines)
    done = file_positions(progress)
    joined = recs.join(done, "file_name", "left")
    return joined.where(F.col("record") > F.coalesce(F.col("__done"), F.lit(0))).drop("__done")


def assign_ids(parsed: DataFrame, first_id: int | Column) -> DataFrame:
    """Consecutive ids from ``first_id`` over ok records in (file_name, line_no) order."""
    return number_rows(parsed, "file_name", "line_no", "id", start=first_id, where=F.col("verdict") == "ok")


def slice_batches(numbered: DataFrame, batch_size: int, n_col: str = "__n") -> DataFrame:
    """Cut numbered records into batches of ``batch_size``: record n falls in batch (n - 1) div batch_size + 1."""
    return numbered.withColumn("batch", floor_div(F.col(n_col) - 1, batch_size) + 1)


def source_rows(with_ids: DataFrame, extra_fields: list[str] | None = None) -> DataFrame:
    return with_ids.where(F.col("verdict") == "ok").select(*SOURCE_COLUMNS, *(extra_fields or []))


def quarantined_lines(parsed: DataFrame, extra_fields: list[str] | None = None) -> DataFrame:
    return parsed.where(F.col("verdict") != "ok").select("file_name", "line_no", "line", "verdict", *(extra_fields or []))


def verdict_summary(parsed: DataFrame) -> DataFrame:
    """Lines per (file, verdict)."""
    return parsed.groupBy("file_name", "verdict").agg(F.count(F.lit(1)).alias("lines"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines occurring more than once, with the first place each occurs."""
    recs = lines.where((F.col("line_no") >= 2) & (F.col("line") != ""))
    agg = recs.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("file_name", "line_no")).alias("__first"),
    )
    return agg.where(F.col("copies") > 1).select(
        "line", "copies", F.col("__first.file_name").alias("first_file"), F.col("__first.line_no").alias("first_line_no")
    )
