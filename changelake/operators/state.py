"""Current state, history and repair of a change-history lake.

The lake is append-only: every version of a row is stored once per log position
``(kafka_partition, kafka_offset)``, and copies at one position are identical.
All versions of one key share a log partition, so the offset orders them.

Skew: one key may hold a large share of all versions. Latest-version lookups are
therefore aggregations (``max_by`` with map-side partial aggregation) rather than
windows partitioned by key, and the version numbering splits each key's history
into bounded offset buckets before any window runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.frames import floor_div

POSITION = ["kafka_partition", "kafka_offset"]

# Offsets per bucket when numbering versions: bounds the rows of one window group.
VERSION_BUCKET = 1 << 20

LATEST_STATE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) AS rn
  FROM lake_events
)
SELECT id, event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, op, ts_ms, kafka_offset, kafka_partition, date
FROM ranked WHERE rn = 1 AND op IS DISTINCT FROM 'd'
"""

POINT_IN_TIME_STATE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) AS rn
  FROM lake_events WHERE ts_ms <= 1710460800000
)
SELECT id, event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, op, ts_ms, kafka_offset, kafka_partition, date
FROM ranked WHERE rn = 1 AND op IS DISTINCT FROM 'd'
"""

VERSION_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT id, kafka_partition, kafka_offset, op, ts_ms FROM lake_events),
v AS (
  SELECT *, row_number() OVER w AS version, lead(ts_ms) OVER w AS valid_to_ms, lead(kafka_offset) OVER w AS nxt
  FROM p WINDOW w AS (PARTITION BY id ORDER BY kafka_offset)
)
SELECT id, kafka_partition, kafka_offset, op, version, ts_ms AS valid_from_ms, valid_to_ms,
       (nxt IS NULL AND op IS DISTINCT FROM 'd') AS is_current
FROM v
"""

DUPLICATE_AUDIT_SQL = """
SELECT kafka_partition, kafka_offset, count(*) AS copies,
       count(DISTINCT ROW(id, event_time, event_type, product_id, category_id, category_code, brand,
                          price, user_id, user_session, op, ts_ms, date)) > 1 AS differing
FROM lake_events GROUP BY 1, 2 HAVING count(*) > 1
"""

DEDUPLICATE_LAKE_SQL = """
SELECT DISTINCT id, event_time, event_type, product_id, category_id, category_code, brand, price,
       user_id, user_session, op, ts_ms, kafka_offset, kafka_partition, date
FROM lake_events
"""


def distinct_positions(lake: DataFrame) -> DataFrame:
    """One row per log position; copies at one position are identical."""
    return lake.dropDuplicates(POSITION)


def latest_versions(lake: DataFrame, key: str = "id", order: str = "kafka_offset") -> DataFrame:
    """Per key, the row with the greatest ``order`` value, deletes included.

    An aggregation with partial (map-side) aggregation, so a key holding a third
    of all rows costs one row per task before the shuffle.
    """
    cols = lake.columns
    picked = lake.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("__row"))
    return picked.select("__row.*")


def is_delete(op_col: str = "op"):
    return F.col(op_col).eqNullSafe("d")


def latest_state(lake: DataFrame) -> DataFrame:
    """Current row per id: the latest version, then without deleted ids.

    The latest version is chosen before deletes are removed, so an older version
    never comes back for a deleted id.
    """
    return latest_versions(lake).where(~is_delete())


def point_in_time_state(lake: DataFrame, as_of_ms: int) -> DataFrame:
    """State of every id as of capture time ``as_of_ms`` (rows with null ts_ms ignored)."""
    return latest_state(lake.where(F.col("ts_ms") <= F.lit(as_of_ms)))


def merge_state(state_with_deletes: DataFrame, increment: DataFrame) -> DataFrame:
    """Latest versions after adding an increment to a state that keeps deletes.

    Both inputs have the lake's columns. The result still holds delete versions,
    so later increments merge correctly; filter with ``~is_delete()`` for the
    current state.
    """
    both = state_with_deletes.unionByName(increment.select(*state_with_deletes.columns))
    return latest_versions(both)


def version_history(lake: DataFrame, bucket: int = VERSION_BUCKET) -> DataFrame:
    """Validity interval of every stored version of every id, with a current flag.

    ``version`` is the 1-based rank of a position among its id's positions by
    offset; ``valid_to_ms`` is the next version's ``ts_ms``; ``is_current`` marks
    the last version unless it is a delete.

    Each id's history is cut into offset buckets of ``bucket`` positions. A window
    per (id, bucket) numbers rows locally; a small per-bucket table, one row per
    (id, bucket), carries the counts of earlier buckets and the first ``ts_ms`` of
    the next bucket. No window group holds more than ``bucket`` rows, however many
    versions one id has.
    """
    rows = distinct_positions(lake).select("id", "kafka_partition", "kafka_offset", "op", "ts_ms")
    rows = rows.withColumn("__b", floor_div(F.col("kafka_offset"), bucket))
    buckets = rows.groupBy("id", "__b").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min_by("ts_ms", "kafka_offset").alias("__first_ts"),
    )
    by_id = Window.partitionBy("id").orderBy("__b")
    buckets = buckets.select(
        "id",
        "__b",
        (F.sum("__n").over(by_id.rowsBetween(Window.unboundedPreceding, -1))).alias("__before"),
        F.lead("__first_ts").over(by_id).alias("__next_first_ts"),
        F.lead("__b").over(by_id).isNull().alias("__last_bucket"),
    )
    in_bucket = Window.partitionBy("id", "__b").orderBy("kafka_offset")
    local = rows.select(
        "*",
        F.row_number().over(in_bucket).alias("__rn"),
        F.lead("ts_ms").over(in_bucket).alias("__next_ts"),
        F.lead("kafka_offset").over(in_bucket).isNull().alias("__last_in_bucket"),
    )
    joined = local.join(buckets, ["id", "__b"])
    last = F.col("__last_in_bucket") & F.col("__last_bucket")
    return joined.select(
        "id",
        "kafka_partition",
        "kafka_offset",
        "op",
        (F.coalesce(F.col("__before"), F.lit(0)) + F.col("__rn")).cast("bigint").alias("version"),
        F.col("ts_ms").alias("valid_from_ms"),
        F.when(F.col("__last_in_bucket"), F.col("__next_first_ts")).otherwise(F.col("__next_ts")).alias("valid_to_ms"),
        (last & ~is_delete()).alias("is_current"),
    )


def duplicate_positions(lake: DataFrame) -> DataFrame:
    """Log positions held by more than one lake row, with copies and a differing flag.

    A narrow count per position finds the repeated positions first; only their
    rows are then compared column by column, nulls equal to nulls.
    """
    counts = lake.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    rows = lake.join(counts.select(*POSITION), POSITION, "left_semi")
    others = [c for c in lake.columns if c not in POSITION]
    row = F.struct(*others)
    compared = rows.groupBy(*POSITION).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    return counts.join(compared, POSITION).select(
        *POSITION,
        F.col("copies").cast("bigint").alias("copies"),
        (~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("differing"),
    )


def high_water_marks(lake: DataFrame) -> DataFrame:
    """Greatest stored offset per log partition."""
    return lake.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("max_offset"))
