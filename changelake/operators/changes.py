"""Change semantics on the source table: snapshot diffs, envelopes, updates, samples.

Snapshots are full reads of the source table keyed by ``id``. Comparing two of
them gives net changes (created, updated, deleted), which replayed onto the
older read rebuild the newer one. Change envelopes carry ``before`` and
``after`` row images as a capture connector writes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.frames import scale_price, wall_clock_millis
from changelake.operators.sequence import number_rows
from changelake.schemas import SOURCE_COLUMNS

VALUE_COLUMNS = [c for c in SOURCE_COLUMNS if c != "id"]

CAPTURE_CHANGES_SQL = """
WITH o AS (SELECT * FROM table_snapshots WHERE taken_at = TIMESTAMP '2024-03-15 00:00:00'),
     n AS (SELECT * FROM table_snapshots WHERE taken_at = TIMESTAMP '2024-03-22 00:00:00')
SELECT CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       coalesce(n.id, o.id) AS id,
       CASE WHEN n.id IS NULL THEN o.event_time ELSE n.event_time END AS event_time,
       CASE WHEN n.id IS NULL THEN o.event_type ELSE n.event_type END AS event_type,
       CASE WHEN n.id IS NULL THEN o.product_id ELSE n.product_id END AS product_id,
       CASE WHEN n.id IS NULL THEN o.category_id ELSE n.category_id END AS category_id,
       CASE WHEN n.id IS NULL THEN o.category_code ELSE n.category_code END AS category_code,
       CASE WHEN n.id IS NULL THEN o.brand ELSE n.brand END AS brand,
       CASE WHEN n.id IS NULL THEN o.price ELSE n.price END AS price,
       CASE WHEN n.id IS NULL THEN o.user_id ELSE n.user_id END AS user_id,
       CASE WHEN n.id IS NULL THEN o.user_session ELSE n.user_session END AS user_session
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.event_time IS DISTINCT FROM n.event_time OR o.event_type IS DISTINCT FROM n.event_type
   OR o.product_id IS DISTINCT FROM n.product_id OR o.category_id IS DISTINCT FROM n.category_id
   OR o.category_code IS DISTINCT FROM n.category_code OR o.brand IS DISTINCT FROM n.brand
   OR o.price IS DISTINCT FROM n.price OR o.user_id IS DISTINCT FROM n.user_id
   OR o.user_session IS DISTINCT FROM n.user_session
"""

SNAPSHOT_AS_CHANGES_SQL = """
SELECT 'r' AS op, CAST(epoch_ms(taken_at) AS BIGINT) AS ts_ms, id, event_time, event_type, product_id,
       category_id, category_code, brand, price, user_id, user_session
FROM table_snapshots WHERE taken_at = TIMESTAMP '2024-03-22 00:00:00'
"""

# Replaying the net changes onto the older read must give exactly the newer read.
APPLY_CHANGES_TO_SNAPSHOT_SQL = """
SELECT id, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM table_snapshots WHERE taken_at = TIMESTAMP '2024-03-22 00:00:00'
"""

UNWRAP_ENVELOPES_SQL = """
SELECT lsn, 'cdc.' || source['schema'] || '.' || source['table'] AS topic, op, ts_ms,
       CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id,
       CASE WHEN op = 'd' THEN before.event_time ELSE after.event_time END AS event_time,
       CASE WHEN op = 'd' THEN before.event_type ELSE after.event_type END AS event_type,
       CASE WHEN op = 'd' THEN before.product_id ELSE after.product_id END AS product_id,
       CASE WHEN op = 'd' THEN before.category_id ELSE after.category_id END AS category_id,
       CASE WHEN op = 'd' THEN before.category_code ELSE after.category_code END AS category_code,
       CASE WHEN op = 'd' THEN before.brand ELSE after.brand END AS brand,
       CASE WHEN op = 'd' THEN before.price ELSE after.price END AS price,
       CASE WHEN op = 'd' THEN before.user_id ELSE after.user_id END AS user_id,
       CASE WHEN op = 'd' THEN before.user_session ELSE after.user_session END AS user_session
FROM change_envelopes
WHERE op IS NOT NULL AND source['schema'] || '.' || source['table'] IN ('public.f_events')
"""

SOURCE_LAKE_RECONCILIATION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) AS rn FROM lake_events
), l AS (SELECT * FROM ranked WHERE rn = 1 AND op IS DISTINCT FROM 'd'),
s AS (SELECT * FROM table_snapshots WHERE taken_at = TIMESTAMP '2024-03-22 00:00:00')
SELECT coalesce(s.id, l.id) AS id,
       CASE WHEN l.id IS NULL THEN 'source_only' WHEN s.id IS NULL THEN 'lake_only' ELSE 'different' END AS status
FROM s FULL OUTER JOIN l ON s.id = l.id
WHERE s.id IS NULL OR l.id IS NULL
   OR timezone('UTC', s.event_time) IS DISTINCT FROM l.event_time
   OR s.event_type IS DISTINCT FROM l.event_type OR s.product_id IS DISTINCT FROM l.product_id
   OR s.category_id IS DISTINCT FROM l.category_id OR s.category_code IS DISTINCT FROM l.category_code
   OR s.brand IS DISTINCT FROM l.brand
   OR CAST(s.price AS DECIMAL(20,2)) IS DISTINCT FROM CAST(l.price AS DECIMAL(20,2))
   OR s.user_id IS DISTINCT FROM l.user_id OR s.user_session IS DISTINCT FROM l.user_session
"""


def snapshot(snapshots: DataFrame, taken_at: str) -> DataFrame:
    """The rows of one read of the source table, without ``taken_at``."""
    at = F.lit(taken_at).cast("timestamp_ntz")
    return snapshots.where(F.col("taken_at") == at).select(*SOURCE_COLUMNS)


def _differs(a: str, b: str, columns: list[str]) -> Column:
    return reduce(lambda x, y: x | y, [~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in columns])


def capture_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Net changes from ``old`` to ``new`` by ``key``: op c, u or d with the row.

    Created and updated rows carry the new image, deleted rows the old one.
    Nulls compare equal; text compares exactly. One shuffle join on the key,
    which is unique within each read, so no key is hot.
    """
    cols = [c for c in old.columns if c != key]
    o, n = old.alias("o"), new.alias("n")
    joined = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    op = (
        F.when(F.col(f"o.{key}").isNull(), F.lit("c"))
        .when(F.col(f"n.{key}").isNull(), F.lit("d"))
        .when(_differs("o", "n", cols), F.lit("u"))
    )
    gone = F.col(f"n.{key}").isNull()
    picked = [F.when(gone, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in [key] + cols]
    return joined.select(op.alias("op"), *picked).where(F.col("op").isNotNull())


def snapshot_as_changes(rows: DataFrame, taken_at: str) -> DataFrame:
    """Every row of one read as an initial-snapshot change: op 'r', ts_ms = read time."""
    ts = wall_clock_millis(F.lit(taken_at).cast("timestamp_ntz"))
    return rows.select(F.lit("r").alias("op"), ts.alias("ts_ms"), *SOURCE_COLUMNS)


def apply_changes(old: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Replay net changes onto ``old``: 'c' inserts, 'u' replaces, 'd' removes."""
    cols = old.columns
    kept = old.join(changes.select(key), key, "left_anti")
    upserts = changes.where(F.col("op").isin("c", "u")).select(*cols)
    return kept.unionByName(upserts)


def apply_updates(target: DataFrame, requests: DataFrame, key: str = "id") -> DataFrame:
    """Apply price and event-type requests to ``target`` rows, never inserting.

    Requests of one id apply in ``request_id`` order, each to the values the
    previous one left: price = round(price * factor, 2) in exact decimals, null
    staying null; event_type = the request's. Exact repeated requests count
    once; requests for absent ids change nothing.

    Sequential rounding is not associative, so each id's requests are folded
    in order inside one row: only requested ids (a join narrows them first)
    carry such a list, and its length is that id's number of requests.
    """
    reqs = requests.select(key, "request_id", "factor", "event_type").distinct()
    wanted = reqs.join(target.select(key), key, "left_semi")
    per_id = wanted.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("request_id", "factor", "event_type"))).alias("__reqs")
    )
    joined = target.join(per_id, key, "left")
    start = F.col("price").cast("decimal(10,2)")
    folded = F.aggregate(
        "__reqs",
        start,
        lambda acc, r: F.when(acc.isNull(), acc).otherwise(scale_price(acc, r["factor"])),
    )
    last_type = F.element_at(F.col("__reqs"), -1)["event_type"]
    has = F.col("__reqs").isNotNull()
    replaced = {
        "price": F.when(has, folded).otherwise(F.col("price")),
        "event_type": F.when(has, last_type).otherwise(F.col("event_type")),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in target.columns])


def sample_exact(rows: DataFrame, n: int, seed: int, key: str = "id", top_n_limit: int = 100_000) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by a seeded hash order.

    Ordering by a 64-bit hash of (seed, key) is a seeded random permutation, and
    the first n rows of it are the sample. Up to ``top_n_limit`` this is
    ``orderBy(...).limit(n)``, planned as a top-n per task. Larger samples number
    rows in hash order with the bucketed numbering instead, so no task holds a
    queue of n rows and no single task sorts everything.
    """
    order = F.xxhash64(F.lit(int(seed)), F.col(key))
    if n <= top_n_limit:
        return rows.orderBy(order, F.col(key)).limit(int(n))
    cols = rows.columns
    ranked = rows.withColumns({"__h": order, "__g": F.lit(0)})
    numbered = number_rows(ranked, "__g", "__h", "__n", bucket=1 << 44, tie_col=key)
    return numbered.where(F.col("__n") <= F.lit(int(n))).select(*cols)


def drop_tombstones(envelopes: DataFrame) -> DataFrame:
    """Remove tombstones: the null-operation records that follow deletes."""
    return envelopes.where(F.col("op").isNotNull())


def route_tables(envelopes: DataFrame, tables: list[str], prefix: str = "cdc") -> DataFrame:
    """Keep envelopes of the listed ``schema.table`` names and add their topic name."""
    name = F.concat_ws(".", F.col("source.schema"), F.col("source.table"))
    topic = F.concat_ws(".", F.lit(prefix), F.col("source.schema"), F.col("source.table"))
    return envelopes.where(name.isin(list(tables))).withColumn("topic", topic)


def unwrap_envelope(envelopes: DataFrame, row_columns: list[str] = SOURCE_COLUMNS, deletes: str = "keep") -> DataFrame:
    """Replace the before/after envelope by the row image, keeping op and capture time.

    Creates, snapshot reads and updates take ``after``; deletes take ``before``
    (``deletes="keep"``) or are left out (``deletes="drop"``).
    """
    rows = envelopes if deletes == "keep" else envelopes.where(F.col("op") != "d")
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    extra = [c for c in ("lsn", "topic") if c in envelopes.columns]
    return rows.select(*extra, "op", "ts_ms", *[image[c].alias(c) for c in row_columns])


def unwrap_envelopes(envelopes: DataFrame, tables: list[str], row_columns: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """Flatten envelopes to row images with op, capture time, position and topic.

    Tombstones are dropped, only listed ``schema.table`` names are kept, and
    deletes keep the row's last image.
    """
    return unwrap_envelope(route_tables(drop_tombstones(envelopes), tables), row_columns)


def reconcile(source: DataFrame, lake_state: DataFrame, key: str = "id") -> DataFrame:
    """Ids missing on one side, or present on both with different values.

    Source times are wall-clock read as UTC and prices compare as exact 2-place
    decimals; nulls equal nulls and text compares exactly.
    """
    from changelake.functions.frames import exact_price, wall_clock_as_utc

    s = source.select(
        key,
        wall_clock_as_utc("event_time").alias("event_time"),
        *[c for c in VALUE_COLUMNS if c not in ("event_time", "price")],
        F.col("price").cast("decimal(20,2)").alias("price"),
    ).alias("s")
    lk = lake_state.select(
        key, "event_time", *[c for c in VALUE_COLUMNS if c not in ("event_time", "price")], exact_price("price").alias("price")
    ).alias("l")
    joined = s.join(lk, F.col(f"s.{key}") == F.col(f"l.{key}"), "full_outer")
    status = (
        F.when(F.col(f"l.{key}").isNull(), F.lit("source_only"))
        .when(F.col(f"s.{key}").isNull(), F.lit("lake_only"))
        .when(_differs("s", "l", VALUE_COLUMNS), F.lit("different"))
    )
    return joined.select(F.coalesce(F.col(f"s.{key}"), F.col(f"l.{key}")).alias(key), status.alias("status")).where(
        F.col("status").isNotNull()
    )
