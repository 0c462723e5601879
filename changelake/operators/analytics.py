"""Reports over the lake and its current state: daily totals, users, prices, sessions.

Money is summed as exact 2-place decimals, never as doubles. Every report is an
aggregation with partial aggregation; exact quantiles work on per-value counts,
so their cost follows the number of distinct prices, not the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.frames import exact_price

DAILY_EVENT_SUMMARY_SQL = """
SELECT date, event_type, count(*) AS changes,
       CAST(sum(CAST(price AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS price_total
FROM lake_events GROUP BY date, event_type
"""

DISTINCT_USERS_PER_DAY_SQL = """
SELECT date, count(DISTINCT user_id) AS users FROM lake_events GROUP BY date
"""

LAKE_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM lake_events"

CURRENT_STATE_DAILY_SUMMARY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) AS rn FROM lake_events
), current AS (SELECT * FROM ranked WHERE rn = 1 AND op IS DISTINCT FROM 'd')
SELECT date, event_type, count(*) AS rows,
       CAST(sum(CAST(price AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS price_total
FROM current GROUP BY date, event_type
"""

PURCHASE_REVENUE_BY_BRAND_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) AS rn FROM lake_events
), current AS (SELECT * FROM ranked WHERE rn = 1 AND op IS DISTINCT FROM 'd')
SELECT brand, count(*) AS purchases, CAST(sum(CAST(price AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS revenue
FROM current WHERE event_type = 'purchase' GROUP BY brand
"""

USER_RETENTION_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) AS rn FROM lake_events
), active AS (
  SELECT DISTINCT user_id, date FROM ranked WHERE rn = 1 AND op IS DISTINCT FROM 'd' AND user_id IS NOT NULL AND date IS NOT NULL
), days AS (SELECT date, min(date) OVER (PARTITION BY user_id) AS first_date FROM active),
counts AS (SELECT first_date, CAST(date - first_date AS INT) AS days_after, count(*) AS users FROM days GROUP BY 1, 2)
SELECT first_date, days_after, users, users / max(CASE WHEN days_after = 0 THEN users END) OVER (PARTITION BY first_date) AS share
FROM counts
"""

SESSION_FUNNEL_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) AS rn FROM lake_events
), current AS (SELECT * FROM ranked WHERE rn = 1 AND op IS DISTINCT FROM 'd'),
s AS (
  SELECT date, user_session, max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
         max(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM current WHERE user_session IS NOT NULL AND user_session <> '' GROUP BY 1, 2
)
SELECT date, count(*) AS sessions, CAST(sum(v) AS BIGINT) AS viewed, CAST(sum(c) AS BIGINT) AS carted,
       CAST(sum(p) AS BIGINT) AS purchased
FROM s GROUP BY date
"""

SESSION_SUMMARY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) AS rn FROM lake_events
), current AS (SELECT * FROM ranked WHERE rn = 1 AND op IS DISTINCT FROM 'd')
SELECT user_session, count(*) AS rows, count(DISTINCT user_id) AS users, min(event_time) AS first_event,
       max(event_time) AS last_event, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM current WHERE user_session IS NOT NULL AND user_session <> '' GROUP BY user_session
"""

TOP_PRODUCTS_BY_VIEWS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) AS rn FROM lake_events
), current AS (SELECT * FROM ranked WHERE rn = 1 AND op IS DISTINCT FROM 'd'),
c AS (SELECT product_id, count(*) AS views FROM current
      WHERE event_type = 'view' AND product_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank, product_id, views
FROM c ORDER BY views DESC, product_id LIMIT 20
"""

PRICE_QUANTILES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) AS rn FROM lake_events
), current AS (SELECT * FROM ranked WHERE rn = 1 AND op IS DISTINCT FROM 'd'),
r AS (
  SELECT event_type, price, row_number() OVER (PARTITION BY event_type ORDER BY price) AS rn,
         count(*) OVER (PARTITION BY event_type) AS n
  FROM current WHERE price IS NOT NULL
)
SELECT event_type, max(n) AS rows,
       min(price) FILTER (WHERE rn >= ceil(CAST(0.5 AS DECIMAL(10,6)) * n)) AS p50,
       min(price) FILTER (WHERE rn >= ceil(CAST(0.9 AS DECIMAL(10,6)) * n)) AS p90,
       min(price) FILTER (WHERE rn >= ceil(CAST(0.99 AS DECIMAL(10,6)) * n)) AS p99
FROM r GROUP BY event_type
"""

QUANTILES = (0.5, 0.9, 0.99)


def daily_summary(rows: DataFrame, count_name: str = "changes") -> DataFrame:
    """Rows and exact price total per (date, event_type); nulls form their own groups."""
    return rows.groupBy("date", "event_type").agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(exact_price("price")).cast("decimal(20,2)").alias("price_total"),
    )


def count_rows(rows: DataFrame) -> DataFrame:
    """One row: the number of rows, counted in one pass with partial counts per task."""
    return rows.agg(F.count(F.lit(1)).alias("rows"))


def distinct_users_per_day(rows: DataFrame) -> DataFrame:
    """Exact distinct non-null users per date."""
    per = rows.select("date", "user_id").distinct()
    return per.groupBy("date").agg(F.count("user_id").alias("users"))


def approx_distinct_users_per_day(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null users per date."""
    return rows.groupBy("date").agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"))


def exact_quantiles(rows: DataFrame, group: str, value: str, qs=QUANTILES) -> DataFrame:
    """Per group: n and, for each q, the smallest value v with at least q*n values <= v.

    Values are first counted per (group, value) with partial aggregation; the
    running counts then come from a window over those distinct values only.
    """
    vals = rows.where(F.col(value).isNotNull())
    counts = vals.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(group).orderBy(value)
    run = counts.select(
        group,
        value,
        F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__cum"),
        F.sum("__c").over(Window.partitionBy(group)).alias("__n"),
    )
    aggs = [F.first("__n").alias("rows")]
    for q in qs:
        need = F.ceil(F.lit(q).cast("decimal(10,6)") * F.col("__n"))
        aggs.append(F.min(F.when(F.col("__cum") >= need, F.col(value))).alias(f"p{int(round(q * 100))}"))
    return run.groupBy(group).agg(*aggs)


def approx_quantiles(rows: DataFrame, group: str, value: str, qs=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Per group: n and approximate q-quantiles (rank error about n / accuracy)."""
    vals = rows.where(F.col(value).isNotNull())
    agg = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, list(qs), accuracy).alias("__p"),
    )
    return agg.select(group, "rows", *[F.col("__p")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(qs)])


def top_counts(rows: DataFrame, key: str, k: int, count_name: str) -> DataFrame:
    """The k keys with the most rows, ties by smaller key, ranked 1 to k."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc_nulls_last(key)).limit(k)
    # At most k rows here, so one ordered window is cheap.
    order = Window.orderBy(F.desc(count_name), F.asc_nulls_last(key))
    return top.select(F.row_number().over(order).alias("rank"), key, F.col(count_name).cast("bigint").alias(count_name))


def approx_top_counts(rows: DataFrame, key: str, k: int, count_name: str, max_items: int = 16_384) -> DataFrame:
    """Approximate k most frequent keys from a frequent-items sketch.

    Each task builds a bounded sketch of at most ``max_items`` counters and the
    sketches are merged once, so no shuffle by key happens at all. Estimates are
    within about 3.5 / ``max_items`` of the row count of the true counts.
    """
    sketch = rows.where(F.col(key).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(max_items)).alias("__top")
    )
    items = sketch.select(F.explode("__top").alias("__e")).select(
        F.col("__e.item").alias(key), F.col("__e.count").cast("bigint").alias(count_name)
    )
    # At most k rows here.
    order = Window.orderBy(F.desc(count_name), F.asc_nulls_last(key))
    return items.select(F.row_number().over(order).alias("rank"), key, count_name)


def revenue_by(rows: DataFrame, key: str) -> DataFrame:
    """Purchases and exact revenue per key value; '' and null are separate groups."""
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(exact_price("price")).cast("decimal(20,2)").alias("revenue"),
    )


def with_session(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("user_session").isNotNull() & (F.col("user_session") != ""))


def user_retention(current: DataFrame) -> DataFrame:
    """Per date on which users were first seen: how many of them are active again some days later, and their share.

    ``current`` holds (user_id, date, ...); rows without either count for nobody. A user's rows are reduced to their
    distinct dates within each task first, so one user with most rows costs no more than the calendar has days.
    """
    seen = current.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
    users = seen.groupBy("user_id").agg(F.min("date").alias("first_date"), F.collect_set("date").alias("dates"))
    active = users.select("first_date", F.explode("dates").alias("date"))
    counts = active.groupBy("first_date", F.datediff("date", "first_date").alias("days_after")).agg(F.count(F.lit(1)).alias("users"))
    # All of them are active on the first day, and fewer or as many on any other.
    return counts.withColumn("share", F.col("users") / F.max("users").over(Window.partitionBy("first_date")))


def session_funnel(rows: DataFrame) -> DataFrame:
    """Per date: sessions, and how many of them viewed, carted and purchased.

    Sessions are first reduced to one row per (date, session) with flags, so the
    per-date counts need no distinct aggregation.
    """
    per = with_session(rows).groupBy("date", "user_session").agg(
        F.max((F.col("event_type") == "view").cast("int")).alias("__v"),
        F.max((F.col("event_type") == "cart").cast("int")).alias("__c"),
        F.max((F.col("event_type") == "purchase").cast("int")).alias("__p"),
    )
    return per.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("__v"), F.lit(0)).cast("bigint").alias("viewed"),
        F.coalesce(F.sum("__c"), F.lit(0)).cast("bigint").alias("carted"),
        F.coalesce(F.sum("__p"), F.lit(0)).cast("bigint").alias("purchased"),
    )


def session_summary(rows: DataFrame) -> DataFrame:
    """Per session: rows, distinct users, first and last event time, purchases."""
    s = with_session(rows)
    per_user = s.groupBy("user_session", "user_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("event_time").alias("__first"),
        F.max("event_time").alias("__last"),
        F.count(F.when(F.col("event_type") == "purchase", F.lit(1))).alias("__p"),
    )
    return per_user.groupBy("user_session").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count("user_id").cast("bigint").alias("users"),
        F.min("__first").alias("first_event"),
        F.max("__last").alias("last_event"),
        F.sum("__p").cast("bigint").alias("purchases"),
    )


#: Products of one session that are paired with each other in one group.
SESSION_BLOCK = 200

PRODUCTS_SEEN_TOGETHER_SQL = """
WITH newest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_offset DESC) AS rn FROM lake_events),
     seen AS (SELECT DISTINCT user_session, product_id FROM newest
              WHERE rn = 1 AND op IS DISTINCT FROM 'd' AND product_id IS NOT NULL AND user_session <> ''),
     pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS sessions
               FROM seen a JOIN seen b ON a.user_session = b.user_session AND a.product_id <> b.product_id GROUP BY 1, 2),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_product_id) AS rank FROM pairs)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_product_id, sessions FROM ranked WHERE rank <= 10
"""


def products_seen_together(current: DataFrame, k: int = 10, block: int = SESSION_BLOCK) -> DataFrame:
    """For every product, the ``k`` others that share the most sessions with it, ties by smaller id.

    Repeats within a session count once; rows without a product or a session do not count. The products of a long session are
    dealt into blocks of about ``block``, and each two blocks meet in a group of their own, so no task has to
    hold or pair a whole session. Pairs are counted in one direction and turned round afterwards.
    """
    seen = current.where(F.col("product_id").isNotNull() & (F.col("user_session") != "")).select("user_session", "product_id").distinct()
    blocks = seen.groupBy("user_session").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = seen.join(blocks, "user_session").withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    one = dealt.select("user_session", "product_id", F.col("block").alias("i"), F.explode(F.sequence(F.col("block"), F.col("blocks") - 1)).alias("j"))
    two = dealt.select("user_session", F.col("product_id").alias("other_product_id"), F.explode(F.sequence(F.lit(0), F.col("block"))).alias("i"), F.col("block").alias("j"))
    met = one.join(two, ["user_session", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("product_id") < F.col("other_product_id")))
    low, high = F.least("product_id", "other_product_id"), F.greatest("product_id", "other_product_id")
    counts = met.groupBy(low.alias("low"), high.alias("high")).agg(F.count(F.lit(1)).alias("sessions"))
    pair = lambda a, b: F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_product_id"))
    both = F.array(pair("low", "high"), pair("high", "low"))
    turned = counts.select(F.inline(both), "sessions")
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("sessions"), "other_product_id"))
    return turned.withColumn("rank", rank).where(F.col("rank") <= k).select("product_id", "rank", "other_product_id", "sessions")
