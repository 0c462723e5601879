"""Read positions: committed progress, resume points, start-offset JSON, lag.

Progress is an append-only table with one row per commit of a (source,
partition) position. The current position of a pair is the one of its greatest
``batch_id``. Resume points are small by nature (one per log partition), so they
are collected to the driver and turned into literal offset
predicates that reach the Parquet scan, or into a Kafka ``startingOffsets``
document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from changelake.functions.frames import format_bytes
from changelake.sources.tables import literal_rows

# Above this many partitions, offset bounds are applied by a join instead of literals.
MAX_LITERAL_PARTITIONS = 2_000

PROGRESS_POSITIONS_SQL = """
WITH commits AS (SELECT DISTINCT source, partition, position, batch_id FROM ingest_progress),
     best AS (SELECT source, partition, max(batch_id) AS batch_id FROM commits GROUP BY 1, 2)
SELECT c.source, c.partition, c.batch_id, max(c.position) AS position
FROM commits c JOIN best b USING (source, partition, batch_id)
GROUP BY 1, 2, 3
"""

HIGH_WATER_MARKS_SQL = """
SELECT kafka_partition, max(kafka_offset) AS max_offset FROM lake_events GROUP BY 1
"""

RESUME_OFFSETS_SQL = """
WITH m AS (SELECT kafka_partition AS partition, max(kafka_offset) AS mx FROM lake_events GROUP BY 1),
     e AS (SELECT CAST(range AS INTEGER) AS partition FROM range(6))
SELECT coalesce(e.partition, m.partition) AS partition, CAST(coalesce(m.mx + 1, -2) AS BIGINT) AS start_offset
FROM e FULL OUTER JOIN m ON e.partition = m.partition
"""

CONSUMER_LAG_SQL = """
WITH p AS (SELECT DISTINCT source, partition, position, batch_id FROM ingest_progress
           WHERE source = 'cdc.public.f_events'),
     b AS (SELECT partition, max(batch_id) AS batch_id FROM p GROUP BY 1),
     r AS (SELECT p.partition, max(p.position) AS pos FROM p JOIN b USING (partition, batch_id) GROUP BY 1),
     u AS (SELECT l.partition, count(*) AS lag_messages,
                  CAST(sum(coalesce(octet_length(l.value), 0)) AS BIGINT) AS lag_bytes
           FROM change_log l LEFT JOIN r ON l.partition = r.partition
           WHERE r.pos IS NULL OR l."offset" >= r.pos GROUP BY 1)
SELECT partition, lag_messages, lag_bytes,
       CASE WHEN lag_bytes / 1099511627776.0 >= 10 THEN CAST(round(lag_bytes / 1099511627776.0) AS BIGINT) || ' TB'
            WHEN lag_bytes / 1073741824.0 >= 10 THEN CAST(round(lag_bytes / 1073741824.0) AS BIGINT) || ' GB'
            WHEN lag_bytes / 1048576.0 >= 10 THEN CAST(round(lag_bytes / 1048576.0) AS BIGINT) || ' MB'
            WHEN lag_bytes / 1024.0 >= 10 THEN CAST(round(lag_bytes / 1024.0) AS BIGINT) || ' kB'
            ELSE CAST(lag_bytes AS VARCHAR) || ' bytes' END AS lag_text
FROM u WHERE lag_bytes > 104857600
"""


def progress_positions(progress: DataFrame) -> DataFrame:
    """Current position per (source, partition): that of the greatest batch_id.

    When several commits share that batch_id, the greatest position wins;
    repeated commits count once.
    """
    best = progress.groupBy("source", "partition").agg(F.max(F.struct("batch_id", "position")).alias("__c"))
    return best.select("source", "partition", F.col("__c.batch_id").alias("batch_id"), F.col("__c.position").alias("position"))


def resume_points(progress: DataFrame, source: str) -> dict[int, int]:
    """Committed next positions of one source, by partition: one small row for each log partition."""
    rows = (
        progress_positions(progress.where(F.col("source") == source))
        .select("partition", "position")
        .collect()
    )
    return {int(r["partition"]): int(r["position"]) for r in rows}


def offset_window(
    lower: dict[int, int],
    upper: dict[int, int] | None = None,
    partition_col: str = "partition",
    offset_col: str = "offset",
    others: bool = True,
) -> Column:
    """Predicate keeping messages at or after ``lower[p]`` and before ``upper[p]``.

    Partitions missing from ``lower`` start at their first message; partitions
    missing from ``upper`` are read to the end. Partitions in neither are kept
    when ``others`` is true and dropped otherwise.
    """
    upper = upper or {}
    parts = sorted(set(lower) | set(upper))
    terms = []
    for p in parts:
        t = F.col(partition_col) == F.lit(p)
        if p in lower:
            t = t & (F.col(offset_col) >= F.lit(lower[p]))
        if p in upper:
            t = t & (F.col(offset_col) < F.lit(upper[p]))
        terms.append(t)
    if others:
        rest = ~F.col(partition_col).isin(parts) if parts else F.lit(True)
    else:
        rest = F.lit(False)
    return reduce(lambda a, b: a | b, terms, rest)


def unread(log: DataFrame, lower: dict[int, int], upper: dict[int, int] | None = None) -> DataFrame:
    """Messages of ``log`` inside the offset window, as literals or as a join.

    Small partition counts become literal predicates that Parquet pushdown can
    use; very many partitions go through a join with a bounds table instead.
    """
    parts = set(lower) | set(upper or {})
    if len(parts) <= MAX_LITERAL_PARTITIONS:
        return log.where(offset_window(lower, upper))
    spark = log.sparkSession
    upper = upper or {}
    schema = StructType([StructField("partition", IntegerType()), StructField("__lo", LongType()), StructField("__hi", LongType())])
    bounds = literal_rows(spark, [(p, lower.get(p), upper.get(p)) for p in sorted(parts)], schema)
    joined = log.join(bounds, "partition", "left")
    keep = (F.col("__lo").isNull() | (F.col("offset") >= F.col("__lo"))) & (
        F.col("__hi").isNull() | (F.col("offset") < F.col("__hi"))
    )
    return joined.where(keep).drop("__lo", "__hi")


def resume_offsets(lake: DataFrame, num_partitions: int = 6) -> DataFrame:
    """Start offset per partition when adopting a lake: stored maximum + 1, else -2.

    Partitions 0 to ``num_partitions - 1`` always appear; partitions beyond them
    that the lake holds are kept too.
    """
    spark = lake.sparkSession
    marks = lake.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("__max"))
    expected = spark.range(num_partitions).select(F.col("id").cast("int").alias("kafka_partition"))
    both = expected.join(marks, "kafka_partition", "full_outer")
    return both.select(
        F.col("kafka_partition").alias("partition"),
        F.coalesce(F.col("__max") + 1, F.lit(-2)).cast("bigint").alias("start_offset"),
        F.col("__max").isNotNull().alias("__seen"),
    )


def offsets_json(lake: DataFrame, topic: str, num_partitions: int = 6) -> DataFrame:
    """One row: the start-offsets JSON for ``topic``, or ``earliest`` for an empty lake."""
    points = resume_offsets(lake, num_partitions)
    agg = points.agg(
        F.max("__seen").alias("__any"),
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(F.col("partition").cast("string"), F.col("start_offset"))))
        ).alias("__m"),
    )
    text = F.to_json(F.create_map(F.lit(topic), F.col("__m")))
    return agg.select(F.when(F.coalesce(F.col("__any"), F.lit(False)), text).otherwise(F.lit("earliest")).alias("offsets"))


def consumer_lag(log: DataFrame, lower: dict[int, int], threshold: int = 104_857_600) -> DataFrame:
    """Unread messages and bytes per log partition, reported above ``threshold`` bytes.

    One aggregation over the log: every partition is counted, read or not, so a
    partition with no commit lags by all of its messages.
    """
    inside = offset_window(lower) if len(lower) <= MAX_LITERAL_PARTITIONS else None
    if inside is None:
        marked = unread(log, lower).withColumn("__u", F.lit(True))
        base = log.select("partition").distinct()
        per = marked.groupBy("partition").agg(
            F.count(F.lit(1)).alias("lag_messages"),
            F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("lag_bytes"),
        )
        agg = base.join(per, "partition", "left").fillna(0, ["lag_messages", "lag_bytes"])
    else:
        agg = log.groupBy("partition").agg(
            F.count(F.when(inside, F.lit(1))).alias("lag_messages"),
            F.coalesce(F.sum(F.when(inside, F.coalesce(F.length("value"), F.lit(0)))), F.lit(0)).alias("lag_bytes"),
        )
    return agg.where(F.col("lag_bytes") > F.lit(threshold)).select(
        "partition",
        F.col("lag_messages").cast("bigint").alias("lag_messages"),
        F.col("lag_bytes").cast("bigint").alias("lag_bytes"),
        format_bytes(F.col("lag_bytes")).alias("lag_text"),
    )
