"""Reading the source table from a relational database over JDBC.

A partitioned read splits the key range into ``num_partitions`` ranges, each
read by its own task. A full read of the table is also its initial capture:
every row as a snapshot change (see ``changelake.operators.changes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "id",
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table``, split into ``num_partitions`` ranges of ``key``.

    Without bounds, the key's minimum and maximum are read first.
    """
    props = dict(properties or {})
    if lower is None or upper is None:
        bounds = spark.read.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {table}) b", properties=props).first()
        lower, upper = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper + 1, numPartitions=num_partitions, properties=props)


def read_jdbc_snapshot(spark: SparkSession, url: str, table: str, taken_at_ms: int, **kwargs) -> DataFrame:
    """The whole table as initial changes: op 'r', ts_ms = the read time."""
    rows = read_jdbc_table(spark, url, table, **kwargs)
    return rows.select(F.lit("r").alias("op"), F.lit(int(taken_at_ms)).cast("bigint").alias("ts_ms"), *rows.columns)
