"""Catalog access: database, the lake table over its folder, partition registration.

Tables are declared ``USING parquet`` so a session without Hive support works.
Files written by path stay invisible to the table until their date partitions
are registered; registration adds only the dates a batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.schemas import LAKE_SCHEMA

LAKE_DDL_COLUMNS = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in LAKE_SCHEMA.fields)


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def ensure_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create the database if it is absent."""
    where = f" LOCATION '{_quote(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{where}")


def ensure_lake_table(spark: SparkSession, db: str, table: str, path: str) -> str:
    """Declare the date-partitioned lake table over ``path`` if it is absent."""
    name = f"`{db}`.`{table}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({LAKE_DDL_COLUMNS}) USING parquet PARTITIONED BY (date) "
        f"LOCATION '{_quote(path)}'"
    )
    return name


def register_dates(spark: SparkSession, table: str, dates: list[str | None], chunk: int = 500) -> None:
    """Register the given date partitions, as Spark writes them (``None`` is the null-date partition)."""
    specs = []
    for d in dates:
        value = "NULL" if d is None else f"DATE'{d}'"
        specs.append(f"PARTITION (date = {value})")
    for i in range(0, len(specs), chunk):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(specs[i : i + chunk]))


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register every partition folder found under the table's location."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def partition_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows the table reads per registered date partition."""
    return spark.table(table).groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


def query_lake(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Ad-hoc SQL over registered tables, with named parameters."""
    return spark.sql(sql, args or None)
