"""Shared steps of the ready-to-run jobs: loading tables and preparing a workspace.

A job takes a folder holding the tables as ``{name}.parquet`` and returns a
DataFrame. Jobs that write get a fresh folder under the session's shared
checkpoint directory for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.avro import parse_flat_schema
from changelake.operators.catalog import ensure_database, ensure_lake_table, recover_partitions
from changelake.operators.validate import Contracts, classify, load_contracts
from changelake.plans.ingest import LakePaths
from changelake.schemas import LAKE_COLUMNS, LOG_SCHEMA, PROGRESS_SCHEMA
from changelake.session import new_run_dir
from changelake.sinks.files import append_lake
from changelake.sources.tables import read_table_folder, spread

TOPIC = "cdc.public.f_events"
VALUE_SCHEMA_ID = 7
KEY_SCHEMA_ID = 6
SNAPSHOT_OLD = "2024-03-15 00:00:00"
SNAPSHOT_NEW = "2024-03-22 00:00:00"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table_folder(spark, data_dir, name)


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "change_log").select(*[f.name for f in LOG_SCHEMA.fields]))


def contracts(spark: SparkSession, data_dir: str, accepted_ids: list[int] | None = None) -> Contracts:
    return load_contracts(table(spark, data_dir, "schema_contracts"), accepted_ids)


def schema_fields(spark: SparkSession, data_dir: str, schema_id: int):
    row = table(spark, data_dir, "schema_contracts").where(F.col("schema_id") == schema_id).select("schema_json").first()
    if row is None:
        raise ValueError(f"schema {schema_id} is not registered")
    return parse_flat_schema(row[0])


def classified(
    spark: SparkSession, data_dir: str, accepted_ids: list[int] | None = None, decode: bool | list[str] = True, keep: list[str] | None = None
) -> DataFrame:
    return classify(log(spark, data_dir), contracts(spark, data_dir, accepted_ids), decode, keep)


def lake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "lake_events").select(*LAKE_COLUMNS)


def workspace(spark: SparkSession, name: str, table_name: str | None = None) -> LakePaths:
    """A fresh lake workspace (lake, quarantine, progress, staging) for one run."""
    root = new_run_dir(spark, name)
    return LakePaths.under(root, table_name)


def seeded_workspace(spark: SparkSession, data_dir: str, name: str, table_name: str | None = None) -> LakePaths:
    """A workspace whose lake and progress start as the given tables left them."""
    paths = workspace(spark, name, table_name)
    append_lake(lake_events(spark, data_dir), paths.lake)
    if table_name:
        db, _, short = table_name.partition(".")
        ensure_database(spark, db)
        recover_partitions(spark, ensure_lake_table(spark, db, short, paths.lake))
    progress = table(spark, data_dir, "ingest_progress").select(*[f.name for f in PROGRESS_SCHEMA.fields])
    progress.write.mode("append").parquet(paths.progress)
    return paths
