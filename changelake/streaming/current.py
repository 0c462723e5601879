"""Totals over current rows, kept up to date from the log stream by taking back what changed.

A table keeps what each id adds to the totals now. A newer version or a delete gives two small
corrections: the old part taken back, the new one added. A micro-batch sums its corrections onto the last totals and
rewrites only the ranges of ids that it changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from changelake.functions.frames import exact_price
from changelake.operators.state import is_delete
from changelake.operators.validate import Contracts, classify, flatten_events
from changelake.session import remove_own_folder
from changelake.sinks.files import stage
from changelake.streaming.ingest import start_query
from changelake.streaming.tables import KeyedTable, latest_snapshot

PART = ["live", "date", "event_type", "price"]
PARTS = StructType().add("id", "long").add("kafka_offset", "long").add("live", "boolean").add("date", "date").add("event_type", "string").add("price", "decimal(20,2)")
TOTALS = "date date, event_type string, rows long, priced long, price_sum decimal(20,2)"

#: Ids in one range of the table of parts.
ID_RANGE = 1 << 18


def stream_current_summary(
    spark: SparkSession, log_stream: DataFrame, contracts: Contracts, table_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep rows and price total of current rows per event date and event type in ``table_dir``.

    Each micro-batch writes the totals as a folder of its own, from those before it and its corrections, so
    a repeated one after a stop gives the same result. Files of the log may arrive in any order of offsets.
    """
    rows = flatten_events(classify(log_stream, contracts, ["id", "event_time", "event_type", "price", "__op"], ["partition", "offset"]))
    parts = rows.select("id", "kafka_offset", (~is_delete()).alias("live"), "date", "event_type", exact_price("price").cast("decimal(20,2)").alias("price"))
    table = KeyedTable(f"{table_dir}/parts", PARTS, ["id"], F.floor(F.col("id") / ID_RANGE))

    def each(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        staged = f"{table_dir}/_changes/epoch-{epoch:010d}-{uuid.uuid4().hex[:8]}"
        newest = batch.groupBy("id").agg(F.max_by(F.struct("kafka_offset", *PART), "kafka_offset").alias("new"))
        newest = stage(newest.select("id", "new.*"), f"{staged}/newest")
        old = table.held(newest, epoch).select(F.col("id").alias("old_id"), F.struct("kafka_offset", *PART).alias("old"))
        later = F.col("old").isNull() | (F.col("kafka_offset") > F.col("old.kafka_offset"))
        changed = stage(newest.join(old, F.col("id").eqNullSafe(F.col("old_id")), "left").where(later).drop("old_id"), f"{staged}/changed")
        table.upsert(changed.select(*PARTS.names), epoch)
        signed = lambda part, sign: F.struct(*[part(name).alias(name) for name in PART], F.lit(sign).alias("sign"))
        both = F.array(signed(lambda name: F.col(f"old.{name}"), -1), signed(F.col, 1))
        corrections = changed.select(F.inline(both)).where("live")
        sums = corrections.select(
            "date", "event_type", F.col("sign").cast("long").alias("rows"), F.when(F.col("price").isNotNull(), F.col("sign")).otherwise(0).cast("long").alias("priced"),
            (F.coalesce("price", F.lit(0)) * F.col("sign")).cast("decimal(20,2)").alias("price_sum"),
        )
        before = latest_snapshot(session, table_dir, before=epoch)
        if before is not None:
            sums = sums.unionByName(session.read.schema(TOTALS).parquet(before))
        totals = sums.groupBy("date", "event_type").agg(*[F.sum(name).alias(name) for name in ("rows", "priced", "price_sum")])
        typed = totals.where(F.col("rows") > 0).select("date", "event_type", "rows", "priced", F.col("price_sum").cast("decimal(20,2)").alias("price_sum"))
        typed.write.mode("overwrite").parquet(f"{table_dir}/epoch={epoch:010d}")
        remove_own_folder(session, staged)

    return start_query(parts, checkpoint, each, trigger)


def current_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest totals: date, event_type, rows, price_total (null where no row has a price)."""
    path = latest_snapshot(spark, table_dir)
    totals = spark.createDataFrame([], TOTALS) if path is None else spark.read.schema(TOTALS).parquet(path)
    return totals.select("date", "event_type", "rows", F.when(F.col("priced") > 0, F.col("price_sum")).alias("price_total"))
