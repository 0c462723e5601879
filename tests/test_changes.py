"""Snapshot changes, keyed updates, sampling, framing and publishing."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from changelake.functions.frames import scale_price
from changelake.jobs import common, log_jobs, source_jobs
from changelake.operators import changes
from changelake.operators.validate import classify, flatten_events
from changelake.schemas import LAKE_COLUMNS, LOG_SCHEMA, SOURCE_COLUMNS
from tests import brute


def test_scale_price_rounds_in_decimals(spark):
    df = spark.createDataFrame([(Decimal("1.15"), Decimal("1.1000")), (None, Decimal("0.8500")), (Decimal("-1.15"), Decimal("1.1000"))], "p decimal(10,2), f decimal(6,4)")
    got = [r[0] for r in df.select(scale_price("p", "f")).collect()]
    assert got == [Decimal("1.27"), None, Decimal("-1.27")]


def test_price_updates_match_a_sequential_fold(spark, sf001):
    target = changes.snapshot(common.table(spark, sf001, "table_snapshots"), common.SNAPSHOT_NEW)
    reqs = {}
    for r in common.table(spark, sf001, "price_updates").distinct().collect():
        reqs.setdefault(r["id"], []).append(r)
    expected = {}
    for r in target.collect():
        price, etype = r["price"], r["event_type"]
        for q in sorted(reqs.get(r["id"], []), key=lambda x: x["request_id"]):
            if price is not None:
                price = (price * q["factor"]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            etype = q["event_type"]
        expected[r["id"]] = (price, etype) + tuple(r[c] for c in SOURCE_COLUMNS if c not in ("price", "event_type"))
    got = source_jobs.apply_price_updates(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        assert (r["price"], r["event_type"]) + tuple(r[c] for c in SOURCE_COLUMNS if c not in ("price", "event_type")) == expected[r["id"]]


def test_capture_then_apply_rebuilds_the_newer_read(spark, data_root):
    import os

    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        rebuilt = sorted(map(tuple, source_jobs.apply_changes_to_snapshot(spark, d).collect()))
        newer = sorted(map(tuple, changes.snapshot(common.table(spark, d, "table_snapshots"), common.SNAPSHOT_NEW).collect()))
        assert rebuilt == newer


def test_sample_is_exact_unique_and_repeatable(spark, sf001):
    a = source_jobs.sample_rows(spark, sf001).collect()
    b = source_jobs.sample_rows(spark, sf001).collect()
    assert len(a) == 500 and len({r["id"] for r in a}) == 500
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    snap = {tuple(r) for r in changes.snapshot(common.table(spark, sf001, "table_snapshots"), common.SNAPSHOT_NEW).collect()}
    assert all(tuple(r) in snap for r in a)
    everything = changes.sample_exact(changes.snapshot(common.table(spark, sf001, "table_snapshots"), common.SNAPSHOT_NEW), 10**9, 1)
    assert everything.count() == len(snap)
    big = changes.sample_exact(changes.snapshot(common.table(spark, sf001, "table_snapshots"), common.SNAPSHOT_NEW), 300, 42, top_n_limit=10)
    assert big.count() == 300
    small = changes.sample_exact(changes.snapshot(common.table(spark, sf001, "table_snapshots"), common.SNAPSHOT_NEW), 300, 42)
    assert sorted(map(tuple, big.collect())) == sorted(map(tuple, small.collect()))
    other = {r["id"] for r in source_jobs.sample_rows(spark, sf001, seed=7).collect()}
    assert other != {r["id"] for r in a}


def test_encoded_lake_rows_classify_ok_and_decode_back(spark, sf001):
    framed = log_jobs.encode_lake_frames(spark, sf001)
    ts = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    as_log = framed.select("key", "value", F.lit(common.TOPIC).alias("topic"), F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"), F.lit(ts).alias("timestamp"), F.lit(0).alias("timestampType"))
    classified = classify(as_log, common.contracts(spark, sf001))
    assert classified.where(F.col("verdict") != "ok").count() == 0
    back = sorted(map(tuple, flatten_events(classified).select(*LAKE_COLUMNS).collect()))
    lake = sorted(map(tuple, common.lake_events(spark, sf001).dropDuplicates(["kafka_partition", "kafka_offset"]).collect()))
    assert back == lake
    key = framed.first()["key"]
    assert key[:5] == bytes.fromhex("0000000006")


def test_published_envelopes_decode_to_their_rows(spark, sf001):
    published = source_jobs.publish_changes(spark, sf001).collect()
    schema7 = common.table(spark, sf001, "schema_contracts").where("schema_id = 7").first()["schema_json"]
    rows = {}
    for r in changes.unwrap_envelopes(common.table(spark, sf001, "change_envelopes"), ["public.f_events"]).where("op != 'd'").collect():
        rows.setdefault(r["lsn"], []).append(r)
    assert len(published) == sum(len(v) for v in rows.values())
    for m in published:
        assert m["value"][:5] == bytes.fromhex("0000000007") and m["topic"] == common.TOPIC
        rec = brute.decode_record(m["value"][5:], schema7)
        src = rows[m["lsn"]][0]
        assert rec["id"] == src["id"] and rec["__op"] == src["op"] and rec["__ts_ms"] == src["ts_ms"]
        assert rec["price"] == (None if src["price"] is None else float(src["price"]))
        if src["event_time"] is not None:
            assert rec["event_time"] == int((src["event_time"] - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        key_id, _ = brute.read_long(m["key"], 5)
        assert key_id == src["id"]


def test_snapshot_to_lake_holds_every_row_once(spark, sf001):
    lake = source_jobs.snapshot_to_lake(spark, sf001)
    snap = changes.snapshot(common.table(spark, sf001, "table_snapshots"), common.SNAPSHOT_NEW)
    assert lake.count() == snap.count()
    assert lake.select("kafka_partition", "kafka_offset").distinct().count() == lake.count()
    assert lake.where(F.col("op") != "r").count() == 0
    one = snap.orderBy("id").first()
    row = lake.where(F.col("id") == one["id"]).first()
    assert row["event_type"] == one["event_type"] and row["brand"] == one["brand"]
    if one["price"] is not None:
        assert row["price"] == float(one["price"])


def test_event_files_to_lake_matches_the_load(spark, sf001):
    lake = source_jobs.event_files_to_lake(spark, sf001)
    loaded = source_jobs.load_event_files_job(spark, sf001)
    assert lake.count() == loaded.count()
    assert sorted(r["id"] for r in lake.collect()) == sorted(r["id"] for r in loaded.collect())
    assert lake.select("kafka_partition", "kafka_offset").distinct().count() == lake.count()


def test_publish_diff_drops_deletes(spark, sf001):
    msgs = source_jobs.publish_snapshot_diff(spark, sf001)
    diff = source_jobs.capture_snapshot_changes(spark, sf001)
    assert sorted(r["id"] for r in msgs.collect()) == sorted(r["id"] for r in diff.where("op != 'd'").collect())


def test_schema_of_log_rows():
    assert [f.name for f in LOG_SCHEMA.fields] == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
