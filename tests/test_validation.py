"""Verdicts and decoding of log messages, checked message by message."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from changelake.jobs import common, log_jobs
from changelake.operators.validate import classify, flatten_events, load_contracts, verdict_counts
from changelake.schemas import LOG_SCHEMA
from changelake.sources.tables import read_open_quarantine, read_quarantine
from tests import brute
from tests.test_codec import GOLDEN_1, GOLDEN_2, SCHEMA_7


def _contracts_df(spark):
    return spark.createDataFrame(
        [(7, "v", 2, SCHEMA_7, True), (8, "v", 3, SCHEMA_7, False)],
        "schema_id bigint, subject string, version int, schema_json string, accepted boolean",
    )


def _log(spark, values):
    ts = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(None, v, "t", 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_edge_frames_get_one_verdict_each(spark):
    # Frames made up for the test; all but the first are deliberately damaged.
    values = [
        GOLDEN_1,
        bytes.fromhex("000000000802"),
        bytes.fromhex("00ffffffff02"),
        b"\x01" + GOLDEN_1[1:],
        bytes.fromhex("0000"),
        b"",
        None,
        bytes.fromhex("0000000007"),
        bytes.fromhex("000000000702"),
        GOLDEN_2[:6] + b"\x02\xff",  # event_time branch set, varint cut short
        GOLDEN_1.replace(b"view", b"v\xffew"),  # invalid UTF-8 inside a string
    ]
    out = classify(_log(spark, values), load_contracts(_contracts_df(spark))).orderBy("offset").collect()
    got = [(r["schema_id"], r["verdict"]) for r in out]
    assert got == [
        (7, "ok"),
        (8, "unknown_schema"),
        (4294967295, "unknown_schema"),
        (7, "bad_magic"),
        (None, "short_frame"),
        (None, "short_frame"),
        (None, "null_value"),
        (7, "bad_payload"),
        (7, "bad_payload"),
        (7, "bad_payload"),
        (7, "bad_payload"),
    ]
    assert out[0]["event_type"] == "view" and out[0]["brand"] == "é"
    assert all(r["id"] is None for r in out[1:])


def test_no_accepted_contract_rejects_every_frame(spark):
    none = spark.createDataFrame([], _contracts_df(spark).schema)
    out = classify(_log(spark, [GOLDEN_1, None]), load_contracts(none)).collect()
    assert sorted(r["verdict"] for r in out) == ["null_value", "unknown_schema"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_verdicts_and_records_match_per_row_decoding(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    contracts = {r["schema_id"]: r["schema_json"] for r in spark.read.parquet(f"{d}/schema_contracts.parquet").collect() if r["accepted"]}
    log_rows = spark.read.parquet(f"{d}/change_log.parquet").select("partition", "offset", "value").collect()
    expected = {}
    for r in log_rows:
        sid, v, rec = brute.verdict(r["value"], contracts)
        expected[(r["partition"], r["offset"])] = (sid, v, rec)
    got = common.classified(spark, d).collect()
    assert len(got) == len(log_rows)
    for r in got:
        sid, v, rec = expected[(r["partition"], r["offset"])]
        assert (r["schema_id"], r["verdict"]) == (sid, v)
        if v == "ok":
            for name, value in rec.items():
                assert r[name] == value, name


def test_decoded_rows_have_exact_times_and_utc_dates(spark, sf001):
    rows = log_jobs.decode_accepted_messages(spark, sf001).select("event_time", "date").collect()
    for r in rows:
        if r["event_time"] is None:
            assert r["date"] is None
        else:
            assert r["date"] == r["event_time"].date()


def test_metrics_sum_to_log_and_letters_complement_decoded(spark, sf001):
    metrics = {r["verdict"]: r["messages"] for r in log_jobs.validation_metrics(spark, sf001).collect()}
    total = common.log(spark, sf001).count()
    assert len(metrics) == 6 and sum(metrics.values()) == total
    letters = log_jobs.dead_letters(spark, sf001)
    decoded = log_jobs.decode_accepted_messages(spark, sf001)
    assert letters.count() + decoded.count() == total
    both = letters.select("kafka_partition", "kafka_offset").intersect(decoded.select("kafka_partition", "kafka_offset"))
    assert both.count() == 0
    assert letters.count() == letters.select("kafka_partition", "kafka_offset").distinct().count()


def test_multiple_contracts_add_channel_and_recover_letters(spark, sf001):
    multi = log_jobs.decode_multiple_contracts(spark, sf001)
    assert "channel" in multi.columns
    only7 = common.classified(spark, sf001, decode=False).where(F.col("verdict") != "ok").select("partition", "offset")
    expected = multi.join(
        only7.withColumnsRenamed({"partition": "kafka_partition", "offset": "kafka_offset"}), ["kafka_partition", "kafka_offset"], "left_semi"
    )
    recovered = log_jobs.reprocess_dead_letters(spark, sf001)
    assert sorted(map(tuple, recovered.collect())) == sorted(map(tuple, expected.select(*recovered.columns).collect()))
    assert recovered.count() > 0


def test_recovered_letters_keep_their_channel_and_are_resolved(spark, sf001, monkeypatch):
    paths = common.workspace(spark, "t-reprocess")
    monkeypatch.setattr(common, "workspace", lambda *_: paths)
    recovered = log_jobs.reprocess_dead_letters(spark, sf001)
    lake = spark.read.option("mergeSchema", True).parquet(paths.lake)
    assert lake.where("channel IS NOT NULL").count() == recovered.where("channel IS NOT NULL").count() > 0
    assert read_open_quarantine(spark, paths.quarantine).count() == read_quarantine(spark, paths.quarantine).count() - recovered.count()


def test_verdict_counts_cover_all_six(spark):
    contracts = load_contracts(_contracts_df(spark))
    counts = {r["verdict"]: r["messages"] for r in verdict_counts(classify(_log(spark, [GOLDEN_1]), contracts, decode=False)).collect()}
    assert counts == {"null_value": 0, "short_frame": 0, "bad_magic": 0, "unknown_schema": 0, "bad_payload": 0, "ok": 1}


def test_classify_plan_has_no_row_at_a_time_python(spark, sf001):
    plan = common.classified(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan


def test_verdicts_read_and_return_only_what_they_need(spark, sf001):
    plan = log_jobs.validation_metrics(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in plan
    returned = next(line for line in plan.splitlines() if "MapInArrow" in line)
    assert "event_type" not in returned and "topic" not in returned


def test_invalid_text_is_a_bad_payload_with_and_without_decoding(spark):
    contracts = load_contracts(_contracts_df(spark))
    text = next(i for i in range(len(GOLDEN_1) - 3) if GOLDEN_1[i : i + 4].isalpha())
    broken = GOLDEN_1[:text] + b"\xff" + GOLDEN_1[text + 1 :]
    for decode in (True, False):
        rows = classify(_log(spark, [GOLDEN_1, broken]), contracts, decode=decode).orderBy("offset").collect()
        assert [r["verdict"] for r in rows] == ["ok", "bad_payload"]


def test_flatten_keeps_only_ok(spark):
    contracts = load_contracts(_contracts_df(spark))
    flat = flatten_events(classify(_log(spark, [GOLDEN_1, None, GOLDEN_2]), contracts)).collect()
    assert sorted(r["id"] for r in flat) == [1, 2]


def test_quarantine_and_schema_reports_match_per_row_counts(spark, sf001):
    contracts = {r["schema_id"]: r["schema_json"] for r in spark.read.parquet(f"{sf001}/schema_contracts.parquet").collect() if r["accepted"]}
    per_reason, per_schema, per_partition = {}, {}, {}
    for r in common.log(spark, sf001).select("partition", "offset", "value").collect():
        sid, verdict, _ = brute.verdict(r["value"], contracts)
        per_partition[r["partition"]] = per_partition.get(r["partition"], 0) + 1
        per_schema[(sid, r["partition"])] = per_schema.get((sid, r["partition"]), 0) + 1
        if verdict != "ok":
            key = (r["partition"], verdict, sid)
            lo, hi, n = per_reason.get(key, (r["offset"], r["offset"], 0))
            per_reason[key] = (min(lo, r["offset"]), max(hi, r["offset"]), n + 1)
    got = {(r["kafka_partition"], r["verdict"], r["schema_id"]): (r["first_offset"], r["last_offset"], r["messages"]) for r in log_jobs.quarantine_summary(spark, sf001).collect()}
    assert got == per_reason
    usage = {(r["schema_id"], r["partition"]): (r["messages"], r["share_of_partition"]) for r in log_jobs.schema_usage_report(spark, sf001).collect()}
    assert {k: v[0] for k, v in usage.items()} == per_schema
    assert all(abs(v[1] - v[0] / per_partition[k[1]]) < 1e-12 for k, v in usage.items())
