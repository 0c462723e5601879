"""Current state, history and audits on small hand-built lakes and on the tables."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from changelake.jobs import common, lake_jobs, log_jobs
from changelake.operators import analytics, state
from changelake.schemas import LAKE_SCHEMA


def _lake(spark, rows):
    """Lake rows from (id, op, ts_ms, partition, offset); other columns fixed or null."""
    full = [
        (i, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), "view", None, None, "", "b", 1.0, 7, "s", op, ts, off, p, dt.date(2024, 3, 1))
        for i, op, ts, p, off in rows
    ]
    return spark.createDataFrame(full, LAKE_SCHEMA)


def test_latest_state_drops_deleted_and_keeps_recreated(spark):
    lake = _lake(spark, [(1, "c", 10, 0, 1), (1, "u", 10, 0, 2), (1, "d", 10, 0, 3), (2, "c", 5, 1, 1), (2, "d", 6, 1, 2), (2, "c", 6, 1, 3)])
    got = {r["id"]: r["kafka_offset"] for r in state.latest_state(lake).collect()}
    assert got == {2: 3}


def test_latest_version_is_chosen_before_date_or_op_filters(spark):
    # The delete of id 3 sits on another date; an older version must not come back.
    lake = _lake(spark, [(3, "c", 1, 0, 5), (3, "u", 2, 0, 9)]).unionByName(
        _lake(spark, [(3, "d", 3, 0, 12)]).withColumn("date", F.lit(None).cast("date"))
    )
    assert state.latest_state(lake).count() == 0


def test_null_op_is_not_a_delete(spark):
    lake = _lake(spark, [(4, None, 1, 0, 1)])
    assert state.latest_state(lake).count() == 1


def test_point_in_time_ignores_later_and_null_capture_times(spark):
    lake = _lake(spark, [(5, "c", 100, 0, 1), (5, "u", 300, 0, 2), (6, "c", None, 0, 3)])
    got = state.point_in_time_state(lake, 200).collect()
    assert [(r["id"], r["kafka_offset"]) for r in got] == [(5, 1)]


def test_version_history_matches_a_window_for_tiny_buckets(spark):
    rows = [(7, "c", 1, 0, 3), (7, "u", 2, 0, 4), (7, "u", 3, 0, 9), (7, "d", 4, 0, 17), (8, "c", 5, 1, 2), (8, "u", 6, 1, 40)]
    lake = _lake(spark, rows + [(7, "u", 2, 0, 4)])  # a repeated position
    got = sorted(tuple(r) for r in state.version_history(lake, bucket=4).collect())
    want = [
        (7, 0, 3, "c", 1, 1, 2, False),
        (7, 0, 4, "u", 2, 2, 3, False),
        (7, 0, 9, "u", 3, 3, 4, False),
        (7, 0, 17, "d", 4, 4, None, False),
        (8, 1, 2, "c", 1, 5, 6, False),
        (8, 1, 40, "u", 2, 6, None, True),
    ]
    assert got == want


def test_merge_in_any_split_gives_the_same_state(spark):
    base = _lake(spark, [(1, "c", 1, 0, 1), (2, "c", 1, 0, 2)])
    inc = [(1, "u", 2, 0, 3), (2, "d", 2, 0, 4), (3, "c", 2, 0, 5), (2, "c", 3, 0, 6)]
    whole = state.merge_state(state.latest_versions(base), _lake(spark, inc))
    stepwise = state.latest_versions(base)
    for row in inc:
        stepwise = state.merge_state(stepwise, _lake(spark, [row]))

    def current(df):
        return sorted(tuple(r) for r in df.where(~state.is_delete()).collect())

    assert current(whole) == current(stepwise)
    assert {r["id"] for r in whole.where(~state.is_delete()).collect()} == {1, 2, 3}


def test_duplicate_audit_flags_differing_copies(spark):
    lake = _lake(spark, [(1, "c", 1, 0, 1), (1, "c", 1, 0, 1), (2, "c", 1, 0, 2), (2, "u", 1, 0, 2), (3, "c", 1, 0, 3)])
    got = sorted(tuple(r) for r in state.duplicate_positions(lake).collect())
    assert got == [(0, 1, 2, False), (0, 2, 2, True)]


def test_dedup_count_law(spark, sf001):
    audit = lake_jobs.duplicate_audit(spark, sf001)
    surplus = audit.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert lake_jobs.deduplicate_lake(spark, sf001).count() == common.lake_events(spark, sf001).count() - surplus


def test_point_in_time_far_future_equals_latest(spark, sf001):
    a = sorted(tuple(r) for r in lake_jobs.point_in_time_state(spark, sf001, as_of_ms=2**62).collect())
    b = sorted(tuple(r) for r in lake_jobs.latest_state(spark, sf001).collect())
    assert a == b


def test_offsets_json_and_empty_lake(spark, sf001):
    text = lake_jobs.offsets_json(spark, sf001).first()["offsets"]
    doc = json.loads(text)
    resume = {str(r["partition"]): r["start_offset"] for r in lake_jobs.resume_offsets(spark, sf001).collect()}
    assert doc == {common.TOPIC: resume}
    from changelake.operators.offsets import offsets_json, resume_offsets

    empty = spark.createDataFrame([], LAKE_SCHEMA)
    assert offsets_json(empty, common.TOPIC).first()["offsets"] == "earliest"
    assert sorted(tuple(r)[:2] for r in resume_offsets(empty).collect()) == [(p, -2) for p in range(6)]


def test_resume_offsets_from_maxima(spark):
    from changelake.operators.offsets import resume_offsets

    lake = _lake(spark, [(1, "c", 1, 0, 17), (2, "c", 1, 2, 25), (3, "c", 1, 9, 4)])
    got = {r["partition"]: r["start_offset"] for r in resume_offsets(lake).collect()}
    assert got == {0: 18, 1: -2, 2: 26, 3: -2, 4: -2, 5: -2, 9: 5}


def test_approximate_reports_stay_within_bounds(spark, sf001):
    exact = {r["date"]: r["users"] for r in lake_jobs.distinct_users_per_day(spark, sf001).collect()}
    approx = {r["date"]: r["users"] for r in lake_jobs.approx_distinct_users_per_day(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    views = lake_jobs._views(spark, sf001)
    n = views.count()
    true = {r["product_id"]: r["c"] for r in views.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    est = lake_jobs.approx_top_products(spark, sf001).collect()
    assert len(est) <= 20
    assert all(abs(r["views"] - true[r["product_id"]]) <= 0.001 * n for r in est)
    kth = sorted(true.values(), reverse=True)[min(19, len(true) - 1)]
    must = {p for p, c in true.items() if c > kth + 0.002 * n}
    assert must <= {r["product_id"] for r in est}


def test_approx_quantile_ranks_within_one_percent(spark, sf001):
    cur = state.latest_state(common.lake_events(spark, sf001)).where(F.col("price").isNotNull())
    prices = {}
    for r in cur.select("event_type", "price").collect():
        prices.setdefault(r["event_type"], []).append(r["price"])
    for r in lake_jobs.approx_price_quantiles(spark, sf001).collect():
        vals = sorted(prices[r["event_type"]])
        n = len(vals)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= math.ceil(0.01 * n)


def test_hot_keys_match_a_count_of_decoded_keys(spark, sf001):
    from tests import brute

    counts = {}
    for r in common.log(spark, sf001).select("key").collect():
        k = r["key"]
        kid = None
        if k is not None and len(k) > 5 and k[:5] == bytes.fromhex("0000000006"):
            kid, _ = brute.read_long(k, 5)
        counts[kid] = counts.get(kid, 0) + 1
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] if kv[0] is not None else 0))[:10]
    got = [(r["rank"], r["id"], r["messages"]) for r in log_jobs.hot_keys(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, k, c) for i, (k, c) in enumerate(order)]


def test_capture_latency_matches_per_row_values(spark, sf001):
    ok = common.classified(spark, sf001).where(F.col("verdict") == "ok").where(F.col("__ts_ms").isNotNull())
    per = {}
    for r in ok.select("partition", "timestamp", "__ts_ms").collect():
        ts = r["timestamp"]
        epoch = dt.datetime(1970, 1, 1)
        delta = ts - epoch
        ms = (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000
        per.setdefault(r["partition"], []).append(ms - r["__ts_ms"])
    got = {r["partition"]: r for r in log_jobs.capture_latency_report(spark, sf001).collect()}
    assert got.keys() == per.keys()
    for p, lat in per.items():
        assert got[p]["messages"] == len(lat)
        assert got[p]["min_latency_ms"] == min(lat) and got[p]["max_latency_ms"] == max(lat)
        assert abs(got[p]["mean_latency_ms"] - sum(lat) / len(lat)) < 1e-6 * max(1, abs(sum(lat) / len(lat)))


def test_lake_log_reconciliation_matches_set_arithmetic(spark, sf001):
    cl = common.classified(spark, sf001, decode=False).select("partition", "offset", "verdict").collect()
    lake = {(r["kafka_partition"], r["kafka_offset"]) for r in common.lake_events(spark, sf001).select("kafka_partition", "kafka_offset").collect()}
    parts = {}
    for r in cl:
        parts.setdefault(r["partition"], []).append(r)
    got = {r["partition"]: tuple(r)[1:] for r in log_jobs.lake_log_reconciliation(spark, sf001).collect()}
    for p, rows in parts.items():
        ok = {(p, r["offset"]) for r in rows if r["verdict"] == "ok"}
        lo, hi = min(r["offset"] for r in rows), max(r["offset"] for r in rows)
        both = ok & lake
        lake_only = {pos for pos in lake if pos[0] == p and lo <= pos[1] <= hi and pos not in ok}
        assert got[p] == (len(ok), len(both), len(ok) - len(both), len(lake_only))


def test_long_sessions_are_paired_in_blocks(spark):
    # Made-up sessions: one with many products, dealt into many blocks, and short ones.
    rows = [("long", p) for p in range(60)] + [("a", 1), ("a", 2), ("a", 2), ("b", 1), ("b", 2), ("c", 7), ("", 1), ("", 3), (None, 4), ("a", None)]
    table = spark.createDataFrame(rows, "user_session string, product_id long")
    whole = sorted(map(tuple, analytics.products_seen_together(table, 100).collect()))
    assert sorted(map(tuple, analytics.products_seen_together(table, 100, block=7).collect())) == whole
    assert len(whole) == 60 * 59 and (1, 1, 2, 3) in whole and (2, 1, 1, 3) in whole
