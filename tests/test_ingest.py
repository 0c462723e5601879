"""Restartable ingest: reruns add nothing, stops recover, splits agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changelake.jobs import common, log_jobs, stream_jobs
from changelake.operators.validate import classify, flatten_events
from changelake.plans import ingest
from changelake.plans.ingest import IngestStopped, ingest_increment, ingest_until_caught_up
from changelake.schemas import LAKE_COLUMNS
from changelake.session import place_files
from changelake.sources.tables import read_lake, read_progress, read_quarantine

POS = ["kafka_partition", "kafka_offset"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*LAKE_COLUMNS).collect())


def _expected_increment(spark, d):
    """Ok messages at or after each partition's committed position, not already in the lake."""
    progress = common.table(spark, d, "ingest_progress").where(F.col("source") == common.TOPIC)
    latest = {}
    for r in progress.collect():
        k = r["partition"]
        cur = latest.get(k)
        if cur is None or (r["batch_id"], r["position"]) > cur:
            latest[k] = (r["batch_id"], r["position"])
    decoded = flatten_events(common.classified(spark, d)).collect()
    in_lake = {(r["kafka_partition"], r["kafka_offset"]) for r in common.lake_events(spark, d).select(*POS).collect()}
    out = []
    for r in decoded:
        start = latest.get(r["kafka_partition"], (0, -1))[1]
        if r["kafka_offset"] >= start and (r["kafka_partition"], r["kafka_offset"]) not in in_lake:
            out.append(tuple(r[c] for c in LAKE_COLUMNS))
    return sorted(out)


def test_increment_is_exactly_the_unseen_ok_messages(spark, sf001):
    got = log_jobs.ingest(spark, sf001)
    assert _rows(got) == _expected_increment(spark, sf001)


def test_rerun_adds_nothing_and_dead_letters_are_once(spark, sf001):
    paths = common.seeded_workspace(spark, sf001, "t-rerun", "changelake.t_rerun")
    log, contracts = common.log(spark, sf001), common.contracts(spark, sf001)
    first = ingest_increment(spark, log, contracts, paths)
    assert first.appended.count() > 0
    letters = read_quarantine(spark, paths.quarantine).count()
    second = ingest_increment(spark, log, contracts, paths)
    assert second.appended.count() == 0
    assert read_quarantine(spark, paths.quarantine).count() == letters
    lake = read_lake(spark, paths.lake)
    assert lake.count() == common.lake_events(spark, sf001).count() + first.appended.count()
    table = spark.table(paths.table)
    assert table.count() == lake.count()


def test_stop_after_append_then_rerun_equals_clean_run(spark, sf001):
    clean = common.seeded_workspace(spark, sf001, "t-clean", None)
    log, contracts = common.log(spark, sf001), common.contracts(spark, sf001)
    clean_run = ingest_increment(spark, log, contracts, clean)
    restarted = log_jobs.ingest_restart_after_stop(spark, sf001)
    assert _rows(restarted) == _rows(clean_run.appended)
    assert restarted.select(*POS).distinct().count() == restarted.count()


def test_stop_registers_nothing_and_rerun_finds_unregistered_dates(spark, sf001):
    paths = common.seeded_workspace(spark, sf001, "t-stop", "changelake.t_stop")
    log, contracts = common.log(spark, sf001), common.contracts(spark, sf001)
    try:
        ingest_increment(spark, log, contracts, paths, stop_after="append")
    except IngestStopped as stop:
        appended = stop.appended.count()
    letters = read_quarantine(spark, paths.quarantine).count()
    again = ingest_increment(spark, log, contracts, paths)
    assert again.appended.count() == 0
    assert read_quarantine(spark, paths.quarantine).count() == letters
    assert read_lake(spark, paths.lake).count() == common.lake_events(spark, sf001).count() + appended
    registered = spark.table(paths.table).count()
    assert registered == read_lake(spark, paths.lake).count()


def test_bounded_runs_equal_one_run(spark, sf001):
    clean = common.seeded_workspace(spark, sf001, "t-one", None)
    log, contracts = common.log(spark, sf001), common.contracts(spark, sf001)
    one = ingest_increment(spark, log, contracts, clean)
    paths = common.seeded_workspace(spark, sf001, "t-bounded", None)
    runs = ingest_until_caught_up(spark, log, contracts, paths, limit=150)
    assert len(runs) > 1
    parts = [r.appended for r in runs]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    assert _rows(allrows) == _rows(one.appended)


def test_bounded_runs_read_the_log_once_and_continue_after_a_stop(spark, sf0001, monkeypatch):
    log, contracts = common.log(spark, sf0001), common.contracts(spark, sf0001)
    one = ingest_increment(spark, log, contracts, common.seeded_workspace(spark, sf0001, "t-once"))
    paths = common.seeded_workspace(spark, sf0001, "t-stopped", "changelake.t_stopped")
    reads, commits = [], []
    monkeypatch.setattr(ingest, "classify", lambda *a: reads.append(1) or classify(*a))

    def place(session, source, target, prefix):
        commits.extend([1] * (target == paths.progress))
        if len(commits) == 2:
            raise RuntimeError("stopped before the second commit")
        place_files(session, source, target, prefix)

    with monkeypatch.context() as m:
        m.setattr(ingest, "place_files", place)
        with pytest.raises(RuntimeError):
            ingest_until_caught_up(spark, log, contracts, paths, limit=30)
    assert read_progress(spark, paths.progress).agg(F.max("batch_id")).first()[0] == one.batch_id
    runs = ingest_until_caught_up(spark, log, contracts, paths, limit=30)
    assert len(runs) > 2 and len(reads) == 3  # the stopped call, the one after it, and its look for more
    assert [r.batch_id for r in runs] == list(range(one.batch_id + 1, one.batch_id + 1 + len(runs)))
    assert all(r.messages_read <= 30 * 6 for r in runs)
    lake = read_lake(spark, paths.lake)
    assert _rows(lake) == _rows(common.lake_events(spark, sf0001).unionByName(one.appended)) == _rows(spark.table(paths.table))
    assert read_quarantine(spark, paths.quarantine).count() == one.dead_letters.count()


def test_stream_equals_batch(spark, sf001):
    batch = log_jobs.ingest(spark, sf001)
    stream = stream_jobs.ingest_stream(spark, sf001)
    assert _rows(stream) == _rows(batch)


def test_rebuild_holds_every_ok_message_once(spark, sf001):
    rebuilt = log_jobs.rebuild_lake(spark, sf001)
    decoded = flatten_events(common.classified(spark, sf001))
    assert _rows(rebuilt) == _rows(decoded)


def test_merge_equals_latest_over_lake_and_increment(spark, sf001):
    from changelake.operators.state import latest_state

    merged = log_jobs.merge_current_state(spark, sf001)
    inc = log_jobs.ingest(spark, sf001)
    expected = latest_state(common.lake_events(spark, sf001).unionByName(inc))
    assert _rows(merged) == _rows(expected)
