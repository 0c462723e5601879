"""The database's own log: committed versions, hand-over from a full read, log held back."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from changelake.jobs import common, source_jobs
from changelake.operators import changes
from changelake.schemas import SOURCE_COLUMNS


def test_replay_of_every_version_rebuilds_the_newer_read(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data = f"{data_root}/{folder}"
        records = {r["lsn"]: r for r in common.table(spark, data, "wal_changes").collect()}
        ends = {r["xid"]: r for r in common.table(spark, data, "wal_transactions").collect()}
        # A plain replay: transactions in the order of their commits, each with its records in order.
        want = []
        for lsn, r in records.items():
            end = ends.get(r["xid"])
            if end and end["outcome"] == "commit" and (r["schema_name"], r["table_name"]) == ("public", "f_events"):
                want.append((end["end_lsn"], lsn, {"insert": "c", "update": "u", "delete": "d"}[r["action"]], *[r[c] for c in SOURCE_COLUMNS]))
        got = source_jobs.capture_every_version(spark, data).select("commit_lsn", "lsn", "op", *SOURCE_COLUMNS)
        assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_replica_equals_the_newer_read(spark, data_root):
    data = f"{data_root}/sf0.01"
    replica = source_jobs.replicate_source_table(spark, data)
    newer = changes.snapshot(common.table(spark, data, "table_snapshots"), common.SNAPSHOT_NEW)
    assert changes.reconcile(newer, replica).collect() == []
    rows = {r["id"]: r for r in replica.collect()}
    assert len(rows) == newer.count()
    written = source_jobs.capture_every_version(spark, data).groupBy("id").count().collect()
    older = {r["id"] for r in changes.snapshot(common.table(spark, data, "table_snapshots"), common.SNAPSHOT_OLD).collect()}
    for r in written:
        if r["id"] in rows:
            assert rows[r["id"]]["versions"] == r["count"] + (r["id"] in older)
