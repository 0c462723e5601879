"""Compaction and expiry of lake dates: same rows, exact files, safe stops."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changelake.jobs import common, lake_jobs, log_jobs
from changelake.operators.validate import flatten_events
from changelake.plans.ingest import ingest_increment
from changelake.plans.maintain import MaintenanceStopped, compact_lake, expire_dates, repair_from_log
from changelake.schemas import LAKE_COLUMNS
from changelake.sinks.files import append_lake
from changelake.sources.tables import read_lake


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.select(*LAKE_COLUMNS).collect())


def files_of(lake) -> dict:
    files = lake.select("date", F.col("_metadata.file_path").alias("f")).groupBy("date").agg(F.count_distinct("f"), F.count("f")).collect()
    return {r[0]: (r[1], r[2]) for r in files}


def test_compaction_keeps_rows_and_fills_files(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data = f"{data_root}/{folder}"
        got = lake_jobs.compact_lake(spark, data, max_rows=50)
        want = rows_of(common.lake_events(spark, data))
        assert rows_of(got) == want
        sizes = Counter()
        for row, n in want.items():
            sizes[row[-1]] += n
        assert {(r["date"], r["files"]) for r in got.select("date", "files").distinct().collect()} == {(d, math.ceil(n / 50)) for d, n in sizes.items()}


@pytest.mark.parametrize("step", ["write", "retire"])
def test_stopped_compaction_loses_and_repeats_nothing(spark, sf0001, step):
    paths = common.seeded_workspace(spark, sf0001, "stopped-compaction", f"changelake.stopped_{step}")
    clean = common.seeded_workspace(spark, sf0001, "clean")
    with pytest.raises(MaintenanceStopped):
        compact_lake(spark, paths.lake, paths.table, stop_after=step)
    # A load comes before compaction is run again.
    log, contracts = common.log(spark, sf0001), common.contracts(spark, sf0001)
    ingest_increment(spark, log, contracts, paths)
    ingest_increment(spark, log, contracts, clean)
    want = rows_of(read_lake(spark, clean.lake))
    assert rows_of(read_lake(spark, paths.lake)) == want
    compact_lake(spark, paths.lake, paths.table)
    assert rows_of(spark.table(paths.table)) == want
    assert all(n == 1 for n, _ in files_of(read_lake(spark, paths.lake)).values())


def test_only_the_dates_asked_for_are_rewritten(spark, sf0001):
    paths = common.workspace(spark, "some-dates")
    for part in range(2):
        common.lake_events(spark, sf0001).where(F.col("kafka_offset") % 2 == part).write.mode("append").partitionBy("date").parquet(paths.lake)
    before = files_of(read_lake(spark, paths.lake))
    chosen = [None, max(d for d in before if d is not None and before[d][0] > 1)]
    compact_lake(spark, paths.lake, dates=[d and str(d) for d in chosen])
    after = files_of(read_lake(spark, paths.lake))
    assert all(after[d] == ((1, n) if d in chosen else (files, n)) for d, (files, n) in before.items())


def test_expired_rows_do_not_come_back(spark, sf001):
    seeded = common.lake_events(spark, sf001)
    added = rows_of(log_jobs.ingest(spark, sf001))
    for cutoff in ("2024-03-05", "0001-01-01"):
        kept = rows_of(seeded.where(F.col("date").isNull() | (F.col("date") >= F.lit(cutoff).cast("date"))))
        assert rows_of(log_jobs.expire_lake_dates(spark, sf001, cutoff)) == kept + added


def test_expired_rows_stay_away_when_the_whole_log_is_read_again(spark, sf001):
    paths = common.seeded_workspace(spark, sf001, "expired-reread")
    log, contracts = common.log(spark, sf001), common.contracts(spark, sf001)
    ingest_increment(spark, log, contracts, paths, ignore_progress=True)
    full = rows_of(read_lake(spark, paths.lake))
    expire_dates(spark, paths.lake, "2024-03-12")
    expire_dates(spark, paths.lake, "2024-03-15")
    kept = rows_of(read_lake(spark, paths.lake))
    assert 0 < sum(kept.values()) < sum(full.values())
    ingest_increment(spark, log, contracts, paths, ignore_progress=True)
    assert rows_of(read_lake(spark, paths.lake)) == kept


def repaired(lake_rows, log_rows, read) -> Counter:
    """What a repair must leave, position by position."""
    place = lambda row: (row["kafka_partition"], row["kafka_offset"])
    held = {tuple(r) for r in read.select("partition", "offset").collect()}
    want = {place(r): tuple(r) for r in lake_rows.select(*LAKE_COLUMNS).collect() if place(r) not in held}
    return Counter((want | {place(r): tuple(r) for r in log_rows.select(*LAKE_COLUMNS).collect()}).values())


def test_repair_restores_what_the_log_holds(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data = f"{data_root}/{folder}"
        read = common.classified(spark, data)
        assert rows_of(log_jobs.repair_lake_from_log(spark, data)) == repaired(common.lake_events(spark, data), flatten_events(read), read)


@pytest.mark.parametrize("step", ["write", "retire"])
def test_repair_of_a_damaged_lake_after_a_stop(spark, sf0001, step):
    read = common.classified(spark, sf0001).cache()
    right = flatten_events(read)
    paths = common.workspace(spark, "damaged", f"changelake.damaged_{step}")
    # Damage made for this test: lost rows, wrong values and dates, a date that should not exist, and repeats.
    at = F.col("kafka_offset") % 7
    wrong_date = F.when(at == 1, F.lit("2031-01-01").cast("date")).when(at == 2, F.lit(None).cast("date")).otherwise(F.col("date"))
    some_days = F.col("date") < "2024-03-12"
    bad = right.where(some_days & (at != 0)).withColumns({"date": wrong_date, "brand": F.when(at == 3, "?").otherwise(F.col("brand"))})
    older = right.where(some_days & (at == 4)).withColumn("kafka_offset", -F.col("kafka_offset") - 1)
    for rows in (bad, right.where(~some_days | F.col("date").isNull()), older, older):
        append_lake(rows, paths.lake)
    want = rows_of(right) + rows_of(older)
    untouched = files_of(read_lake(spark, paths.lake))
    with pytest.raises(MaintenanceStopped):
        repair_from_log(spark, right, read, paths.lake, paths.table, stop_after=step)
    dates = repair_from_log(spark, right, read, paths.lake, paths.table)
    assert rows_of(spark.table(paths.table)) == want == rows_of(read_lake(spark, paths.lake))
    after = files_of(read_lake(spark, paths.lake))
    assert all(after[d] == n for d, n in untouched.items() if d is not None and str(d) not in dates)
    assert "2031-01-01" in dates
    assert all(d is None or d < "2024-03-12" or d == "2031-01-01" for d in dates)
    assert repair_from_log(spark, right, read, paths.lake, paths.table) == []
