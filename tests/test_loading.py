"""CSV export loading: parsing, ids, quarantine, progress, batches and resets."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changelake.jobs import source_jobs
from changelake.operators.loading import parse_lines
from changelake.operators.offsets import progress_positions
from changelake.plans import load
from changelake.plans.load import SourcePaths, load_event_files, load_event_files_batched, read_source, reset_source_table
from changelake.schemas import PROGRESS_SCHEMA, SOURCE_COLUMNS
from changelake.session import new_run_dir, place_files
from changelake.sources.csv import read_event_files, split_lines
from changelake.sources.tables import read_progress
from tests import brute

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"


def _lines(spark, file_lines: dict[str, list[str]]):
    rows = [(f, i + 1, line) for f, lines in file_lines.items() for i, line in enumerate([HEADER] + lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _paths(spark, commits=()):
    paths = SourcePaths.under(new_run_dir(spark, "t-load"))
    if commits:
        rows = [(s, 0, pos, b, dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)) for s, pos, b in commits]
        spark.createDataFrame(rows, PROGRESS_SCHEMA).write.mode("append").parquet(paths.progress)
    return paths


# Export lines made up for the test; several are deliberately malformed.
ODD_LINES = [
    '2024-03-05 14:02:11 UTC,view,1,2,a.b,"the ""best"" one",15.12,500,s1',
    "2024-03-05 14:02:11,cart,,,,,,,",  # no UTC suffix, empty numbers and text
    "2024-03-05 14:02:11 UTC,view,1,2,a,b,abc,5,s",
    "2024-03-05 14:02:11 UTC,view,1,2,a,b,123456789.0,5,s",
    "2024-03-05 14:02:11 UTC,view,1,2,a,b,1.005,5,s",
    "2024-03-05 14:02:11 UTC,view,1,2,a,b,-2.345,5,s",
    "2024-02-30 14:02:11 UTC,view,1,2,a,b,1.00,5,s",
    "2024-03-05T14:02:11,view,1,2,a,b,1.00,5,s",
    "2024-03-05 14:02:11 UTC,view,1,2,a",
    "2024-03-05 14:02:11 UTC,view,1,2,a,b,1.00,5,s,extra",
    "",
    "2024-03-05 14:02:11 UTC, VIEW ,x1,2,a,b,1.00,5,s",
    "2024-03-05 14:02:11 UTC,view,99999999999999999999,2,a,b,1.00,5,s",
    '2024-03-05 14:02:11 UTC,view,1,2,a,"brandt, kessel & co",99999999.99,5,  pad  ',
]


def test_parse_matches_a_character_scanner(spark):
    df = _lines(spark, {"f.csv": ODD_LINES})
    got = {r["line_no"]: r for r in parse_lines(df.where(F.col("line_no") >= 2)).collect()}
    for i, line in enumerate(ODD_LINES):
        verdict, values = brute.parse_line(line)
        row = got[i + 2]
        assert row["verdict"] == verdict, line
        if values:
            assert tuple(row[c] for c in SOURCE_COLUMNS[1:]) == values, line
        else:
            assert all(row[c] is None for c in SOURCE_COLUMNS[1:])


def test_parse_matches_a_character_scanner_on_the_tables(spark, data_root):
    import os

    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root, folder)
        got = source_jobs.parse_event_lines(spark, d).collect()
        lines = {(r["file_name"], r["line_no"]): r["line"] for r in spark.read.parquet(f"{d}/event_lines.parquet").collect()}
        assert len(got) == sum(1 for k in lines if k[1] >= 2)
        for r in got:
            verdict, values = brute.parse_line(lines[(r["file_name"], r["line_no"])])
            assert r["verdict"] == verdict
            if values:
                assert tuple(r[c] for c in SOURCE_COLUMNS[1:]) == values


def test_examples_from_the_rules(spark):
    rows = parse_lines(_lines(spark, {"f.csv": ODD_LINES}).where(F.col("line_no") >= 2)).orderBy("line_no").collect()
    assert rows[0]["brand"] == 'the "best" one' and rows[0]["price"] == Decimal("15.12")
    assert rows[1]["brand"] == "" and rows[1]["user_id"] is None and rows[1]["verdict"] == "ok"
    assert rows[2]["verdict"] == "bad_number" and rows[3]["verdict"] == "price_range"
    assert rows[4]["price"] == Decimal("1.01") and rows[5]["price"] == Decimal("-2.35")
    assert rows[10]["verdict"] == "field_count"


def test_load_ids_progress_and_rerun(spark):
    lines = _lines(spark, {"b.csv": ODD_LINES[:3], "a.csv": ODD_LINES[3:6]})
    paths = _paths(spark)
    loaded = load_event_files(spark, lines, paths, first_id=1).orderBy("id").collect()
    ok_a = [brute.parse_line(x)[0] for x in ODD_LINES[3:6]].count("ok")
    assert [r["id"] for r in loaded] == list(range(1, len(loaded) + 1))
    assert loaded[0]["price"] == Decimal("1.01")  # a.csv comes first by name
    assert len(loaded) == ok_a + [brute.parse_line(x)[0] for x in ODD_LINES[:3]].count("ok")
    again = load_event_files(spark, lines, paths)
    assert again.count() == 0
    quarantine = spark.read.parquet(paths.quarantine).collect()
    assert sorted((r["file_name"], r["line_no"], r["verdict"]) for r in quarantine) == [("a.csv", 2, "price_range"), ("b.csv", 4, "bad_number")]


def test_load_skips_committed_records_and_repeats_load_again(spark):
    repeated = [ODD_LINES[0], ODD_LINES[0], ODD_LINES[1]]
    lines = _lines(spark, {"f.csv": repeated})
    paths = _paths(spark, [("f.csv", 1, 1)])
    loaded = load_event_files(spark, lines, paths, first_id=10).orderBy("id").collect()
    assert [r["id"] for r in loaded] == [10, 11]
    assert loaded[0]["brand"] == 'the "best" one'


def test_batched_runs_equal_one_load(spark):
    files = {"a.csv": ODD_LINES, "b.csv": ODD_LINES[:7], "c.csv": ODD_LINES[5:]}
    lines = _lines(spark, files)
    single = sorted(tuple(r) for r in load_event_files(spark, lines, _paths(spark), first_id=1).collect())
    paths = _paths(spark)
    runs = load_event_files_batched(spark, lines, paths, batch_size=4, max_batches=2)
    total = sum(len(lines_) for lines_ in files.values())
    assert len(runs) == -(-total // 8)
    batched = sorted(tuple(r) for run in runs for df in run for r in df.collect())
    assert batched == single
    assert load_event_files_batched(spark, lines, paths, batch_size=4, max_batches=2) == []


def test_batches_follow_the_rule(spark):
    lines = _lines(spark, {"x.csv": [ODD_LINES[0]] * 120})
    runs = load_event_files_batched(spark, lines, _paths(spark), batch_size=50, max_batches=2)
    sizes = [[df.count() for df in run] for run in runs]
    assert sizes == [[50, 50], [20]]


def test_reset_restarts_files_and_ids(spark):
    lines = _lines(spark, {"f.csv": ODD_LINES})
    fresh = sorted(tuple(r) for r in load_event_files(spark, lines, _paths(spark), first_id=1).collect())
    paths = _paths(spark, [("f.csv", 3, 1), ("cdc.public.f_events", 7, 1)])
    load_event_files(spark, lines, paths)
    assert read_source(spark, paths).count() > 0
    assert reset_source_table(spark, paths).count() == 0
    after = sorted(tuple(r) for r in load_event_files(spark, lines, paths).collect())
    assert after == fresh
    log_rows = spark.read.parquet(paths.progress).where(F.col("source") == "cdc.public.f_events").count()
    assert log_rows == 1


def test_reset_leaves_the_positions_of_every_named_log(spark):
    topics = ("cdc.public.f_events", "cdc.public.f_orders")
    paths = replace(_paths(spark, [("f.csv", 3, 5), (topics[0], 7, 1), (topics[1], 9, 80)]), topics=topics)
    reset_source_table(spark, paths)
    now = {r["source"]: (r["position"], r["batch_id"]) for r in progress_positions(spark.read.parquet(paths.progress)).collect()}
    assert (now["f.csv"], now[topics[0]], now[topics[1]]) == ((0, 6), (7, 1), (9, 80))


def test_summary_law_and_repeated_lines(spark, sf001):
    summary = source_jobs.event_file_validation_summary(spark, sf001)
    per_file = {r["file_name"]: r["n"] for r in summary.groupBy("file_name").agg(F.sum("lines").alias("n")).collect()}
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet")
    counts = {r["file_name"]: r["c"] - 1 for r in lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert per_file == counts


def test_export_files_read_back_line_for_line_in_splits(spark, data_root):
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for folder in ("sf0.01", "odd"):
            lines = spark.read.parquet(f"{data_root}/{folder}/event_lines.parquet").select("file_name", "line_no", "line")
            out = new_run_dir(spark, "t-files-read") + "/files"
            lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line").write.partitionBy(
                "file_name"
            ).text(out)
            raw = split_lines(spark.read, out)
            assert raw.select("path", "split").distinct().count() > 2 * raw.select("path").distinct().count()
            assert sorted(map(tuple, read_event_files(spark, out).collect())) == sorted(map(tuple, lines.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_stopped_reset_leaves_an_empty_table(spark, monkeypatch):
    lines = _lines(spark, {"f.csv": ODD_LINES})
    paths = _paths(spark)
    first = sorted(map(tuple, load_event_files(spark, lines, paths).collect()))

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(load, "commit_positions", stop)
        with pytest.raises(OSError):
            reset_source_table(spark, paths)
    assert sorted(map(tuple, read_source(spark, paths).collect())) == first
    assert load_event_files(spark, lines, paths).count() == 0
    with monkeypatch.context() as m:
        m.setattr(load, "move_folder", stop)
        with pytest.raises(OSError):
            reset_source_table(spark, paths)
    assert read_source(spark, paths).count() == 0
    load_event_files(spark, lines, paths)
    assert sorted(map(tuple, read_source(spark, paths).collect())) == first


def test_batched_load_writes_all_batches_at_once_and_continues_after_a_stop(spark, monkeypatch):
    """The lines are made up for the test."""
    line = "2024-03-05 14:02:11 UTC,view,1,2,a.b,c,1.50,3,s"
    rows = [("a.csv", 1, "header"), *[("a.csv", i + 2, "bad" if i % 5 == 0 else line) for i in range(40)]]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    paths = _paths(spark)
    commits = []

    def place(session, source, target, prefix):
        commits.append(prefix)
        if len(commits) == 3:
            raise RuntimeError("stopped before the third commit")
        place_files(session, source, target, prefix)

    with monkeypatch.context() as m:
        m.setattr(load, "place_files", place)
        with pytest.raises(RuntimeError):
            load_event_files_batched(spark, lines, paths, batch_size=4)
    assert read_progress(spark, paths.progress).agg(F.max("position")).first()[0] == 8
    runs = load_event_files_batched(spark, lines, paths, batch_size=4)
    assert len(runs) == 8
    assert sorted(r.id for r in read_source(spark, paths).collect()) == list(range(1, 33))
    assert spark.read.parquet(paths.quarantine).count() == 8
