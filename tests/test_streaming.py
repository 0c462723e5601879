"""Streaming jobs equal their batch counterparts, across stops and restarts."""

from __future__ import annotations

from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.jobs import common, stream_jobs
from changelake.operators import analytics, state
from changelake.operators.validate import classify, flatten_events
from changelake.plans.ingest import ingest_increment
from changelake.plans.load import SourcePaths, load_event_files, read_source
from changelake.schemas import LAKE_COLUMNS, LAKE_SCHEMA, PROGRESS_SCHEMA
from changelake.session import new_run_dir, path_exists
from changelake.sources.log import stream_log_files
from changelake.streaming import current
from changelake.streaming import ingest as streams
from changelake.streaming.tables import KeyedTable


def _rows(df, cols=None):
    rows = [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


def test_stream_state_counts_and_totals_equal_batch(spark, sf001):
    decoded = flatten_events(common.classified(spark, sf001))
    assert _rows(stream_jobs.stream_latest_state(spark, sf001)) == _rows(state.latest_state(decoded).select(*LAKE_COLUMNS))
    daily = analytics.daily_summary(decoded, "changes")
    assert _rows(stream_jobs.stream_daily_summary(spark, sf001)) == _rows(daily, ["date", "event_type", "changes", "price_total"])
    verdicts = common.classified(spark, sf001, decode=False)
    per_minute = verdicts.groupBy(F.window("timestamp", "1 minute").start.alias("window_start"), "verdict").agg(
        F.count(F.lit(1)).alias("messages")
    )
    assert _rows(stream_jobs.stream_verdict_counts(spark, sf001)) == _rows(per_minute)


def _split_log(spark, sf001, folder, parts):
    """The log written as several files; per partition, later files hold later offsets."""
    from pyspark.sql import Window

    w = Window.partitionBy("partition")
    span = F.max("offset").over(w) - F.min("offset").over(w) + 1
    log = common.log(spark, sf001).withColumn("__slice", F.floor((F.col("offset") - F.min("offset").over(w)) * parts / span))
    for i in range(parts):
        log.where(F.col("__slice") == i).drop("__slice").coalesce(1).write.mode("append").parquet(f"{folder}/part{i}")


def test_ingest_stream_restarts_from_its_checkpoint(spark, sf001):
    root = new_run_dir(spark, "t-stream")
    _split_log(spark, sf001, root + "/log", 4)
    contracts = common.contracts(spark, sf001)
    paths = common.seeded_workspace(spark, sf001, "t-stream-lake", None)
    checkpoint = root + "/checkpoint"
    # First run sees only half of the files, then stops.
    q = streams.ingest_stream(spark, stream_log_files(spark, root + "/log/part[01]", 1), contracts, paths, checkpoint)
    q.awaitTermination()
    first = spark.read.schema(LAKE_SCHEMA).parquet(paths.staging + "/epoch-*/increment").count()
    # Restart on the whole folder from the same checkpoint.
    q = streams.ingest_stream(spark, stream_log_files(spark, root + "/log/part[0-3]", 1), contracts, paths, checkpoint)
    q.awaitTermination()
    appended = spark.read.schema(LAKE_SCHEMA).parquet(paths.staging + "/epoch-*/increment")
    assert 0 < first < appended.count()
    clean = common.seeded_workspace(spark, sf001, "t-stream-clean", None)
    expected = ingest_increment(spark, common.log(spark, sf001), contracts, clean).appended
    assert _rows(appended, LAKE_COLUMNS) == _rows(expected, LAKE_COLUMNS)
    assert appended.select("kafka_partition", "kafka_offset").distinct().count() == appended.count()


def test_latest_state_stream_survives_a_restart(spark, sf001):
    root = new_run_dir(spark, "t-stream-state")
    _split_log(spark, sf001, root + "/log", 3)
    contracts = common.contracts(spark, sf001)
    for parts in ("[0]", "[0-2]"):
        stream = stream_log_files(spark, f"{root}/log/part{parts}", 1)
        streams.stream_latest_state(spark, stream, contracts, root + "/state", root + "/cp", id_range=100).awaitTermination()
    got = streams.state_table(root + "/state", 100).read(spark)
    decoded = flatten_events(common.classified(spark, sf001))
    assert _rows(got, LAKE_COLUMNS) == _rows(state.latest_state(decoded), LAKE_COLUMNS)


def test_only_the_ranges_with_changes_are_rewritten(spark):
    schema = StructType.fromDDL("id long, v string")
    path = new_run_dir(spark, "t-keyed")
    table = KeyedTable(path, schema, ["id"], F.floor(F.col("id") / 10))
    put = lambda epoch, *rows: table.upsert(spark.createDataFrame(rows, schema), epoch, keep=~F.col("v").eqNullSafe("gone"))
    put(0, *[(i, "a") for i in range(40)], (None, "none"), (-3, "low"))
    first = table.ranges(spark)
    put(1, (5, "b"), (35, "gone"), (None, "new"))
    second = table.ranges(spark)
    assert {r for r in first if first[r] != second[r]} == {0, 3, -(1 << 63)}
    want = {i: "a" for i in range(40) if i != 35} | {5: "b", None: "new", -3: "low"}
    assert sorted(map(str, _rows(table.read(spark)))) == sorted(str(row) for row in want.items())
    # A repeated epoch starts from the version before it; one that empties a range drops it.
    put(1, *[(i, "gone") for i in range(30, 40)])
    want = {i: "a" for i in range(30)} | {None: "none", -3: "low"}
    assert sorted(map(str, _rows(table.read(spark)))) == sorted(str(row) for row in want.items())
    assert 3 not in table.ranges(spark)
    put(2)
    assert table.read(spark).count() == len(want)
    assert not path_exists(spark, f"{path}/{first[3]}") and path_exists(spark, f"{path}/{first[0]}")


def test_file_stream_equals_bulk_load_across_a_restart(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/event_lines.parquet")
    progress = spark.read.parquet(f"{sf001}/ingest_progress.parquet").select(*[f.name for f in PROGRESS_SCHEMA.fields])
    root = new_run_dir(spark, "t-files")
    incoming = root + "/incoming"
    # Files as an exporter would leave them; the folder layout is Spark's own.
    lines.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "line").write.partitionBy(
        "file_name"
    ).text(incoming)
    bulk_paths = SourcePaths.under(root + "/bulk")
    progress.write.mode("append").parquet(bulk_paths.progress)
    bulk = load_event_files(spark, lines.select("file_name", "line_no", "line"), bulk_paths, 1)
    streamed = stream_jobs.stream_event_files_from(spark, incoming, progress)
    assert _rows(streamed) == _rows(bulk)
    paths = SourcePaths.under(root + "/twice")
    progress.write.mode("append").parquet(paths.progress)
    for _ in range(2):
        q = streams.stream_event_files(spark, incoming, paths, root + "/twice-cp")
        q.awaitTermination()
    assert _rows(read_source(spark, paths)) == _rows(bulk)


def test_current_totals_are_right_after_each_part_of_the_log(spark, sf001):
    root = new_run_dir(spark, "t-current")
    _split_log(spark, sf001, root + "/log", 3)
    contracts = common.contracts(spark, sf001)
    # A restart from the checkpoint for each part; changes and deletes take back what earlier parts added.
    for parts in ("[0]", "[0-1]", "[0-2]"):
        stream = stream_log_files(spark, f"{root}/log/part{parts}", 1)
        current.stream_current_summary(spark, stream, contracts, root + "/totals", root + "/cp").awaitTermination()
        read = spark.read.parquet(f"{root}/log/part{parts}")
        now = state.latest_state(flatten_events(classify(read, contracts)))
        want = analytics.daily_summary(now, "rows").select("date", "event_type", "rows", "price_total")
        assert _rows(current.current_summary(spark, root + "/totals")) == _rows(want)


def test_current_totals_take_no_python_call_for_each_id(spark, sf0001, monkeypatch):
    """Each id's older version is looked up by a join, so a large log needs no function call for every id."""
    monkeypatch.setattr(GroupedData, "applyInPandasWithState", None)
    now = state.latest_state(flatten_events(common.classified(spark, sf0001)))
    want = analytics.daily_summary(now, "rows").select("date", "event_type", "rows", "price_total")
    assert _rows(stream_jobs.stream_current_summary(spark, sf0001)) == _rows(want)
