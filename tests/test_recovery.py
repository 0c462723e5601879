"""Loads and ingests that stop midway, odd dates, and large or oddly named inputs. All rows are made up for the tests."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changelake.jobs import common, lake_jobs, log_jobs
from changelake.operators import validate
from changelake.operators.encode import encode_frames, lake_rows_as_records
from changelake.operators.loading import parse_lines
from changelake.plans import load
from changelake.plans.ingest import IngestStopped, LakePaths, ingest_increment, store_run_counts
from changelake.plans.load import SourcePaths, load_event_files, read_source
from changelake.session import new_run_dir
from changelake.sources.log import stream_log_files
from changelake.sources.tables import read_lake
from changelake.streaming import ingest as streams

GOOD = "2024-03-05 14:02:11 UTC,view,1,2,a.b,c,1.50,3,s"


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(["header", *lines])]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_chunked_keeps_every_part_of_a_split_column(monkeypatch):
    class Split:
        """A table whose columns are too large for one array each."""

        def __init__(self, batches):
            self.batches = list(batches)

        from_batches = classmethod(lambda cls, batches: cls(batches))
        combine_chunks = lambda self: self
        to_batches = lambda self: self.batches

    batches = [pa.RecordBatch.from_arrays([pa.array([i])], names=["x"]) for i in range(5)]
    monkeypatch.setattr(validate, "pa", SimpleNamespace(Table=Split))
    assert [r for b in validate.chunked(iter(batches), 3) for r in b.column(0).to_pylist()] == [0, 1, 2, 3, 4]


def test_chunked_bounds_the_bytes_of_a_chunk():
    batches = [pa.RecordBatch.from_arrays([pa.array([b"x" * 1000] * 10)], names=["x"]) for _ in range(6)]
    assert [b.num_rows for b in validate.chunked(iter(batches), 1000, 20_000)] == [20, 20, 20]
    assert [b.num_rows for b in validate.chunked(iter(batches), 1000)] == [60]


@pytest.mark.parametrize(
    ("line", "verdict"),
    [
        (GOOD, "ok"),
        (GOOD[:-1] + '"' + 'a""' * 50_000 + '"', "ok"),
        (GOOD + '"x', "ok"),
        (GOOD.replace("a.b", '"a,""b"'), "ok"),
        (GOOD.replace(":11", ":60"), "bad_time"),
        (GOOD.replace(",1,2,", ",1\r,2,"), "bad_number"),
    ],
)
def test_odd_lines(spark, line, verdict):
    assert parse_lines(spark.createDataFrame([(line,)], "line string")).first().verdict == verdict


def test_files_load_whatever_their_name_and_keep_ids_after_a_stop(spark, monkeypatch):
    paths = SourcePaths.under(new_run_dir(spark, "t-load"))
    first = {"cdc.one": [GOOD] * 5}
    with monkeypatch.context() as m:
        m.setattr(load, "commit_positions", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            load_event_files(spark, _lines(spark, first), paths)
    load_event_files(spark, _lines(spark, first), paths)
    load_event_files(spark, _lines(spark, {**first, "cdc.two": [GOOD] * 3}), paths)
    assert sorted(r.id for r in read_source(spark, paths).collect()) == list(range(1, 9))


def test_dates_beyond_python_are_appended_registered_and_skipped_again(spark, sf0001):
    """Nanoseconds where microseconds belong give the year 56157; the other time lies before the year 1."""
    times = F.array(F.lit(1_709_640_000_000_000_000), F.lit(-70_000_000_000_000_000), F.lit(1_709_640_000_000_000))
    records = lake_rows_as_records(common.lake_events(spark, sf0001).orderBy("kafka_partition", "kafka_offset").limit(1))
    records = records.withColumn("event_time", F.explode(times))
    fields = [common.schema_fields(spark, sf0001, i) for i in (common.VALUE_SCHEMA_ID, common.KEY_SCHEMA_ID)]
    framed = encode_frames(records, fields[0], common.VALUE_SCHEMA_ID, fields[1], common.KEY_SCHEMA_ID)
    log = framed.select(
        "key", "value", F.lit(common.TOPIC).alias("topic"), F.lit(0).alias("partition"),
        F.row_number().over(Window.orderBy("event_time")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    paths = LakePaths.under(new_run_dir(spark, "t-dates"), "changelake.far_dates")
    contracts = common.contracts(spark, sf0001)
    assert ingest_increment(spark, log, contracts, paths).appended.count() == 3
    assert ingest_increment(spark, log, contracts, paths).messages_read == 0
    assert ingest_increment(spark, log, contracts, paths, ignore_progress=True).appended.count() == 0
    assert spark.table("changelake.far_dates").count() == read_lake(spark, paths.lake).count() == 3


def test_stream_reads_older_offsets_that_arrive_later(spark, sf0001):
    root = new_run_dir(spark, "t-order")
    log = common.log(spark, sf0001)
    middle = log.groupBy("partition").agg(F.expr("percentile_approx(offset, 0.5)").alias("middle"))
    halves = log.join(middle, "partition")
    halves.where("offset > middle").drop("middle").select(*log.columns).coalesce(1).write.parquet(f"{root}/log/part0")
    halves.where("offset <= middle").drop("middle").select(*log.columns).coalesce(1).write.parquet(f"{root}/log/part1")
    contracts, paths = common.contracts(spark, sf0001), common.seeded_workspace(spark, sf0001, "t-order", None)
    for seen in ("part0", "part[01]"):
        streams.ingest_stream(spark, stream_log_files(spark, f"{root}/log/{seen}", 1), contracts, paths, f"{root}/checkpoint").awaitTermination()
    streams.commit_streamed(spark, paths)
    clean = common.seeded_workspace(spark, sf0001, "t-order-clean", None)
    ingest_increment(spark, log, contracts, clean)
    assert read_lake(spark, paths.lake).exceptAll(read_lake(spark, clean.lake)).count() == 0
    assert read_lake(spark, paths.lake).count() == read_lake(spark, clean.lake).count()
    assert ingest_increment(spark, log, contracts, paths).messages_read == 0


def test_metrics_add_up_and_queries_bind_values(spark, sf0001):
    rows = log_jobs.ingest_metrics(spark, sf0001, 100).collect()
    assert len(rows) > 1 and all(r.messages_read == r.appended + r.quarantined + r.already_stored for r in rows)
    assert sum(r.appended for r in rows) == log_jobs.ingest(spark, sf0001).count()
    assert log_jobs.ingest_metrics(spark, sf0001).agg(F.sum("messages_read")).first()[0] == sum(r.messages_read for r in rows)
    changes = lambda **days: lake_jobs.query_lake(spark, sf0001, **days).agg(F.sum("changes")).first()[0]
    lake = common.lake_events(spark, sf0001)
    assert changes() == lake.where("date BETWEEN DATE'2024-03-01' AND DATE'2024-03-31'").count()
    assert changes(first_day="0001-01-01", last_day="9999-12-31") == lake.where("date IS NOT NULL").count()
    text = "SELECT :name AS name, count(*) AS n FROM IDENTIFIER(:lake)"
    assert lake_jobs.query_lake(spark, sf0001, text, name="1; DROP TABLE x").first().name == "1; DROP TABLE x"


def test_counts_of_a_repeated_run_equal_a_clean_one(spark, sf001):
    log, contracts = common.log(spark, sf001), common.contracts(spark, sf001)
    found = []
    for step in (None, "quarantine", "append"):
        paths = common.seeded_workspace(spark, sf001, "t-counts")
        before = {tuple(r) for r in read_lake(spark, paths.lake).select("kafka_partition", "kafka_offset").collect()}
        if step:
            with pytest.raises(IngestStopped):
                ingest_increment(spark, log, contracts, paths, stop_after=step)
            assert store_run_counts(spark, paths).count() == 0
        ingest_increment(spark, log, contracts, paths)
        found.append([tuple(r) for r in store_run_counts(spark, paths).collect()])
        assert [tuple(r) for r in store_run_counts(spark, paths).collect()] == found[-1]
        if not step:  # stored positions are counted here from the lake as it was
            staged = spark.read.parquet(f"{paths.staging}/batch-*/classified").where("verdict = 'ok'")
            stored = before & {tuple(r) for r in staged.select("partition", "offset").collect()}
            assert found[0][0][4] == len(stored) > 0
    assert found[0] == found[1] == found[2] and len(found[0]) == 1
