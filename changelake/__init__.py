"""changelake: turn a partitioned change log into a queryable, date-partitioned lake.

The package reads a change log (Kafka, or Parquet files with Kafka's columns),
checks every message against registered schema contracts, quarantines the ones
that fail, decodes the rest and appends them to a date-partitioned Parquet lake
without duplicates, as a restartable batch job or a Structured Streaming job.
Around that core it offers DataFrame operators for resumable CSV loads, snapshot
comparison, keyed updates, current-state views and audits of lag and duplicates.

Layout:
  functions/  Column-level helpers: frame bytes, time conversions, money, the
              Arrow-batch Avro codec.
  sources/    Readers for the log, staged batches, lake tables and CSV lines.
  sinks/      Writers for the lake, quarantine, progress and staging.
  operators/  DataFrame-to-DataFrame transforms (validation, state, audits, ...).
  plans/      Multi-step jobs composed from operators (ingest, publish, load).
  streaming/  Structured Streaming versions of the plans.
  jobs/       Ready-to-run jobs over a folder of tables, one per report or load.
"""

__version__ = "0.1.0"

# Modules whose functions run inside Python workers (mapInArrow). They are
# pickled by value, so executors run them without the package installed.
WORKER_MODULES = (
    "changelake.functions.avro",
    "changelake.operators.validate",
    "changelake.operators.audit",
    "changelake.operators.encode",
)


def _ship_worker_code() -> None:
    import importlib

    from pyspark import cloudpickle

    for name in WORKER_MODULES:
        cloudpickle.register_pickle_by_value(importlib.import_module(name))


_ship_worker_code()
