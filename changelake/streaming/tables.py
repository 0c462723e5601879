"""Tables that a stream keeps up to date: one version for each micro-batch, written again when it is repeated.

``KeyedTable`` holds rows in ranges of their keys. A micro-batch rewrites only the ranges that its rows fall into and
leaves the files of all others as they are, so what it writes follows its changes, not the size of the table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.session import folder_names, path_exists, remove_own_folder
from changelake.sinks.files import stage
from changelake.sources.tables import empty_frame

RANGES = StructType().add("key_range", "long").add("folder", "string")


def latest_snapshot(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """Path of the newest complete version ``epoch=N`` in ``folder`` (older than epoch ``before`` if given)."""
    epochs = [int(name.split("=", 1)[1]) for name in folder_names(spark, folder) if name.startswith("epoch=")]
    for epoch in sorted(epochs, reverse=True):
        path = f"{folder}/epoch={epoch:010d}"
        if (before is None or epoch < before) and path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


class KeyedTable:
    """The newest row for each value of ``keys``, under ``path``.

    ``key_range`` is a whole number computed from the keys. Rows that change together should share few ranges, and a
    range should fit one task. The table's versions list each range's folder; that list, one row for each
    range, is all that reaches the driver.
    """

    def __init__(self, path: str, schema: StructType, keys: list[str], key_range: Column):
        self.path, self.schema, self.keys = path.rstrip("/"), schema, keys
        self.key_range = F.coalesce(key_range.cast("long"), F.lit(-(1 << 63)))
        self._written: set[str] = set()
        self._replaced: set[str] = set()
        self._epoch = -1

    def ranges(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The folder of each range in the newest version (older than epoch ``before`` if given)."""
        version = latest_snapshot(spark, f"{self.path}/versions", before)
        return dict(map(tuple, spark.read.schema(RANGES).parquet(version).collect())) if version else {}

    def _rows(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/{f}" for f in folders]) if folders else empty_frame(spark, self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows of the newest version. They can be read until two more micro-batches have ended."""
        return self._rows(spark, sorted(self.ranges(spark).values()))

    def _touched(self, changes: DataFrame) -> set[int]:
        return {row[0] for row in changes.select(self.key_range).distinct().collect()}

    def held(self, changes: DataFrame, epoch: int) -> DataFrame:
        """The rows before ``epoch`` in the ranges that ``changes`` fall into, among them all those with the same keys."""
        before = self.ranges(changes.sparkSession, epoch)
        return self._rows(changes.sparkSession, sorted(before[r] for r in self._touched(changes) & before.keys()))

    def upsert(self, changes: DataFrame, epoch: int, keep: Column | None = None) -> None:
        """Put ``changes``, one row for each key, in place of the rows with their keys; rows not to ``keep`` leave the table.

        Repeating an epoch starts from the version before it, so it gives the same table. Folders that an earlier call
        of this object wrote are removed once the epoch that replaced them is complete and a further one has been written.
        """
        spark = changes.sparkSession
        run = f"epoch-{epoch:010d}-{uuid.uuid4().hex[:8]}"
        staged = f"{self.path}/_changes/{run}"
        changes = stage(changes.select(*self.schema.names), staged)
        before = self.ranges(spark, epoch)
        touched = self._touched(changes)
        old = self._rows(spark, sorted(before[r] for r in touched & before.keys()))
        same = reduce(lambda a, b: a & b, [old[k].eqNullSafe(changes[k]) for k in self.keys])
        rows = old.join(changes, same, "left_anti").unionByName(changes)
        rows = rows if keep is None else rows.where(keep)
        rows.withColumn("key_range", self.key_range).repartition("key_range").write.partitionBy("key_range").parquet(f"{self.path}/{run}")
        new = {int(name.split("=", 1)[1]): f"{run}/{name}" for name in folder_names(spark, f"{self.path}/{run}")}
        now = {r: folder for r, folder in before.items() if r not in touched} | new
        spark.createDataFrame(sorted(now.items()), RANGES).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/epoch={epoch:010d}")
        remove_own_folder(spark, staged)
        for folder in self._replaced if epoch > self._epoch else ():
            remove_own_folder(spark, f"{self.path}/{folder}")
        self._written |= set(new.values())
        self._replaced, self._epoch = {before[r] for r in touched & before.keys()} & self._written, epoch
