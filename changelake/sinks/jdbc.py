"""Writing source rows into a relational table over JDBC, in batched inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 10_000, properties: dict | None = None, mode: str = "append") -> None:
    """Insert ``df`` into ``table`` in batches of ``batch_size`` rows per statement batch.

    Each task writes its partition in its own transaction; with ``id`` as the
    table's primary key a replayed task fails on duplicates instead of adding
    rows twice.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)
