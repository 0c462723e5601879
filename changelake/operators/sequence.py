"""Consecutive numbering of rows in a global order without a single-task sort.

Ids for loaded records and offsets for published messages must be consecutive
in a given order. A window over the whole data set would put every row in one
task. Instead rows are cut into buckets of ``bucket`` order values within each
group; a small table of per-bucket counts (one row per group and bucket) gives
each bucket its starting number, and a window per bucket numbers its rows. No
window group holds more than ``bucket`` rows, even when one group holds a
large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.frames import floor_div

BUCKET = 1 << 20


def number_rows(
    df: DataFrame,
    group_col: str,
    order_col: str,
    name: str,
    start: int | Column = 1,
    within_group: bool = False,
    bucket: int = BUCKET,
    where: Column | None = None,
    tie_col: str | None = None,
) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in (group_col, order_col) order.

    With ``within_group`` numbering restarts at ``start`` for each group. When
    ``where`` is given only rows where it holds are numbered; others get null.
    ``order_col`` must be an integer column; ``tie_col`` orders rows that share
    an ``order_col`` value.
    """
    flag = where if where is not None else F.lit(True)
    b = df.withColumns({"__b": floor_div(F.col(order_col), bucket), "__counted": flag})
    counts = b.where(F.col("__counted")).groupBy(group_col, "__b").agg(F.count(F.lit(1)).alias("__n"))
    # One row per (group, bucket): small, so one ordered window over it is cheap.
    if within_group:
        w = Window.partitionBy(group_col).orderBy("__b")
    else:
        w = Window.orderBy(group_col, "__b")
    counts = counts.withColumn("__before", F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local_w = Window.partitionBy(group_col, "__b", "__counted").orderBy(order_col, *([tie_col] if tie_col else []))
    local = b.withColumn("__rn", F.row_number().over(local_w))
    joined = local.join(counts.select(group_col, "__b", "__before"), [group_col, "__b"], "left")
    start_col = start if isinstance(start, Column) else F.lit(start)
    number = F.when(F.col("__counted"), start_col - 1 + F.col("__before") + F.col("__rn")).cast("bigint")
    return joined.withColumn(name, number).drop("__b", "__counted", "__rn", "__before")
