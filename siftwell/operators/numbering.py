"""Dense 1..n numbering of rows in a global order, without a global window.

A window with no partition moves every row into one task. Here rows are
range-partitioned and sorted instead, each row takes its position inside its
partition, the placed rows are written once so every use agrees, and
per-partition counts give the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.columns import col
from siftwell.session import materialise


def number_by_range(
    df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Number rows 1..n by the columns ``order``, ascending with nulls first.

    Rows are range-partitioned on the order plus their scan position, so even
    a group of identical rows holding a large share of the table is spread
    over several partitions. Each row takes its place inside its sorted
    partition; the placed table is written once so both uses below agree, and
    per-partition counts (one row per partition) give the offsets. Ids therefore
    stay with their rows, also when files are split in another way later, for
    example after executors were lost. Leave out columns that nobody needs first:
    all others are written.
    """
    # Keys become columns: a sort would compute expressions again for every comparison.
    names = [f"__key{at}" for at in range(len(order))]
    staged = df.select("*", *[key.alias(name) for key, name in zip(order, names)], F.monotonically_increasing_id().alias("__pos"))
    keys = [F.col(name).asc_nulls_first() for name in (*names, "__pos")]
    # Without an explicit count, adaptive execution may merge adjacent range
    # partitions of a small table; merged partitions keep the global order.
    ranged = staged.repartitionByRange(partitions, *keys) if partitions else staged.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys)
    placed = ranged.drop(*names, "__pos").select(
        "*",
        F.spark_partition_id().alias("__pid"),
        # Within one partition this id counts up from pid << 33 in row order.
        F.monotonically_increasing_id().alias("__mono"),
    )
    placed = materialise(placed.withColumn(
        "__local", F.col("__mono") - F.shiftleft(F.col("__pid").cast("long"), 33)
    ))
    counts = placed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the offsets table is bounded by the partition count.
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    out = placed.join(F.broadcast(offsets), on="__pid").withColumn(
        name, F.col("__offset") + F.col("__local") + F.lit(1)
    )
    return out.drop("__pid", "__mono", "__local", "__offset")


def first_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Move ``names`` to the front, keeping the order of the others."""
    rest = [c for c in df.columns if c not in names]
    return df.select([col(c) for c in names + rest])
