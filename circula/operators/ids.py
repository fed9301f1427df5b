"""Consecutive surrogate keys at any size, in a stated total order.

A global row_number() would run in a single task. Instead the rows are range
partitioned on the order columns, sorted within each partition, and given a
local position; per-partition row counts (one small row per partition) turn
into start offsets, which are broadcast back. The range bounds are sampled,
so the partitioned rows are checkpointed once to the shared checkpoint folder
before positions are read, and every later read sees the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circula.session import shared_dir

# Rows per range partition the id assignment aims for.
ROWS_PER_PARTITION = 2_000_000


def assign_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add `id_col` = start, start + 1, ... in the order of `order_by`.

    Ascending order with NULLs first; text compares by code point. Rows equal
    in every order column are interchangeable, so only the set of ids they get
    is fixed. Ids are unique and have no gaps.
    """
    spark = df.sparkSession
    shared_dir(spark)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    if partitions is None:
        partitions = max(1, -(-df.count() // ROWS_PER_PARTITION))
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id holds the partition id in the upper bits and
    # the position within the partition in the lower 33 bits.
    positioned = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), 33)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = positioned.groupBy(pid.alias("_pid")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, so the unpartitioned window and
    # the broadcast are both safe.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = positioned.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    return out.select(
        (F.lit(start).cast("long") + F.col("_offset") + pos).alias(id_col),
        *[c for c in df.columns if c != id_col],
    )


def next_ids_after(stored: DataFrame, id_col: str) -> int:
    """The first free id after the largest stored id (1 for an empty table)."""
    top = stored.agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1
