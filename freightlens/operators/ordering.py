"""Positions (1, 2, 3, ...) over an ordering.

``row_number()`` over a window without ``PARTITION BY`` moves every row into one
task.  That is acceptable only for results whose size is bounded by a code
domain (carriers, routes, top-k lists); :func:`bounded_position` is used there.
For sets that grow with the data, :func:`distributed_position` sorts with a
range shuffle, counts rows per sorted partition, and adds each partition's
offset, so no task ever holds more than its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def bounded_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Position over a small, bounded result (single-task window)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def distributed_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Position over a result of any size, computed partition by partition.

    The sorted frame is checkpointed so that the partition layout used for the
    per-partition counts is exactly the one the positions are added to.
    """
    mid, pid, local, offset, n = "__dp_mid", "__dp_pid", "__dp_local", "__dp_offset", "__dp_n"
    sorted_df = df.orderBy(*order).withColumn(mid, F.monotonically_increasing_id()).checkpoint(eager=True)
    with_pid = sorted_df.withColumn(pid, F.shiftright(F.col(mid), 33)).withColumn(local, F.col(mid).bitwiseAND(F.lit(_LOW_BITS)))
    counts = with_pid.groupBy(pid).agg(F.count(F.lit(1)).alias(n))
    # One row per partition: tiny, broadcast back.
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(offset, F.coalesce(F.sum(n).over(before), F.lit(0))).select(pid, offset)
    return (
        with_pid.join(F.broadcast(offsets), pid)
        .withColumn(name, (F.col(offset) + F.col(local) + 1).cast("long"))
        .drop(mid, pid, local, offset)
    )


def preview(df: DataFrame, order: list[Column], n: int = 100, total_name: str = "total_rows") -> DataFrame:
    """The first ``n`` rows in order, each carrying the full row count (a top-k plus one count subquery)."""
    total = df.select(F.count(F.lit(1))).scalar()
    return df.orderBy(*order).limit(n).withColumn(total_name, total)
