"""Global 1-based positions in a sort order without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted, each row takes
``monotonically_increasing_id()`` (partition index in the upper bits, offset
within the partition in the lower 33), the rows per partition are counted,
and a small table of partition offsets (one row per partition) is broadcast
back. The sorted rows are checkpointed first so that both passes see the
same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """``df`` plus ``name``: the row's 1-based position in ``order`` (ties broken by ``order`` only)."""
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the number of shuffle partitions.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    within = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (
        sorted_rows.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + within + 1).cast("int"))
        .drop("_mid", "_part", "_offset")
    )
