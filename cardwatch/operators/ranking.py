"""Global row numbers without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the ordering (a
distributed sort), each row takes ``monotonically_increasing_id()`` (partition
index in the upper bits, position in the partition in the lower 33 bits), and
a table with one row per partition supplies each partition's offset.

The sorted rows are checkpointed before ids are counted: adaptive execution
may lay out two evaluations of the same sort differently (a narrower branch
coalesces into fewer partitions), so ids and per-partition counts must come
from one materialisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import shared_folder

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order`` (a total order)."""
    shared_folder(df.sparkSession)
    ided = (df.orderBy(*order)
            .withColumn("_id", F.monotonically_increasing_id())
            .checkpoint()
            .withColumn("_part", F.shiftright(F.col("_id"), _LOCAL_BITS))
            .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    per_part = ided.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, not by the data.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ided.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + F.col("_local") + 1).cast("long"))
            .drop("_id", "_part", "_local", "_off"))
