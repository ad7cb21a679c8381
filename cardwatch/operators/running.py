"""Running totals and maxima over a long ordered table without a single-task window.

``sum(...) over (partition by key order by t)`` puts all rows of a key into one task, and
without a key all rows of the table.  Here rows are range-partitioned by key and order, so a
hot key is cut into as many pieces as its rows need, wherever they lie.  Each partition works
out its own running values, and keys that span several partitions get what the earlier
partitions add up to.  That table has fewer rows than there are partitions, so it is broadcast.

The partitioned rows are checkpointed first: partition numbers and values must come from one
layout, and adaptive execution may lay out two evaluations differently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import shared_folder


def with_earlier(rows: DataFrame, keys: list[str], order: list[str], sums: dict[str, Column] | None = None,
                 maxima: dict[str, Column] | None = None) -> DataFrame:
    """Add a column per entry of ``sums`` and ``maxima``, taken over all earlier rows of the same keys.

    ``order`` names columns that put the rows of a key into one total order, ascending with
    nulls first.  The first row of a key has sum 0 and no maximum; null keys are a key of their own.
    """
    shared_folder(rows.sparkSession)
    made = {**{name: (F.sum, column) for name, column in (sums or {}).items()},
            **{name: (F.max, column) for name, column in (maxima or {}).items()}}
    placed = rows.select("*", *[column.alias(f"_own_{name}") for name, (_, column) in made.items()]).repartitionByRange(
        *keys, *order).withColumn("_piece", F.spark_partition_id()).checkpoint()
    pieces = placed.groupBy(*keys, "_piece").agg(
        *[total(f"_own_{name}").alias(name) for name, (total, _) in made.items()])
    ahead = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    spanning = (pieces.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_piece").alias("_at"),
                              F.count(F.lit(1)).over(ahead).alias("_pieces"),
                              *[total(name).over(ahead).alias(f"_ahead_{name}") for name, (total, _) in made.items()])
                .where("_pieces > 0").drop("_pieces"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys],
                  F.col("_piece") == F.col("_at"))
    within = Window.partitionBy(*keys, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    def combined(name: str) -> Column:
        here, ahead = made[name][0](f"_own_{name}").over(within), F.col(f"_ahead_{name}")
        if name in (maxima or {}):
            return F.greatest(here, ahead).alias(name)
        return (F.coalesce(here, F.lit(0)) + F.coalesce(ahead, F.lit(0))).alias(name)

    return placed.join(F.broadcast(spanning), same, "left").select(*rows.columns, *map(combined, made))
