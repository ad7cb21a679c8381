"""Combinations of traits with unusually many positive rows."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.session import shared_folder


def _whole(value: Column | int) -> Column:
    """Counts as decimals, so that products of them stay exact."""
    return (value if isinstance(value, Column) else F.lit(value)).cast("decimal(19,0)")


def _subsets(traits: Column) -> Column:
    """All subsets of an array, the empty one included, each in the order of the array."""
    none = F.array(F.array().cast("array<string>"))
    return F.aggregate(traits, none, lambda found, trait: F.concat(
        found, F.transform(found, lambda subset: F.concat(subset, F.array(trait)))))


def risky_patterns(rows: DataFrame, min_share: str, min_lift: str) -> DataFrame:
    """Sets of traits that hold more positives than the whole table and than every part of the set.

    ``rows`` has ``traits`` (array of distinct strings) and ``positive`` (boolean).  A pattern needs
    ``min_share`` of all rows and ``min_lift`` times the overall rate, both given as decimal text,
    and a rate above that of each smaller pattern within it.  All comparisons are exact.

    Rows with the same traits are added up before any subset is formed, and traits too rare for a
    pattern are dropped first, so the work after one pass over the rows depends on how many
    combinations occur, not on how many rows do.
    """
    shared_folder(rows.sparkSession)
    share, lift = Fraction(min_share), Fraction(min_lift)
    sums = [F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds")]
    kinds = rows.groupBy(F.array_sort("traits").alias("traits")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("positive").alias("frauds")).checkpoint()
    total = kinds.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("all"),
                      F.coalesce(F.sum("frauds"), F.lit(0)).alias("all_frauds")).first()
    often = F.col("rows") * share.denominator >= share.numerator * total["all"]
    # A row has few traits, so few of them can reach the share: the list is small at any size.
    common = [r[0] for r in kinds.select(F.explode("traits").alias("trait"), "rows").groupBy("trait").agg(
        F.sum("rows").alias("rows")).where(often).select("trait").collect()]
    kept = F.array_intersect("traits", F.array(*map(F.lit, common)).cast("array<string>"))
    patterns = (kinds.groupBy(kept.alias("traits")).agg(*sums)
                .select(F.explode(_subsets(F.col("traits"))).alias("pattern"), "rows", "frauds")
                .where(F.size("pattern") > 0).groupBy("pattern").agg(*sums).where(often).checkpoint())
    lifted = (_whole(F.col("frauds")) * _whole(total["all"]) * lift.denominator
              >= _whole(F.col("rows")) * _whole(total["all_frauds"]) * lift.numerator)
    risky = patterns.where(lifted & (F.col("frauds") > 0))
    parts = patterns.select(F.col("pattern").alias("part"), F.col("rows").alias("part_rows"),
                            F.col("frauds").alias("part_frauds"))
    explained = (risky.withColumn("part", F.explode(_subsets(F.col("pattern"))))
                 .where(F.size("part") < F.size("pattern")).join(parts, "part")
                 .where(_whole(F.col("part_frauds")) * _whole(F.col("rows"))
                        >= _whole(F.col("frauds")) * _whole(F.col("part_rows"))).select("pattern").distinct())
    rate = F.col("frauds") / F.col("rows")
    return risky.join(explained, "pattern", "left_anti").select(
        F.array_join("pattern", " & ").alias("pattern"), F.size("pattern").alias("traits"), "rows", "frauds",
        rate.alias("fraud_rate"), (rate / F.lit(total["all_frauds"] / max(1, total["all"]))).alias("lift"))
