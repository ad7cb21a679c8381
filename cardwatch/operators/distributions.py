"""Distributions of the model inputs: medians and the distance between two of them.

Rows become one (feature, value) pair per input and equal pairs are counted before anything is
sorted.  Ranks come from running totals over (feature, value), so neither an input nor a week is
ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.running import with_earlier


def input_values(inputs: DataFrame, names: list[str], *keep: str) -> DataFrame:
    """One row per row and input: the columns of ``keep``, feature and value (null and NaN as 0)."""
    value = {n: F.col(n).cast("double") for n in names}
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"),
                               F.when(v.isNull() | F.isnan(v), 0.0).otherwise(v).alias("value"))
                      for n, v in value.items()])
    return inputs.select(*keep, F.inline(pairs))


def medians(values: DataFrame) -> DataFrame:
    """The lower median of each feature of ``values`` (feature, value): feature, typical_value."""
    levels = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_earlier(levels, ["feature"], ["value"], sums={"below": F.col("n")})
    middle = ranked.groupBy("feature").agg(F.ceil(F.sum("n") / 2).alias("middle"))
    return (ranked.join(F.broadcast(middle), "feature")  # one row per feature
            .where("below < middle and middle <= below + n")
            .select("feature", F.col("value").alias("typical_value")))


def distances(values: DataFrame, base: DataFrame, group: str) -> DataFrame:
    """How far each feature of each group is from ``base``: the largest difference of their shares.

    ``values`` has ``group``, feature and value, ``base`` feature and value.  Returns group,
    feature, rows, live_mean, training_mean and drift, the largest absolute difference, over all
    numbers x, between the shares of values up to x.  Without any base row it is null.
    """
    count = F.count(F.lit(1)).alias("n")
    live = values.groupBy("feature", "value", group).agg(count)
    levels = (live.groupBy("feature", "value").agg(F.collect_list(F.struct(group, "n")).alias("groups"))
              .join(base.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("base")), ["feature", "value"], "full")
              .withColumn("base", F.coalesce("base", F.lit(0))))
    # Between two values of a group its share stands still, so only those values and what lies just
    # before them can be extremes.
    levels = with_earlier(levels, ["feature"], ["value"], sums={"base_below": F.col("base")}).select(
        "feature", "value", "base", "base_below", F.inline("groups"))
    levels = with_earlier(levels, ["feature", group], ["value"], sums={"below": F.col("n")})
    totals = levels.groupBy("feature", group).agg(
        F.sum("n").alias("rows"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("live_mean"))
    of_base = base.groupBy("feature").agg(F.count(F.lit(1)).alias("base_rows"), F.avg("value").alias("training_mean"))
    totals = totals.join(F.broadcast(of_base), "feature", "left")
    before = F.abs(F.col("below") / F.col("rows") - F.col("base_below") / F.col("base_rows"))
    upto = F.abs((F.col("below") + F.col("n")) / F.col("rows")
                 - (F.col("base_below") + F.col("base")) / F.col("base_rows"))
    return (levels.join(totals, ["feature", group])
            .groupBy(group, "feature", "rows", "live_mean", "training_mean")
            .agg(F.max(F.greatest(before, upto)).alias("drift"))
            .select(group, "feature", "rows", "live_mean", "training_mean", "drift"))
