"""Calibration: model scores turned into the fraud rates that labels show for them."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrated(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``calibrated_probability`` to ``scores`` (transaction_id, model_version, fraud_probability).

    ``labelled`` holds scored rows with ``is_fraud``.  Each version gets its own curve: the
    never-falling function of the score with the least squared error, straight between
    neighbouring labelled scores and level outside them.  Versions without labelled rows get null.

    Rows with equal scores are added up first, and neighbours that break the order are pooled in
    every partition, so only the steps of a curve reach the driver.  One curve is fitted per
    deployed version, of which there are few.
    """
    points = labelled.groupBy("model_version", F.col("fraud_probability").alias("score")).agg(
        F.avg(F.col("is_fraud").cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("weight")
    ).checkpoint()
    versions = [row[0] for row in points.select("model_version").distinct().orderBy("model_version").collect()]
    columns = ["transaction_id", "model_version", "fraud_probability"]
    curve = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="weight",
                               predictionCol="_rate")
    parts = [scores.where(~F.coalesce(F.col("model_version").isin(versions), F.lit(False))).select(
        *columns, F.lit(None).cast("double").alias("calibrated_probability"))]
    for version in versions:
        same = F.col("model_version").eqNullSafe(F.lit(version))
        rows = scores.where(same).select(*columns, F.col("fraud_probability").alias("score"))
        # Weighted means may leave [0, 1] by a rounding error.
        rate = F.least(F.greatest(F.col("_rate"), F.lit(0.0)), F.lit(1.0))
        parts.append(curve.fit(points.where(same)).transform(rows).select(
            *columns, rate.alias("calibrated_probability")))
    return reduce(DataFrame.unionByName, parts)
