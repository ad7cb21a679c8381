"""Stored model scores: the current score of each (transaction, model version)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["transaction_id", "model_version"]


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (transaction_id, model_version), the latest row with a non-null probability.

    Exact repeated rows collapse to one.  ``row_number() == 1`` lets Spark keep
    only the top row per pair on the map side, before the shuffle.
    """
    w = Window.partitionBy(*PAIR).orderBy(F.col("scored_at").desc(),
                                          F.col("fraud_probability").desc(),
                                          F.col("threshold_used").asc())
    return (scores.where(F.col("fraud_probability").isNotNull())
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r"))


def current_score(scores: DataFrame) -> DataFrame:
    """Per transaction, the latest non-null score over all versions; ties to the larger version."""
    w = Window.partitionBy("transaction_id").orderBy(F.col("scored_at").desc(),
                                                     F.col("model_version").desc(),
                                                     F.col("fraud_probability").desc())
    return (scores.where(F.col("fraud_probability").isNotNull())
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r"))


def scored_labelled(labelled: DataFrame, scores: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Labelled transactions joined to their latest score per model version.

    ``carry`` names further columns of the labelled rows to keep.
    """
    labels = labelled.select("transaction_id", "is_fraud", *carry)
    return latest_scores(scores).join(labels, "transaction_id")


def predicted_at_own_threshold():
    return F.col("fraud_probability") >= F.col("threshold_used")
