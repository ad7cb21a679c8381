"""Evaluation of deployed model versions from their stored scores.

Scored labelled rows are labelled payments joined to the latest non-null
score of each (transaction, model version); the label is ``is_fraud``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import cents, parse_event_time, ratio, utc_date
from cardwatch.operators import calibration, metrics
from cardwatch.operators.scores import latest_scores, predicted_at_own_threshold, scored_labelled
from cardwatch.session import shared_folder, use_utc
from cardwatch.sources import tables

VERSION = ["model_version"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return scored_labelled(tables.labelled_payments(spark, data_dir),
                           tables.model_scores(spark, data_dir))


def confusion_matrix_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts of each version at its own deployed threshold."""
    return metrics.outcome_counts(_scored(spark, data_dir), VERSION, "is_fraud",
                                  predicted_at_own_threshold())


def classification_metrics_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and false positive rate of each version."""
    return metrics.classification_metrics(_scored(spark, data_dir), VERSION, "is_fraud",
                                          predicted_at_own_threshold())


def roc_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each version (ties count one half)."""
    return metrics.roc_auc(_scored(spark, data_dir), VERSION)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each version from at most 1000 score bins."""
    return metrics.roc_auc_binned(_scored(spark, data_dir), VERSION, bins=1000)


def pr_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the precision-recall curve of each version."""
    return metrics.pr_auc(_scored(spark, data_dir), VERSION)


def threshold_sweep_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each version at the eleven candidate thresholds."""
    return metrics.threshold_sweep(_scored(spark, data_dir), VERSION)


def select_threshold_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version's recommended operating threshold."""
    return metrics.select_threshold(threshold_sweep_by_version(spark, data_dir), VERSION)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and ratio class weights over all labelled payments."""
    return metrics.class_weights(tables.labelled_payments(spark, data_dir))


def flag_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Current scores re-decided at a new threshold, to preview alert volume."""
    use_utc(spark)
    latest = latest_scores(tables.model_scores(spark, data_dir))
    t = F.lit(float(threshold))
    return latest.select(
        "transaction_id", "model_version", "fraud_probability",
        F.when(F.col("fraud_probability") >= t, 1).otherwise(0).alias("is_fraud_predicted"),
        t.alias("threshold_used"))


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality and F1 at the deployed and recommended thresholds, per version."""
    scored = _scored(spark, data_dir)
    cls = metrics.classification_metrics(scored, VERSION, "is_fraud", predicted_at_own_threshold())
    roc = metrics.roc_auc(scored, VERSION)
    pr = metrics.pr_auc(scored, VERSION)
    chosen = metrics.select_threshold(metrics.threshold_sweep(scored, VERSION), VERSION)
    counts = scored.groupBy("model_version", "threshold_used").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("model_version").orderBy(F.col("n").desc(), F.col("threshold_used").asc())
    deployed = (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                .select("model_version", F.col("threshold_used").alias("deployed_threshold")))
    return (cls.select("model_version", "rows", F.col("f1_score").alias("f1_at_deployed"))
            .join(roc.select("model_version", "roc_auc"), "model_version", "left")
            .join(pr, "model_version", "left")
            .join(deployed, "model_version", "left")
            .join(chosen.select("model_version", F.col("threshold").alias("recommended_threshold"),
                                F.col("f1_score").alias("f1_at_recommended")),
                  "model_version", "left")
            .select("model_version", "rows", "roc_auc", "pr_auc", "deployed_threshold",
                    "f1_at_deployed", "recommended_threshold", "f1_at_recommended"))


def approx_score_percentiles_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score percentiles, count and flag rate per version."""
    use_utc(spark)
    latest = latest_scores(tables.model_scores(spark, data_dir))
    q = F.percentile_approx("fraud_probability", [0.5, 0.9, 0.99, 0.999], 10000)
    return latest.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(predicted_at_own_threshold().cast("double")).alias("flag_rate"),
        q.alias("q")).select("model_version", "scored", "flag_rate",
                             *[F.col("q")[i].alias(n) for i, n in
                               enumerate(["p50", "p90", "p99", "p999"])])


CAPACITIES = (5, 10, 20, 50, 100, 200)


def fraud_caught_by_capacity(spark: SparkSession, data_dir: str,
                             capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Fraud that investigators would catch with each version if they could check only so many a day.

    Each day's transactions are checked from the highest score down.  Every task keeps only the
    rows within the largest capacity before the shuffle, so a busy day stays small.
    """
    use_utc(spark)
    scored = scored_labelled(tables.labelled_payments(spark, data_dir), tables.model_scores(spark, data_dir),
                             ("timestamp", "amount"))
    fraud = F.col("is_fraud") == 1
    caught = [F.count_if(fraud).alias("frauds"), F.coalesce(F.sum(F.when(fraud, cents(F.col("amount")))),
                                                            F.lit(0)).alias("lost")]
    totals = scored.groupBy("model_version").agg(*caught)
    day = Window.partitionBy("model_version", "_date").orderBy(
        F.col("fraud_probability").desc(), F.col("amount").desc(), F.col("transaction_id").asc())
    checked = (scored.withColumn("_date", utc_date(F.unix_seconds(parse_event_time(F.col("timestamp")))))
               .withColumn("_place", F.row_number().over(day)).where(F.col("_place") <= max(capacities)))
    within = F.filter(F.array(*map(F.lit, capacities)), lambda capacity: capacity >= F.col("_place"))
    found = checked.withColumn("capacity", F.explode(within)).groupBy("model_version", "capacity").agg(
        F.count(F.lit(1)).alias("checked"), *[c.alias(n) for c, n in zip(caught, ("frauds_caught", "_amount"))])
    return found.join(totals, "model_version").select(
        "model_version", "capacity", "checked", "frauds_caught",
        ratio(F.col("frauds_caught"), F.col("checked")).alias("precision"),
        ratio(F.col("frauds_caught"), F.col("frauds")).alias("fraud_share"),
        F.col("_amount").cast("double").alias("amount_caught"),
        ratio(F.col("_amount"), F.col("lost")).alias("amount_share"))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every latest score with the fraud rate that labels show for it, comparable between versions."""
    shared_folder(spark)
    latest = latest_scores(tables.model_scores(use_utc(spark), data_dir))
    return calibration.calibrated(latest, _scored(spark, data_dir))
