"""Classification metrics per group (model version or model), all distributed.

Counting metrics are one aggregation with conditional counts.  Rank metrics
(ROC and PR areas) need running totals over scores in order; a single global
window would run in one task, so scores are first reduced to distinct values
and dealt by rank into pieces of about equal size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import ratio
from cardwatch.operators.running import with_earlier

# Candidate operating thresholds 0.20, 0.25, ..., 0.70 (the doubles nearest the decimals).
THRESHOLDS = [0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50, 0.55, 0.60, 0.65, 0.70]
MIN_RECALL = 0.80
MIN_PRECISION = 0.60


def outcome_counts(df: DataFrame, group: list[str], label: str, predicted: Column) -> DataFrame:
    """true_positives, false_positives, false_negatives, true_negatives per group."""
    pos = F.col(label) == 1
    return df.groupBy(*group).agg(
        F.count_if(pos & predicted).alias("true_positives"),
        F.count_if(~pos & predicted).alias("false_positives"),
        F.count_if(pos & ~predicted).alias("false_negatives"),
        F.count_if(~pos & ~predicted).alias("true_negatives"))


def rates(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """Ratio metrics from outcome counts; a zero denominator gives 0."""
    return {
        "accuracy": ratio(tp + tn, tp + fp + fn + tn),
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1_score": ratio(2 * tp, 2 * tp + fp + fn),
        "false_positive_rate": ratio(fp, fp + tn),
    }


def classification_metrics(df: DataFrame, group: list[str], label: str,
                           predicted: Column) -> DataFrame:
    """rows, accuracy, precision, recall, f1_score, false_positive_rate per group."""
    counts = outcome_counts(df, group, label, predicted)
    tp, fp, fn, tn = (F.col(c) for c in ["true_positives", "false_positives",
                                         "false_negatives", "true_negatives"])
    r = rates(tp, fp, fn, tn)
    return counts.select(*group, (tp + fp + fn + tn).alias("rows"), r["accuracy"].alias("accuracy"),
                         r["precision"].alias("precision"), r["recall"].alias("recall"),
                         r["f1_score"].alias("f1_score"),
                         r["false_positive_rate"].alias("false_positive_rate"))


def _score_levels(df: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    """Distinct scores per group with their positive and negative counts."""
    pos = F.col(label) == 1
    return df.where(F.col(score).isNotNull()).groupBy(*group, score).agg(
        F.count_if(pos).alias("_pos"), F.count_if(~pos).alias("_neg"))


def _ranked(df: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    """Distinct scores per group with their counts, and those of all lower scores.

    Adds ``_pos_below`` and ``_neg_below``.  Scores are dealt by rank, so many scores close
    together spread over as many tasks as any others.
    """
    return with_earlier(_score_levels(df, group, label, score), group, [score],
                        sums={"_pos_below": F.col("_pos"), "_neg_below": F.col("_neg")})


def roc_auc(df: DataFrame, group: list[str], label: str = "is_fraud",
            score: str = "fraud_probability") -> DataFrame:
    """Exact ROC area per group: P(positive scores higher), ties counting one half.

    Also returns ``positives`` and ``negatives``; the area is null when either is 0.
    """
    per_group = _ranked(df, group, label, score).groupBy(*group).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_wins"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return per_group.select(
        *group, F.col("positives").cast("long"), F.col("negatives").cast("long"),
        F.when(both, F.col("_wins") / (F.col("positives") * F.col("negatives")))
        .cast("double").alias("roc_auc"))


def roc_auc_binned(df: DataFrame, group: list[str], label: str = "is_fraud",
                   score: str = "fraud_probability", bins: int = 1000) -> DataFrame:
    """ROC area from at most ``bins`` score bins per group, each with about as many rows.

    Bins are runs of neighbouring scores by rank, so an outlying score moves no other;
    equal scores share a bin and pairs inside a bin count one half.
    """
    run = _ranked(df, group, label, score)
    total = run.groupBy(*group).agg(F.sum(F.col("_pos") + F.col("_neg")).alias("_rows"))
    b = F.floor((F.col("_pos_below") + F.col("_neg_below")) * bins / F.col("_rows"))
    per_bin = run.join(F.broadcast(total), group).groupBy(*group, b.alias("_bin")).agg(
        F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    before = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    per_bin = per_bin.withColumn("_below", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    per_group = per_bin.groupBy(*group).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") * 0.5)).alias("_wins"))
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return per_group.select(
        *group, F.col("positives").cast("long"), F.col("negatives").cast("long"),
        F.when(both, F.col("_wins") / (F.col("positives") * F.col("negatives")))
        .cast("double").alias("roc_auc"))


def pr_auc(df: DataFrame, group: list[str], label: str = "is_fraud",
           score: str = "fraud_probability") -> DataFrame:
    """Area under the precision-recall curve per group (trapezoids over recall).

    One point per distinct score s (predict positive when score >= s), highest
    score first; the curve starts at recall 0 with the first point's precision.
    Null when the group has no positives.
    """
    run = _ranked(df, group, label, score)
    total = run.groupBy(*group).agg(F.sum("_pos").alias("_all_pos"), F.sum("_neg").alias("_all_neg"))
    run = run.join(F.broadcast(total), group)  # one row per group
    tp, fp = F.col("_all_pos") - F.col("_pos_below"), F.col("_all_neg") - F.col("_neg_below")
    prev_tp, prev_fp = tp - F.col("_pos"), fp - F.col("_neg")
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(precision)
    step = (tp - prev_tp).cast("double") * (precision + prev_precision) / 2
    per_group = run.groupBy(*group).agg(F.sum("_pos").alias("_p"), F.sum(step).alias("_num"))
    return per_group.select(
        *group, F.when(F.col("_p") > 0, F.col("_num") / F.col("_p")).cast("double").alias("pr_auc"))


def threshold_sweep(df: DataFrame, group: list[str], label: str = "is_fraud",
                    score: str = "fraud_probability",
                    thresholds: list[float] = THRESHOLDS) -> DataFrame:
    """Metrics per group at each candidate threshold (predict positive when score >= t).

    Each row gets the number of thresholds it reaches, so the large input is
    aggregated once to (group, level, label) counts before thresholds fan out.
    """
    level = sum((F.col(score) >= t).cast("int") for t in thresholds)
    pos = F.col(label) == 1
    counts = df.where(F.col(score).isNotNull()).groupBy(*group, level.alias("_lvl")).agg(
        F.count_if(pos).alias("_pos"), F.count_if(~pos).alias("_neg"))
    indexed = F.array(*[F.struct(F.lit(i + 1).alias("i"), F.lit(t).alias("t"))
                        for i, t in enumerate(thresholds)])
    fanned = counts.select(*group, "_lvl", "_pos", "_neg", F.explode(indexed).alias("_th"))
    reached = F.col("_lvl") >= F.col("_th.i")
    agg = fanned.groupBy(*group, F.col("_th.t").alias("threshold")).agg(
        F.sum(F.when(reached, F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(reached, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~reached, F.col("_pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~reached, F.col("_neg")).otherwise(0)).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ["tp", "fp", "fn", "tn"])
    r = rates(tp, fp, fn, tn)
    return agg.select(*group, "threshold", r["precision"].alias("precision"),
                      r["recall"].alias("recall"), r["f1_score"].alias("f1_score"),
                      r["accuracy"].alias("accuracy"), tp.cast("long").alias("true_positives"),
                      fp.cast("long").alias("false_positives"),
                      fn.cast("long").alias("false_negatives"),
                      r["false_positive_rate"].alias("false_positive_rate"))


def select_threshold(sweep: DataFrame, group: list[str], min_recall: float = MIN_RECALL,
                     min_precision: float = MIN_PRECISION) -> DataFrame:
    """Per group: best F1 among thresholds meeting both floors, else best F1 overall.

    Ties on F1 go to the lowest threshold.
    """
    feasible = (F.col("recall") >= min_recall) & (F.col("precision") >= min_precision)
    w = Window.partitionBy(*group).orderBy(feasible.desc(), F.col("f1_score").desc(),
                                           F.col("threshold").asc())
    return (sweep.withColumn("feasible", feasible).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1)
            .select(*group, "threshold", "f1_score", "precision", "recall", "feasible"))


def class_weights(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Balanced weight n / (2 n_c) and the negatives/positives ratio weight per class."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    n = F.sum("rows").over(everything)
    negatives = F.coalesce(F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(everything), F.lit(0))
    positives = F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(everything)
    return counts.select(
        F.col(label), "rows", (n / (2 * F.col("rows"))).cast("double").alias("balanced_weight"),
        F.when(F.col(label) == 0, F.lit(1.0))
        .otherwise(F.try_divide(negatives.cast("double"), positives.cast("double")))
        .alias("ratio_weight"))
