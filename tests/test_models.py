"""Model jobs with small settings: contracts, bundle round trip and row-wise scoring."""

import os

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import models as M
from cardwatch.operators.model_inputs import ModelInputError, model_inputs
from cardwatch.plans import models as jobs
from cardwatch.plans.transactions import build_serving_features

SMALL_FOREST = M.ForestParams(num_trees=10, max_depth=4)
SMALL_BOOSTED = M.BoostedParams(max_iter=5, max_depth=3)


@pytest.fixture(scope="module")
def run(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return folder, jobs.train(spark, folder, SMALL_FOREST, SMALL_BOOSTED)


def test_threshold_report(spark, run):
    _, training = run
    report = spark.read.parquet(training.report_path)
    rows = report.collect()
    assert len(rows) == 22
    for kind in M.MODEL_KINDS:
        mine = [r for r in rows if r["model"] == kind]
        assert sum(r["selected"] for r in mine) == 1
        positives = {r["true_positives"] + r["false_negatives"] for r in mine}
        assert len(positives) == 1


def test_holdout_is_latest_fifth(spark, run):
    _, training = run
    fitted = spark.read.parquet(training.fitted_path)
    holdout = spark.read.parquet(training.holdout_path)
    n_fit, n_hold = fitted.count(), holdout.count()
    assert n_hold == round((n_fit + n_hold) * 0.2)
    last_fit = fitted.agg(F.max(F.struct("timestamp", "transaction_id"))).first()[0]
    first_hold = holdout.agg(F.min(F.struct("timestamp", "transaction_id"))).first()[0]
    assert tuple(last_fit) < tuple(first_hold)


def test_bundle_round_trip_and_scoring_is_row_wise(spark, run):
    folder, training = run
    bundle = M.load_bundle(spark, training.bundle.path)
    assert bundle.features == training.bundle.features and bundle.profile == "trailing"
    feats = build_serving_features(spark, folder)
    whole = {r[0]: r[1] for r in M.score(feats, bundle).collect()}
    part = feats.where(F.col("customer_id") == "7").union(feats.limit(50))
    for tid, p in M.score(part, bundle).collect():
        assert 0.0 <= p <= 1.0 and p == pytest.approx(whole[tid], abs=1e-12)
    assert len(whole) == feats.count()


def test_same_inputs_same_probabilities(spark, run):
    folder, training = run
    again = jobs.train(spark, folder, SMALL_FOREST, SMALL_BOOSTED)
    assert again.bundle.path == training.bundle.path
    bundle = training.bundle
    fitted = jobs._read_matrix(spark, training.fitted_path)
    refit = M.fit(fitted, "forest", SMALL_FOREST, SMALL_BOOSTED)
    old = M.load_model("forest", bundle.model_path("forest"))
    holdout = jobs._read_matrix(spark, training.holdout_path)
    a = {r[0]: r[1] for r in M.probability(refit, holdout).select("transaction_id", "fraud_probability").collect()}
    b = {r[0]: r[1] for r in M.probability(old, holdout).select("transaction_id", "fraud_probability").collect()}
    assert a == pytest.approx(b)


def test_model_input_contract(spark, run):
    folder, _ = run
    feats = build_serving_features(spark, folder)
    with pytest.raises(ModelInputError):
        model_inputs(feats.drop("risk_score"))
    with pytest.raises(ModelInputError):
        model_inputs(feats.withColumn("hour", F.lit("x")))
    out = model_inputs(feats)
    assert out.columns[0] == "transaction_id" and len(out.columns) == 23
    assert out.where(F.col("risk_score").isNull() | F.col("time_diff_from_last_txn").isNull()).count() == 0


def test_tune_model_small_grid(spark, run):
    folder, _ = run
    out = jobs.tune_model(spark, folder, depths=[2, 3], sizes=[3, 5],
                          forest=SMALL_FOREST, boosted=SMALL_BOOSTED)
    rows = out.collect()
    assert len(rows) == 8
    for kind in M.MODEL_KINDS:
        mine = [r for r in rows if r["model"] == kind]
        assert sum(r["best"] for r in mine) == 1
        best = [r for r in mine if r["best"]][0]
        assert best["roc_auc"] == max(r["roc_auc"] for r in mine)
        assert all(0.0 <= r["roc_auc"] <= 1.0 for r in mine)



def test_smaller_boosted_models_are_the_first_rounds(spark, run):
    _, training = run
    fitted = jobs._read_matrix(spark, training.fitted_path)
    holdout = jobs._read_matrix(spark, training.holdout_path)
    by_size = M.scores_by_size(fitted, holdout, "boosted", [2, 5], SMALL_FOREST, SMALL_BOOSTED)
    for size in (2, 5):
        alone = M.fit(fitted, "boosted", SMALL_FOREST, M.BoostedParams(max_iter=size, max_depth=3))
        expected = sorted(r[0] for r in M.probability(alone, holdout).select("fraud_probability").collect())
        found = sorted(r[0] for r in by_size.where(F.col("size") == size)
                       .select("fraud_probability").collect())
        assert found == pytest.approx(expected)


def test_published_bundle_scores_without_training(spark, run, monkeypatch):
    folder, training = run
    expected = {r[0]: tuple(r) for r in
                jobs.score_transactions(spark, folder, SMALL_FOREST, SMALL_BOOSTED).collect()}
    # As in a later session: no run is known, and training would be an error.
    monkeypatch.setattr(jobs, "_RUNS", {})
    monkeypatch.setattr(M, "fit", None)
    out = jobs.score_with_published_bundle(spark, folder, training.bundle.version).collect()
    assert {r[0]: tuple(r)[:4] for r in out} == expected and len(out) == len(expected)
    assert {r["bundle_version"] for r in out} == {training.bundle.version}
    with pytest.raises(ValueError):
        jobs.score_with_published_bundle(spark, folder, "no such version")


def test_feature_importance_ensemble_and_scoring(spark, run):
    folder, training = run
    imp = jobs.feature_importance(spark, folder, SMALL_FOREST, SMALL_BOOSTED).collect()
    assert len(imp) == 44
    for kind in M.MODEL_KINDS:
        mine = [r for r in imp if r["model"] == kind]
        assert sum(r["importance"] for r in mine) == pytest.approx(1.0)
        for r in mine:
            assert r["rank"] == 1 + sum(1 for o in mine if o["importance"] > r["importance"])
    ens = jobs.ensemble_score(spark, folder, forest=SMALL_FOREST, boosted=SMALL_BOOSTED).collect()
    for r in ens:
        lo, hi = sorted([r["forest_probability"], r["boosted_probability"]])
        assert lo - 1e-12 <= r["ensemble_probability"] <= hi + 1e-12
    preds = jobs.score_transactions(spark, folder, SMALL_FOREST, SMALL_BOOSTED).collect()
    assert len(preds) == len(ens)
    assert all(r["is_fraud_predicted"] == int(r["fraud_probability"] >= r["threshold_used"])
               for r in preds)
    assert {r["threshold_used"] for r in preds} == {training.bundle.threshold}


def test_explained_alerts_match_scoring_each_replacement(spark, run):
    folder, training = run
    found = jobs.explain_alerts(spark, folder, SMALL_FOREST, SMALL_BOOSTED).collect()
    flagged = {r["transaction_id"]: r["fraud_probability"] for r in
               jobs.score_transactions(spark, folder, SMALL_FOREST, SMALL_BOOSTED).collect() if r["is_fraud_predicted"]}
    assert {(r["transaction_id"], r["feature"]) for r in found} == {(t, f) for t in flagged for f in M.MODEL_INPUTS}
    fitted = model_inputs(spark.read.parquet(training.fitted_path)).toPandas()
    inputs = model_inputs(build_serving_features(spark, folder)).where(F.col("transaction_id").isin(list(flagged)[:200]))
    for feature in ("amount", "hour", "risk_score"):
        ordered = sorted(fitted[feature])
        typical = ordered[-(-len(ordered) // 2) - 1]
        replaced = inputs.withColumn(feature, F.lit(typical).cast(inputs.schema[feature].dataType))
        expected = {r[0]: r[1] for r in M.score(replaced, training.bundle).collect()}
        for r in found:
            if r["feature"] == feature and r["transaction_id"] in expected:
                assert r["typical_value"] == typical
                assert r["probability_if_typical"] == pytest.approx(expected[r["transaction_id"]], abs=1e-12)
    by_id = {}
    for r in found:
        assert r["fraud_probability"] == pytest.approx(flagged[r["transaction_id"]], abs=1e-12)
        assert r["contribution"] == r["fraud_probability"] - r["probability_if_typical"]
        assert r["value"] != r["typical_value"] or r["contribution"] == 0
        by_id.setdefault(r["transaction_id"], []).append(r)
    for mine in list(by_id.values())[:50]:
        assert all(r["reason_rank"] == 1 + sum(o["contribution"] > r["contribution"] for o in mine) for r in mine)


def plain_metrics(rows, threshold):
    """Accuracy, precision, recall and ROC area of (label, probability) pairs, pair by pair."""
    hits = sum(y for y, p in rows if p >= threshold)
    flagged, positives = sum(p >= threshold for _, p in rows), sum(y for y, _ in rows)
    wins = [(p > q) + (p == q) / 2 for y, p in rows if y for z, q in rows if not z]
    return {"accuracy": sum((p >= threshold) == y for y, p in rows) / len(rows),
            "precision": hits / flagged if flagged else 0.0, "recall": hits / positives, "roc_auc": sum(wins) / len(wins)}


def test_evaluations_match_plain_metrics(spark, run):
    folder, training = run
    for job, path, thresholds in ((jobs.evaluate_in_sample, training.fitted_path, dict.fromkeys(M.MODEL_KINDS, 0.5)),
                                  (jobs.evaluate_holdout, training.holdout_path, training.bundle.thresholds)):
        found = {r["model"]: r for r in job(spark, folder, SMALL_FOREST, SMALL_BOOSTED).collect()}
        rows = spark.read.parquet(path)
        labels = {r[0]: r[1] for r in rows.select("transaction_id", "is_fraud").collect()}
        for kind in M.MODEL_KINDS:
            scores = M.score(rows, training.bundle, kind).collect()
            expected = plain_metrics([(labels[r[0]], r[1]) for r in scores], thresholds[kind])
            assert found[kind]["rows"] == len(labels)
            assert {k: found[kind][k] for k in expected} == pytest.approx(expected)
    logged = {r[0] for r in spark.read.parquet(training.run_log).select("name").distinct().collect()}
    assert {"rf_train_accuracy", "xgb_train_roc_auc", "rf_max_depth"} <= logged


def test_one_model_is_fitted_without_the_other(spark, data_root):
    training = jobs.training_run(spark, os.path.join(data_root, "sf0.001"), SMALL_FOREST, SMALL_BOOSTED)
    jobs.fit_once(spark, training, "forest")
    assert os.path.exists(training.holdout_scores_path("forest"))
    assert not os.path.exists(training.holdout_scores_path("boosted"))


def test_only_a_better_candidate_is_published(spark, data_root, tmp_path):
    source, folder = os.path.join(data_root, "sf0.01"), str(tmp_path)
    for name in ("labelled_payments", "cardholders"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))

    def promoted(scores):
        scores.write.mode("overwrite").parquet(os.path.join(folder, "model_scores.parquet"))
        return {(r["kind"], r["model"]): r for r in
                jobs.retrain_and_promote(spark, folder, SMALL_FOREST, SMALL_BOOSTED).collect()}

    def published():
        path = jobs.published_path(spark)
        return spark.read.parquet(path).count() if os.path.exists(path) else 0

    holdout = spark.read.parquet(jobs.training_run(spark, folder, SMALL_FOREST, SMALL_BOOSTED).holdout_path)

    def scored(version, probability, rows=holdout):
        return rows.select("transaction_id", F.lit(version).alias("model_version"), probability.cast("double").alias(
            "fraud_probability"), F.lit(1).alias("is_fraud_predicted"), F.lit(0.5).alias("threshold_used"),
            F.to_timestamp(F.lit("2026-10-01")).alias("scored_at"))

    perfect, wrong = F.col("is_fraud"), 1 - F.col("is_fraud")
    before = published()
    found = promoted(scored("right", perfect).union(scored("wrong", wrong, holdout.where("amount > 20"))))
    assert len(found) == 4 and not any(r["promoted"] for r in found.values()) and published() == before
    assert {r["rows"] for r in found.values()} == {holdout.where("amount > 20").count()}
    assert found["deployed", "right"]["pr_auc"] == 1.0
    for scores in (scored("wrong", wrong), scored("none", perfect).limit(0)):
        before = published()
        found = promoted(scores)
        best = max(("forest", "boosted"), key=lambda k: (found["candidate", k]["pr_auc"], k == "forest"))
        assert [k for k, r in found.items() if r["promoted"]] == [("candidate", best)] and published() == before + 1
        assert {r["rows"] for r in found.values()} == {holdout.count()}
        newest = M.published_bundle(spark, jobs.published_path(spark))
        assert newest.selected_model == best and M.score(holdout, newest).count() == holdout.count()


def test_training_rows_are_shared_by_many_cores():
    assert M.training_partitions(0) == M.training_partitions(12_800) == 1
    assert M.training_partitions(128_000) == 12
    assert M.training_partitions(1_280_000) == 24
    assert M.training_partitions(40_000_000) == 100
