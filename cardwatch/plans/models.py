"""Model jobs: train both ensembles, publish a bundle, evaluate, score and tune.

Training uses the trailing feature profile over labelled payments, so the
features a model learns from are the ones serving computes.  The latest 20% of
rows by (timestamp, transaction_id) are held out; the operating threshold is
chosen on them.  One training run per (input folder, profile, settings) is
kept per session: every model query reuses the bundle it published.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, field, replace
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import utc_day_number, weekday_monday_0
from cardwatch.operators import features, metrics
from cardwatch.operators import models as M
from cardwatch.operators.distributions import distances, input_values, medians
from cardwatch.operators.features import MODEL_INPUTS
from cardwatch.operators.model_inputs import model_inputs
from cardwatch.operators.ranking import global_row_number
from cardwatch.operators.scores import latest_scores
from cardwatch.plans.transactions import build_serving_features
from cardwatch.session import fresh_path, path_exists, shared_folder, use_utc
from cardwatch.sources import tables


@dataclass
class Training:
    """One training run: its rows under ``path``, and the models fitted on them so far."""
    path: str
    run_id: str
    run_log: str
    forest: M.ForestParams
    boosted: M.BoostedParams
    profile: str
    fitted_kinds: set = field(default_factory=set)
    bundle: M.Bundle | None = None

    @property
    def fitted_path(self) -> str:
        return os.path.join(self.path, "fitted_rows")

    @property
    def holdout_path(self) -> str:
        return os.path.join(self.path, "holdout_rows")

    @property
    def report_path(self) -> str:
        return os.path.join(self.path, "threshold_report")

    @property
    def bundle_path(self) -> str:
        return os.path.join(self.path, "bundle")

    def holdout_scores_path(self, kind: str) -> str:
        return os.path.join(self.path, "holdout_scores", kind)


#: Table of all published bundles, under the shared folder.
PUBLISHED = "published_bundles"
#: What the models are called in the run log.
LOG_PREFIX = {"forest": "rf", "boosted": "xgb"}

_RUNS: dict[str, Training] = {}


def _fingerprint(df: DataFrame) -> list:
    """Changes with the rows of a table, not with their order."""
    return list(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns))).first())


def _read_matrix(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.parquet(path)
    return M.stable_layout(M.matrix(rows), M.training_partitions(rows.count()))


def _write_split_rows(spark: SparkSession, data_dir: str, profile: str, fitted_path: str,
                      holdout_path: str) -> None:
    """Write the labelled feature rows, split by time into fitted and hold-out rows."""
    rows = features.training_features(tables.labelled_payments(spark, data_dir),
                                      tables.cardholders(spark, data_dir), profile=profile)
    fitted_rows, holdout_rows = M.split_by_time(
        rows.select("transaction_id", "timestamp", M.LABEL, *MODEL_INPUTS))
    fitted_rows.write.parquet(fitted_path)
    holdout_rows.write.parquet(holdout_path)


def training_run(spark: SparkSession, data_dir: str, forest: M.ForestParams = M.ForestParams(),
                 boosted: M.BoostedParams = M.BoostedParams(), profile: str = "trailing") -> Training:
    """The session's run over the current labels with these settings; nothing is fitted yet."""
    use_utc(spark)
    labels, holders = tables.labelled_payments(spark, data_dir), tables.cardholders(spark, data_dir)
    key = json.dumps([data_dir.rstrip("/"), profile, asdict(forest), asdict(boosted),
                      _fingerprint(labels), _fingerprint(holders)])
    known = _RUNS.get(key)
    if known is not None and path_exists(spark, known.fitted_path):
        return known
    root = fresh_path(spark, "training")
    run = Training(root, M.bundle_version(key + root), os.path.join(shared_folder(spark), "run_log"),
                   forest, boosted, profile)
    _write_split_rows(spark, data_dir, profile, run.fitted_path, run.holdout_path)
    _RUNS[key] = run
    return run


def fit_once(spark: SparkSession, run: Training, *kinds: str) -> None:
    """Fit those models of a run that are not fitted yet, and score its hold-out rows."""
    missing = [kind for kind in kinds if kind not in run.fitted_kinds]
    if not missing:
        return
    fitted = _read_matrix(spark, run.fitted_path).persist(StorageLevel.MEMORY_AND_DISK)
    holdout = _read_matrix(spark, run.holdout_path)

    def fit_and_score(kind: str) -> None:
        model = M.fit(fitted, kind, run.forest, run.boosted)
        M.save_model(model, os.path.join(run.bundle_path, kind))
        M.probability(model, holdout).select("transaction_id", M.LABEL, "fraud_probability") \
            .write.mode("overwrite").parquet(run.holdout_scores_path(kind))

    # Boosting is a long row of short jobs, which leaves most cores to the forest.
    with ThreadPool(len(missing)) as pool:
        pool.map(inheritable_thread_target(spark)(fit_and_score), missing, chunksize=1)
    for kind in missing:
        params = asdict(run.forest if kind == "forest" else run.boosted)
        M.append_run_log(spark, run.run_log, run.run_id, kind,
                         {f"{LOG_PREFIX[kind]}_{k}": v for k, v in params.items()}, "param")
        run.fitted_kinds.add(kind)
    fitted.unpersist()


def fitted_run(spark: SparkSession, data_dir: str, forest: M.ForestParams = M.ForestParams(),
               boosted: M.BoostedParams = M.BoostedParams(), profile: str = "trailing") -> Training:
    """Both models of a run with their threshold report and bundle, which is not published yet."""
    run = training_run(spark, data_dir, forest, boosted, profile)
    if run.bundle is not None:
        return run
    fit_once(spark, run, *M.MODEL_KINDS)
    scores = _union_scores(spark, run)
    sweep = metrics.threshold_sweep(scores, ["model"])
    chosen = metrics.select_threshold(sweep, ["model"])
    auc = metrics.roc_auc(scores, ["model"]).select("model", "roc_auc")
    report = (sweep.join(auc, "model", "left")
              .join(chosen.select("model", F.col("threshold").alias("_chosen")), "model", "left")
              .withColumn("selected", F.col("threshold") == F.col("_chosen")).drop("_chosen"))
    report.write.mode("overwrite").parquet(run.report_path)

    summary = {r["model"]: r for r in spark.read.parquet(run.report_path)
               .where(F.col("selected")).collect()}
    best = max(M.MODEL_KINDS, key=lambda k: (summary[k]["roc_auc"] or 0.0,
                                             summary[k]["f1_score"], k == "forest"))
    bundle = M.Bundle(path=run.bundle_path, version=run.run_id, profile=profile,
                      features=list(MODEL_INPUTS), selected_model=best,
                      threshold=float(summary[best]["threshold"]),
                      thresholds={k: float(summary[k]["threshold"]) for k in summary})
    M.save_bundle(bundle, {})
    for kind in M.MODEL_KINDS:
        prefix, r = LOG_PREFIX[kind], summary[kind]
        M.append_run_log(spark, run.run_log, run.run_id, kind, {
            f"{prefix}_holdout_roc_auc": r["roc_auc"], f"{prefix}_threshold": r["threshold"],
            f"{prefix}_holdout_f1": r["f1_score"]}, "metric")
    run.bundle = bundle
    return run


def published_path(spark: SparkSession) -> str:
    return os.path.join(shared_folder(spark), PUBLISHED)


def train(spark: SparkSession, data_dir: str, forest: M.ForestParams = M.ForestParams(),
          boosted: M.BoostedParams = M.BoostedParams(), profile: str = "trailing") -> Training:
    """Train both models once per inputs and settings; publish bundle, report and run log."""
    run = fitted_run(spark, data_dir, forest, boosted, profile)
    if not M.is_published(spark, published_path(spark), run.bundle.version):
        M.publish_bundle(spark, published_path(spark), run.bundle)
    return run


def _union_scores(spark: SparkSession, run: Training) -> DataFrame:
    parts = [spark.read.parquet(run.holdout_scores_path(k)).withColumn("model", F.lit(k))
             for k in M.MODEL_KINDS]
    return parts[0].unionByName(parts[1])


REPORT_COLUMNS = ["model", "threshold", "precision", "recall", "f1_score", "accuracy",
                  "true_positives", "false_positives", "false_negatives", "false_positive_rate",
                  "roc_auc", "selected"]


def train_fraud_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out threshold report of both models; the chosen threshold is marked selected."""
    run = train(spark, data_dir)
    return spark.read.parquet(run.report_path).select(*REPORT_COLUMNS)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out probabilities of the class-balanced random forest."""
    run = training_run(spark, data_dir)
    fit_once(spark, run, "forest")
    return spark.read.parquet(run.holdout_scores_path("forest")).select(
        "transaction_id", "is_fraud", "fraud_probability")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out probabilities of the gradient-boosted trees."""
    run = training_run(spark, data_dir)
    fit_once(spark, run, "boosted")
    return spark.read.parquet(run.holdout_scores_path("boosted")).select(
        "transaction_id", "is_fraud", "fraud_probability")


def _evaluate(scores: DataFrame, threshold_col) -> DataFrame:
    predicted = F.col("fraud_probability") >= threshold_col
    cls = metrics.classification_metrics(scores, ["model"], "is_fraud", predicted)
    auc = metrics.roc_auc(scores, ["model"]).select("model", "roc_auc")
    return cls.join(auc, "model", "left")


def evaluate_in_sample(spark: SparkSession, data_dir: str, forest: M.ForestParams = M.ForestParams(),
                       boosted: M.BoostedParams = M.BoostedParams()) -> DataFrame:
    """Each model scored on its own fitted rows at 0.5; metrics appended to the run log."""
    run = train(spark, data_dir, forest, boosted)
    fitted = _read_matrix(spark, run.fitted_path)
    parts = [M.probability(M.load_model(k, run.bundle.model_path(k)), fitted)
             .select("transaction_id", "is_fraud", "fraud_probability", F.lit(k).alias("model"))
             for k in M.MODEL_KINDS]
    path = os.path.join(run.path, f"in_sample-{os.urandom(4).hex()}")
    _evaluate(parts[0].unionByName(parts[1]), F.lit(0.5)).select(
        "model", "rows", "accuracy", "precision", "recall", "f1_score", "roc_auc").write.parquet(path)
    result = spark.read.parquet(path)
    for r in result.collect():
        prefix = LOG_PREFIX[r["model"]] + "_train"
        M.append_run_log(spark, run.run_log, run.run_id, r["model"], {
            f"{prefix}_{m}": r[m] for m in ["accuracy", "precision", "recall", "f1_score",
                                            "roc_auc"]}, "metric")
    return result


def evaluate_holdout(spark: SparkSession, data_dir: str, forest: M.ForestParams = M.ForestParams(),
                     boosted: M.BoostedParams = M.BoostedParams()) -> DataFrame:
    """Each model on the hold-out rows at its selected threshold, with ROC and PR areas."""
    run = train(spark, data_dir, forest, boosted)
    scores = _union_scores(spark, run)
    chosen = spark.createDataFrame([(k, t) for k, t in run.bundle.thresholds.items()],
                                   "model string, threshold double")
    with_t = scores.join(F.broadcast(chosen), "model")
    out = _evaluate(with_t, F.col("threshold")).join(chosen, "model").join(
        metrics.pr_auc(scores, ["model"]), "model", "left")
    return out.select("model", "rows", "threshold", "accuracy", "precision", "recall",
                      "f1_score", "roc_auc", "pr_auc")


def score_transactions(spark: SparkSession, data_dir: str,
                       forest: M.ForestParams = M.ForestParams(),
                       boosted: M.BoostedParams = M.BoostedParams()) -> DataFrame:
    """Score every serving feature row with the bundle; write and return the predictions."""
    run = train(spark, data_dir, forest, boosted)
    return _written_predictions(spark, data_dir, M.load_bundle(spark, run.bundle.path))


def _written_predictions(spark: SparkSession, data_dir: str, bundle: M.Bundle) -> DataFrame:
    t = F.lit(float(bundle.threshold))
    predictions = M.score(build_serving_features(spark, data_dir), bundle).select(
        "transaction_id", "fraud_probability",
        F.when(F.col("fraud_probability") >= t, 1).otherwise(0).alias("is_fraud_predicted"),
        t.alias("threshold_used"))
    path = fresh_path(spark, "predictions")
    tables.write_table(predictions, path)
    return spark.read.parquet(path)


def score_with_published_bundle(spark: SparkSession, data_dir: str,
                                bundle_version: str | None = None) -> DataFrame:
    """Score every serving feature row with a bundle that any earlier session published.

    ``bundle_version`` names the bundle; by default it is the newest.  Nothing is trained
    unless no bundle was ever published.  An unknown version is a ``ValueError``.
    """
    bundle = published_bundle(spark, data_dir, bundle_version)
    return _written_predictions(spark, data_dir, bundle).withColumn(
        "bundle_version", F.lit(bundle.version))


def published_bundle(spark: SparkSession, data_dir: str, version: str | None = None) -> M.Bundle:
    """The published bundle of that version, by default the newest; one is trained if none ever was."""
    use_utc(spark)
    if version is None and not path_exists(spark, published_path(spark)):
        train(spark, data_dir)
    return M.published_bundle(spark, published_path(spark), version)


def explain_alerts(spark: SparkSession, data_dir: str, forest: M.ForestParams = M.ForestParams(),
                   boosted: M.BoostedParams = M.BoostedParams()) -> DataFrame:
    """How much each input drove the fraud probability of each transaction that the model flags.

    An input's contribution is what the probability loses when that input alone takes its
    typical value, the median of the rows the model was fitted on.
    """
    run = train(spark, data_dir, forest, boosted)
    bundle = run.bundle
    fitted = input_values(model_inputs(spark.read.parquet(run.fitted_path), bundle.features), bundle.features)
    typical = {r["feature"]: r["typical_value"] for r in medians(fitted).collect()}  # one row per input
    model = M.load_model(bundle.selected_model, bundle.model_path(bundle.selected_model))
    scored = M.score_with_replacements(build_serving_features(spark, data_dir), bundle, model, typical).withColumn(
        "contribution", F.col("fraud_probability") - F.col("probability_if_typical"))
    rank = Window.partitionBy("transaction_id").orderBy(F.desc("contribution"))
    return scored.withColumn("reason_rank", F.rank().over(rank))


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and model input, how far live payments have moved from the rows the models learn from."""
    run = training_run(spark, data_dir)
    live = model_inputs(build_serving_features(spark, data_dir), carry=["timestamp"]).withColumn(
        "week_start", F.date_from_unix_date(utc_day_number(F.unix_seconds("timestamp"))
                                            - weekday_monday_0(F.unix_seconds("timestamp"))))
    base = model_inputs(spark.read.parquet(run.fitted_path))
    return distances(input_values(live, MODEL_INPUTS, "week_start"), input_values(base, MODEL_INPUTS), "week_start")


def retrain_and_promote(spark: SparkSession, data_dir: str, forest: M.ForestParams = M.ForestParams(),
                        boosted: M.BoostedParams = M.BoostedParams()) -> DataFrame:
    """Fit both models on the current labels and publish the better one if it beats all deployed versions.

    All models are compared on the same rows: hold-out transactions that every deployed version
    has scored.  Without a better candidate the published bundle stays as it is.
    """
    run = fitted_run(spark, data_dir, forest, boosted)
    candidates = _union_scores(spark, run).withColumn("kind", F.lit("candidate"))
    holdout = spark.read.parquet(run.holdout_path).select("transaction_id", M.LABEL)
    deployed = latest_scores(tables.model_scores(spark, data_dir)).join(holdout, "transaction_id").select(
        "transaction_id", M.LABEL, "fraud_probability", F.col("model_version").alias("model"),
        F.lit("deployed").alias("kind")).checkpoint()
    versions = [r[0] for r in deployed.select("model").distinct().collect()]
    scores = candidates.unionByName(deployed)
    if versions:
        compared = deployed.groupBy("transaction_id").count().where(F.col("count") == len(versions))
        scores = scores.join(compared.select("transaction_id"), "transaction_id", "left_semi")
    group = ["kind", "model"]
    scores = scores.checkpoint()
    counts = scores.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(M.LABEL) == 1).alias("positives"))
    areas = (counts.join(metrics.roc_auc(scores, group).drop("positives", "negatives"), group, "left")
             .join(metrics.pr_auc(scores, group), group, "left"))
    found = {(r["kind"], r["model"]): r for r in areas.collect()}  # one row per model

    def area(kind: str, model: str) -> float | None:
        row = found.get((kind, model))
        return row and row["pr_auc"]

    best = max(M.MODEL_KINDS, key=lambda k: (area("candidate", k) or 0.0, k == "forest"))
    better = area("candidate", best) is not None and all(
        area("candidate", best) > (area("deployed", v) or 0.0) for v in versions)
    for kind in M.MODEL_KINDS:
        row = found.get(("candidate", kind))
        M.append_run_log(spark, run.run_log, run.run_id, kind, {
            f"{LOG_PREFIX[kind]}_compared_{m}": row and row[m] for m in ("rows", "roc_auc", "pr_auc")}, "metric")
    if better:
        path = fresh_path(spark, "promoted")
        bundle = replace(run.bundle, path=path, version=M.bundle_version(path), selected_model=best,
                         threshold=run.bundle.thresholds[best])
        M.save_bundle(bundle, {k: M.load_model(k, run.bundle.model_path(k)) for k in M.MODEL_KINDS})
        M.publish_bundle(spark, published_path(spark), bundle)
    rows = [(kind, model, *((r["rows"], r["positives"], r["roc_auc"], r["pr_auc"]) if r else (0, 0, None, None)),
             better and (kind, model) == ("candidate", best))
            for kind, model in [*(("candidate", k) for k in M.MODEL_KINDS), *(("deployed", v) for v in sorted(versions))]
            for r in [found.get((kind, model))]]
    return spark.createDataFrame(rows, "kind string, model string, rows long, positives long, roc_auc double, "
                                       "pr_auc double, promoted boolean")


def ensemble_score(spark: SparkSession, data_dir: str, w_forest: float = 0.5,
                   w_boosted: float = 0.5, forest: M.ForestParams = M.ForestParams(),
                   boosted: M.BoostedParams = M.BoostedParams()) -> DataFrame:
    """Weighted mean of forest and boosted probabilities per serving transaction."""
    if abs(w_forest + w_boosted - 1.0) > 1e-9 or min(w_forest, w_boosted) < 0:
        raise ValueError("ensemble weights must be non-negative and sum to 1")
    run = train(spark, data_dir, forest, boosted)
    bundle = run.bundle
    feats = build_serving_features(spark, data_dir)
    inputs = model_inputs(feats, bundle.features)
    from pyspark.ml.feature import VectorAssembler
    assembled = VectorAssembler(inputCols=bundle.features, outputCol=M.FEATURES).transform(inputs)
    forest = M.probability(M.load_model("forest", bundle.model_path("forest")), assembled) \
        .withColumnRenamed("fraud_probability", "forest_probability") \
        .drop("rawPrediction", "probability", "prediction")
    both = M.probability(M.load_model("boosted", bundle.model_path("boosted")), forest) \
        .withColumnRenamed("fraud_probability", "boosted_probability")
    return both.select(
        "transaction_id", "forest_probability", "boosted_probability",
        (F.lit(w_forest) * F.col("forest_probability")
         + F.lit(w_boosted) * F.col("boosted_probability")).alias("ensemble_probability"))


def feature_importance(spark: SparkSession, data_dir: str,
                       forest: M.ForestParams = M.ForestParams(),
                       boosted: M.BoostedParams = M.BoostedParams()) -> DataFrame:
    """Normalised impurity importance of each model input, ranked per model."""
    run = train(spark, data_dir, forest, boosted)
    rows = []
    for kind in M.MODEL_KINDS:
        model = M.load_model(kind, run.bundle.model_path(kind))
        values = M.importances(model)
        total = sum(values)
        values = [v / total if total > 0 else 0.0 for v in values]
        for name, v in zip(run.bundle.features, values):
            rank = 1 + sum(1 for other in values if other > v)
            rows.append((kind, name, float(v), rank))
    return spark.createDataFrame(rows, "model string, feature string, importance double, rank int")


TUNE_DEPTHS = [4, 6, 8, 10]
TUNE_SIZES = [50, 100, 200]
#: Models fitted at the same time; small inputs leave most cores idle during one fit.
TUNE_PARALLELISM = 8


def tune_model(spark: SparkSession, data_dir: str, folds: int = 3,
               depths: list[int] = TUNE_DEPTHS, sizes: list[int] = TUNE_SIZES,
               forest: M.ForestParams = M.ForestParams(),
               boosted: M.BoostedParams = M.BoostedParams()) -> DataFrame:
    """Grid search on time-ordered folds of the fitted rows; mean validation ROC area.

    The grid sets depth and size; the other settings come from ``forest`` and
    ``boosted``.  Each depth and fold is fitted once, at the largest size; the smaller
    sizes are the first trees of that fit.  A fold without both classes has no area and
    does not count in the mean.
    """
    use_utc(spark)
    root = fresh_path(spark, "tuning")
    fitted_path = os.path.join(root, "fitted_rows")
    _write_split_rows(spark, data_dir, "trailing", fitted_path, os.path.join(root, "holdout_rows"))
    rows = spark.read.parquet(fitted_path)
    numbered = global_row_number(rows, [F.col("timestamp").asc(), F.col("transaction_id").asc()],
                                 "_pos")
    n = rows.count()
    fold_of = F.floor((F.col("_pos") - 1) * folds / F.lit(n)).cast("int").alias("_fold")
    data = M.matrix(rows).join(numbered.select("transaction_id", fold_of), "transaction_id")
    data = M.stable_layout(data, M.training_partitions(n)).persist(StorageLevel.MEMORY_AND_DISK)
    data.count()

    def fit_and_score(setting: tuple[str, int, int]) -> None:
        kind, depth, fold = setting
        scores = M.scores_by_size(data.where(F.col("_fold") != fold), data.where(F.col("_fold") == fold),
                                  kind, sizes, replace(forest, max_depth=depth),
                                  replace(boosted, max_depth=depth))
        scores.write.parquet(os.path.join(root, "scores", f"model={kind}", f"depth={depth}",
                                          f"fold={fold}"))

    # The deepest boosted fits take longest, so they start first.
    settings = [(kind, depth, fold) for kind in reversed(M.MODEL_KINDS)
                for depth in sorted(depths, reverse=True) for fold in range(folds)]
    with ThreadPool(TUNE_PARALLELISM) as pool:
        pool.map(inheritable_thread_target(spark)(fit_and_score), settings, chunksize=1)
    data.unpersist()

    setting = ["model", "depth", "size"]
    areas = metrics.roc_auc(spark.read.parquet(os.path.join(root, "scores")), setting + ["fold"])
    results = [tuple(r) for r in areas.groupBy(*setting).agg(F.avg("roc_auc")).collect()]
    best = {kind: min((r for r in results if r[0] == kind),
                      key=lambda r: (-(r[3] or 0.0), r[2], r[1])) for kind in M.MODEL_KINDS}
    for kind, (_, depth, size, auc) in best.items():
        M.append_run_log(spark, os.path.join(shared_folder(spark), "run_log"),
                         M.bundle_version(root), kind,
                         {"best_depth": depth, "best_size": size, "best_roc_auc": auc}, "tuning")
    return spark.createDataFrame([(*r, r == best[r[0]]) for r in sorted(results)],
                                 "model string, depth int, size int, roc_auc double, best boolean")


def retraining_backtest(spark: SparkSession, data_dir: str,
                        forest: M.ForestParams = M.ForestParams()) -> DataFrame:
    """How well a forest trained up to each week does in that week and every later one.

    One row per model and tested week, so that the loss by age shows how often to retrain.  The
    features are computed once.  There is one fit per week, and a few of them run at a time.  A
    week whose earlier rows lack frauds or non-frauds gets no model.
    """
    use_utc(spark)
    root = fresh_path(spark, "backtest")
    seconds = F.unix_seconds("timestamp")
    monday = F.date_from_unix_date(utc_day_number(seconds) - weekday_monday_0(seconds))
    labelled = features.training_features(tables.labelled_payments(spark, data_dir),
                                          tables.cardholders(spark, data_dir))
    rows_path, scores_path = os.path.join(root, "rows"), os.path.join(root, "scores")
    M.matrix(labelled.withColumn("test_week", monday), carry=("test_week",)).write.parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    weeks = [tuple(r) for r in rows.groupBy("test_week").agg(
        F.count(F.lit(1)), F.count_if(F.col(M.LABEL) == 1)).orderBy("test_week").collect()]
    models, earlier, frauds = [], 0, 0
    for week, size, positives in weeks:
        if 0 < frauds < earlier:
            models.append((week, earlier))
        earlier, frauds = earlier + size, frauds + positives

    def fit_and_score(setting: tuple) -> None:
        week, fitted_rows = setting
        fitted = M.stable_layout(rows.where(F.col("test_week") < week), M.training_partitions(fitted_rows))
        scores = M.probability(M.fit(fitted, "forest", forest), rows.where(F.col("test_week") >= week))
        scores.select(F.lit(week).alias("trained_until"), F.lit(fitted_rows).cast("long").alias("fitted_rows"),
                      "test_week", M.LABEL, "fraud_probability").write.parquet(f"{scores_path}/{week}")

    # The last models learn from the most rows, so they start first.
    with ThreadPool(TUNE_PARALLELISM) as pool:
        pool.map(inheritable_thread_target(spark)(fit_and_score), models[::-1], chunksize=1)
    columns = ["trained_until", "test_week", "age_weeks", "fitted_rows", "rows", "positives", "roc_auc", "pr_auc"]
    schema = ("trained_until date, test_week date, age_weeks int, fitted_rows long, rows long, positives long, "
              "roc_auc double, pr_auc double")
    if not models:
        return spark.createDataFrame([], schema)
    scores = spark.read.parquet(*[f"{scores_path}/{week}" for week, _ in models])
    pair = ["trained_until", "test_week"]
    sizes = scores.groupBy(*pair, "fitted_rows").agg(F.count(F.lit(1)).alias("rows"),
                                                     F.count_if(F.col(M.LABEL) == 1).alias("positives"))
    report_path = os.path.join(root, "report")
    (sizes.join(metrics.roc_auc(scores, pair).select(*pair, "roc_auc"), pair, "left")
     .join(metrics.pr_auc(scores, pair).select(*pair, "pr_auc"), pair, "left")
     .withColumn("age_weeks", (F.date_diff("test_week", "trained_until") / 7).cast("int"))
     .select(*columns).write.parquet(report_path))
    report = spark.read.parquet(report_path)
    log, run_id = os.path.join(shared_folder(spark), "run_log"), M.bundle_version(root)
    entries: dict[str, dict[str, float | str]] = {}
    for r in report.orderBy(*pair).collect():
        entries.setdefault(str(r["trained_until"]), {}).update(
            {f"{name}_{r['test_week']}": r[name] for name in ("roc_auc", "pr_auc")})
    for week, fitted_rows in models:
        name = f"forest_until_{week}"
        params = {f"{LOG_PREFIX['forest']}_{k}": v for k, v in asdict(forest).items()}
        M.append_run_log(spark, log, run_id, name, {**params, "fitted_rows": fitted_rows}, "param")
        M.append_run_log(spark, log, run_id, name, entries[str(week)], "metric")
    return report
