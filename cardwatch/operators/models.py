"""Tree-ensemble fraud models: training, bundles, scoring and reports.

Training rows are feature rows with the 22 model inputs (nulls as 0).  The
random forest weighs each class by ``n / (2 n_c)``; the boosted model weighs
positives by negatives / positives.  A bundle stores both fitted models, the
ordered feature names, the feature profile, the chosen model and threshold,
and a version, as a folder with one table per model plus ``bundle.json``.
Scoring runs on executors; no rows are collected.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import os
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.features import MODEL_INPUTS
from cardwatch.operators.model_inputs import model_inputs
from cardwatch.operators.ranking import global_row_number
from cardwatch.operators.trees import Growth, TreeModel, fit_trees
from cardwatch.session import path_exists

LABEL = "is_fraud"
FEATURES = "_features"
HOLDOUT_SHARE = 0.2
MODEL_KINDS = ("forest", "boosted")


@dataclass(frozen=True)
class ForestParams:
    """Random forest settings (class-balanced weights)."""
    num_trees: int = 200
    max_depth: int = 10
    min_instances_per_node: int = 12
    feature_subset: str = "sqrt"
    seed: int = 42


@dataclass(frozen=True)
class BoostedParams:
    """Gradient-boosted trees settings (positives weighted negatives / positives).

    Deep trees are regularised by 80% of the features considered per split and by a
    least size of 3 per child, counted in curvature of the loss (a minimum child weight).
    """
    max_iter: int = 300
    max_depth: int = 8
    step_size: float = 0.15
    subsampling_rate: float = 0.8
    min_instances_per_node: int = 3
    feature_subset: str = "0.8"
    seed: int = 42


@dataclass
class Bundle:
    """A saved model bundle: where it lives and what it contains."""
    path: str
    version: str
    profile: str
    features: list[str]
    selected_model: str
    threshold: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def model_path(self, kind: str) -> str:
        return os.path.join(self.path, kind)


# Tree learners run several jobs per tree level: small inputs train fastest in few partitions, and
# larger ones as soon as many cores share them.  The number doesn't depend on the cluster, as models do on it.
ROWS_PER_TRAINING_PARTITION = 10_000
TRAINING_PARTITIONS = 24
MOST_ROWS_PER_TRAINING_PARTITION = 400_000


def training_partitions(rows: int) -> int:
    """One partition per 10,000 rows up to 24 of them, and more only where these would get too large."""
    return max(1, min(rows // ROWS_PER_TRAINING_PARTITION, TRAINING_PARTITIONS),
               -(-rows // MOST_ROWS_PER_TRAINING_PARTITION))


def stable_layout(df: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition by transaction id and sort within partitions.

    Tree learners draw their bootstrap and subsamples per partition, so a fixed
    layout makes the same inputs and seed give the same model on any cluster.
    """
    return df.repartition(partitions, "transaction_id").sortWithinPartitions("transaction_id")


def split_by_time(rows: DataFrame, holdout_share: float = HOLDOUT_SHARE) -> tuple[DataFrame, DataFrame]:
    """Fitted rows (earlier) and hold-out rows (the latest share by time, then id)."""
    numbered = global_row_number(rows, [F.col("timestamp").asc(), F.col("transaction_id").asc()],
                                 "_pos")
    n = numbered.count()
    cut = n - int(round(n * holdout_share))
    return (numbered.where(F.col("_pos") <= cut).drop("_pos"),
            numbered.where(F.col("_pos") > cut).drop("_pos"))


def matrix(rows: DataFrame, features: list[str] = MODEL_INPUTS, carry: tuple[str, ...] = ()) -> DataFrame:
    """transaction_id, label, the columns of ``carry`` and the feature vector (inputs filled and typed)."""
    assembler = VectorAssembler(inputCols=features, outputCol=FEATURES)
    return assembler.transform(model_inputs(rows, features, carry=[LABEL, *carry])).select(
        "transaction_id", LABEL, *carry, FEATURES)


def class_weights(df: DataFrame, kind: str) -> tuple[float, float]:
    """The training weights of both classes for ``kind``, from the class counts."""
    counts = {r[LABEL]: r["n"] for r in df.groupBy(LABEL).agg(F.count("*").alias("n")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    if n0 == 0 or n1 == 0:
        raise ValueError("training rows must contain both classes")
    if kind == "forest":
        n = n0 + n1
        return n / (2.0 * n0), n / (2.0 * n1)
    return 1.0, n0 / n1


def _inputs_per_split(subset: str, inputs: int) -> int:
    """How many of the inputs a split may use: their square root or a share of them, rounded up."""
    return math.ceil(math.sqrt(inputs) if subset == "sqrt" else float(subset) * inputs)


def fit(df: DataFrame, kind: str, forest: ForestParams = ForestParams(),
        boosted: BoostedParams = BoostedParams()) -> TreeModel:
    """Fit one model kind on a matrix with label and features."""
    if kind not in MODEL_KINDS:
        raise ValueError(f"unknown model kind {kind!r}")
    params = forest if kind == "forest" else boosted
    growth = Growth(params.max_depth, params.min_instances_per_node,
                    _inputs_per_split(params.feature_subset, len(MODEL_INPUTS)), class_weights(df, kind), params.seed)
    if kind == "forest":
        return fit_trees(df, LABEL, FEATURES, growth, forest.num_trees)
    return fit_trees(df, LABEL, FEATURES, growth, boosted.max_iter, boosted.step_size, boosted.subsampling_rate)


def probability(model, df: DataFrame) -> DataFrame:
    """Add ``fraud_probability`` = P(class 1) from a fitted classifier."""
    if isinstance(model, TreeModel):
        found = model.scores(df.sparkSession, FEATURES, [len(model.trees)])
    else:
        df = model.transform(df)
        found = vector_to_array(F.col("probability"))
    return df.withColumn("fraud_probability", found.getItem(0 if isinstance(model, TreeModel) else 1))


def scores_by_size(fitted: DataFrame, scored: DataFrame, kind: str, sizes: list[int],
                   forest: ForestParams, boosted: BoostedParams) -> DataFrame:
    """Rows of ``scored`` with their probability under models of several sizes.

    One row per input row and size: is_fraud, size, fraud_probability.  Smaller models are the
    first trees of one fit.
    """
    sizes = sorted(sizes)
    model = fit(fitted, kind, replace(forest, num_trees=sizes[-1]), replace(boosted, max_iter=sizes[-1]))
    return scored.select(LABEL, F.arrays_zip(
        F.array(*map(F.lit, sizes)).alias("size"),
        model.scores(scored.sparkSession, FEATURES, sizes).alias("fraud_probability")).alias("_found")).select(
        LABEL, F.inline("_found"))


def load_model(kind: str, path: str):
    """A saved model; bundles published by earlier versions of this library hold MLlib models."""
    spark = SparkSession.builder.getOrCreate()
    if not path_exists(spark, os.path.join(path, "metadata")):
        return TreeModel.load(spark, path)
    if kind == "forest":
        return RandomForestClassificationModel.load(path)
    return GBTClassificationModel.load(path)


def save_model(model, path: str) -> None:
    if isinstance(model, TreeModel):
        model.save(SparkSession.builder.getOrCreate(), path)
    else:
        model.write().overwrite().save(path)


def importances(model) -> list[float]:
    """Importance of each input in a fitted model, not normalised."""
    return (model.importances() if isinstance(model, TreeModel) else model.featureImportances.toArray()).tolist()


def bundle_version(key: str) -> str:
    return "bundle-" + hashlib.sha1(key.encode()).hexdigest()[:12]


def save_bundle(bundle: Bundle, models: dict) -> None:
    """Save the models that are not under the bundle's path yet, then its description."""
    for kind, model in models.items():
        save_model(model, bundle.model_path(kind))
    meta = asdict(bundle)
    meta.pop("path")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
        "overwrite").text(os.path.join(bundle.path, "bundle.json"))


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    meta = json.loads(spark.read.text(os.path.join(path, "bundle.json")).first()[0])
    return Bundle(path=path, **meta)


def publish_bundle(spark: SparkSession, published: str, bundle: Bundle) -> None:
    """Add a saved bundle to the table of published ones, where later sessions find it."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(bundle.version, bundle.path, now)],
                          "version string, path string, published_at timestamp").coalesce(1) \
        .write.mode("append").parquet(published)


def is_published(spark: SparkSession, published: str, version: str) -> bool:
    return path_exists(spark, published) and not spark.read.parquet(published).where(
        F.col("version") == version).isEmpty()


def published_bundle(spark: SparkSession, published: str, version: str | None = None) -> Bundle:
    """The published bundle of that version, by default the newest."""
    found = None
    if path_exists(spark, published):
        known = spark.read.parquet(published)
        if version is not None:
            known = known.where(F.col("version") == version)
        found = known.orderBy(F.desc("published_at"), F.desc("version")).first()
    if found is None:
        raise ValueError(f"no published bundle {version or ''}".rstrip())
    return load_bundle(spark, found["path"])


def score(rows: DataFrame, bundle: Bundle, kind: str | None = None,
          model=None) -> DataFrame:
    """Score feature rows with a bundle model: transaction_id and fraud_probability."""
    kind = kind or bundle.selected_model
    model = model or load_model(kind, bundle.model_path(kind))
    inputs = model_inputs(rows, bundle.features)
    assembled = VectorAssembler(inputCols=bundle.features, outputCol=FEATURES).transform(inputs)
    return probability(model, assembled).select("transaction_id", "fraud_probability")


def score_with_replacements(rows: DataFrame, bundle: Bundle, model, typical: dict[str, float]) -> DataFrame:
    """Flagged rows with their probability, and that with one input at a time at its typical value.

    One row per flagged row and input: transaction_id, feature, fraud_probability, value,
    typical_value and probability_if_typical.  Only flagged rows are copied, once per input, and
    all copies are scored in one pass.
    """
    names = bundle.features
    inputs = VectorAssembler(inputCols=names, outputCol=FEATURES).transform(model_inputs(rows, names))
    flagged = probability(model, inputs).where(F.col("fraud_probability") >= bundle.threshold).select(
        "transaction_id", "fraud_probability", vector_to_array(FEATURES).alias("_values"))
    typical_values = F.array(*[F.lit(float(typical[n])) for n in names])
    one = flagged.select("*", F.posexplode(F.array(*map(F.lit, names))).alias("_at", "feature"))
    replaced = F.transform("_values", lambda x, i: F.when(i == F.col("_at"), F.get(typical_values, i)).otherwise(x))
    one = one.select("transaction_id", "feature", F.col("fraud_probability").alias("_whole"),
                     F.get("_values", "_at").alias("value"), F.get(typical_values, F.col("_at")).alias("typical_value"),
                     array_to_vector(replaced).alias(FEATURES))
    return probability(model, one).select(
        "transaction_id", "feature", F.col("_whole").alias("fraud_probability"), "value", "typical_value",
        F.col("fraud_probability").alias("probability_if_typical"))


def score_stream_rows(rows: DataFrame, bundle: Bundle, model, carry: list[str]) -> DataFrame:
    """Probability, decision and threshold for feature rows (batch or streaming)."""
    inputs = model_inputs(rows, bundle.features, carry=carry)
    assembled = VectorAssembler(inputCols=bundle.features, outputCol=FEATURES).transform(inputs)
    t = F.lit(float(bundle.threshold))
    return probability(model, assembled).select(
        "transaction_id", *carry, "fraud_probability",
        F.when(F.col("fraud_probability") >= t, 1).otherwise(0).alias("is_fraud_predicted"),
        t.alias("threshold_used"))


def append_run_log(spark: SparkSession, log_path: str, run_id: str, model: str,
                   entries: dict[str, float | str], kind: str) -> None:
    """Append name/value pairs (parameters or metrics) of one run to the run log table."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, model, kind, name, str(value), now) for name, value in entries.items()]
    spark.createDataFrame(rows, "run_id string, model string, kind string, name string, "
                                "value string, logged_at timestamp").write.mode(
        "append").parquet(log_path)
