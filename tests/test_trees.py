"""Tree learning on made-up rows: spread over partitions, in few jobs, and from older bundles."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cardwatch.operators import models as M
from cardwatch.operators import trees
from cardwatch.operators.trees import Growth, TreeModel, fit_trees


@pytest.fixture(scope="module")
def rows(spark):
    """Positive where two of three inputs are large, with some noise."""
    x = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(500)) / 500 for i in range(3)]
    noisy = F.pmod(F.xxhash64("id", F.lit(9)), F.lit(20)) == 0
    return spark.range(0, 3000, numPartitions=1).select(
        F.col("id").cast("string").alias("transaction_id"), array_to_vector(F.array(*x)).alias(M.FEATURES),
        (((x[0] > 0.6) & (x[1] > 0.3)) != noisy).cast("int").alias(M.LABEL)).persist()


def test_boosted_trees_do_not_depend_on_how_rows_are_spread(rows):
    growth = Growth(4, 3, 3, (1.0, 2.0), 42)  # all rows and inputs take part, so nothing is drawn
    one, many = (fit_trees(df, M.LABEL, M.FEATURES, growth, 30, step=0.15)
                 for df in (rows, rows.repartition(5, "transaction_id")))
    for a, b in zip(one.trees, many.trees, strict=True):
        assert (a.feature == b.feature).all() and (a.cut == b.cut).all()
        assert a.value == pytest.approx(b.value)


@pytest.mark.parametrize("kind", M.MODEL_KINDS)
def test_models_learn_and_survive_saving(spark, rows, tmp_path, kind):
    model = M.fit(rows.repartition(3, "transaction_id"), kind, M.ForestParams(num_trees=20, max_depth=5),
                  M.BoostedParams(max_iter=20, max_depth=3))
    M.save_model(model, str(tmp_path / kind))
    found = M.probability(model, rows).select("transaction_id", M.LABEL, "fraud_probability").collect()
    again = M.probability(M.load_model(kind, str(tmp_path / kind)), rows).select("fraud_probability").collect()
    assert [r["fraud_probability"] for r in found] == [r[0] for r in again]
    assert np.mean([(r["fraud_probability"] >= 0.5) == r[M.LABEL] for r in found]) > 0.9
    used = M.importances(model)
    assert used[2] < min(used[:2])


def test_a_boosted_level_is_one_job(spark, rows):
    context, group = spark.sparkContext, "boosted levels"
    context.setJobGroup(group, "boosted levels")
    try:
        M.fit(rows.repartition(3, "transaction_id"), "boosted", boosted=M.BoostedParams(max_iter=20, max_depth=3))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup(group)) <= 20 * 3 + 10


def test_models_of_older_bundles_still_score(rows, tmp_path):
    old = RandomForestClassifier(labelCol=M.LABEL, featuresCol=M.FEATURES, numTrees=3, seed=1).fit(rows)
    old.save(str(tmp_path / "forest"))
    loaded = M.load_model("forest", str(tmp_path / "forest"))
    assert not isinstance(loaded, TreeModel)
    assert M.probability(loaded, rows).where(~F.col("fraud_probability").between(0, 1)).count() == 0
    assert len(M.importances(loaded)) == 3


def test_a_moderate_number_of_rows_needs_no_job_per_level_of_a_boosted_tree(spark, rows):
    growth, spread = Growth(4, 3, 3, (1.0, 2.0), 42), rows.repartition(5, "transaction_id").persist()
    spread.count()
    spark.sparkContext.setJobGroup("boosted-fit", "jobs of one fit")
    fit_trees(spread, M.LABEL, M.FEATURES, growth, 30, step=0.15)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("boosted-fit")
    assert 0 < len(jobs) < 10  # 30 trees of depth 4 have 120 levels


def test_more_rows_are_spread_and_give_the_same_boosted_trees(rows, monkeypatch):
    growth, spread = Growth(4, 3, 3, (1.0, 2.0), 42), rows.repartition(5, "transaction_id")
    together = fit_trees(spread, M.LABEL, M.FEATURES, growth, 30, step=0.15, share=0.8)
    monkeypatch.setattr(trees, "BOOSTED_ROWS_IN_ONE_TASK", 1000)
    apart = fit_trees(spread, M.LABEL, M.FEATURES, growth, 30, step=0.15, share=0.8)
    for a, b in zip(together.trees, apart.trees, strict=True):
        assert (a.feature == b.feature).all() and (a.cut == b.cut).all() and (a.value == b.value).all()


@pytest.mark.parametrize("nodes", [1, 40])
def test_totals_of_paired_inputs_are_plain_sums(nodes):
    draw = np.random.default_rng(0)
    bins, at = draw.integers(0, trees.BINS, (5, 2000)).astype(np.uint8), draw.integers(0, nodes, 2000)
    block = trees.Block([(0, 0, 2000)], bins, np.zeros(2000, np.uint8), drawn=draw.random(2000) < 0.8,
                        curvature=draw.integers(0, 9, 2000).astype(float), slope=draw.integers(-9, 9, 2000).astype(float))
    found = trees._boosted_totals([(block, trees._in_pairs(bins), at)], 6, np.arange(nodes))
    wanted = np.zeros((2, nodes, 5, trees.BINS))
    for row in np.flatnonzero(block.drawn):
        for column in range(5):
            wanted[:, at[row], column, bins[column, row]] += block.curvature[row], block.slope[row]
    assert (found == wanted).all()
