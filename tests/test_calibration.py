"""Calibrated scores against a plain pooling of neighbours, and the promises of a curve."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from cardwatch.operators.calibration import calibrated
from cardwatch.plans import evaluation

SCORES = "transaction_id string, model_version string, fraud_probability double"


def pooled(points):
    """Labelled scores and their rates: neighbours that fall are averaged until none does."""
    sums = defaultdict(lambda: [0, 0])
    for score, label in points:
        sums[score][0] += label
        sums[score][1] += 1
    blocks = []
    for score in sorted(sums):
        blocks.append([[score], *sums[score]])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            scores, frauds, rows = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + frauds, blocks[-1][2] + rows]
    return [s for b in blocks for s in b[0]], [b[1] / b[2] for b in blocks for _ in b[0]]


def test_curves_match_plain_pooling(spark):
    draw = random.Random(4)
    scores, labels = [], []
    for version in ("v1", "v2", "v3"):
        for i in range(400):
            score = round(draw.random(), 2)
            scores.append((f"t{i}", version, score))
            if i % 2 and version != "v3":
                labels.append((f"t{i}", version, score, int(draw.random() < score ** 2)))
    found = calibrated(spark.createDataFrame(scores, SCORES),
                       spark.createDataFrame(labels, SCORES + ", is_fraud int")).collect()
    assert len(found) == 1200
    assert all(r["calibrated_probability"] is None for r in found if r["model_version"] == "v3")
    for version in ("v1", "v2"):
        own = [r for r in found if r["model_version"] == version]
        curve = pooled([(row[2], row[3]) for row in labels if row[1] == version])
        assert np.allclose([r["calibrated_probability"] for r in own],
                           np.interp([r["fraud_probability"] for r in own], *curve), atol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_calibrated_scores_add_up_to_the_frauds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = evaluation.calibrate_scores(spark, folder).toPandas()
    labels = evaluation._scored(spark, folder).select("transaction_id", "model_version", "is_fraud").toPandas()
    assert not rows.duplicated(["transaction_id", "model_version"]).any()
    for _, own in rows.merge(labels).groupby("model_version"):
        assert own["calibrated_probability"].sum() == pytest.approx(own["is_fraud"].sum())
    for _, own in rows.dropna().groupby("model_version"):
        rates = own.sort_values("fraud_probability")["calibrated_probability"]
        assert rates.between(0, 1).all() and (rates.diff().dropna() >= -1e-12).all()
