"""Replayed weeks: which rows each model learns from and is tested on."""

import os
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardwatch.operators import models as M
from cardwatch.plans import models as jobs
from cardwatch.session import shared_folder

SMALL = M.ForestParams(num_trees=5, max_depth=3)


@pytest.fixture(scope="module")
def replayed(spark, data_root):
    return jobs.retraining_backtest(spark, os.path.join(data_root, "sf0.01"), SMALL).toPandas()


def test_every_model_is_tested_on_all_later_weeks(replayed, data_root):
    labels = pd.read_parquet(os.path.join(data_root, "sf0.01", "labelled_payments.parquet"))
    days = pd.to_datetime(labels["timestamp"], format="ISO8601").dt.date
    labels["week"] = [d - timedelta(days=d.weekday()) for d in days]
    weeks = sorted(labels["week"].unique())
    wanted = {(until, week): ((week - until).days // 7, (labels["week"] < until).sum(), (labels["week"] == week).sum(),
                              labels["is_fraud"][labels["week"] == week].sum())
              for until in weeks[1:] for week in weeks if week >= until}
    found = {(r.trained_until, r.test_week): (r.age_weeks, r.fitted_rows, r.rows, r.positives)
             for r in replayed.itertuples()}
    assert found == wanted and replayed["roc_auc"].between(0, 1).all()


def test_later_rows_do_not_change_a_model(spark, data_root, replayed, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    cut = date(2026, 9, 28)
    for name in ("labelled_payments", "cardholders"):
        rows = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        if name == "labelled_payments":
            rows = rows.where(F.to_date("timestamp") < F.lit(cut))
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    again = jobs.retraining_backtest(spark, str(tmp_path), SMALL).toPandas()
    both = again.merge(replayed, on=["trained_until", "test_week"])
    assert len(both) == len(again) == 6
    assert both["roc_auc_x"].tolist() == pytest.approx(both["roc_auc_y"].tolist())


def test_each_model_is_in_the_run_log(spark, replayed):
    log = spark.read.parquet(os.path.join(shared_folder(spark), "run_log")).where("model LIKE 'forest_until_%'")
    models = {r[0] for r in log.where("kind = 'metric' AND name LIKE 'roc_auc_%'").select("model").distinct().collect()}
    assert {f"forest_until_{week}" for week in replayed["trained_until"]} <= models
