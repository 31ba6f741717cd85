import math

import pytest
from pyspark.sql import functions as F

from cinder.plans import census_models as cm
from tests.conftest import data_dir


def _metrics(df):
    return {r["metric"]: r["value"] for r in df.collect()}


@pytest.fixture(scope="module")
def census_rows(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/census_people.parquet").count()


def test_logistic_tuned_laws(spark, census_rows):
    m = _metrics(cm.census_income_logistic_tuned(spark, data_dir("sf0.01")))
    assert m["n_train"] + m["n_test"] == census_rows
    assert m["n_train"] < 1000 or m["auc_test"] >= 0.80
    assert m["best_reg"] in cm.TUNING_GRID["regParam"]


def test_scoring_laws(spark, census_rows):
    out = cm.census_income_scoring(spark, data_dir("sf0.01"))
    rows = out.collect()
    assert len(rows) == census_rows
    for r in rows[:300]:
        assert abs(r["probability"] - 1 / (1 + math.exp(-r["margin"]))) < 1e-9
        assert (r["prediction"] == 1.0) == (r["probability"] > 0.5)
        assert r["education"].startswith(" ")


def test_scoring_keeps_unseen_categories(spark):
    from pyspark.ml import PipelineModel
    from cinder.session import run_folder
    df = spark.read.parquet(f"{data_dir('sf0.001')}/census_people.parquet")
    run = run_folder(spark, "unseen")
    _, path = cm.train_income_model(spark, df, run)
    # A made-up workclass the model never saw.
    odd = df.limit(3).withColumn("workclass", F.lit(" Astronaut"))
    assert cm.score_income(PipelineModel.load(path), odd).count() == 3


def test_feature_encoding_layout(spark):
    out = cm.census_feature_encoding(spark, data_dir("sf0.001")).collect()
    slots = sorted(r["slot"] for r in out if r["source"] != "label")
    assert slots == list(range(len(slots)))
    labels = {r["category"]: r["slot"] for r in out if r["source"] == "label"}
    assert labels["<=50K"] == 0


def test_tuning_report_laws(spark):
    rows = cm.census_tuning_report(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 27
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    assert best[0]["avg_auc"] == max(r["avg_auc"] for r in rows)
    assert all(0 <= r["avg_auc"] <= 1 for r in rows)


def test_scaled_forest_laws(spark, census_rows):
    m = _metrics(cm.census_scaled_forest(spark, data_dir("sf0.01")))
    assert m["n_trees"] == 100
    assert m["n_train"] + m["n_test"] == census_rows
    assert m["n_train"] < 1000 or m["auc_test"] >= 0.80


def test_scoring_reuses_the_saved_model(spark):
    d = data_dir("sf0.001")
    first = sorted(map(tuple, cm.census_income_scoring(spark, d).collect()))
    second = sorted(map(tuple, cm.census_income_scoring(spark, d).collect()))
    assert first == second
