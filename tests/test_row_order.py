"""Repeatable orders, folds and resamples."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cinder.ml import evaluation, models
from cinder.operators import sampling
from cinder.plans import tumor_models, tumors
from tests.conftest import data_dir


def test_shuffled_rows_have_every_place_once(spark, monkeypatch):
    monkeypatch.setattr(sampling, "SHUFFLED_ROWS", 300)
    table = spark.range(5_000).withColumnRenamed("id", "key")
    found = {r["key"]: r["position"] for r in sampling.shuffle_rows(table, ["key"], seed=3).collect()}
    assert sorted(found.values()) == list(range(1, 5_001))
    again = table.orderBy(F.desc("key")).repartition(11)
    assert found == {r["key"]: r["position"] for r in sampling.shuffle_rows(again, ["key"], seed=3).collect()}
    other = {r["key"]: r["position"] for r in sampling.shuffle_rows(table, ["key"], seed=4).collect()}
    assert sum(found[k] == other[k] for k in found) < 10
    places = np.array([found[k] for k in sorted(found)])
    assert abs(np.corrcoef(places, np.arange(5_000))[0, 1]) < 5 / math.sqrt(5_000)
    assert sampling.shuffle_rows(table.limit(0), ["key"]).count() == 0


def test_tumours_in_random_order(spark):
    found = tumors.tumor_shuffled_rows(spark, data_dir("sf0.01"))
    n = found.count()
    assert found.columns == ["id", "position"] and sorted(r["position"] for r in found.collect()) == list(range(1, n + 1))


def test_interval_agrees_with_drawing_rows(spark):
    """Outcomes made up for the test: most rows are no gain, some a gain, fewer a loss."""
    rng = random.Random(71)
    gains = [rng.choices([0, 1, -1], [80, 14, 6])[0] for _ in range(900)]
    rows = spark.createDataFrame(list(enumerate(gains)), "id int, gain int")
    low, high = evaluation.paired_bootstrap(rows, "gain", ["id"], 3_000).first()
    draws = np.random.default_rng(72).choice(np.array(gains), (3_000, 900)).mean(axis=1)
    expected = np.quantile(draws, [0.025, 0.975])
    assert abs(low - expected[0]) < 0.004 and abs(high - expected[1]) < 0.004
    assert (low, high) == tuple(evaluation.paired_bootstrap(rows.repartition(7), "gain", ["id"], 3_000).first())


def test_models_compared_on_the_same_tumours(spark):
    row = tumor_models.tumor_models_compared(spark, data_dir("sf0.1")).first()
    n, gain = row["n_test"], row["gain"]
    assert row["both_right"] + row["only_forest"] + row["only_logistic"] + row["both_wrong"] == n
    assert min(row["only_forest"], row["only_logistic"]) + row["both_right"] >= 0.75 * n
    spread = math.sqrt(row["only_forest"] + row["only_logistic"] - n * gain**2) / n
    for bound, expected in ((row["low"], gain - 1.96 * spread), (row["high"], gain + 1.96 * spread)):
        assert abs(bound - expected) <= spread / 2 + 1 / n


def test_folds_follow_the_content_of_rows(spark):
    """Every row is there twice; a copy on the other side would give the answer away."""
    rng = random.Random(73)
    rows = [(float(k), rng.random(), float(rng.random() < 0.5)) for k in range(150)] * 2
    table = spark.createDataFrame(rows, "a double, b double, label double")
    from pyspark.ml.feature import VectorAssembler
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(table).select("features", "label")
    tree = models.decision_tree(depth=12, maxBins=200)
    grid = models.grid(tree, maxDepth=(12,))
    _, first, _ = models.cross_validate(tree, grid, data, folds=3)
    _, second, _ = models.cross_validate(tree, grid, data.repartition(5).orderBy("label"), folds=3)
    assert first == second and first[0] < 0.65
