"""Cross-validation and the exact ROC area it chooses by."""

import threading

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from cinder.ml import evaluation as ev
from cinder.ml import models


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label leans on the first feature."""
    draw = [F.pmod(F.xxhash64("id", F.lit(k)), F.lit(100)) / 100.0 for k in range(4)]
    return spark.range(600).select((draw[0] + draw[3] / 2 > 0.8).cast("double").alias("label"),
                                   array_to_vector(F.array(*draw[:3])).alias("features")).persist()


def _scored(rows, score):
    return rows.select("label", array_to_vector(F.array(-score, score)).alias("rawPrediction"))


def test_roc_area_equals_the_curve(rows):
    first = F.col("values")[0]
    data = rows.withColumn("values", vector_to_array("features"))
    curve = BinaryClassificationEvaluator(numBins=0)
    for score in (first, F.floor(first * 5).cast("double"), -first, F.lit(0.5)):
        scored = _scored(data, score)
        assert ev.auc_roc(scored) == pytest.approx(curve.evaluate(scored), abs=1e-12)
    for part in ("label = 1", "label = 0", "label = 2"):
        scored = _scored(data.where(part), first)
        assert ev.auc_roc(scored) == {"label = 1": 1.0, "label = 0": 0.0, "label = 2": 0.5}[part]


@pytest.mark.parametrize("build, evaluator", [
    (models.boosted_classifier, ev.roc_evaluator), (models.boosted_regressor, ev.rmse_evaluator)])
def test_first_rounds_equal_a_shorter_fit(rows, build, evaluator):
    longer, shorter = build(6, 2).fit(rows), build(2, 2).fit(rows)
    assert evaluator().evaluate(models.first_rounds(longer, rows, 2)) == pytest.approx(
        evaluator().evaluate(shorter.transform(rows)), abs=1e-12)


def test_boosting_fits_each_depth_once_a_fold(rows, monkeypatch):
    booster, fitted = models.boosted_regressor(), []
    fit = type(booster).fit
    monkeypatch.setattr(type(booster), "fit", lambda self, df, params=None: fitted.append(params) or fit(self, df, params))
    points = models.grid(booster, maxDepth=(1, 2), maxIter=(1, 3))
    model, metrics, best = models.cross_validate(booster, points, rows, evaluator=ev.rmse_evaluator(), folds=2)
    assert len(fitted) == 2 * 2 + 1
    assert metrics[best] == min(metrics) and len(set(metrics)) == 4
    assert model.bestModel.getNumTrees == points[best][booster.maxIter]


def test_boosting_deals_rows_to_few_tasks(rows, monkeypatch):
    booster, tasks = models.boosted_regressor(2, 1), []
    fit = type(booster).fit
    monkeypatch.setattr(models, "BOOSTED_TASK_ROWS", 250)
    monkeypatch.setattr(type(booster), "fit", lambda self, df, params=None: tasks.append(df.rdd.getNumPartitions()) or fit(self, df, params))
    found = [models.cross_validate(booster, models.grid(booster, maxDepth=(1, 2)), rows.repartition(n), evaluator=ev.rmse_evaluator(),
                                   folds=2)[1] for n in (1, 20)]
    assert set(tasks) == {3}
    assert found[0] == pytest.approx(found[1], abs=1e-12)


def test_logistic_fits_take_even_tasks(spark, rows, monkeypatch):
    lr, sizes = models.logistic(), []
    # Half of the rows are copies of one row, and all lie in one part.
    copies = rows.limit(1).crossJoin(spark.range(600)).select("label", "features")
    fit = type(lr).fit
    monkeypatch.setattr(models, "TASK_ROWS", 300, raising=False)
    monkeypatch.setattr(type(lr), "fit", lambda self, df, params=None: sizes.append(
        [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]) or fit(self, df, params))
    models.cross_validate(lr, models.grid(lr, regParam=(0.1,)), rows.union(copies).coalesce(1), folds=2)
    assert sizes[-1] == pytest.approx([300] * 4, abs=5)


def test_parallel_fits_keep_their_own_thread_properties(spark, rows, monkeypatch):
    lr, kept, both = models.logistic(), [], threading.Barrier(2, timeout=60)
    fit, sc = type(lr).fit, spark.sparkContext

    def marked(self, df, params=None):
        if threading.current_thread() is not threading.main_thread():
            name = threading.current_thread().name
            both.wait()
            sc.setLocalProperty("cinder.test", name)
            both.wait()
            kept.append(sc.getLocalProperty("cinder.test") == name)
        return fit(self, df, params)

    monkeypatch.setattr(type(lr), "fit", marked)
    models.cross_validate(lr, models.grid(lr, regParam=(0.1,)), rows, folds=2)
    assert kept == [True, True]


def test_a_logistic_fit_that_settles_serves_higher_limits(rows, monkeypatch):
    lr, fitted = models.logistic(), []
    points = models.grid(lr, regParam=(0.01, 5.0), elasticNetParam=(1.0,), maxIter=(1, 3, 6))
    fit = type(lr).fit
    one_by_one = [models.cross_validate(lr, [p], rows, folds=2)[1][0] for p in points]
    monkeypatch.setattr(type(lr), "fit", lambda self, df, params=None: fitted.append(params) or fit(self, df, params))
    assert models.cross_validate(lr, points, rows, folds=2)[1] == one_by_one
    # The heavy penalty leaves no weights, so one fit a fold serves its three limits.
    assert len(fitted) == 2 * (3 + 1) + 1


def test_too_few_rows_for_the_folds(rows):
    lr = models.logistic()
    with pytest.raises(ValueError, match="folds"):
        models.cross_validate(lr, models.grid(lr, regParam=(0.1,)), rows.limit(1), folds=2)
