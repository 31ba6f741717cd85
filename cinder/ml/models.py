"""Model builders, fitted-model reports and tree rules.

All training is ``pyspark.ml``: gradients and tree statistics are
aggregated across partitions, and only model-sized objects (weights,
trees, centres) reach the driver.
"""

from __future__ import annotations

import re
from functools import partial
from multiprocessing.pool import ThreadPool
from typing import Sequence

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, GeneralizedLinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from cinder.ml.evaluation import best_index, roc_evaluator
from cinder.operators.sampling import row_hash


def logistic(max_iter: int = 10, reg: float = 0.0, mix: float = 0.0,
             family: str = "auto") -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=mix, family=family)


def decision_tree(depth: int = 3, **kw) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=depth, **kw)


def forest_classifier(trees: int = 20, depth: int = 5, impurity: str = "gini",
                      seed: int = 42, **kw) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, impurity=impurity, seed=seed, **kw)


def boosted_classifier(rounds: int = 10, depth: int = 5, seed: int = 42, **kw) -> GBTClassifier:
    return GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed, **kw)


def boosted_regressor(rounds: int = 20, depth: int = 5, seed: int = 42, **kw) -> GBTRegressor:
    return GBTRegressor(maxIter=rounds, maxDepth=depth, seed=seed, **kw)


def forest_regressor(trees: int = 4, depth: int = 3, seed: int = 42, **kw) -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=seed, **kw)


def kmeans(k: int = 2, seed: int = 42, max_iter: int = 20) -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0)


def binomial_glm() -> GeneralizedLinearRegression:
    return GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0, maxIter=50)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    return NaiveBayes(smoothing=smoothing, modelType="multinomial")


# Rows that one task of a boosted fit takes while tuning.  Boosting runs a short
# job per level of every tree, and a task of few rows costs more to start than to run.
BOOSTED_TASK_ROWS = 150_000
# Rows that one task of any other fit takes while tuning.
TASK_ROWS = 250_000


def _shared_fits(estimator, grid: Sequence[dict]) -> list[dict[int, int | None]]:
    """The points of ``grid`` that one fit may serve, each with its ``maxIter``.

    Boosting adds trees one after another, so a model of fewer rounds is the
    start of a longer one.  A logistic fit that settles early is the same
    under every limit it doesn't reach.  Other models are fitted point by point.
    """
    if not isinstance(estimator, (GBTClassifier, GBTRegressor, LogisticRegression)) or (
            estimator.hasParam("validationIndicatorCol") and estimator.isSet("validationIndicatorCol")):
        return [{i: None} for i in range(len(grid))]
    fits: dict[frozenset, dict[int, int | None]] = {}
    for i, point in enumerate(grid):
        others = frozenset((p.name, v) for p, v in point.items() if p.name != "maxIter")
        fits.setdefault(others, {})[i] = point.get(estimator.maxIter, estimator.getMaxIter())
    return list(fits.values())


def first_rounds(model, rows: DataFrame, rounds: int) -> DataFrame:
    """``rows`` with the predictions of a boosted model's first ``rounds`` trees."""
    margin = F.lit(0.0)
    for k, (tree, weight) in enumerate(zip(model.trees[:rounds], model.treeWeights)):
        rows = tree.setPredictionCol(f"_tree{k}").transform(rows)
        margin += F.col(f"_tree{k}") * weight
    if isinstance(model, GBTRegressionModel):
        return rows.withColumn("prediction", margin)
    return rows.withColumn("rawPrediction", array_to_vector(F.array(-margin, margin)))


def cross_validate(estimator, grid, train: DataFrame, evaluator=None, folds: int = 5,
                   seed: int = 42, parallelism: int = 8):
    """k-fold search over ``grid`` and a refit of the best point on all rows.

    A row's fold follows from its content and ``seed``: equal rows are never
    on both sides of a fold, and the layout of files doesn't change the folds.

    Fits of all folds share one queue, ``parallelism`` at a time, so a long
    fit doesn't hold up the next fold; each fit is itself a distributed job.
    Rows are first dealt evenly to tasks, whatever the files they come from,
    and kept in the order of their folds, so a scan skips the folds it leaves out.
    Returns ``(model, avg_metrics, best)``, ``best`` chosen by the
    evaluator's larger-is-better rule, ties to the first.
    """
    evaluator = evaluator or roc_evaluator()
    rows = train.withColumn("_draw", row_hash(train, seed)).withColumn(
        "_fold", F.floor(F.col("_draw") * folds).cast("int"))
    boosted = isinstance(estimator, (GBTClassifier, GBTRegressor))
    parts = max(1, -(-train.count() // (BOOSTED_TASK_ROWS if boosted else TASK_ROWS)))
    # By its draw a row's task doesn't depend on the files, which boosted trees need; others
    # are dealt in turn, so that copies of one row don't fill one task.
    rows = rows.repartition(parts, "_draw") if boosted else rows.repartition(parts)
    rows = rows.sortWithinPartitions("_draw").drop("_draw").persist()
    if rows.groupBy("_fold").count().count() < folds:
        raise ValueError(f"too few different rows for {folds} folds")

    def measure(task: tuple[int, dict[int, int | None]]) -> list[tuple[int, float]]:
        fold, points = task
        # Two ranges rather than "not equal", by which Spark can't skip cached batches.
        learn = rows.where((F.col("_fold") < fold) | (F.col("_fold") > fold))
        held_out = rows.where(F.col("_fold") == fold)
        found, model, reached, value = [], None, None, 0.0
        for i in sorted(points, key=lambda i: points[i] or 0, reverse=True):
            if model is not None and boosted:
                value = evaluator.evaluate(first_rounds(model, held_out, points[i]))
            elif model is None or reached > points[i]:
                model = estimator.fit(learn, grid[i])
                value = evaluator.evaluate(model.transform(held_out))
                reached = model.summary.totalIterations if isinstance(estimator, LogisticRegression) else None
            found.append((i, value))
        return found

    metrics = [0.0] * len(grid)
    tasks = [(fold, points) for fold in range(folds) for points in _shared_fits(estimator, grid)]
    # Each takes its own copy of the thread's properties: in a shared one, a job
    # clears the execution id that another is about to read, and that one fails.
    jobs = [inheritable_thread_target(train.sparkSession)(partial(measure, task)) for task in tasks]
    with ThreadPool(min(parallelism, len(tasks))) as pool:
        for found in pool.map(lambda job: job(), jobs, chunksize=1):
            for i, value in found:
                metrics[i] += value / folds
    best = best_index(metrics, evaluator.isLargerBetter())
    model = estimator.fit(rows, grid[best])
    rows.unpersist()
    return CrossValidatorModel(model, metrics), metrics, best


def grid(estimator, **values) -> list:
    """A Cartesian parameter grid; the first keyword varies slowest."""
    builder = ParamGridBuilder()
    for name, vals in values.items():
        builder = builder.addGrid(estimator.getParam(name), list(vals))
    return builder.build()


def coefficients(spark: SparkSession, model, slot_names: Sequence[str],
                 classes: Sequence[str] | None = None) -> DataFrame:
    """Weights and intercepts as rows: (class, feature, weight)."""
    rows = []
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    labels = classes or [str(i) for i in range(matrix.shape[0])]
    for k, cls in enumerate(labels):
        for j, name in enumerate(slot_names):
            rows.append((cls, name, float(matrix[k, j])))
        rows.append((cls, "intercept", float(intercepts[k])))
    return spark.createDataFrame(rows, "class string, feature string, weight double")


_SPLIT = re.compile(r"^\s*(If|Else) \(feature (\d+) (<=|>|in|not in) (.+)\)\s*$")
_LEAF = re.compile(r"^\s*Predict: ([-0-9.Ee]+)\s*$")


def tree_leaves(debug_string: str) -> list[tuple[list[tuple[int, str, str]], float]]:
    """Leaves of a tree's debug text, left to right: (conditions, prediction).

    Each condition is ``(feature index, operator, threshold text)``.
    """
    leaves, path = [], []
    depth_of = []
    for line in debug_string.splitlines():
        indent = len(line) - len(line.lstrip())
        m = _SPLIT.match(line)
        if m:
            while depth_of and depth_of[-1] >= indent:
                depth_of.pop()
                path.pop()
            path.append((int(m.group(2)), m.group(3), m.group(4)))
            depth_of.append(indent)
            continue
        m = _LEAF.match(line)
        if m:
            while depth_of and depth_of[-1] >= indent:
                depth_of.pop()
                path.pop()
            leaves.append((list(path), float(m.group(1))))
    return leaves


def describe_model(model) -> dict:
    """Parameter values and, for tree models, the rules as text."""
    out = {p.name: v for p, v in model.extractParamMap().items()}
    if hasattr(model, "toDebugString"):
        out["rules"] = model.toDebugString
    return out


def inspect_pipeline(model, df: DataFrame, upto: int):
    """Apply the first ``upto`` stages of a fitted pipeline, and report what
    each of them learned (labels of indexers, sizes of encoders, statistics
    of scalers)."""
    from pyspark.ml import PipelineModel
    partial = PipelineModel(stages=model.stages[:upto])
    learned = []
    for stage in partial.stages:
        info = {"stage": type(stage).__name__}
        for attr in ("labelsArray", "categorySizes", "mean", "std", "categoryMaps",
                     "explainedVariance"):
            if hasattr(stage, attr):
                try:
                    info[attr] = getattr(stage, attr)
                except Exception:
                    info[attr] = None
        learned.append(info)
    return partial.transform(df), learned
