"""Hourly demand regression on ``rental_hours``."""

from __future__ import annotations

from math import sqrt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.ml import evaluation as ev
from cinder.ml import features as fe
from cinder.ml import models
from cinder.operators import sampling
from cinder.plans.rentals import DATE_FORMAT, LEAKING, SLOTS, rentals
from cinder.session import run_folder

# Boosting grid searched by cross-validation on RMSE: depth x rounds.
DEMAND_GRID = {"maxDepth": (2, 5), "maxIter": (10, 100)}
SPLIT_SEED = 42
# Months that only teach, and training rows that one task of a fit takes.
FIRST_MONTHS = 12
TASK_ROWS = 50_000


def rental_demand_regression(spark: SparkSession, sf_dir: str, max_categories: int = 4,
                             folds: int = 3, grid: dict | None = None) -> DataFrame:
    """Drop leaking columns, mark low-cardinality slots categorical, tune
    boosted trees by cross-validated RMSE and report held-out error.
    ``grid`` defaults to ``DEMAND_GRID``.  Slots are indexed once, on the
    training part; only the booster is tuned.

    The split is keyed by ``instant``; the tuned pipeline is saved.
    """
    run = run_folder(spark, "rental_demand_regression")
    df = rentals(spark, sf_dir).where(F.col("hum").isNotNull())
    train, test = sampling.keyed_split(df, [0.7, 0.3], key_cols=["instant"], seed=SPLIT_SEED)
    train = train.drop(*[c for c in LEAKING if c != "instant"]).withColumn(
        "label", F.col("cnt").cast("double"))
    test = test.withColumn("label", F.col("cnt").cast("double"))
    asm = fe.assembler(list(SLOTS), "slots")
    indexer = VectorIndexer(inputCol="slots", outputCol="features",
                            maxCategories=max_categories, handleInvalid="keep")
    slots = Pipeline(stages=[asm, indexer]).fit(train)
    train = slots.transform(train).select("label", "features").persist()
    gbt = models.boosted_regressor()
    points = models.grid(gbt, **(grid or DEMAND_GRID))
    cv, _, _ = models.cross_validate(gbt, points, train,
                                     evaluator=ev.rmse_evaluator(),
                                     folds=folds)
    best = PipelineModel(stages=[slots, cv.bestModel])
    best.write().save(f"{run}/model")
    scored = best.transform(test).select("label", "prediction")
    mean_cnt = train.agg(F.avg("label")).first()[0]
    metrics = {"rmse_test": ev.rmse(scored), "rmse_mean_baseline": ev.constant_rmse(scored, mean_cnt),
               "n_train": train.count(), "n_test": scored.count()}
    train.unpersist()
    return ev.metric_rows(spark, metrics)


def rental_demand_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast errors of every month after the first twelve, from models
    that know earlier months only."""
    return backtest_by_month(rentals(spark, sf_dir))


def backtest_by_month(hours: DataFrame, first_months: int = FIRST_MONTHS, rounds: int = 20,
                      depth: int = 5) -> DataFrame:
    """``month, n_train, n_test, rmse, rmse_mean`` for each forecast month.

    Boosted trees are fitted on all rows before the month and predict all
    rows of the month; ``rmse_mean`` is the error of the training rows' mean.
    Rows without a proper date or count are left out, and a missing measure
    is a value of its own below all others.  Training rows are dealt and
    sorted by their number, so later months can't change how a model bins
    or sums them.  The months are fitted one after another, each over all tasks.
    """
    dated = F.col("dteday").rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date("dteday", DATE_FORMAT).isNotNull()
    rows = hours.where(dated & F.col("cnt").isNotNull()).select(
        F.substring("dteday", 1, 7).alias("month"), "instant", F.col("cnt").cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in SLOTS])
    rows = fe.assembler(list(SLOTS), "features").transform(rows).select("month", "instant", "label", "features").persist()
    months = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("total"),
                                       F.sum(F.col("label") ** 2).alias("squares")).orderBy("month").collect()
    found, n_train, total = [], 0, 0.0
    for at, month in enumerate(months):
        if at >= first_months:
            train = (rows.where(F.col("month") < month["month"]).repartition(-(-n_train // TASK_ROWS), "instant")
                     .sortWithinPartitions("instant", "month", "label"))
            model = models.boosted_regressor(rounds, depth).fit(train)
            mean = total / n_train
            spread = (month["squares"] - 2 * mean * month["total"]) / month["n"] + mean ** 2
            found.append((month["month"], n_train, month["n"],
                          ev.rmse(model.transform(rows.where(F.col("month") == month["month"]))), sqrt(max(spread, 0.0))))
        n_train, total = n_train + month["n"], total + month["total"]
    rows.unpersist()
    return hours.sparkSession.createDataFrame(
        found, "month string, n_train bigint, n_test bigint, rmse double, rmse_mean double")
