"""Claim-severity jobs bound to ``insurance_claims`` (label: ``loss``).

Over a hundred categorical columns are indexed by one multi-column
indexer in a single pass; levels unseen in training (and missing levels)
map to one extra index instead of failing.  Missing continuous inputs are
filled with their training-row means.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.ml import evaluation as ev
from cinder.ml import features as fe
from cinder.ml import models
from cinder.operators import profile, sampling
from cinder.session import run_folder
from cinder.sources.tables import read_table

SPLIT_SEED = 42


def claims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The insurance-claims table."""
    return read_table(spark, sf_dir, "insurance_claims")


def categorical_columns(df: DataFrame) -> list[str]:
    """The categorical columns, in table order."""
    return [c for c in df.columns if c.startswith("cat")]


def continuous_columns(df: DataFrame) -> list[str]:
    """The continuous columns, in table order."""
    return [c for c in df.columns if c.startswith("cont")]


def level_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """Every level of every column with its count and frequency rank
    (most frequent 0, ties by value); missing values are not levels.  The
    window only sees one row per distinct level, after the counting
    aggregate."""
    counts = profile.value_counts(df, cols).where(F.col("value").isNotNull())
    rank = F.row_number().over(Window.partitionBy("column").orderBy(F.desc("n"), F.asc("value")))
    return counts.withColumn("index", (rank - 1).cast("int"))


def claims_category_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The level mapping, saved as a table for training and scoring."""
    df = claims(spark, sf_dir)
    path = f"{run_folder(spark, 'claims_category_levels')}/levels"
    level_index(df, categorical_columns(df)).write.parquet(path)
    return spark.read.parquet(path)


def _regression(spark: SparkSession, sf_dir: str, weights, estimator, job: str):
    run = run_folder(spark, job)
    df = claims(spark, sf_dir).withColumn("label", F.col("loss"))
    cats, conts = categorical_columns(df), continuous_columns(df)
    train, test = sampling.keyed_split(df, weights, key_cols=["id"], seed=SPLIT_SEED)
    indexer = fe.category_indexer(cats).fit(train)
    filled = [f"{c}__filled" for c in conts]
    imputer = Imputer(inputCols=conts, outputCols=filled, strategy="mean")
    asm = fe.assembler([*fe.ordinal_names(cats), *filled])
    model = Pipeline(stages=[indexer, fe.as_ordinal(cats), imputer, asm, estimator]).fit(train)
    model.write().save(f"{run}/model")
    scored = model.transform(test).select("label", "prediction").persist()
    mean_loss = train.agg(F.avg("label")).first()[0]
    out = {"rmse_test": ev.rmse(scored), "mae_test": ev.mae(scored),
           "rmse_mean_baseline": ev.constant_rmse(scored, mean_loss),
           "n_train": train.count(), "n_test": scored.count()}
    scored.unpersist()
    return out, model.stages[-1]


def claims_boosted_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Boosted regression trees over indexed categories and continuous inputs."""
    metrics, _ = _regression(
        spark, sf_dir, [0.7, 0.3],
        models.boosted_regressor(rounds=50, depth=4, stepSize=0.05),
        "claims_boosted_regression")
    return ev.metric_rows(spark, metrics)


def claims_forest_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A small forest: 4 trees of depth 3, seed 42, on a half split."""
    metrics, forest = _regression(
        spark, sf_dir, [0.5, 0.5],
        models.forest_regressor(trees=4, depth=3, seed=42),
        "claims_forest_regression")
    return ev.metric_rows(spark, {
        "rmse_test": metrics["rmse_test"], "rmse_mean_baseline": metrics["rmse_mean_baseline"],
        "n_trees": forest.getNumTrees, "max_depth": max(t.depth for t in forest.trees),
        "n_test": metrics["n_test"]})


def claims_category_levels_sql(columns: list[str]) -> str:
    """DuckDB statement of the level mapping for the given columns."""
    return " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c} AS value, count(*)::BIGINT AS n, "
        f"(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1)::INTEGER AS \"index\" "
        f"FROM insurance_claims WHERE {c} IS NOT NULL GROUP BY {c}" for c in columns)


CLAIMS_CATEGORY_LEVELS_SQL = claims_category_levels_sql([f"cat{i}" for i in range(1, 117)])
