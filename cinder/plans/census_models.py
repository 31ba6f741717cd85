"""Census income models: encoding, tuned logistic regression, scoring, forest.

Rows are split 70/30 by a hash of the whole row, so identical rows land in
the same part and reruns give the same split.  Encoders and scalers are
fitted on training rows only; fitted pipelines are saved under the run
folder and loaded back for scoring.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.ml import evaluation as ev
from cinder.ml import features as fe
from cinder.ml import models
from cinder.operators import sampling
from cinder.plans.census import CATEGORICAL, NUMERIC, census, income_class
from cinder.session import run_folder, shared_folder

# Tried when tuning the income model: regularisation x mixing x iterations (27 points).
TUNING_GRID = {"regParam": (0.01, 0.1, 1.0), "elasticNetParam": (0.0, 0.5, 1.0),
               "maxIter": (1, 5, 10)}
SPLIT_SEED = 42


def labelled(df: DataFrame) -> DataFrame:
    """Trimmed categories and a numeric label: 1 for income above 50K."""
    return fe.trimmed(df, CATEGORICAL).withColumn(
        "label", (income_class() == ">50K").cast("double"))


def split(df: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """70/30 split by a hash of the whole row: identical rows share a part."""
    train, test = sampling.keyed_split(df, [0.7, 0.3], key_cols=list(df.columns), seed=seed)
    return train, test


def prepared(df: DataFrame, seed: int = SPLIT_SEED):
    """Training and test parts with features fitted on the training part."""
    train, test = split(labelled(df), seed)
    feats = fe.fit_features(train, CATEGORICAL, NUMERIC)
    return feats, feats.transform(train), feats.transform(test)


def train_income_model(spark: SparkSession, df: DataFrame, run: str, folds: int = 5,
                       grid: dict | None = None):
    """Tune logistic regression by k-fold cross-validation on ROC area,
    refit the best on all training rows and save the whole pipeline.

    Also writes the weight of every encoded slot.  Returns
    ``(metrics, model_path)``.
    """
    feats, tr, te = prepared(df)
    tr = tr.select("label", "features").persist()
    lr = models.logistic()
    cv, _, _ = models.cross_validate(lr, models.grid(lr, **(grid or TUNING_GRID)), tr, folds=folds)
    best = cv.bestModel
    PipelineModel(stages=[feats, best]).write().save(f"{run}/model")
    layout = fe.encoding_layout(spark, feats.stages[0], CATEGORICAL, NUMERIC)
    weights = spark.createDataFrame(
        [(i, float(w)) for i, w in enumerate(best.coefficients.toArray())],
        "slot int, weight double")
    layout.join(weights, "slot").write.parquet(f"{run}/coefficients")
    te = te.select("label", "features").persist()
    metrics = {
        "auc_test": ev.auc_roc(best.transform(te)),
        "auc_train": ev.auc_roc(best.transform(tr)),
        "n_train": tr.count(), "n_test": te.count(),
        "best_reg": best.getRegParam(), "best_mix": best.getElasticNetParam(),
    }
    tr.unpersist()
    te.unpersist()
    return metrics, f"{run}/model"


def census_income_logistic_tuned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out ROC area, split sizes and the chosen penalty of the tuned income model."""
    run = run_folder(spark, "census_income_logistic_tuned")
    metrics, _ = train_income_model(spark, census(spark, sf_dir), run)
    return ev.metric_rows(spark, metrics)


def score_income(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Raw margin, probability of high income and predicted class per row,
    with the input's text columns as stored."""
    stored = df.withColumn("education_stored", F.col("education"))
    scored = model.transform(fe.trimmed(stored, CATEGORICAL))
    return scored.select(
        "age", F.col("education_stored").alias("education"), "hours_per_week", "income",
        vector_to_array("rawPrediction")[1].alias("margin"),
        vector_to_array("probability")[1].alias("probability"), "prediction")


def input_fingerprint(df: DataFrame) -> str:
    """A key for the contents a table was read from: the paths, sizes and
    modification times of its files, summed up on the executors."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = df.select(file.alias("file")).distinct()
    total = files.agg(F.count(F.lit(1)), F.sum(F.col("file").cast("decimal(38,0)")), F.bit_xor("file")).first()
    return hashlib.sha256(repr(tuple(total)).encode()).hexdigest()[:24]


def saved_income_model(spark: SparkSession, df: DataFrame) -> PipelineModel:
    """The income model saved for these contents, trained and saved first
    when there is none.

    A model is written to a folder of its own and published last, by a small
    table that names it, so a half-written one is never loaded.
    """
    published = f"{shared_folder(spark, 'models/census_income', input_fingerprint(df))}/published"
    try:
        known = spark.read.schema("path string").parquet(published).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    if known:
        return PipelineModel.load(known["path"])
    _, path = train_income_model(spark, df, run_folder(spark, "census_income_model"))
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(published)
    return PipelineModel.load(path)


def census_income_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every census row scored by the saved income model, loaded from disk
    (trained and saved on first use for these input files)."""
    df = census(spark, sf_dir)
    return score_income(saved_income_model(spark, df), df)


def census_feature_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature layout of the fitted encoding plus the indexed label values.

    The fitted encoding is saved for scoring new rows.
    """
    run = run_folder(spark, "census_feature_encoding")
    df = fe.trimmed(census(spark, sf_dir), CATEGORICAL).withColumn("income_class", income_class())
    encoder = fe.fit_encoder(df, CATEGORICAL)
    label = fe.label_indexer("income_class").fit(df)
    PipelineModel(stages=[encoder, label]).write().save(f"{run}/encoding")
    layout = fe.encoding_layout(spark, encoder, CATEGORICAL, NUMERIC)
    labels = spark.createDataFrame([("label", i, v) for i, v in enumerate(label.labels)],
                                   "source string, slot int, category string")
    return layout.unionByName(labels)


def census_fitted_preparation(spark: SparkSession, sf_dir: str, max_categories: int = 5) -> DataFrame:
    """Every slot of the fitted preparation: its source and category, the mean
    and deviation that scaling uses, and whether trees would take it as
    categorical, having at most ``max_categories`` distinct values."""
    df = fe.trimmed(census(spark, sf_dir), CATEGORICAL)
    encoder = fe.fit_encoder(df, CATEGORICAL)
    encoded = fe.assembler([*fe.vector_names(CATEGORICAL), *NUMERIC]).transform(encoder.transform(df))
    found = encoded.select(Summarizer.metrics("mean", "std", "min", "max").summary(F.col("features")).alias("s")).first()["s"]
    distinct = df.agg(*[F.count_distinct(c).alias(c) for c in NUMERIC]).first()
    rows = []
    for r in fe.encoding_layout(spark, encoder, CATEGORICAL, NUMERIC).orderBy("slot").collect():
        slot, source = r["slot"], r["source"]
        # An encoded slot holds zeros and ones.
        n = distinct[source] if source in NUMERIC else 1 + int(found["min"][slot] != found["max"][slot])
        rows.append((slot, source, r["category"], float(found["mean"][slot]), float(found["std"][slot]), n,
                     n <= max_categories))
    return spark.createDataFrame(rows, "slot int, source string, category string, mean double, stddev double, "
                                       "n_values bigint, categorical boolean")


def census_tuning_report(spark: SparkSession, sf_dir: str, folds: int = 5) -> DataFrame:
    """Mean cross-validated ROC area of every point of the 27-point grid."""
    _, tr, _ = prepared(census(spark, sf_dir))
    tr = tr.select("label", "features").persist()
    lr = models.logistic()
    points = models.grid(lr, **TUNING_GRID)
    _, metrics, best = models.cross_validate(lr, points, tr, folds=folds)
    tr.unpersist()
    rows = [(float(p[lr.regParam]), float(p[lr.elasticNetParam]), int(p[lr.maxIter]),
             float(m), i == best) for i, (p, m) in enumerate(zip(points, metrics))]
    return spark.createDataFrame(
        rows, "reg double, mix double, max_iter int, avg_auc double, is_best boolean")


def census_scaled_forest(spark: SparkSession, sf_dir: str, trees: int = 100) -> DataFrame:
    """Encode, standardise and index predictors, then a 100-tree forest."""
    run = run_folder(spark, "census_scaled_forest")
    train, test = split(labelled(census(spark, sf_dir)))
    feats = fe.fit_features(train, CATEGORICAL, NUMERIC, scale=True, max_categories=5)
    tr = feats.transform(train).select("label", "features").persist()
    forest = models.forest_classifier(trees=trees, depth=5).fit(tr)
    PipelineModel(stages=[feats, forest]).write().save(f"{run}/model")
    te = feats.transform(test)
    metrics = {"auc_test": ev.auc_roc(forest.transform(te), score="probability"),
               "n_train": tr.count(), "n_test": te.count(),
               "n_trees": forest.getNumTrees}
    tr.unpersist()
    return ev.metric_rows(spark, metrics)


CENSUS_FITTED_PREPARATION_SQL = f"""
WITH long AS (
  {" UNION ALL ".join(f"SELECT {i} AS k, '{c}' AS source, trim({c}) AS category FROM census_people"
                      for i, c in enumerate(CATEGORICAL))}
), ranked AS (
  SELECT k, source, category, count(*)::DOUBLE AS m, (SELECT count(*) FROM census_people) AS total,
         row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, category) AS r,
         count(*) OVER (PARTITION BY source) AS levels
  FROM long GROUP BY k, source, category
), slots AS (
  SELECT k, r, source, category, m / total AS mean, sqrt(m * (total - m) / total / (total - 1)) AS stddev,
         2 AS n_values
  FROM ranked WHERE r < levels
  {" ".join(f"UNION ALL SELECT {i}, 0, '{c}', NULL, avg({c}), stddev_samp({c}), count(DISTINCT {c}) FROM census_people"
            for i, c in enumerate(NUMERIC, len(CATEGORICAL)))}
)
SELECT (row_number() OVER (ORDER BY k, r) - 1)::INTEGER AS slot, source, category, mean, stddev,
       n_values::BIGINT AS n_values, n_values <= 5 AS categorical
FROM slots
"""
