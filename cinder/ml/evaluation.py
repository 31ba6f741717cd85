"""Model evaluation and tuning reports.

Metrics are Spark evaluators or single aggregates over scored rows, so
they run where the rows are; only the resulting numbers reach the driver.
"""

from __future__ import annotations

import math
from typing import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import (BinaryClassificationEvaluator, Evaluator,
                                   MulticlassClassificationEvaluator, RegressionEvaluator)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive_score(col: str = "probability") -> Column:
    """The class-1 entry of a probability or raw-prediction vector."""
    return vector_to_array(F.col(col))[1]


def _stretch_area(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up one stretch of rising scores: its lowest score, its rows of
    either label and its pairs that are in the right order, ties as halves."""
    low, no, yes, pairs = None, 0.0, 0.0, 0.0
    for batch in batches:
        if not batch.num_rows:
            continue
        low = batch["score"][0].as_py() if low is None else low
        here_no, here_yes = (batch[c].to_numpy().astype("float64") for c in ("no", "yes"))
        pairs += float(here_yes @ (no + np.cumsum(here_no) - here_no / 2))
        no, yes = no + float(here_no.sum()), yes + float(here_yes.sum())
    if low is not None:
        yield pa.RecordBatch.from_pydict({"low": [low], "no": [no], "yes": [yes], "pairs": [pairs]})


def auc_roc(scored: DataFrame, label: str = "label", score: str = "rawPrediction") -> float:
    """Exact area under the ROC curve (no score binning): the share of pairs
    of rows with different labels that the score puts in the right order.

    Equal scores are counted together; tasks then sum up stretches of the
    ordered scores, and only those sums reach the driver.
    """
    counts = (scored.select(positive_score(score).alias("score"), (F.col(label) > 0.5).alias("yes"))
              .groupBy("score").agg(F.count_if(~F.col("yes")).alias("no"), F.count_if("yes").alias("yes")))
    stretches = (counts.repartitionByRange("score").sortWithinPartitions("score")
                 .mapInArrow(_stretch_area, "low double, no double, yes double, pairs double"))
    no = yes = pairs = 0.0
    for r in sorted(stretches.collect(), key=lambda r: (math.isnan(r["low"]), r["low"])):
        pairs += r["pairs"] + no * r["yes"]
        no, yes = no + r["no"], yes + r["yes"]
    if no and yes:
        return pairs / (no * yes)
    # With one label the curve runs along an edge, and with no rows along the diagonal.
    return 1.0 if yes else 0.0 if no else 0.5


def auc_pr(scored: DataFrame, label: str = "label", score: str = "rawPrediction") -> float:
    """Exact area under the precision-recall curve by trapezoids."""
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=score,
                                         metricName="areaUnderPR", numBins=0).evaluate(scored)


class RocArea(Evaluator):
    """``auc_roc`` of raw predictions, for tuning."""

    def __init__(self, label: str = "label"):
        super().__init__()
        self.label = label

    def _evaluate(self, dataset: DataFrame) -> float:
        return auc_roc(dataset, self.label)


def roc_evaluator(label: str = "label") -> RocArea:
    return RocArea(label)


def rmse_evaluator(label: str = "label") -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=label, metricName="rmse")


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    return MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction,
                                             metricName="accuracy").evaluate(scored)


def error_counts(scored: DataFrame, label: str = "label",
                 prediction: str = "prediction") -> tuple[int, float]:
    """Number and share of rows whose prediction differs from the label."""
    row = scored.agg(F.count_if(F.col(label) != F.col(prediction)).alias("e"),
                     F.count(F.lit(1)).alias("n")).first()
    return row["e"], (row["e"] / row["n"] if row["n"] else float("nan"))


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    return RegressionEvaluator(labelCol=label, predictionCol=prediction,
                               metricName="rmse").evaluate(scored)


def mae(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    return RegressionEvaluator(labelCol=label, predictionCol=prediction,
                               metricName="mae").evaluate(scored)


def constant_rmse(rows: DataFrame, value: float, label: str = "label") -> float:
    """RMSE of always predicting ``value`` (the baseline a model must beat)."""
    return rows.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.lit(value), 2)))).first()[0]


def best_index(metrics: Sequence[float], larger_is_better: bool = True) -> int:
    """Index of the best grid point; ties go to the first point."""
    best = 0
    for i, m in enumerate(metrics):
        if (m > metrics[best]) if larger_is_better else (m < metrics[best]):
            best = i
    return best


def metric_rows(spark, values: dict[str, float]) -> DataFrame:
    """A (metric, value) table from named numbers."""
    return spark.createDataFrame([(k, float(v)) for k, v in values.items()],
                                 "metric string, value double")


def training_summary(model) -> tuple[float, DataFrame]:
    """ROC area on the training rows and the ROC curve, from a fitted
    binary logistic model's summary."""
    summary = model.summary
    return summary.areaUnderROC, summary.roc


# Chances that a row is drawn at most 0, 1, 2, ... times (Poisson with mean 1).
_DRAWN_AT_MOST = [math.exp(-1) * sum(1 / math.factorial(j) for j in range(k + 1)) for k in range(12)]


def paired_bootstrap(rows: DataFrame, gain: str, key: Sequence[str], resamples: int = 1_000, seed: int = 7,
                     level: float = 0.95) -> DataFrame:
    """``low, high``: the interval of the mean of ``gain`` over resamples.

    How often a resample draws a row follows from a hash of the row's key, so
    one pass makes all resamples at once, whatever the layout of the table.
    Tasks pass on two sums per resample.
    """
    chance = F.pmod(F.xxhash64(*key, "resample", F.lit(seed)), F.lit(2**52)) / float(2**52)
    times = sum(((chance > at_most).cast("int") for at_most in _DRAWN_AT_MOST), F.lit(0))
    means = (rows.select(gain, *key, F.explode(F.sequence(F.lit(1), F.lit(resamples))).alias("resample"))
             .select("resample", gain, times.alias("times")).groupBy("resample")
             .agg(F.try_divide(F.sum(F.col(gain) * F.col("times")), F.sum("times")).alias("mean")))
    tail = (1 - level) / 2
    return means.agg(F.percentile("mean", F.lit(tail)).alias("low"), F.percentile("mean", F.lit(1 - tail)).alias("high"))
