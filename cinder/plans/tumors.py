"""Tumour-measurement jobs bound to ``tumor_measures``.

Thirty non-negative measurements (ten quantities as mean, standard error
and worst value), a diagnosis M or B, and an always-empty trailing column.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import profile, sampling
from cinder.session import run_folder
from cinder.sources.tables import read_table

QUANTITIES = ("radius", "texture", "perimeter", "area", "smoothness", "compactness",
              "concavity", "concave_points", "symmetry", "fractal_dimension")
MEASUREMENTS = tuple(f"{q}_{kind}" for kind in ("mean", "se", "worst") for q in QUANTITIES)


def tumors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tumour-measurements table."""
    return read_table(spark, sf_dir, "tumor_measures")


def measurement_columns(df: DataFrame) -> list[str]:
    """The measurement columns in table order."""
    return [c for c in df.columns if c in MEASUREMENTS]


def tumor_class_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per diagnosis and the ratio of malignant to benign."""
    out = profile.class_balance(tumors(spark, sf_dir), "diagnosis", "M", "B")
    return out.select("diagnosis", "n", F.col("ratio").alias("ratio_m_to_b"))


def tumor_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact quartiles, mean and deviation of every measurement."""
    df = tumors(spark, sf_dir)
    return profile.quartiles(df, measurement_columns(df))


def tumor_standardize(spark: SparkSession, sf_dir: str,
                      cols: Sequence[str] = ("radius_mean", "texture_mean", "area_mean",
                                             "concavity_mean")) -> DataFrame:
    """Four measurements centred and scaled to unit sample deviation."""
    return profile.standardize(tumors(spark, sf_dir), cols, keep=("id",))


def tumor_row_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean of the non-missing worst-value measurements of each row."""
    df = tumors(spark, sf_dir)
    worst = [c for c in df.columns if c.endswith("_worst")]
    n, mean = profile.row_mean(worst)
    return df.select("id", n.alias("n_values"), mean.alias("mean_worst"))


def tumor_drop_empty_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing counts per column; columns with no value at all are dropped
    from a cleaned copy of the table, which is written out.

    The counts are one aggregate row (one entry per column), fetched once
    and reused for both the report and the choice of columns to drop.  A
    table without rows gives no evidence, so nothing is dropped from it.
    """
    df = tumors(spark, sf_dir)
    rows = profile.null_counts(df, nan=True).collect()
    report = [(r["column"], r["n_missing"], r["n_rows"] > 0 and r["n_missing"] == r["n_rows"])
              for r in rows]
    empty = [c for c, _, dropped in report if dropped]
    df.drop(*empty).write.parquet(f"{run_folder(spark, 'tumor_drop_empty_columns')}/cleaned")
    return spark.createDataFrame(report, "column string, n_missing bigint, dropped boolean")


def tumor_train_test_split(spark: SparkSession, sf_dir: str,
                           weights: Sequence[float] = (0.7, 0.3), seed: int = 42) -> DataFrame:
    """Each id's part (0 train, 1 test), decided by id and seed only."""
    df = tumors(spark, sf_dir)
    return df.select("id", sampling.part_of(sampling.unit_hash(["id"], seed), weights).alias("part"))


def tumor_balanced_subset(spark: SparkSession, sf_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` lowest ids of each diagnosis."""
    return sampling.first_n_per_class(tumors(spark, sf_dir), "diagnosis", "id", n).select(
        "id", "diagnosis")


def tumor_shuffled_rows(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    """Every tumour's place in a repeatable random order."""
    return sampling.shuffle_rows(tumors(spark, sf_dir).select("id"), ["id"], seed)


TUMOR_CLASS_BALANCE_SQL = """
SELECT diagnosis, count(*)::BIGINT AS n,
       (SELECT count(*) FILTER (WHERE diagnosis = 'M')
               / nullif(count(*) FILTER (WHERE diagnosis = 'B'), 0) FROM tumor_measures)
         AS ratio_m_to_b
FROM tumor_measures GROUP BY diagnosis
"""

TUMOR_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, avg({c}) AS mean, stddev_samp({c}) AS stddev "
    f"FROM tumor_measures" for c in MEASUREMENTS)

TUMOR_STANDARDIZE_SQL = "SELECT id, " + ", ".join(
    f"coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_samp({c}) OVER (), 0), 0) AS {c}_z"
    for c in ("radius_mean", "texture_mean", "area_mean", "concavity_mean")) + " FROM tumor_measures"

TUMOR_ROW_MEAN_SQL = """
WITH v AS (
  SELECT id, list_filter([radius_worst, texture_worst, perimeter_worst, area_worst,
                          smoothness_worst, compactness_worst, concavity_worst,
                          concave_points_worst, symmetry_worst, fractal_dimension_worst]::DOUBLE[],
                         lambda x: x IS NOT NULL) AS vals
  FROM tumor_measures
)
SELECT id, len(vals)::INTEGER AS n_values,
       CASE WHEN len(vals) > 0 THEN list_sum(vals) / len(vals) END AS mean_worst
FROM v
"""

TUMOR_BALANCED_SUBSET_SQL = """
SELECT id, diagnosis FROM (
  SELECT id, diagnosis, row_number() OVER (PARTITION BY diagnosis ORDER BY id) AS rn
  FROM tumor_measures) WHERE rn <= 100
"""

TUMOR_TRAIN_TEST_SPLIT_SQL = """
SELECT id, CASE WHEN ('0x' || substr(md5(id::VARCHAR || ':42'), 1, 8))::BIGINT / 4294967296.0
                     < 0.7 THEN 0 ELSE 1 END AS part
FROM tumor_measures
"""
