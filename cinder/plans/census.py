"""Census income jobs bound to ``census_people``.

Every text value of the raw census file starts with a blank and missing
categories are written as ``?``; income labels may carry a trailing full
stop.  Jobs trim and normalise with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import profile, sampling
from cinder.sources.tables import read_table

CATEGORICAL = ("workclass", "education", "marital_status", "occupation", "relationship",
               "race", "sex", "native_country")
NUMERIC = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week")
# Sampling rates per income class for the stratified sample.
INCOME_FRACTIONS = {"<=50K": 0.1, ">50K": 0.5}


def census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The census-people table."""
    return read_table(spark, sf_dir, "census_people")


def income_class(col: str = "income") -> Column:
    """Income trimmed of blanks and of a trailing full stop."""
    return F.regexp_replace(F.trim(F.col(col)), r"\.$", "")


def census_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every column."""
    return profile.describe(census(spark, sf_dir))


def census_missing_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing values per column, counting '?' categories as missing."""
    counts = profile.null_counts(census(spark, sf_dir), markers=("?",))
    return counts.select("column", "n_missing",
                         F.try_divide(F.col("n_missing"), F.col("n_rows")).alias("share"))


def census_group_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hours and gains per trimmed workclass and sex."""
    df = census(spark, sf_dir)
    return (df.groupBy(F.trim("workclass").alias("workclass"), F.trim("sex").alias("sex"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("hours_per_week").alias("avg_hours"),
                 F.sum("capital_gain").alias("sum_gain"), F.max("capital_gain").alias("max_gain"),
                 F.min("age").alias("min_age")))


def census_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns."""
    return profile.correlations(census(spark, sf_dir), list(NUMERIC))


def census_min_max_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Age, capital gain and weekly hours rescaled to the unit interval."""
    return profile.min_max_scale(census(spark, sf_dir), ["age", "capital_gain", "hours_per_week"])


def census_stratified_sample(spark: SparkSession, sf_dir: str,
                             fractions: dict[str, float] | None = None, seed: int = 42) -> DataFrame:
    """Each row kept with its income class's rate; unlisted classes dropped.

    Identical rows are numbered and every copy has its own draw, so the
    same rows give the same sample in any order and file layout.
    """
    df = census(spark, sf_dir)
    copies = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
              .withColumn("_class", income_class()))
    sample = sampling.keyed_sample_by(copies, "_class", fractions or INCOME_FRACTIONS,
                                      [*df.columns, "_copy"], seed)
    return sample.select("age", "workclass", "education", "hours_per_week", "income")


CENSUS_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c})::BIGINT AS count, "
    + (f"avg({c}) AS mean, stddev_samp({c}) AS stddev, " if c in NUMERIC or c == "age"
       else "NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, ")
    + f"min({c})::VARCHAR AS min, max({c})::VARCHAR AS max FROM census_people"
    for c in ("age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
              "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
              "hours_per_week", "native_country", "income"))

CENSUS_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR trim({c}, ' ') = '?'" if c not in NUMERIC else "")
    + f")::BIGINT AS n_missing, (count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR trim({c}, ' ') = '?'" if c not in NUMERIC else "")
    + ")) / count(*) AS share FROM census_people"
    for c in ("age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
              "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
              "hours_per_week", "native_country", "income"))

CENSUS_GROUP_SUMMARY_SQL = """
SELECT trim(workclass, ' ') AS workclass, trim(sex, ' ') AS sex, count(*)::BIGINT AS n,
       avg(hours_per_week) AS avg_hours, sum(capital_gain)::BIGINT AS sum_gain,
       max(capital_gain) AS max_gain, min(age) AS min_age
FROM census_people GROUP BY 1, 2
"""

CENSUS_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"covar_samp({a}, {b}) / nullif(stddev_samp({a}) * stddev_samp({b}), 0) AS corr "
    f"FROM census_people"
    for i, a in enumerate(NUMERIC) for b in NUMERIC[i + 1:])

CENSUS_MIN_MAX_SCALE_SQL = """
SELECT (age - min(age) OVER ()) / (max(age) OVER () - min(age) OVER ()) AS age_scaled,
       (capital_gain - min(capital_gain) OVER ())
         / (max(capital_gain) OVER () - min(capital_gain) OVER ()) AS capital_gain_scaled,
       (hours_per_week - min(hours_per_week) OVER ())
         / (max(hours_per_week) OVER () - min(hours_per_week) OVER ()) AS hours_per_week_scaled
FROM census_people
"""

