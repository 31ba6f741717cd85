"""Hourly bike-rental jobs bound to ``rental_hours`` (label: ``cnt``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.ml import features
from cinder.operators import profile, sampling
from cinder.session import run_folder
from cinder.sources.tables import read_table

# Feature slots of the demand model, in assembly order.
SLOTS = ("season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit",
         "temp", "atemp", "hum", "windspeed")
# Columns that leak the label (casual + registered = cnt) or identify rows.
LEAKING = ("instant", "station", "dteday", "casual", "registered")
DATE_FORMAT = "yyyy-MM-dd"


def rentals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The hourly-rentals table."""
    return read_table(spark, sf_dir, "rental_hours")


def rental_hourly_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean rentals and temperature per hour on working and other days."""
    return rentals(spark, sf_dir).groupBy("hr", "workingday").agg(
        F.count(F.lit(1)).alias("n"), F.avg("cnt").alias("avg_cnt"),
        F.avg("casual").alias("avg_casual"), F.avg("registered").alias("avg_registered"),
        F.avg("temp").alias("avg_temp"))


def rental_null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nulls per column, with the table's row and column counts."""
    df = rentals(spark, sf_dir)
    return (profile.null_counts(df)
            .select("column", F.col("n_missing").alias("n_null"), "n_rows",
                    F.lit(len(df.columns)).alias("n_columns")))


def typed_rentals(df: DataFrame) -> DataFrame:
    """Dates parsed by the declared format, measures as doubles, derived columns."""
    numeric = [c for c in df.columns if c not in ("instant", "station", "dteday")]
    day = F.try_to_date(F.col("dteday"), DATE_FORMAT)
    typed = df.select("instant", "station", day.alias("day"),
                      *[F.col(c).cast("double").alias(c) for c in numeric])
    return typed.withColumns({
        "hour_start": F.timestamp_seconds(F.unix_date("day") * 86400 + F.col("hr").cast("bigint") * 3600),
        "is_weekend": F.col("weekday").isin(0.0, 6.0),
        "casual_share": F.try_divide(F.col("casual"), F.col("cnt")),
    })


def rental_typed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed rentals written as a table and read back."""
    path = f"{run_folder(spark, 'rental_typed_load')}/typed"
    typed_rentals(rentals(spark, sf_dir)).write.parquet(path)
    return spark.read.parquet(path).select(
        "instant", "station", "day", "hour_start", "hr", "temp", "hum", "cnt", "is_weekend",
        "casual_share")


def rental_slot_categories(spark: SparkSession, sf_dir: str, max_categories: int = 4) -> DataFrame:
    """Which assembled slots are categorical, with each one's value map."""
    df = rentals(spark, sf_dir).where(F.col("hum").isNotNull())
    return features.slot_categories(spark, df, SLOTS, max_categories)


def rental_row_sample(spark: SparkSession, sf_dir: str, fraction: float = 0.6, seed: int = 42) -> DataFrame:
    """A random sample of the rentals with their numeric columns.  A row's
    fate depends on its ``instant`` and the seed alone."""
    df = rentals(spark, sf_dir)
    numeric = [name for name, kind in df.dtypes if kind in ("int", "double")]
    return sampling.keyed_sample(df, fraction, ["instant"], seed).select("instant", *numeric)


def rental_missing_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs of hours without a row, between the first and last hour of each station.

    Rows without a readable day or an hour of 0 to 23 are ignored.  Hours are
    made distinct first, so a station's window holds at most its calendar.
    """
    day = F.when(F.col("dteday").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(F.col("dteday"), DATE_FORMAT))
    present = (rentals(spark, sf_dir).where(F.col("hr").between(0, 23) & F.col("station").isNotNull())
               .select("station", (F.unix_date(day).cast("bigint") * 24 + F.col("hr")).alias("hour"))
               .dropna().distinct())
    before = F.lag("hour").over(Window.partitionBy("station").orderBy("hour"))
    return (present.withColumn("before", before).where(F.col("hour") > F.col("before") + 1)
            .select("station", F.timestamp_seconds((F.col("before") + 1) * 3600).alias("gap_start"),
                    F.timestamp_seconds((F.col("hour") - 1) * 3600).alias("gap_end"),
                    (F.col("hour") - F.col("before") - 1).alias("n_hours")))


RENTAL_MISSING_HOURS_SQL = """
WITH present AS (
  SELECT DISTINCT station, try_strptime(dteday, '%Y-%m-%d') + hr * INTERVAL 1 HOUR AS h
  FROM rental_hours WHERE hr BETWEEN 0 AND 23 AND try_strptime(dteday, '%Y-%m-%d') IS NOT NULL
), steps AS (
  SELECT station, h, lag(h) OVER (PARTITION BY station ORDER BY h) AS before FROM present
)
SELECT station, before + INTERVAL 1 HOUR AS gap_start, h - INTERVAL 1 HOUR AS gap_end,
       (date_diff('hour', before, h) - 1)::BIGINT AS n_hours
FROM steps WHERE h > before + INTERVAL 1 HOUR
"""

RENTAL_HOURLY_PROFILE_SQL = """
SELECT hr, workingday, count(*)::BIGINT AS n, avg(cnt) AS avg_cnt, avg(casual) AS avg_casual,
       avg(registered) AS avg_registered, avg(temp) AS avg_temp
FROM rental_hours GROUP BY hr, workingday
"""

_RENTAL_COLUMNS = ("instant", "station", "dteday", "season", "yr", "mnth", "hr", "holiday",
                   "weekday", "workingday", "weathersit", "temp", "atemp", "hum", "windspeed",
                   "casual", "registered", "cnt")

RENTAL_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, "
    f"count(*)::BIGINT AS n_rows, 18 AS n_columns FROM rental_hours" for c in _RENTAL_COLUMNS)

RENTAL_TYPED_LOAD_SQL = """
SELECT instant, station, try_strptime(dteday, '%Y-%m-%d')::DATE AS day,
       try_strptime(dteday, '%Y-%m-%d') + hr * INTERVAL 1 HOUR AS hour_start,
       hr::DOUBLE AS hr, temp::DOUBLE AS temp, hum::DOUBLE AS hum, cnt::DOUBLE AS cnt,
       weekday IN (0, 6) AS is_weekend,
       CASE WHEN cnt <> 0 THEN casual::DOUBLE / cnt END AS casual_share
FROM rental_hours
"""

RENTAL_SLOT_CATEGORIES_SQL = " UNION ALL ".join(
    f"""SELECT slot, "column", value, "index" FROM (
      SELECT {i} AS slot, '{c}' AS "column", v AS value,
             (row_number() OVER (ORDER BY v <> 0, v) - 1)::INTEGER AS "index",
             count(*) OVER () AS k
      FROM (SELECT DISTINCT {c}::DOUBLE AS v FROM rental_hours WHERE hum IS NOT NULL))
    WHERE k <= 4"""
    for i, c in enumerate(SLOTS))

RENTAL_ROW_SAMPLE_SQL = """
SELECT instant, station, season, yr, mnth, hr, holiday, weekday, workingday, weathersit,
       temp, atemp, hum, windspeed, casual, registered, cnt
FROM rental_hours
WHERE ('0x' || substr(md5(instant::VARCHAR || ':42'), 1, 8))::BIGINT / 4294967296.0 < 0.6
"""
