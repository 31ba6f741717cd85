"""Document-collection jobs bound to the ``movie_docs`` table.

Defaults that depend on the data (the most frequent city, actor or name)
are found with one small aggregate, ties broken by the smaller value.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import documents as dc
from cinder.session import run_folder
from cinder.sources.tables import table_path

# Declared layout of a comedy document.
MOVIE_SCHEMA = ("_id string, name string, year int, city string, actors array<string>, "
                "duration double, rating struct<max: double, min: double, comment: string>")


def _docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.schema(MOVIE_SCHEMA).parquet(table_path(sf_dir, "movie_docs"))


def movie_docs_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents read with the declared nested schema, rating flattened."""
    docs = _docs(spark, sf_dir).withColumn(
        "n_actors", F.when(F.col("actors").isNotNull(), F.size("actors")))
    flat = dc.flatten_struct(docs, "rating")
    return flat.select("_id", "name", "year", "city", "actors", "n_actors", "duration",
                       "rating_max", "rating_min", "rating_comment")


def movie_count(spark: SparkSession, sf_dir: str, min_year: int = 2000) -> DataFrame:
    """All documents, and those from ``min_year`` on."""
    return dc.docs_count(_docs(spark, sf_dir), F.col("year") >= min_year)


def movie_find_one(spark: SparkSession, sf_dir: str, city: str | None = None) -> DataFrame:
    """The lowest-id document of a city (by default the most frequent one)."""
    docs = _docs(spark, sf_dir)
    if city is None:
        city = dc.mode_value(docs, "city")
    return dc.docs_find_one(docs, F.col("city") == F.lit(city)).select(
        "_id", "name", "year", "city", "duration")


def _default_actor(docs: DataFrame) -> str | None:
    return dc.mode_value(docs, "actors", per_document=True)


def movies_with_actor(spark: SparkSession, sf_dir: str, actor: str | None = None) -> DataFrame:
    """Documents whose actor list holds the actor (by default the most frequent)."""
    docs = _docs(spark, sf_dir)
    actor = actor if actor is not None else _default_actor(docs)
    return dc.docs_match_element(docs, "actors", actor).select("_id", "name", "year")


def movies_since_year(spark: SparkSession, sf_dir: str, min_year: int = 2000) -> DataFrame:
    """Documents released in or after ``min_year``."""
    return dc.docs_match_range(_docs(spark, sf_dir), "year", min_year).select(
        "_id", "name", "year")


def movies_year_and_actor(spark: SparkSession, sf_dir: str, min_year: int = 2000,
                          actor: str | None = None) -> DataFrame:
    """Documents from ``min_year`` on that feature the actor."""
    docs = _docs(spark, sf_dir)
    actor = actor if actor is not None else _default_actor(docs)
    has_actor = F.array_contains("actors", actor) if actor is not None else F.lit(False)
    return dc.docs_match_all(docs, [F.col("year") >= min_year, has_actor]).select(
        "_id", "name", "year", "actors")


def movies_year_not_equal(spark: SparkSession, sf_dir: str, year: int = 2003) -> DataFrame:
    """Documents whose year differs from ``year``, missing years included."""
    return dc.docs_match_not_equal(_docs(spark, sf_dir), "year", year).select(
        "_id", "name", "year")


NAME_PATTERNS = ("Rock$", "Holiday", "^The .*y$")


def movies_name_pattern(spark: SparkSession, sf_dir: str,
                        patterns: Sequence[str] = NAME_PATTERNS) -> DataFrame:
    """Documents whose name matches each pattern, one row per match."""
    docs = _docs(spark, sf_dir)
    parts = [dc.docs_match_regex(docs, "name", p).select(F.lit(p).alias("pattern"), "_id", "name")
             for p in patterns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def movie_delete_one(spark: SparkSession, sf_dir: str, name: str | None = None) -> DataFrame:
    """The collection without the lowest-id document of the given name,
    written to a new location and read back."""
    docs = _docs(spark, sf_dir)
    name = name if name is not None else dc.mode_value(docs, "name")
    path = f"{run_folder(spark, 'movie_delete_one')}/collection"
    dc.docs_delete_one(docs, F.col("name") == F.lit(name)).write.parquet(path)
    return spark.read.parquet(path).select("_id", "name")


def movie_distinct_year_duration(spark: SparkSession, sf_dir: str,
                                 min_year: int = 2000) -> DataFrame:
    """Distinct (year, duration) pairs of documents from ``min_year`` on."""
    return dc.docs_group_keys(_docs(spark, sf_dir), F.col("year") >= min_year,
                              ["year", "duration"])


def movie_project(spark: SparkSession, sf_dir: str,
                  fields: Sequence[str] = ("name", "duration", "length")) -> DataFrame:
    """The id plus the requested fields the collection has."""
    return dc.docs_project(_docs(spark, sf_dir), fields)


def movie_mean_duration(spark: SparkSession, sf_dir: str, min_year: int = 2000) -> DataFrame:
    """Mean duration overall and from ``min_year`` on."""
    docs = _docs(spark, sf_dir)
    return docs.agg(F.avg("duration").alias("avg_all"),
                    F.avg(F.when(F.col("year") >= min_year, F.col("duration")))
                    .alias("avg_filtered"))


def city_mean_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean duration and document count per city."""
    return dc.docs_group_average(_docs(spark, sf_dir), "city", "duration").select(
        "city", "avg_duration", "n")


def city_duration_stddev(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Population and sample deviation of duration per city."""
    return dc.docs_group_stddev(_docs(spark, sf_dir), "city", "duration")


def longest_movie(spark: SparkSession, sf_dir: str, min_year: int = 2000) -> DataFrame:
    """The longest document from ``min_year`` on, ties to the lowest id."""
    return dc.docs_argmax(_docs(spark, sf_dir), F.col("year") >= min_year, "duration",
                          ["name", "duration"])


def actor_filmography(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per actor the number of documents that list them, their first and last
    year and the mean duration.  Names are compared exactly."""
    listed = _docs(spark, sf_dir).select("year", "duration", F.explode(F.array_distinct("actors")).alias("actor"))
    return listed.where(F.col("actor").isNotNull()).groupBy("actor").agg(
        F.count(F.lit(1)).alias("n_movies"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.avg("duration").alias("avg_duration"))


def movie_rating_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flagged documents, written to a quarantine table and read back."""
    path = f"{run_folder(spark, 'movie_rating_checks')}/quarantine"
    dc.rating_problems(_docs(spark, sf_dir)).write.parquet(path)
    return spark.read.parquet(path)


def movie_insert(spark: SparkSession, docs: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert ``incoming`` into ``docs``; the new collection is written to a
    new location (fixing assigned ids) and rejected ids to their own table."""
    run = run_folder(spark, "movie_insert")
    collection, rejected = dc.docs_insert(spark, docs, incoming)
    rejected.select("_id", "name").write.parquet(f"{run}/rejected")
    collection.write.parquet(f"{run}/collection")
    return spark.read.parquet(f"{run}/collection").select("_id", "name", "origin")


def collection_catalog(spark: SparkSession, sf_dir: str, database: str = "movies",
                       table: str = "comedy") -> DataFrame:
    """Save the collection as ``database.table``, list the database's tables
    with their row counts, then drop the table, and the database if this
    job created it.  Dropping twice is harmless."""
    location = f"{run_folder(spark, 'collection_catalog')}/{database}.db"
    listing, created = dc.collection_catalog(spark, _docs(spark, sf_dir), database, table,
                                             location)
    dc.drop_collection(spark, database, table, drop_database=created)
    dc.drop_collection(spark, database, table, drop_database=created)
    return spark.createDataFrame(listing, "database string, table_name string, n_rows bigint")


MOVIE_DOCS_LOAD_SQL = """
SELECT _id, name, year, city, actors, CAST(len(actors) AS INTEGER) AS n_actors, duration,
       rating.max AS rating_max, rating.min AS rating_min, rating.comment AS rating_comment
FROM movie_docs
"""

MOVIE_COUNT_SQL = """
SELECT count(*)::BIGINT AS n_all, count(*) FILTER (WHERE year >= 2000)::BIGINT AS n_matching
FROM movie_docs
"""

_TOP_CITY = """(SELECT city FROM movie_docs WHERE city IS NOT NULL GROUP BY city
               ORDER BY count(*) DESC, city LIMIT 1)"""
_TOP_ACTOR = """(SELECT a FROM (SELECT DISTINCT _id, unnest(actors) AS a FROM movie_docs)
                WHERE a IS NOT NULL GROUP BY a ORDER BY count(*) DESC, a LIMIT 1)"""
_TOP_NAME = """(SELECT name FROM movie_docs GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)"""

MOVIE_FIND_ONE_SQL = f"""
SELECT _id, name, year, city, duration FROM movie_docs
WHERE city = {_TOP_CITY} ORDER BY _id LIMIT 1
"""

MOVIES_WITH_ACTOR_SQL = f"""
SELECT _id, name, year FROM movie_docs WHERE list_contains(actors, {_TOP_ACTOR})
"""

MOVIES_SINCE_YEAR_SQL = "SELECT _id, name, year FROM movie_docs WHERE year >= 2000"

MOVIES_YEAR_AND_ACTOR_SQL = f"""
SELECT _id, name, year, actors FROM movie_docs
WHERE year >= 2000 AND list_contains(actors, {_TOP_ACTOR})
"""

MOVIES_YEAR_NOT_EQUAL_SQL = """
SELECT _id, name, year FROM movie_docs WHERE year IS DISTINCT FROM 2003
"""

MOVIES_NAME_PATTERN_SQL = """
SELECT 'Rock$' AS pattern, _id, name FROM movie_docs WHERE regexp_matches(name, 'Rock\\z')
UNION ALL
SELECT 'Holiday', _id, name FROM movie_docs WHERE regexp_matches(name, 'Holiday')
UNION ALL
SELECT '^The .*y$', _id, name FROM movie_docs WHERE regexp_matches(name, '^The .*y\\z')
"""

MOVIE_DELETE_ONE_SQL = f"""
SELECT _id, name FROM movie_docs
WHERE _id IS DISTINCT FROM (SELECT min(_id) FROM movie_docs WHERE name = {_TOP_NAME})
"""

MOVIE_DISTINCT_YEAR_DURATION_SQL = """
SELECT DISTINCT year, duration FROM movie_docs WHERE year >= 2000
"""

MOVIE_PROJECT_SQL = "SELECT _id, name, duration FROM movie_docs"

MOVIE_MEAN_DURATION_SQL = """
SELECT avg(duration) AS avg_all, avg(duration) FILTER (WHERE year >= 2000) AS avg_filtered
FROM movie_docs
"""

CITY_MEAN_DURATION_SQL = """
SELECT city, avg(duration) AS avg_duration, count(*)::BIGINT AS n FROM movie_docs GROUP BY city
"""

CITY_DURATION_STDDEV_SQL = """
SELECT city, count(duration)::BIGINT AS n, stddev_pop(duration) AS stddev_pop,
       stddev_samp(duration) AS stddev_samp
FROM movie_docs GROUP BY city
"""

LONGEST_MOVIE_SQL = """
SELECT _id, name, duration FROM movie_docs
WHERE year >= 2000 AND duration IS NOT NULL
ORDER BY duration DESC, _id LIMIT 1
"""

MOVIE_RATING_CHECKS_SQL = """
SELECT * FROM (
  SELECT _id,
         CASE WHEN rating IS NULL THEN 'no_rating'
              WHEN rating.min IS NULL THEN 'no_min'
              WHEN rating.min > rating.max THEN 'min_above_max'
              WHEN rating.min < 0 OR rating.min > 5 OR rating.max < 0 OR rating.max > 5
                THEN 'out_of_range' END AS problem,
         rating.min AS rating_min, rating.max AS rating_max
  FROM movie_docs) WHERE problem IS NOT NULL
"""

COLLECTION_CATALOG_SQL = """
SELECT 'movies' AS database, 'comedy' AS table_name, count(*)::BIGINT AS n_rows FROM movie_docs
"""

ACTOR_FILMOGRAPHY_SQL = """
SELECT actor, count(*)::BIGINT AS n_movies, min(year) AS first_year, max(year) AS last_year,
       avg(duration) AS avg_duration
FROM (SELECT unnest(list_distinct(actors)) AS actor, year, duration FROM movie_docs)
WHERE actor IS NOT NULL GROUP BY actor
"""
