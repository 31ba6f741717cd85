import pytest

from cinder.plans import movies, stores
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (movies.movie_docs_load, movies.MOVIE_DOCS_LOAD_SQL),
    (movies.movie_count, movies.MOVIE_COUNT_SQL),
    (movies.movie_find_one, movies.MOVIE_FIND_ONE_SQL),
    (movies.movies_with_actor, movies.MOVIES_WITH_ACTOR_SQL),
    (movies.movies_since_year, movies.MOVIES_SINCE_YEAR_SQL),
    (movies.movies_year_and_actor, movies.MOVIES_YEAR_AND_ACTOR_SQL),
    (movies.movies_year_not_equal, movies.MOVIES_YEAR_NOT_EQUAL_SQL),
    (movies.movies_name_pattern, movies.MOVIES_NAME_PATTERN_SQL),
    (movies.movie_delete_one, movies.MOVIE_DELETE_ONE_SQL),
    (movies.movie_distinct_year_duration, movies.MOVIE_DISTINCT_YEAR_DURATION_SQL),
    (movies.movie_project, movies.MOVIE_PROJECT_SQL),
    (movies.movie_mean_duration, movies.MOVIE_MEAN_DURATION_SQL),
    (movies.city_mean_duration, movies.CITY_MEAN_DURATION_SQL),
    (movies.city_duration_stddev, movies.CITY_DURATION_STDDEV_SQL),
    (movies.longest_movie, movies.LONGEST_MOVIE_SQL),
    (movies.movie_rating_checks, movies.MOVIE_RATING_CHECKS_SQL),
    (movies.collection_catalog, movies.COLLECTION_CATALOG_SQL),
    (stores.store_text_index, stores.STORE_TEXT_INDEX_SQL),
    (stores.store_search_any, stores.STORE_SEARCH_ANY_SQL),
    (stores.store_search_phrase, stores.STORE_SEARCH_PHRASE_SQL),
    (stores.store_search_ranked, stores.STORE_SEARCH_RANKED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_catalog_is_dropped(spark):
    movies.collection_catalog(spark, data_dir("sf0.001"))
    assert "movies" not in [d.name for d in spark.catalog.listDatabases()]


def test_movie_delete_one_removes_exactly_one(spark):
    d = data_dir("odd")
    before = spark.read.parquet(f"{d}/movie_docs.parquet").count()
    assert movies.movie_delete_one(spark, d).count() == before - 1


def test_catalog_ignores_temporary_views(spark):
    spark.range(3).createOrReplaceTempView("scratch_view")
    out = movies.collection_catalog(spark, data_dir("sf0.001")).collect()
    assert [(r["database"], r["table_name"]) for r in out] == [("movies", "comedy")]


def test_catalog_keeps_a_database_it_did_not_create(spark, scratch_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS keepme LOCATION '{scratch_dir}/keepme.db'")
    spark.range(2).write.saveAsTable("keepme.other")
    out = movies.collection_catalog(spark, data_dir("sf0.001"), database="keepme").collect()
    assert sorted(r["table_name"] for r in out) == ["comedy", "other"]
    assert [t.name for t in spark.catalog.listTables("keepme") if not t.isTemporary] == ["other"]
    spark.sql("DROP TABLE keepme.other")
    spark.sql("DROP DATABASE keepme")
