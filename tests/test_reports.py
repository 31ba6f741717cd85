"""Reports compared with SQL, or with what must hold for them."""

import pytest

from cinder.plans import census_models, movies, rentals, words
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("job, sql", [
    (movies.actor_filmography, movies.ACTOR_FILMOGRAPHY_SQL),
    (words.lexicon_usage, words.LEXICON_USAGE_SQL),
    (rentals.rental_missing_hours, rentals.RENTAL_MISSING_HOURS_SQL),
    (rentals.rental_row_sample, rentals.RENTAL_ROW_SAMPLE_SQL),
    (census_models.census_fitted_preparation, census_models.CENSUS_FITTED_PREPARATION_SQL)])
def test_matches_sql(spark, job, sql):
    assert_matches_sql(job(spark, data_dir("sf0.01")), sql, data_dir("sf0.01"))


def test_another_seed_gives_another_sample(spark):
    first, second = ({r[0] for r in rentals.rental_row_sample(spark, data_dir("sf0.01"), seed=s).select("instant").collect()}
                     for s in (1, 2))
    assert first != second
