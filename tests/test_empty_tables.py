import os
import tempfile

import pytest

from cinder.plans import census, invoices, movies, stores, topics, tumors, words
from tests.conftest import data_dir

JOBS = [invoices.invoice_average_all, invoices.invoice_stream_average, invoices.invoice_parse,
        topics.topic_archive, topics.archive_to_json, topics.records_to_text,
        movies.movies_with_actor, movies.movies_year_and_actor, movies.collection_catalog,
        tumors.tumor_balanced_subset, tumors.tumor_drop_empty_columns, tumors.tumor_quartiles,
        words.sentiment_leaders, words.line_word_statistics, census.census_missing_counts,
        census.census_describe, stores.store_search_ranked, stores.store_text_index]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="cinder-empty-")
    src = data_dir("sf0.001")
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            spark.read.parquet(f"{src}/{f}").limit(0).coalesce(1).write.parquet(f"{folder}/{f}")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_empty_tables(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    if job is tumors.tumor_drop_empty_columns:
        assert not any(r["dropped"] for r in rows)
    elif job in (census.census_missing_counts, census.census_describe, tumors.tumor_quartiles,
                 movies.collection_catalog):
        assert rows
    else:
        assert rows == []
