import contextlib
import io

import pytest

from cinder.plans import census, invoices, movies, stores, tumors, words
from tests.conftest import data_dir

D = "sf0.001"


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [invoices.invoice_average_all, invoices.shopper_activity,
                                 invoices.invoice_hourly_top_products, words.line_word_statistics,
                                 stores.store_search_ranked, movies.movies_since_year,
                                 census.census_group_summary])
def test_no_python_and_no_cartesian_product(spark, job):
    plan = plan_text(job(spark, data_dir(D)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_invoice_scan_reads_only_needed_columns(spark):
    plan = plan_text(invoices.invoice_average_all(spark, data_dir(D)))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in plan
    assert "ReadSchema: struct<userid:bigint,name:string>" in plan
    assert "key:binary" not in plan


def test_filters_reach_the_scan(spark):
    plan = plan_text(movies.movies_since_year(spark, data_dir(D)))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2000)]" in plan
    plan = plan_text(words.line_word_statistics(spark, data_dir(D)))
    assert "ReadSchema: struct<channel:string,line:string>" in plan


def test_top_k_is_not_a_total_sort(spark):
    plan = plan_text(movies.longest_movie(spark, data_dir(D)))
    assert "TakeOrderedAndProject" in plan


def test_search_reads_the_postings_of_its_terms(spark):
    index = stores.build_index(spark, data_dir(D))
    for job in (stores.store_search_any, stores.store_search_ranked):
        assert "In(term, [coffee,java,shop])" in plan_text(job(spark, data_dir(D), index=index))


def test_first_rows_of_a_class_are_cut_before_the_shuffle(spark):
    plan = plan_text(tumors.tumor_balanced_subset(spark, data_dir(D)))
    assert plan.count("WindowGroupLimit") >= 2
