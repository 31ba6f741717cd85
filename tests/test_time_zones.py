"""Jobs that promise UTC give the same answers in any session time zone."""

import pytest
from pyspark.sql import functions as F

from cinder.operators.profile import correlation, pairwise_profile
from cinder.plans import census, invoices, rentals, topics

from .conftest import data_dir

JOBS = [invoices.invoice_parse, invoices.invoice_parquet_store, invoices.invoice_hourly_top_products,
        invoices.invoice_event_lag, rentals.rental_typed_load, topics.archive_to_json]


@pytest.mark.parametrize("job", JOBS)
def test_answers_do_not_depend_on_the_zone(spark, job):
    found = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = job(spark, data_dir("sf0.001"))
            plain = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
            found.append(sorted(map(repr, df.select(*plain).collect())))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] == found[2]


def test_correlation_and_bins_leave_nulls_out(spark):
    # Made up: b is twice a wherever both are known.
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (4.0, 8.0), (None, 900.0), (-500.0, None)], "a double, b double")
    assert df.agg(correlation("a", "b")).first()[0] == pytest.approx(1.0)
    counts = pairwise_profile(df, ["a", "b"], bins=2).groupBy("col_a", "col_b").agg(F.sum("n").alias("n")).collect()
    assert {(r["col_a"], r["col_b"]): r["n"] for r in counts} == {("a", "a"): 4, ("a", "b"): 3, ("b", "b"): 4}


def test_sample_does_not_depend_on_the_file_layout(spark, scratch_dir):
    table = spark.read.parquet(data_dir("sf0.001") + "/census_people.parquet")
    table.repartition(7, "age").write.parquet(f"{scratch_dir}/census_people.parquet")
    first, second = (sorted(map(tuple, census.census_stratified_sample(spark, d).collect()))
                     for d in (data_dir("sf0.001"), scratch_dir))
    assert first == second and first
