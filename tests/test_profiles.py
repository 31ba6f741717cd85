import math

import numpy as np
import pytest

from cinder.operators import profile
from cinder.plans import census, rentals, tumors
from tests.conftest import data_dir


def test_stratified_sample_within_bound(spark):
    d = data_dir("sf0.01")
    df = census.census(spark, d).withColumn("c", census.income_class())
    totals = {r["c"]: r["count"] for r in df.groupBy("c").count().collect()}
    out = census.census_stratified_sample(spark, d)
    got = {r["c"]: r["count"] for r in out.withColumn("c", census.income_class()).groupBy("c").count().collect()}
    for cls, f in census.INCOME_FRACTIONS.items():
        n = totals.get(cls, 0)
        assert abs(got.get(cls, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    again = census.census_stratified_sample(spark, d)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_drop_empty_columns(spark):
    out = {r["column"]: r["dropped"] for r in tumors.tumor_drop_empty_columns(spark, data_dir("odd")).collect()}
    assert out["_c32"] is True
    assert sum(out.values()) == 1


def test_exact_quantiles_of_ties_nulls_and_single_values(spark):
    # Numbers made up for the test: repeated values, a column of nulls and one single value.
    rows = [(float(i % 7), None, 5.0 if i == 3 else None) for i in range(50)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    got = {r["column"]: list(r["q"]) for r in profile.exact_quantiles(df, ["a", "b", "c"], [0, 0.3, 0.5, 1]).collect()}
    values = [r[0] for r in rows if r[0] is not None]
    assert got.keys() == {"a", "c"} and got["c"] == [5.0] * 4
    assert got["a"] == pytest.approx(np.quantile(values, [0, 0.3, 0.5, 1]).tolist())
