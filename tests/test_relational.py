import math

import pytest
from pyspark.sql import functions as F

from cinder.functions import scalar
from cinder.ml import models
from cinder.operators import relational as rel
from cinder.operators import sampling
from cinder.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

D = "sf0.001"


def t(spark, name, folder=D):
    return read_table(spark, data_dir(folder), name)


@pytest.mark.parametrize("folder", [D, "odd"])
def test_joins_match_sql(spark, folder):
    d = data_dir(folder)
    cust, orders = t(spark, "customer", folder), t(spark, "orders", folder)
    inner = rel.join_on(cust, orders, {"c_custkey": "o_custkey"}).select("c_custkey", "o_orderkey")
    assert_matches_sql(inner, "SELECT c_custkey, o_orderkey FROM customer JOIN orders ON c_custkey = o_custkey", d)
    docs, labels = t(spark, "documents", folder), t(spark, "labels", folder)
    full = rel.join_on(docs.select("doc_id", "lang"), labels.withColumnRenamed("doc_id", "l_id"),
                       {"doc_id": "l_id"}, "full").select("doc_id", "l_id", "quality")
    assert_matches_sql(full, "SELECT d.doc_id, l.doc_id AS l_id, quality FROM documents d "
                             "FULL JOIN labels l ON d.doc_id = l.doc_id", d)
    implicit = rel.join_sql_implicit(spark, t(spark, "nation", folder), t(spark, "region", folder),
                                     "n", "r", "n_regionkey = r_regionkey").select("n_name", "r_name")
    assert_matches_sql(implicit, "SELECT n_name, r_name FROM nation, region WHERE n_regionkey = r_regionkey", d)
    plan = spark.sql("EXPLAIN SELECT n_name, r_name FROM n, r WHERE n_regionkey = r_regionkey").first()[0]
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_aggregates_match_sql(spark):
    d = data_dir(D)
    li = t(spark, "lineitem")
    agg = rel.group_aggregate(li, ["l_returnflag"], {
        "n": F.count(F.lit(1)), "avg_qty": F.avg("l_quantity"), "sum_price": F.sum("l_extendedprice"),
        "max_disc": F.max("l_discount")})
    assert_matches_sql(agg, "SELECT l_returnflag, count(*) AS n, avg(l_quantity) AS avg_qty, "
                            "sum(l_extendedprice) AS sum_price, max(l_discount) AS max_disc "
                            "FROM lineitem GROUP BY 1", d)
    ev = t(spark, "events", "odd")
    distinct = rel.count_distinct_rows(ev, ["user_id", "event_type"])
    assert_matches_sql(distinct, "SELECT count(*) AS n_distinct FROM (SELECT DISTINCT user_id, event_type FROM events)",
                       data_dir("odd"))


def test_filters_sorts_and_top_k(spark):
    d = data_dir(D)
    part = t(spark, "part")
    assert_matches_sql(rel.filter_like(part, "p_name", "%green%").select("p_partkey"),
                       "SELECT p_partkey FROM part WHERE p_name LIKE '%green%'", d)
    assert_matches_sql(rel.filter_regex(part, "p_type", "BRASS$").select("p_partkey"),
                       "SELECT p_partkey FROM part WHERE regexp_matches(p_type, 'BRASS$')", d)
    orders = t(spark, "orders")
    assert_matches_sql(rel.head(orders, 7, [F.desc("o_totalprice"), "o_orderkey"]).select("o_orderkey"),
                       "SELECT o_orderkey FROM orders ORDER BY o_totalprice DESC, o_orderkey LIMIT 7", d)
    assert_matches_sql(rel.tail(orders, 5, ["o_orderkey"]).select("o_orderkey"),
                       "SELECT o_orderkey FROM orders ORDER BY o_orderkey DESC LIMIT 5", d)
    top = rel.top_k(orders, "o_totalprice", 2, per="o_orderstatus", tie_break=["o_orderkey"])
    assert_matches_sql(top.select("o_orderstatus", "o_orderkey", "rank"),
                       "SELECT o_orderstatus, o_orderkey, rank FROM (SELECT *, row_number() OVER "
                       "(PARTITION BY o_orderstatus ORDER BY o_totalprice DESC, o_orderkey) AS rank "
                       "FROM orders) WHERE rank <= 2", d)


def test_keyed_split_is_disjoint_and_repeatable(spark):
    orders = t(spark, "orders", "sf0.01")
    a, b = sampling.keyed_split(orders, [0.7, 0.3], key_cols=["o_orderkey"], seed=5)
    na, nb = a.count(), b.count()
    n = orders.count()
    assert na + nb == n and a.join(b, "o_orderkey").count() == 0
    assert abs(na - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1
    again, _ = sampling.keyed_split(orders.repartition(7), [0.7, 0.3], key_cols=["o_orderkey"], seed=5)
    assert again.count() == na and again.join(a, "o_orderkey").count() == na


def test_scalar_functions(spark):
    df = spark.createDataFrame([(0.0, None), (2.0, 1.0)], "m double, v double")
    rows = df.select(scalar.sigmoid(F.col("m")).alias("p"), scalar.null_indicator(F.col("v")).alias("n"),
                     scalar.threshold_score(scalar.sigmoid(F.col("m"))).alias("c"),
                     scalar.ratio(F.col("m"), F.lit(0.0)).alias("r")).collect()
    assert rows[0]["p"] == 0.5 and rows[0]["n"] == 1 and rows[0]["c"] == 0 and rows[0]["r"] is None
    assert abs(rows[1]["p"] - 1 / (1 + math.exp(-2))) < 1e-12 and rows[1]["c"] == 1


def test_tree_rule_parser():
    text = """DecisionTreeClassificationModel: depth=2, numNodes=5
  If (feature 3 <= 1.5)
   If (feature 0 > 0.5)
    Predict: 1.0
   Else (feature 0 <= 0.5)
    Predict: 0.0
  Else (feature 3 > 1.5)
   Predict: 1.0
"""
    leaves = models.tree_leaves(text)
    assert [p for _, p in leaves] == [1.0, 0.0, 1.0]
    assert leaves[1][0] == [(3, "<=", "1.5"), (0, "<=", "0.5")]
    assert leaves[2][0] == [(3, ">", "1.5")]


def test_cached_releases(spark):
    df = t(spark, "region")
    with rel.cached(df) as c:
        assert c.count() == 5 and c.is_cached
    assert not df.is_cached


def test_salted_join_equals_plain_join(spark):
    # Rows made up for the test: one key holds most of the big side.
    big = spark.createDataFrame([(1 if i % 10 else i, i) for i in range(500)], "k long, v long")
    small = spark.createDataFrame([(1, "hot"), (10, "ten"), (20, "twenty"), (999, "none")], "k long, name string")
    plain = sorted(map(tuple, big.join(small, "k").collect()))
    salted = sorted(map(tuple, rel.salted_join(big, small, "k", salts=8).collect()))
    assert plain == salted
    assert sorted(map(tuple, rel.skew_safe_join(big, small, "k", max_rows=1).collect())) == plain


def test_stream_average_with_salted_users_join(spark):
    from cinder.plans import invoices
    from cinder.streaming.invoices import running_average_by_name, with_mean
    d = data_dir(D)
    records = spark.read.parquet(f"{d}/invoice_feed.parquet")
    users = spark.read.parquet(f"{d}/shoppers.parquet")
    salted = with_mean(running_average_by_name(records, users, broadcast_max_rows=1))
    assert_matches_sql(salted, invoices.INVOICE_STREAM_AVERAGE_SQL, d)


def test_right_join_keeps_unmatched_rows_of_the_right_side(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, l string")
    right = spark.createDataFrame([(2, "x"), (3, "y"), (None, "z")], "r int, v string")
    found = rel.join_on(left, right, {"k": "r"}, "right")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        (2, "b", 2, "x"), (2, "c", 2, "x"), (None, None, 3, "y"), (None, None, None, "z")]))
