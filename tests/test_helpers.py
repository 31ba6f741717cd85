import math

from pyspark.sql import functions as F

from cinder.functions import scalar
from cinder.ml import evaluation as ev
from cinder.ml import features as fe
from cinder.ml import models
from cinder.operators import profile, sampling
from cinder.operators import relational as rel
from cinder.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

D = "sf0.001"


def test_column_helpers(spark):
    li = read_table(spark, data_dir(D), "lineitem")
    assert rel.select_range(li, "l_quantity", "l_tax").columns == ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    assert rel.select_range(li, 0, 1).columns == ["l_orderkey", "l_partkey"]
    assert "l_returnflag" not in rel.select_by_type(li, "numeric").columns
    assert rel.select_by_type(li, "string").columns == ["l_returnflag", "l_linestatus"]
    cast = rel.cast_columns(li.select("l_returnflag", "l_quantity"), ["l_returnflag", "l_quantity"], "int")
    assert dict(cast.dtypes) == {"l_returnflag": "int", "l_quantity": "int"}
    assert cast.where("l_returnflag IS NOT NULL").count() == 0
    report = {r["column"]: r["type"] for r in rel.schema_report(spark, li).collect()}
    assert report["l_shipdate"] == "timestamp_ntz" and report["l_quantity"] == "double"
    assert rel.drop_columns(li, ["l_tax", "not_there"]).columns == [c for c in li.columns if c != "l_tax"]
    derived = rel.derive_columns(li, {"gross": "l_extendedprice * (1 + l_tax)"})
    assert "gross" in derived.columns
    assert rel.constant_column(li.limit(2), "tag", "x").select("tag").distinct().first()["tag"] == "x"
    assert rel.select_expr(li.limit(1), ["l_quantity * 2 AS q2"]).columns == ["q2"]
    shape = profile.shape(li).first()
    assert shape["n_columns"] == len(li.columns) and shape["n_rows"] == li.count()


def test_group_helpers_match_sql(spark):
    d = data_dir("odd")
    docs = read_table(spark, d, "documents").join(read_table(spark, d, "labels"), "doc_id", "left")
    assert_matches_sql(rel.group_count_non_null(docs, ["lang"], "quality"),
                       "SELECT lang, count(quality) AS n_quality FROM documents LEFT JOIN labels USING (doc_id) GROUP BY lang", d)
    li = read_table(spark, d, "lineitem")
    assert_matches_sql(rel.group_mean(li, ["l_linestatus"], ["l_quantity", "l_discount"]),
                       "SELECT l_linestatus, avg(l_quantity) AS avg_l_quantity, avg(l_discount) AS avg_l_discount FROM lineitem GROUP BY 1", d)
    assert_matches_sql(rel.column_stddev(li, ["l_tax"]), "SELECT stddev_samp(l_tax) AS l_tax FROM lineitem", d)
    assert_matches_sql(rel.global_aggregate(li, {"n": F.count(F.lit(1)), "top": F.max("l_quantity")}),
                       "SELECT count(*) AS n, max(l_quantity) AS top FROM lineitem", d)
    nation = read_table(spark, d, "nation")
    assert rel.drop_duplicates(rel.union_all(nation, nation)).count() == nation.dropDuplicates().count()


def test_keyed_samples(spark):
    orders = read_table(spark, data_dir("sf0.01"), "orders")
    n = orders.count()
    s = sampling.keyed_sample(orders, 0.2, ["o_orderkey"], seed=3)
    k = s.count()
    assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.16) + 1
    assert sorted(r[0] for r in s.select("o_orderkey").collect()) == sorted(
        r[0] for r in sampling.keyed_sample(orders.repartition(5), 0.2, ["o_orderkey"], seed=3).select("o_orderkey").collect())
    by = sampling.keyed_sample_by(orders, "o_orderstatus", {"F": 1.0}, ["o_orderkey"])
    assert by.select("o_orderstatus").distinct().collect()[0][0] == "F"
    assert by.count() == orders.where("o_orderstatus = 'F'").count()


def test_array_and_payload_functions(spark):
    df = spark.createDataFrame([(b"k1", b"1,2,3"), (None, b"x")], "key binary, value binary")
    decoded = scalar.decode_payload(df).collect()
    assert decoded[0]["key"] == "k1" and decoded[1]["key"] is None
    assert scalar.decode_payload(df, keep_key=False).columns == ["value"]
    items = df.select(scalar.array_item(F.split(F.col("value").cast("string"), ","), 2).alias("third")).collect()
    assert [r["third"] for r in items] == ["3", None]
    exploded = df.select(scalar.explode_tokens(F.split(F.col("value").cast("string"), ",")).alias("t"))
    assert exploded.count() == 4


def test_model_inspection(spark):
    # Rows made up for the test: the label follows x.
    rows = [(float(i % 7), "a" if i % 3 else "b", 1.0 if i % 7 > 3 else 0.0) for i in range(200)]
    df = spark.createDataFrame(rows, "x double, c string, label double")
    feats = fe.fit_features(df, ["c"], ["x"])
    lr = models.logistic(max_iter=20).fit(feats.transform(df))
    auc, roc = ev.training_summary(lr)
    assert auc > 0.9 and roc.count() > 0
    info = models.describe_model(lr)
    assert info["maxIter"] == 20
    out, learned = models.inspect_pipeline(feats, df, 1)
    assert learned[0]["stage"] == "PipelineModel" or "labelsArray" in learned[0]
    tree = models.decision_tree(depth=2).fit(feats.transform(df))
    assert "rules" in models.describe_model(tree)
    leaves = models.tree_leaves(tree.toDebugString)
    assert 1 <= len(leaves) <= 4


def test_basic_table_operations(spark):
    from cinder.functions.text import split_text
    from cinder.sources import files
    d = data_dir(D)
    nation = read_table(spark, d, "nation")
    assert rel.select_columns(nation, ["n_name"]).columns == ["n_name"]
    assert rel.rename_columns(nation, {"n_name": "name"}).columns[1] == "name"
    assert rel.filter_rows(nation, "n_regionkey = 1").count() == nation.where("n_regionkey = 1").count()
    assert [r[0] for r in rel.sort_rows(nation, ["n_name"]).select("n_name").limit(2).collect()] == sorted(
        r[0] for r in nation.select("n_name").collect())[:2]
    assert rel.distinct_values(nation, ["n_regionkey"]).count() == 5
    out = rel.sql_query(spark, "SELECT count(*) AS n FROM nations WHERE n_regionkey = 0", nations=nation)
    assert out.first()["n"] == nation.where("n_regionkey = 0").count()
    people = files.from_records(spark, [("a", 1), (None, 2), ("a", 1)], "name string, age long")
    assert rel.drop_null_rows(people).count() == 2
    assert files.range_table(spark, 4).count() == 4
    preds = spark.createDataFrame([(1, 1.0), (2, 0.0)], "k long, prediction double")
    labels = spark.createDataFrame([(2, 0.0), (1, 1.0)], "k long, label double")
    assert all(r["prediction"] == r["label"] for r in rel.align_predictions(labels, preds, "k").collect())
    parts = spark.createDataFrame([("a.b.c",)], "s string").select(split_text(F.col("s"), ".").alias("p")).first()["p"]
    assert parts == ["a", "b", "c"]


def test_catalog_scan(spark):
    from cinder.sources import files
    spark.range(3).createOrReplaceTempView("three_rows")
    assert files.catalog_scan(spark, "three_rows").count() == 3


def test_file_stream_reads_new_files_once(spark, scratch_dir):
    from cinder.sources.streams import file_stream
    from cinder.streaming import runner
    folder = f"{scratch_dir}/drop"
    import os
    os.makedirs(folder)
    # Lines made up for the test.
    with open(f"{folder}/one.txt", "w") as fh:
        fh.write("Ann;41\nBob;39\n")
    stream = file_stream(spark, folder, "name string, age int", sep=";")
    q = runner.start_sink(stream, "memory", "append", f"{scratch_dir}/ck", query_name="people_mem")
    runner.drain(q)
    rows = sorted((r["name"], r["age"]) for r in spark.sql("SELECT * FROM people_mem").collect())
    assert rows == [("Ann", 41), ("Bob", 39)]


def test_positive_score_and_unfitted_stages(spark):
    rows = [(float(i % 5), "a" if i % 2 else "b", 1.0 if i % 5 > 2 else 0.0) for i in range(100)]
    df = spark.createDataFrame(rows, "x double, c string, label double")
    model = fe.planned_stages(["c"], ["x"]).fit(df)
    lr = models.logistic(max_iter=10).fit(model.transform(df))
    scored = lr.transform(model.transform(df)).select(ev.positive_score().alias("p")).collect()
    assert all(0.0 <= r["p"] <= 1.0 for r in scored)
