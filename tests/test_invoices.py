import math

import pytest

from cinder.plans import invoices as plans
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (plans.invoice_parse, plans.INVOICE_PARSE_SQL),
    (plans.invoice_average_all, plans.INVOICE_AVERAGE_ALL_SQL),
    (plans.invoice_average_over_40, plans.INVOICE_STREAM_AVERAGE_SQL),
    (plans.invoice_stream_average, plans.INVOICE_STREAM_AVERAGE_SQL),
    (plans.invoice_customer_reconcile, plans.INVOICE_CUSTOMER_RECONCILE_SQL),
    (plans.shopper_activity, plans.SHOPPER_ACTIVITY_SQL),
    (plans.invoice_distinct_pairs, plans.INVOICE_DISTINCT_PAIRS_SQL),
    (plans.invoice_hourly_top_products, plans.INVOICE_HOURLY_TOP_PRODUCTS_SQL),
    (plans.invoice_quantity_summary, plans.INVOICE_QUANTITY_SUMMARY_SQL),
    (plans.invoice_sql_enrichment, plans.INVOICE_SQL_ENRICHMENT_SQL),
    (plans.invoice_parquet_store, plans.INVOICE_PARQUET_STORE_SQL),
    (plans.topic_bounded_read, plans.TOPIC_BOUNDED_READ_SQL),
    (plans.topic_route_by_validity, plans.TOPIC_ROUTE_BY_VALIDITY_SQL),
    (plans.shopper_dedup, plans.SHOPPER_DEDUP_SQL),
    (plans.shopper_name_search, plans.SHOPPER_NAME_SEARCH_SQL),
    (plans.invoice_producer_retries, plans.INVOICE_PRODUCER_RETRIES_SQL),
    (plans.invoice_event_lag, plans.INVOICE_EVENT_LAG_SQL),
    (plans.shopper_purchase_history, plans.SHOPPER_PURCHASE_HISTORY_SQL),
    (plans.invoice_shopping_visits, plans.INVOICE_SHOPPING_VISITS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_stream_resumes_without_double_counting(spark, scratch_dir):
    d = data_dir("sf0.001")
    src = spark.read.parquet(f"{d}/invoice_feed.parquet")
    feed = f"{scratch_dir}/feed"
    src.where("offset % 3 = 0").write.parquet(f"{feed}/invoice_feed.parquet")
    spark.read.parquet(f"{d}/shoppers.parquet").write.parquet(f"{feed}/shoppers.parquet")
    run = f"{scratch_dir}/run"
    plans.invoice_stream_average(spark, feed, run)
    # More records arrive, including copies of positions already counted.
    src.where("offset % 3 <> 0").write.mode("append").parquet(f"{feed}/invoice_feed.parquet")
    src.where("offset % 3 = 0").limit(50).write.mode("append").parquet(f"{feed}/invoice_feed.parquet")
    final = plans.invoice_stream_average(spark, feed, run)
    assert_matches_sql(final, plans.INVOICE_STREAM_AVERAGE_SQL, d)


def test_approx_quartiles_rank_error(spark):
    from pyspark.sql import functions as F
    d = data_dir("sf0.01")
    approx = {r["hour_start"]: r for r in plans.invoice_quantity_quartiles_approx(spark, d).collect()}
    valid = plans.inv.valid_invoices(plans._records(spark, d)).select(
        F.date_trunc("hour", "broker_time").alias("h"), "qty").collect()
    by_hour = {}
    for r in valid:
        by_hour.setdefault(r["h"], []).append(r["qty"])
    assert set(by_hour) == set(approx)
    for h, values in by_hour.items():
        values.sort()
        n = len(values)
        row = approx[h]
        assert row["n"] == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.ceil(p * n)
            v = row[name]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_stream_with_salted_users_join(spark, scratch_dir):
    from cinder.sources.tables import stream_table
    from cinder.streaming import results, runner
    from cinder.streaming.invoices import running_average_by_name, with_mean
    d = data_dir("sf0.001")
    totals = running_average_by_name(stream_table(spark, d, "invoice_feed"),
                                     spark.read.parquet(f"{d}/shoppers.parquet"), broadcast_max_rows=1)
    runner.drain(results.start_result(totals, ["name"], f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    assert_matches_sql(with_mean(results.current_result(spark, f"{scratch_dir}/out")),
                       plans.INVOICE_STREAM_AVERAGE_SQL, d)


def test_stream_on_a_processing_time_trigger(spark, scratch_dir):
    from cinder.sources.tables import stream_table
    from cinder.streaming import results, runner
    from cinder.streaming.invoices import start_invoice_average, with_mean
    d = data_dir("sf0.001")
    queries = start_invoice_average(stream_table(spark, d, "invoice_feed"),
                                    spark.read.parquet(f"{d}/shoppers.parquet"),
                                    f"{scratch_dir}/out", f"{scratch_dir}/ck",
                                    trigger={"processingTime": "1 second"})
    for q in queries:
        runner.run_to_end(q)
    assert_matches_sql(with_mean(results.current_result(spark, f"{scratch_dir}/out/result")),
                       plans.INVOICE_STREAM_AVERAGE_SQL, d)


def test_saved_tables_join_without_a_shuffle(spark):
    from cinder.operators.documents import drop_collection
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = plans.shopper_purchase_history(spark, data_dir("sf0.001"), "purchases_kept", buckets=6)
        plan = history._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert history.count() == spark.table("purchases_kept.shoppers").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
        for table in ("invoices", "shoppers"):
            drop_collection(spark, "purchases_kept", table, drop_database=table == "shoppers")
