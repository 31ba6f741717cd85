"""Invoice and shopper jobs bound to the ``invoice_feed`` and ``shoppers`` tables.

Each job takes the session and the folder holding the tables.  The SQL
constants state the same results for DuckDB over views named after the
tables; the tests compare both.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import invoices as inv
from cinder.session import run_folder
from cinder.sources.files import catalog_scan, catalog_write, parquet_write_new
from cinder.sources.tables import read_table, stream_table
from cinder.streaming import results, runner
from cinder.streaming.invoices import start_invoice_average, with_mean
from cinder.streaming.relay import start_routed


def _records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "invoice_feed")


def _shoppers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "shoppers")


def invoice_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed invoice rows; valid ones stored as a table, the rest quarantined
    with their raw value.  Returns both tables read back as one.

    One write puts both in folders of their own, ``valid=true`` and
    ``valid=false``, so nothing is cached or parsed twice.
    """
    run = run_folder(spark, "invoice_parse")
    typed_cols = ["partition", "offset", "key_text", "custid", "productid", "qty",
                  "event_time", "broker_time", "valid"]
    parsed = inv.parsed_records(_records(spark, sf_dir)).select(
        *typed_cols, F.when(~F.col("valid"), F.col("value")).alias("raw_value"))
    parsed.write.partitionBy("valid").parquet(run)
    return spark.read.schema(parsed.schema).parquet(run).select(*typed_cols)


def invoice_average_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean quantity per shopper name over all parseable records."""
    return inv.average_by_name(inv.valid_invoices(_records(spark, sf_dir)),
                               _shoppers(spark, sf_dir))


def invoice_average_over_40(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same mean over quantities above 40, as a batch run."""
    return inv.average_by_name(inv.valid_invoices(_records(spark, sf_dir)),
                               _shoppers(spark, sf_dir), min_qty=40).drop("n_records")


def invoice_stream_average(spark: SparkSession, sf_dir: str,
                           checkpoint_dir: str | None = None) -> DataFrame:
    """Running mean quantity above 40 per shopper name, as a stream.

    Captured records are streamed from the table's folder; payloads that do
    not parse go to a quarantine table by a second query on the same source.
    Changed totals are stored batch by batch; the current result is returned.
    Passing the same ``checkpoint_dir`` again resumes after a stop.
    """
    run = checkpoint_dir or run_folder(spark, "invoice_stream_average")
    records = stream_table(spark, sf_dir, "invoice_feed")
    runner.drain(*start_invoice_average(records, _shoppers(spark, sf_dir), run,
                                        f"{run}/checkpoint", min_qty=40))
    return with_mean(results.current_result(spark, f"{run}/result"))


def invoice_customer_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invoiced customer ids matched in full against the shoppers table."""
    return inv.reconcile_customers(inv.valid_invoices(_records(spark, sf_dir)),
                                   _shoppers(spark, sf_dir))


def shopper_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every shopper with its valid record count and quantity total."""
    return inv.activity_by_user(inv.valid_invoices(_records(spark, sf_dir)),
                                _shoppers(spark, sf_dir))


def invoice_distinct_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact number of distinct (customer, product) text pairs in the topic."""
    return inv.distinct_pairs(_records(spark, sf_dir))


def invoice_hourly_top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five products with the largest quantity in each event hour."""
    return inv.top_products_per_hour(
        inv.valid_invoices(_records(spark, sf_dir), require_time=True), k=5)


def invoice_quantity_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, deviation, range and exact quartiles of valid quantities."""
    return inv.quantity_summary(inv.valid_invoices(_records(spark, sf_dir)))


def invoice_quantity_quartiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quartiles of valid quantities per broker hour."""
    return inv.quantity_quartiles_by_hour(inv.valid_invoices(_records(spark, sf_dir)))


def invoice_sql_enrichment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records, quantity and customers per shopper city, through SQL views."""
    return inv.city_enrichment(spark, inv.valid_invoices(_records(spark, sf_dir)),
                               _shoppers(spark, sf_dir))


def invoice_parquet_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid invoices stored in a new Parquet folder and read back.

    The write uses the error-if-exists mode, so a second write to the same
    folder fails and leaves the stored table unchanged.
    """
    path = f"{run_folder(spark, 'invoice_parquet_store')}/invoices"
    rows = inv.valid_invoices(_records(spark, sf_dir), require_time=True,
                              columns=("custid", "productid", "qty", "event_time"))
    parquet_write_new(rows.select("partition", "offset", "custid", "productid", "qty",
                                  "event_time"), path)
    return spark.read.parquet(path)


def shopper_purchase_history(spark: SparkSession, sf_dir: str, database: str | None = None, buckets: int = 64) -> DataFrame:
    """What every shopper bought, from tables saved in the catalog.

    ``invoices`` and ``shoppers`` are saved in the new ``database``, bucketed
    by customer, for this and any later job; ``documents.drop_collection``
    drops them.  By default the database gets a name of its own.
    """
    name = database or f"purchases_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{run_folder(spark, 'purchases')}'")
    columns = ("custid", "productid", "qty", "event_time")
    invoices = inv.valid_invoices(_records(spark, sf_dir), require_time=True, columns=columns)
    catalog_write(invoices.select("partition", "offset", *columns), f"`{name}`.invoices", "custid", buckets)
    catalog_write(_shoppers(spark, sf_dir), f"`{name}`.shoppers", "userid", buckets)
    return inv.purchase_history(catalog_scan(spark, f"`{name}`.invoices"), catalog_scan(spark, f"`{name}`.shoppers"))


def invoice_shopping_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every customer's visits, parted by pauses of half an hour or more."""
    return inv.shopping_visits(inv.valid_invoices(_records(spark, sf_dir), require_time=True,
                                                  columns=("custid", "qty", "event_time")))


def topic_bounded_read(spark: SparkSession, sf_dir: str,
                       starting: dict[int, int] | None = None,
                       ending: dict[int, int] | None = None) -> DataFrame:
    """Distinct records between pinned offsets, key and value decoded as text."""
    return inv.bounded_read(_records(spark, sf_dir), starting, ending)


def invoice_producer_retries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records per topic partition and how many are producer retries."""
    return inv.producer_retries(_records(spark, sf_dir))


def invoice_event_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per broker hour, how far event times trail broker time."""
    return inv.event_lag(inv.valid_invoices(_records(spark, sf_dir), require_time=True))


def topic_route_by_validity(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every record streamed to the topic that its row names, parsed or
    rejected, and read back from there.  A later call with the same
    ``work_dir`` resumes."""
    run = work_dir or run_folder(spark, "topic_route_by_validity")
    routed = inv.route_by_validity(stream_table(spark, sf_dir, "invoice_feed"))
    runner.drain(start_routed(routed, f"{run}/topics", f"{run}/checkpoint"))
    return spark.read.schema(routed.schema).parquet(f"{run}/topics").select(*routed.columns)


def shopper_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shoppers without null fields, one copy of each identical row."""
    return _shoppers(spark, sf_dir).dropna(how="any").dropDuplicates()


def shopper_name_search(spark: SparkSession, sf_dir: str, like: str = "Ka%",
                        regex: str = " $") -> DataFrame:
    """Shoppers whose name matches a wildcard pattern or a regular expression.

    ``$`` in ``regex`` anchors at the very end of the name (not before a
    final line break).
    """
    users = _shoppers(spark, sf_dir)
    anchored = regex[:-1] + r"\z" if regex.endswith("$") and not regex.endswith(r"\$") else regex
    by_like = users.where(F.col("name").like(like)).select(
        F.lit("like").alias("kind"), "userid", "name")
    by_regex = users.where(F.col("name").rlike(anchored)).select(
        F.lit("regex").alias("kind"), "userid", "name")
    return by_like.unionByName(by_regex)


# DuckDB statement of the parsing rules, shared by the oracles below.
PARSED_INVOICES_SQL = """
WITH raw AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM invoice_feed
), split AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN string_split(decode(value), ',') END AS fs
  FROM raw
), fields AS (
  SELECT topic, "partition", "offset", key, value, timezone('UTC', "timestamp") AS broker_time,
         CASE WHEN fs IS NULL THEN -1 ELSE len(fs) END AS n_fields,
         trim(fs[1], ' ') AS custid_text, trim(fs[2], ' ') AS productid,
         trim(fs[3], ' ') AS qty_text, trim(fs[4], ' ') AS time_text
  FROM split
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(custid_text, '[0-9]+') THEN TRY_CAST(custid_text AS BIGINT) END AS custid,
         CASE WHEN regexp_full_match(qty_text, '[+-]?[0-9]+') THEN TRY_CAST(qty_text AS INTEGER) END AS qty,
         try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS event_time
  FROM fields
), parsed AS (
  SELECT *,
         coalesce(value IS NOT NULL AND n_fields >= 4 AND custid IS NOT NULL AND qty IS NOT NULL, false)
           AS has_quantity
  FROM typed
)
"""

INVOICE_PARSE_SQL = PARSED_INVOICES_SQL + """
SELECT "partition", "offset", decode(key) AS key_text, custid, productid, qty, event_time,
       broker_time, has_quantity AND event_time IS NOT NULL AS valid
FROM parsed
"""

INVOICE_AVERAGE_ALL_SQL = PARSED_INVOICES_SQL + """
SELECT s.name AS name, avg(p.qty) AS avg_qty, count(*) AS n_records
FROM parsed p JOIN shoppers s ON p.custid = s.userid
WHERE p.has_quantity
GROUP BY s.name
"""

INVOICE_STREAM_AVERAGE_SQL = PARSED_INVOICES_SQL + """
SELECT s.name AS name, avg(p.qty) AS avg_qty
FROM parsed p JOIN shoppers s ON p.custid = s.userid
WHERE p.has_quantity AND p.qty > 40
GROUP BY s.name
"""

INVOICE_CUSTOMER_RECONCILE_SQL = PARSED_INVOICES_SQL + """
, per_id AS (SELECT custid, count(*) AS n FROM parsed WHERE has_quantity GROUP BY custid)
SELECT coalesce(per_id.custid, s.userid) AS customer_id,
       s.userid IS NOT NULL AS in_shoppers,
       coalesce(per_id.n, 0)::BIGINT AS n_records,
       s.name AS name
FROM per_id FULL OUTER JOIN shoppers s ON per_id.custid = s.userid
"""

SHOPPER_ACTIVITY_SQL = PARSED_INVOICES_SQL + """
, per_id AS (SELECT custid, count(*) AS n, sum(qty)::BIGINT AS total FROM parsed
             WHERE has_quantity GROUP BY custid)
SELECT s.userid AS userid, s.name AS name, coalesce(per_id.n, 0)::BIGINT AS n_records,
       per_id.total AS total_qty
FROM shoppers s LEFT JOIN per_id ON per_id.custid = s.userid
"""

INVOICE_DISTINCT_PAIRS_SQL = """
WITH raw AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM invoice_feed WHERE value IS NOT NULL
), f AS (SELECT string_split(decode(value), ',') AS fs FROM raw)
SELECT count(DISTINCT (trim(fs[1], ' '), trim(fs[2], ' ')))::BIGINT AS n_pairs,
       count(*)::BIGINT AS n_records
FROM f
"""

INVOICE_HOURLY_TOP_PRODUCTS_SQL = PARSED_INVOICES_SQL + """
, totals AS (
  SELECT date_trunc('hour', event_time) AS hour_start, productid, sum(qty)::BIGINT AS total_qty
  FROM parsed WHERE has_quantity AND event_time IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY total_qty DESC, productid ASC)
            AS rank
  FROM totals
)
SELECT hour_start, rank::INTEGER AS rank, productid, total_qty FROM ranked WHERE rank <= 5
"""

INVOICE_QUANTITY_SUMMARY_SQL = PARSED_INVOICES_SQL + """
SELECT count(qty)::BIGINT AS n, avg(qty) AS mean, stddev_samp(qty) AS stddev,
       min(qty) AS min, max(qty) AS max,
       quantile_cont(qty, 0.25) AS q25, quantile_cont(qty, 0.5) AS q50,
       quantile_cont(qty, 0.75) AS q75
FROM parsed WHERE has_quantity
"""

INVOICE_SQL_ENRICHMENT_SQL = PARSED_INVOICES_SQL + """
SELECT s.city AS city, count(*)::BIGINT AS n_records, sum(p.qty)::BIGINT AS total_qty,
       count(DISTINCT s.userid)::BIGINT AS n_customers
FROM parsed p, shoppers s
WHERE p.custid = s.userid AND p.has_quantity
GROUP BY s.city
"""

INVOICE_PARQUET_STORE_SQL = PARSED_INVOICES_SQL + """
SELECT "partition", "offset", custid, productid, qty, event_time
FROM parsed WHERE has_quantity AND event_time IS NOT NULL
"""

TOPIC_BOUNDED_READ_SQL = """
SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(key) AS key,
       decode(value) AS value, timezone('UTC', "timestamp") AS "timestamp"
FROM invoice_feed
"""

TOPIC_ROUTE_BY_VALIDITY_SQL = PARSED_INVOICES_SQL + """
SELECT "partition" AS source_partition, "offset" AS source_offset,
       CASE WHEN has_quantity AND event_time IS NOT NULL THEN 'invoice_parsed'
            ELSE 'invoice_rejected' END AS destination,
       key, value
FROM parsed
"""

SHOPPER_DEDUP_SQL = """
SELECT DISTINCT userid, name, city, signup_date FROM shoppers
WHERE userid IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND signup_date IS NOT NULL
"""

SHOPPER_NAME_SEARCH_SQL = """
SELECT 'like' AS kind, userid, name FROM shoppers WHERE name LIKE 'Ka%'
UNION ALL
SELECT 'regex' AS kind, userid, name FROM shoppers WHERE regexp_matches(name, ' $')
"""

INVOICE_PRODUCER_RETRIES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_feed WHERE value IS NOT NULL
), g AS (
  SELECT topic, "partition", key, value, count(*) AS n FROM r GROUP BY ALL
)
SELECT topic, "partition", sum(n)::BIGINT AS n_records, sum(n - 1)::BIGINT AS n_retries
FROM g GROUP BY topic, "partition"
"""

INVOICE_EVENT_LAG_SQL = PARSED_INVOICES_SQL + """
, v AS (
  SELECT broker_time,
         epoch_us(broker_time) / 1e6 - epoch_us(event_time) / 1e6 AS lag
  FROM parsed WHERE has_quantity AND event_time IS NOT NULL
)
SELECT date_trunc('hour', broker_time) AS hour_start, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE lag > 3600)::BIGINT AS n_late,
       avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM v GROUP BY 1
"""

SHOPPER_PURCHASE_HISTORY_SQL = PARSED_INVOICES_SQL + """, bought AS (
  SELECT custid, productid, min(event_time) AS first_time, max(event_time) AS last_time, sum(qty)::BIGINT AS quantity
  FROM parsed WHERE has_quantity AND event_time IS NOT NULL GROUP BY custid, productid
), totals AS (
  SELECT custid, min(first_time) AS first_purchase, max(last_time) AS last_purchase, count(*)::BIGINT AS n_products
  FROM bought GROUP BY custid
), best AS (
  SELECT DISTINCT ON (custid) custid, productid, quantity FROM bought ORDER BY custid, quantity DESC, productid
)
SELECT userid, name, first_purchase, last_purchase, coalesce(n_products, 0) AS n_products,
       productid AS top_product, quantity AS top_quantity
FROM shoppers LEFT JOIN totals ON userid = totals.custid LEFT JOIN best ON userid = best.custid
"""

INVOICE_SHOPPING_VISITS_SQL = PARSED_INVOICES_SQL + """, timed AS (
  SELECT custid, qty, event_time, event_time - lag(event_time) OVER (PARTITION BY custid ORDER BY event_time) AS pause
  FROM parsed WHERE has_quantity AND event_time IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN pause < INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
            OVER (PARTITION BY custid ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS visit
  FROM timed
)
SELECT custid, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*)::BIGINT AS n_records,
       sum(qty)::BIGINT AS total_qty
FROM numbered GROUP BY custid, visit
"""
