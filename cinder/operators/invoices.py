"""Invoice jobs over topic records: enrichment, reconciliation, profiles.

Inputs are DataFrames with the topic-record columns ``topic, partition,
offset, key, value, timestamp`` and a users table with ``userid, name,
city``.  Jobs aggregate by customer id before touching the users table,
so a customer holding a large share of all records is summed map-side
and the join only sees one row per customer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinder.functions.invoice import utc_hour, distinct_records, parse_invoices
from cinder.operators.relational import checked_broadcast, join_on

INVALID_TOPIC = "invoice_rejected"
VALID_TOPIC = "invoice_parsed"


def parsed_records(records: DataFrame) -> DataFrame:
    """Every distinct topic position with its parsed invoice columns."""
    parsed = parse_invoices(records).select(
        "topic", "partition", "offset", "key", "value", "key_text", "custid",
        "productid", "qty", "event_time",
        F.col("timestamp").alias("broker_time"), "has_quantity", "valid")
    return distinct_records(parsed)


def valid_invoices(records: DataFrame, require_time: bool = False,
                   columns: tuple[str, ...] = ("custid", "productid", "qty", "event_time",
                                               "broker_time")) -> DataFrame:
    """Distinct records that parse, with only the columns a job needs.

    Parsing and filtering run before the de-duplicating shuffle, which then
    moves a few typed columns instead of raw payloads.
    """
    parsed = parse_invoices(records).withColumn("broker_time", F.col("timestamp"))
    keep = F.col("valid") if require_time else F.col("has_quantity")
    return distinct_records(
        parsed.where(keep).select("topic", "partition", "offset", *columns))


def per_customer(invoices: DataFrame) -> DataFrame:
    """Record count and quantity sum per customer id (map-side combined)."""
    return invoices.groupBy("custid").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("qty").alias("sum_qty"))


def average_by_name(invoices: DataFrame, users: DataFrame,
                    min_qty: int | None = None) -> DataFrame:
    """Mean quantity per user name; namesakes merge, unknown ids vanish.

    ``min_qty`` keeps only quantities strictly above it.
    """
    if min_qty is not None:
        invoices = invoices.where(F.col("qty") > min_qty)
    users = users.select(F.col("userid").alias("custid"), "name")
    joined = per_customer(invoices).join(checked_broadcast(users), "custid")
    return joined.groupBy("name").agg(
        (F.sum("sum_qty") / F.sum("n_records")).alias("avg_qty"),
        F.sum("n_records").alias("n_records"))


def activity_by_user(invoices: DataFrame, users: DataFrame) -> DataFrame:
    """Every user with its record count (0 when none) and quantity total."""
    totals = per_customer(invoices).withColumnRenamed("custid", "userid")
    return (users.select("userid", "name")
            .join(totals, "userid", "left")
            .select("userid", "name",
                    F.coalesce("n_records", F.lit(0)).alias("n_records"),
                    F.col("sum_qty").alias("total_qty")))


def purchase_history(invoices: DataFrame, users: DataFrame) -> DataFrame:
    """First and last purchase, products and the product bought most, of every user.

    Ties go to the first product in order.  Users without purchases have no
    product and nulls.  All steps group by customer, so tables that are
    bucketed by it need no shuffle.
    """
    by_product = invoices.groupBy("custid", "productid").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.sum("qty").alias("quantity"))
    totals = by_product.groupBy("custid").agg(
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"), F.count("productid").alias("n_products"),
        F.min(F.struct((-F.col("quantity")).alias("less"), "productid")).alias("top"))
    return join_on(totals, users, {"custid": "userid"}, "right").select(
        "userid", "name", "first_purchase", "last_purchase", F.coalesce("n_products", F.lit(0)).alias("n_products"),
        F.col("top.productid").alias("top_product"), (-F.col("top.less")).alias("top_quantity"))


def shopping_visits(invoices: DataFrame, pause_seconds: int = 1_800) -> DataFrame:
    """Each customer's records in runs without a pause of ``pause_seconds`` or more.

    Records within one slot of that length are always of one visit, so they
    are summed first: what is put in order holds a row per customer and slot,
    however many records a customer has.
    """
    seconds = F.unix_seconds("event_time")
    slots = invoices.groupBy("custid", F.floor(seconds / pause_seconds).alias("slot")).agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"),
        F.count(F.lit(1)).alias("n_records"), F.sum("qty").alias("total_qty"))
    in_order = Window.partitionBy("custid").orderBy("slot")
    pause = F.unix_seconds("start") - F.unix_seconds(F.lag("end").over(in_order))
    visit = F.sum(F.coalesce((pause >= pause_seconds).cast("int"), F.lit(1))).over(in_order)
    return (slots.withColumn("visit", visit).groupBy("custid", "visit").agg(
        F.min("start").alias("visit_start"), F.max("end").alias("visit_end"),
        F.sum("n_records").alias("n_records"), F.sum("total_qty").alias("total_qty")).drop("visit"))


def reconcile_customers(invoices: DataFrame, users: DataFrame) -> DataFrame:
    """Full outer match of invoiced ids and users: unknown buyers and silent users."""
    counts = per_customer(invoices).select("custid", "n_records")
    known = users.select(F.col("userid").alias("custid"), "name",
                         F.lit(True).alias("in_users"))
    return (counts.join(known, "custid", "full")
            .select(F.col("custid").alias("customer_id"),
                    F.coalesce("in_users", F.lit(False)).alias("in_shoppers"),
                    F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
                    "name"))


def distinct_pairs(records: DataFrame) -> DataFrame:
    """Exact number of distinct (customer text, product text) pairs.

    Pairs holding nulls count: the pair is compared as one struct, in which
    null equals null.
    """
    fields = F.split(F.col("value").cast("string"), ",", -1)
    rows = distinct_records(
        records.where(F.col("value").isNotNull())
        .select("topic", "partition", "offset",
                F.trim(F.get(fields, 0)).alias("custid_text"),
                F.trim(F.get(fields, 1)).alias("productid_text")))
    return rows.agg(
        F.count_distinct(F.struct("custid_text", "productid_text")).alias("n_pairs"),
        F.count(F.lit(1)).alias("n_records"))


def top_products_per_hour(invoices: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the largest quantity in each event hour.

    Quantities are summed per (hour, product) before ranking, so the window
    sorts one row per product and hour rather than every record.
    """
    totals = (invoices.groupBy(utc_hour(F.col("event_time")).alias("hour_start"),
                               "productid")
              .agg(F.sum("qty").alias("total_qty")))
    order = Window.partitionBy("hour_start").orderBy(F.desc("total_qty"), F.asc("productid"))
    return (totals.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("hour_start", "rank", "productid", "total_qty"))


def quantity_summary(invoices: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, range and exact interpolated quartiles."""
    q = F.percentile(F.col("qty"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return invoices.agg(
        F.count("qty").alias("n"), F.avg("qty").alias("mean"),
        F.stddev_samp("qty").alias("stddev"), F.min("qty").alias("min"),
        F.max("qty").alias("max"), q.alias("_q")
    ).select("n", "mean", "stddev", "min", "max",
             F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
             F.col("_q")[2].alias("q75"))


def quantity_quartiles_by_hour(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per broker hour with a bounded sketch per group.

    ``percentile_approx`` keeps a fixed-size summary per group, so memory
    does not grow with the topic; relative rank error is 1/accuracy.
    """
    q = F.percentile_approx("qty", [0.25, 0.5, 0.75], accuracy)
    return (invoices.groupBy(utc_hour(F.col("broker_time")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("hour_start", "n", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))


CITY_ENRICHMENT_SQL = """
SELECT s.city AS city,
       sum(i.n_records) AS n_records,
       sum(i.qty) AS total_qty,
       count(DISTINCT s.userid) AS n_customers
FROM {invoices} i, {shoppers} s
WHERE i.custid = s.userid
GROUP BY s.city
"""


def city_enrichment(spark: SparkSession, invoices: DataFrame, users: DataFrame) -> DataFrame:
    """Quantity per user city through SQL over named views.

    The comma join carries its key equality in ``WHERE``; Catalyst plans
    it as an equi-join, not a Cartesian product.  The invoices view holds
    totals per customer, so a customer with very many records meets the
    join as one row.  The views have unique names and are dropped once the
    query is planned.
    """
    suffix = uuid.uuid4().hex[:12]
    names = {"invoices": f"invoices_{suffix}", "shoppers": f"shoppers_{suffix}"}
    per_customer = invoices.groupBy("custid").agg(F.count(F.lit(1)).alias("n_records"), F.sum("qty").alias("qty"))
    per_customer.createOrReplaceTempView(names["invoices"])
    users.createOrReplaceTempView(names["shoppers"])
    try:
        return spark.sql(CITY_ENRICHMENT_SQL.format(**names))
    finally:
        for name in names.values():
            spark.catalog.dropTempView(name)


def route_by_validity(records: DataFrame) -> DataFrame:
    """Name each record's destination topic in a column of the row."""
    rows = parsed_records(records)
    return rows.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.when(F.col("valid"), F.lit(VALID_TOPIC)).otherwise(F.lit(INVALID_TOPIC))
        .alias("destination"),
        "key", "value")


def producer_retries(records: DataFrame) -> DataFrame:
    """Per topic partition: records, and records repeating the key and value
    of an earlier offset (a producer retry after a lost acknowledgement).

    Counting is per distinct (partition, key, value) text, so no ordering
    of records is needed; tombstones are not counted.
    """
    rows = distinct_records(records.where(F.col("value").isNotNull())
                            .select("topic", "partition", "offset", "key", "value"))
    per_payload = rows.groupBy("topic", "partition", "key", "value").agg(
        F.count(F.lit(1)).alias("n"))
    return per_payload.groupBy("topic", "partition").agg(
        F.sum("n").alias("n_records"), F.sum(F.col("n") - 1).alias("n_retries"))


def event_lag(invoices: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per broker hour: valid records with an event time, how many trail
    broker time by more than ``late_after_seconds``, and the mean and
    largest lag in seconds.  This is the evidence for a watermark delay."""
    lag = F.unix_micros("broker_time") / 1e6 - F.unix_micros("event_time") / 1e6
    return (invoices.where(F.col("event_time").isNotNull())
            .groupBy(utc_hour(F.col("broker_time")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(lag > late_after_seconds).alias("n_late"),
                 F.avg(lag).alias("mean_lag_seconds"), F.max(lag).alias("max_lag_seconds")))


def bounded_read(records: DataFrame, starting: dict[int, int] | None = None,
                 ending: dict[int, int] | None = None) -> DataFrame:
    """Records between pinned offsets per partition, key and value as text.

    ``starting`` offsets are inclusive and ``ending`` offsets exclusive;
    partitions missing from a map are unbounded on that side.  Pinning
    both ends makes the read repeatable whatever arrives later.
    """
    cond = F.lit(True)
    for part, off in (starting or {}).items():
        cond = cond & ((F.col("partition") != part) | (F.col("offset") >= off))
    for part, off in (ending or {}).items():
        cond = cond & ((F.col("partition") != part) | (F.col("offset") < off))
    rows = distinct_records(records.where(cond).select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp"))
    return rows.select("partition", "offset", "key", "value", "timestamp")
