"""Column expressions that turn invoice topic records into typed rows.

A producer writes each invoice as the UTF-8 text
``custid,productid,qty,datetime``.  Parsing is done with built-in
expressions only, so it stays inside whole-stage code generation and
runs the same way on a bounded read and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared payload layout: the first four comma-separated fields, in order,
# with the types they are parsed to (the fourth, datetime, as event_time).
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("custid", T.LongType()),
    T.StructField("productid", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
])
# Integer text: an optional sign followed by digits (leading zeros allowed).
SIGNED_DIGITS = r"^[+-]?[0-9]+$"
# Customer ids: digits only, leading zeros allowed.
UNSIGNED_DIGITS = r"^[0-9]+$"
# Event time format of the payload, read in UTC.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def payload_text(value: Column) -> Column:
    """Binary payload decoded as UTF-8 (null stays null)."""
    return value.cast("string")


def payload_fields(text: Column) -> Column:
    """All comma-separated fields, keeping empty ones."""
    return F.split(text, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (1-based) trimmed of blanks; null when absent."""
    return F.trim(F.get(fields, position - 1))


def integer_or_null(text: Column, pattern: str, to_type: str) -> Column:
    """``text`` as ``to_type`` when it matches ``pattern``; null otherwise,
    including values that overflow the type."""
    return F.when(text.rlike(pattern), text.try_cast(to_type))


def parse_invoices(records: DataFrame, value_col: str = "value",
                   key_col: str = "key") -> DataFrame:
    """Add typed invoice columns to topic records, following ``PAYLOAD_SCHEMA``.

    Added columns: ``key_text``, ``n_fields``, ``custid`` (bigint),
    ``productid`` (string), ``qty`` (int), ``event_time`` (timestamp),
    ``has_quantity`` (the record names a customer and an integer
    quantity) and ``valid`` (it also carries a readable event time).
    Parsing is narrow: no shuffle, no Python.
    """
    text = payload_text(F.col(value_col))
    fields = payload_fields(text)
    with_fields = records.withColumns({
        "key_text": F.col(key_col).cast("string"),
        "_fields": fields,
    })
    f = F.col("_fields")
    custid_text = field(f, 1)
    qty_text = field(f, 3)
    time_text = field(f, 4)
    types = {fld.name: fld.dataType for fld in PAYLOAD_SCHEMA.fields}
    typed = with_fields.withColumns({
        "n_fields": F.size(f),
        "custid": integer_or_null(custid_text, UNSIGNED_DIGITS, types["custid"].simpleString()),
        "productid": field(f, 2).cast(types["productid"]),
        "qty": integer_or_null(qty_text, SIGNED_DIGITS, types["qty"].simpleString()),
        "event_time": F.try_to_timestamp(F.concat(time_text, F.lit("+00:00")),
                                          F.lit(EVENT_TIME_FORMAT + "XXX"))
        .cast(types["event_time"]),
    })
    # Tombstones (null values) fail the first test; any null in the
    # conjunction is turned into false by the coalesce below.
    has_quantity = (F.col(value_col).isNotNull() & (F.col("n_fields") >= 4)
                    & F.col("custid").isNotNull() & F.col("qty").isNotNull())
    return (typed
            .withColumn("has_quantity", F.coalesce(has_quantity, F.lit(False)))
            .withColumn("valid", F.col("has_quantity") & F.col("event_time").isNotNull())
            .drop("_fields"))


def utc_hour(time: Column) -> Column:
    """The start of the UTC hour that holds ``time``, whatever the session's zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def distinct_records(records: DataFrame,
                     position: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per topic position: re-captured copies collapse.

    Copies of a record are identical, so any survivor is correct.  Apply
    after projecting the columns a job needs, so the shuffle carries
    parsed fields rather than raw payloads.
    """
    return records.dropDuplicates(list(position))
