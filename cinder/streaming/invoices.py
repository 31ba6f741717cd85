"""The invoice enrichment stream.

Records arrive from a topic (or a folder of captured records), are parsed
with built-in expressions, joined to the static users table and folded
into a running mean quantity per user name.  The same functions accept a
bounded DataFrame, so the batch debug run and the stream share one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.functions.invoice import parse_invoices
from cinder.operators.relational import BROADCAST_MAX_ROWS, skew_safe_join
from cinder.streaming import results, runner
from cinder.streaming.positions import POSITION, first_at_position


def distinct_stream(records: DataFrame, dedup_delay: str | None = None) -> DataFrame:
    """Collapse re-captured copies of a topic position in a stream.

    By default the positions seen are remembered as intervals, which is exact
    whatever the arrival order.  When the source's disorder is known to be bounded,
    ``dedup_delay`` keeps only positions within that delay of the newest
    broker time seen (copies carry the original's broker time) and purges
    older state; records arriving later than that are dropped, so only use
    it when no record can be that late.  A live topic never repeats a
    position within one query, so its stream needs no de-duplication.
    """
    if dedup_delay is None:
        return first_at_position(records)
    return (records.withWatermark("timestamp", dedup_delay)
            .dropDuplicatesWithinWatermark(POSITION))


def running_average_by_name(records: DataFrame, users: DataFrame, min_qty: int | None = 40,
                            dedup_delay: str | None = None,
                            broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Running sum and count of quantity per user name (streaming or batch).

    Columns: ``name, sum_qty, n_records``; divide for the mean when
    reading the result, so the mean is the exact ratio of integer totals.
    The users table is broadcast when proven small; a larger one is joined
    with salting, so a customer holding a large share of the records is
    spread over several tasks.
    """
    parsed = parse_invoices(records).where("has_quantity")
    if min_qty is not None:
        parsed = parsed.where(F.col("qty") > min_qty)
    slim = parsed.select(*POSITION, "timestamp", "custid", "qty")
    if records.isStreaming:
        slim = distinct_stream(slim, dedup_delay)
    else:
        slim = slim.dropDuplicates(POSITION)
    named = skew_safe_join(slim, users.select(F.col("userid").alias("custid"), "name"), "custid",
                           max_rows=broadcast_max_rows)
    return named.groupBy("name").agg(F.sum("qty").alias("sum_qty"),
                                     F.count(F.lit(1)).alias("n_records"))


def with_mean(totals: DataFrame) -> DataFrame:
    return totals.select("name", (F.col("sum_qty") / F.col("n_records")).alias("avg_qty"))


def invalid_records(records: DataFrame) -> DataFrame:
    """Records whose payload does not parse, with the raw value kept."""
    parsed = parse_invoices(records)
    return parsed.where(~F.col("has_quantity")).select(
        *POSITION, "key", "value", "timestamp")


def start_invoice_average(records: DataFrame, users: DataFrame, out_dir: str, checkpoint_dir: str,
                          min_qty: int | None = 40, trigger: dict | None = None,
                          dedup_delay: str | None = None):
    """Start the enrichment stream and its quarantine on one source.

    Returns the two running queries: the result kept under
    ``{out_dir}/result`` and the unparseable records appended to
    ``{out_dir}/quarantine``.  With a live topic and a processing-time
    trigger they run until stopped; ``results.current_result`` reads the
    current result at any time.
    """
    totals = running_average_by_name(records, users, min_qty=min_qty, dedup_delay=dedup_delay)
    result = results.start_result(totals, ["name"], f"{out_dir}/result", f"{checkpoint_dir}/result",
                                  trigger=trigger)
    quarantine = runner.start_files(invalid_records(records), f"{out_dir}/quarantine",
                                    f"{checkpoint_dir}/quarantine", trigger=trigger)
    return result, quarantine
