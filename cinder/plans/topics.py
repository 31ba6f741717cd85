"""Topic relay, archive and text-export jobs bound to ``invoice_feed``.

The captured records are streamed from the table's folder as a topic
would be read from its earliest offset; every sink is an exactly-once
file sink, so a stop and restart from the checkpoint neither loses nor
repeats a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.session import run_folder
from cinder.sources.files import avro_scan, json_line
from cinder.sources.lines import read_text
from cinder.sources.tables import stream_table
from cinder.streaming import relay, runner


def topic_relay(spark: SparkSession, sf_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Copy every distinct record's key and value to a sink topic; returns
    the sink's content with each record's source position."""
    run = checkpoint_dir or run_folder(spark, "topic_relay")
    records = stream_table(spark, sf_dir, "invoice_feed")
    runner.drain(relay.start_relay(records, f"{run}/sink", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/sink")


def build_archive(spark: SparkSession, sf_dir: str, checkpoint_dir: str | None = None) -> str:
    """Stream the topic into an Avro archive; returns the archive's path."""
    run = checkpoint_dir or run_folder(spark, "topic_archive")
    records = stream_table(spark, sf_dir, "invoice_feed")
    runner.drain(relay.start_archive(records, f"{run}/archive", f"{run}/checkpoint"))
    return f"{run}/archive"


def topic_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Offset-range manifest per topic and partition of the written archive."""
    return relay.archive_manifest(avro_scan(spark, build_archive(spark, sf_dir),
                                            relay.ARCHIVE_SCHEMA))


def archive_to_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archived records read back and rendered as JSON lines (null fields
    omitted, broker time as ISO-8601 UTC text)."""
    archive = avro_scan(spark, build_archive(spark, sf_dir), relay.ARCHIVE_SCHEMA)
    fields = ("topic", "partition", "offset", "key", "value", "timestamp")
    return archive.select("partition", "offset", json_line(fields).alias("json"))


def records_to_text(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Values written as lines of text files, read back with their source
    positions.  A later call with the same ``work_dir`` resumes and writes no
    record twice."""
    run = work_dir or run_folder(spark, "records_to_text")
    records = stream_table(spark, sf_dir, "invoice_feed")
    runner.drain(relay.start_text_sink(records, f"{run}/text", f"{run}/checkpoint"))
    return read_text(spark, f"{run}/text", "line")


TOPIC_RELAY_SQL = """
SELECT DISTINCT ON ("partition", "offset") "partition" AS source_partition,
       "offset" AS source_offset, key, value
FROM invoice_feed
"""

TOPIC_ARCHIVE_SQL = """
SELECT topic, "partition", min("offset") AS start_offset, max("offset") AS end_offset,
       count(DISTINCT "offset")::BIGINT AS n_records
FROM invoice_feed GROUP BY topic, "partition"
"""

RECORDS_TO_TEXT_SQL = """
SELECT DISTINCT ON ("partition", "offset") "partition" AS source_partition,
       "offset" AS source_offset, decode(value) AS line
FROM invoice_feed WHERE value IS NOT NULL
"""
