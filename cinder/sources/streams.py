"""Stream sources: sockets, dropped files and topics.

Sockets and topics need a listening server or a broker and the Kafka
connector on the cluster's class path; their readers are thin option
builders.  File streams need only a shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def socket_stream(spark: SparkSession, host: str, port: int, timestamps: bool = True) -> DataFrame:
    """One row per received line (``value``), with the arrival time when asked."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", timestamps).load())


def file_stream(spark: SparkSession, folder: str, schema: T.StructType | str, sep: str = ";",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New delimited files of a folder with a declared schema; a file is read
    once, when it appears, so later appends to it are never seen."""
    reader = spark.readStream.schema(schema).option("sep", sep).option("header", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def topic_stream(spark: SparkSession, servers: str, topic: str,
                 starting: str = "latest") -> DataFrame:
    """Subscribe to a topic; ``starting='earliest'`` replays it from the start."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting).load())


def topic_scan(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               ending: str = "latest") -> DataFrame:
    """Bounded read of a topic; pin ``ending`` (JSON offsets per partition)
    so every action sees the same records."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting)
            .option("endingOffsets", ending).load())


def topic_write(df: DataFrame, servers: str, topic: str | None = None) -> None:
    """Batch publish of ``key`` and ``value``; without ``topic`` each row's
    ``topic`` column names its destination."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()
