"""Streaming word counts: cumulative, windowed, per batch and as a changelog.

Three kinds of count give different answers and are kept apart:

* cumulative counts (complete mode) re-emit the whole table each trigger;
* per-batch counts reset every batch: each micro-batch is counted on its
  own inside ``foreachBatch`` and stored under its batch id, which keeps
  no state at all;
* the changelog (update mode) emits only words whose count changed, as
  keyed records; the latest record per key is the current count.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import words as ops
from cinder.operators.relational import checked_broadcast
from cinder.streaming import runner


def per_batch_writer(out_dir: str, transform: Callable[[DataFrame], DataFrame]):
    """``foreachBatch`` function storing ``transform(batch)`` under the batch id.

    A retried batch overwrites its own folder, so output is written once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def start_per_batch(lines: DataFrame, out_dir: str, checkpoint: str,
                    transform: Callable[[DataFrame], DataFrame],
                    trigger: dict | None = None):
    """Run ``transform`` on every micro-batch of ``lines`` on its own."""
    return (lines.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(per_batch_writer(out_dir, transform)).start())


def merged_interval_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-interval counts stored by micro-batch, merged by summing.

    Each line is in exactly one micro-batch, so when an interval spans two
    micro-batches its partial counts add up to the interval's count.
    """
    stored = runner.all_batches(spark, out_dir)
    return stored.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def changelog_writer(out_dir: str):
    """``foreachBatch`` function writing changed counts as keyed text records."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("word").alias("key"), F.col("count").cast("string").alias("value"))
         .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))
    return write


def start_changelog(counts: DataFrame, out_dir: str, checkpoint: str,
                    trigger: dict | None = None):
    """Emit running counts in update mode as (key, value) records by batch id."""
    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(changelog_writer(out_dir)).start())


def latest_per_key(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest record of every key in a changelog folder."""
    records = runner.all_batches(spark, out_dir)
    return records.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))


def sentiment_transform(lexicon: DataFrame, time_col: str = "arrived", seconds: int = 5):
    """Per micro-batch: word counts per interval joined to the lexicon."""
    def transform(batch: DataFrame) -> DataFrame:
        counts = ops.interval_word_count(batch, time_col, seconds)
        return ops.score_words(counts, lexicon).select(
            "batch_start", "word", "score", "count", "sentiment")
    return transform


def sentence_scores(lexicon: DataFrame):
    """Per micro-batch: every line with the number and the total score of its
    words that the lexicon has.  A word counts with the sum of its distinct scores."""
    scores = checked_broadcast(lexicon.distinct().groupBy("word").agg(F.sum("score").alias("score")))

    def transform(batch: DataFrame) -> DataFrame:
        words = batch.select("line_id", F.explode_outer(F.split("line", " ")).alias("word"))
        return (words.join(scores, "word", "left").groupBy("line_id")
                .agg(F.count("score").alias("n_scored"), F.coalesce(F.sum("score"), F.lit(0.0)).alias("score")))
    return transform


def merged_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    """Scored rows stored by micro-batch, merged per interval, word and score."""
    stored = runner.all_batches(spark, out_dir)
    return (stored.groupBy("batch_start", "word", "score")
            .agg(F.sum("count").alias("count"))
            .withColumn("sentiment", F.col("score") * F.col("count")))
