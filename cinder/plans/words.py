"""Word-count and sentiment jobs bound to ``feed_lines`` and ``sentiment_lexicon``.

``feed_lines`` holds lines as received by socket, file or topic jobs, with
the receiver's stamp ``arrived`` and the client's stamp ``sent``.  The
streaming jobs read the table's folder as a file stream, so a restart
resumes from the checkpoint and new files become new micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import words as ops
from cinder.session import run_folder
from cinder.sources.files import lexicon_scan
from cinder.sources.tables import read_table, stream_table
from cinder.streaming import results, runner
from cinder.streaming import words as sw


def _lines(spark: SparkSession, sf_dir: str, channel: str, stream: bool) -> DataFrame:
    src = stream_table(spark, sf_dir, "feed_lines") if stream else read_table(spark, sf_dir, "feed_lines")
    return src.where(F.col("channel") == channel)


def _complete(spark: SparkSession, job: str, agg: DataFrame, work_dir: str | None) -> DataFrame:
    """The complete result of a running count.  ``work_dir`` keeps state and
    results: a later call with the same folder goes on where this one stopped."""
    run = work_dir or run_folder(spark, job)
    keys = [c for c in agg.columns if c != "count"]
    runner.drain(results.start_result(agg, keys, f"{run}/result", f"{run}/checkpoint"))
    return results.current_result(spark, f"{run}/result")


def running_word_count(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cumulative counts of socket-channel words, complete table each trigger."""
    counts = ops.word_count(_lines(spark, sf_dir, "socket", stream=True))
    return _complete(spark, "running_word_count", counts, work_dir).select("word", "count")


def tumbling_word_count(spark: SparkSession, sf_dir: str, size: str = "10 seconds",
                        work_dir: str | None = None) -> DataFrame:
    """Socket-channel word counts in non-overlapping windows of arrival time."""
    counts = ops.windowed_word_count(_lines(spark, sf_dir, "socket", stream=True), "arrived", size)
    return _complete(spark, "tumbling_word_count", counts, work_dir)


def sliding_word_count(spark: SparkSession, sf_dir: str, size: str = "10 seconds",
                       slide: str = "5 seconds", work_dir: str | None = None) -> DataFrame:
    """Socket-channel word counts in overlapping windows of arrival time."""
    counts = ops.windowed_word_count(_lines(spark, sf_dir, "socket", stream=True), "arrived",
                                     size, slide)
    return _complete(spark, "sliding_word_count", counts, work_dir)


def late_aware_word_count(spark: SparkSession, sf_dir: str, size: str = "10 seconds",
                          slide: str = "5 seconds", delay: str = "1 minute",
                          work_dir: str | None = None) -> DataFrame:
    """Sliding counts on the client send time; lines arriving more than
    ``delay`` behind the newest send time seen are dropped, and windows
    older than that leave the state store.  A later call with the same
    ``work_dir`` counts only the lines that came since."""
    lines = _lines(spark, sf_dir, "socket", stream=True).withWatermark("sent", delay)
    counts = ops.windowed_word_count(lines, "sent", size, slide)
    run = work_dir or run_folder(spark, "late_aware_word_count")
    q = (counts.writeStream.outputMode("update")
         .option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True)
         .foreachBatch(runner.write_batches(f"{run}/result")).start())
    runner.drain(q)
    stored = runner.all_batches(spark, f"{run}/result")
    return (stored.groupBy("window_start", "window_end", "word")
            .agg(F.max_by("count", "batch_id").alias("count")))


def word_count_per_batch(spark: SparkSession, sf_dir: str, seconds: int = 5) -> DataFrame:
    """Counts reset every five-second batch of arrival time (word-count topic).

    The query triggers every ``seconds``; each micro-batch is counted on its
    own and stored under its batch id.
    """
    run = run_folder(spark, "word_count_per_batch")
    lines = _lines(spark, sf_dir, "wordcount", stream=True)
    q = sw.start_per_batch(lines, f"{run}/batches", f"{run}/checkpoint",
                           lambda b: ops.interval_word_count(b, "arrived", seconds),
                           trigger={"processingTime": f"{seconds} seconds"})
    runner.run_to_end(q)
    return sw.merged_interval_counts(spark, f"{run}/batches")


def word_count_publish(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Changed running counts published as keyed records; latest per key.
    A later call with the same ``work_dir`` resumes."""
    run = work_dir or run_folder(spark, "word_count_publish")
    counts = ops.word_count(_lines(spark, sf_dir, "wordcount", stream=True))
    runner.drain(sw.start_changelog(counts, f"{run}/topic", f"{run}/checkpoint"))
    latest = sw.latest_per_key(spark, f"{run}/topic")
    return latest.select(F.col("key").alias("word"), F.col("value").cast("bigint").alias("count"))


def _sentiment_rows(spark: SparkSession, sf_dir: str, job: str) -> DataFrame:
    run = run_folder(spark, job)
    lexicon = read_table(spark, sf_dir, "sentiment_lexicon")
    lines = _lines(spark, sf_dir, "happy_sad", stream=True)
    q = sw.start_per_batch(lines, f"{run}/batches", f"{run}/checkpoint",
                           sw.sentiment_transform(lexicon),
                           trigger={"processingTime": "5 seconds"})
    runner.run_to_end(q)
    return sw.merged_sentiment(spark, f"{run}/batches")


def stream_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per five-second batch and word: lexicon score times count."""
    return _sentiment_rows(spark, sf_dir, "stream_sentiment").select(
        "batch_start", "word", "score", "count", "sentiment")


def sentiment_leaders(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Five highest-scoring words per batch and the batch's scored-word count."""
    return ops.leaders(_sentiment_rows(spark, sf_dir, "sentiment_leaders"), k)


def sentence_sentiment(spark: SparkSession, sf_dir: str, lexicon_path: str, work_dir: str | None = None) -> DataFrame:
    """Each happy or sad sentence scored as it arrives, by the lexicon in a
    quoted tab-separated file.  A later call with the same ``work_dir`` scores new sentences only."""
    run = work_dir or run_folder(spark, "sentence_sentiment")
    transform = sw.sentence_scores(lexicon_scan(spark, lexicon_path, quoted=True).filter("word <> ''"))
    runner.drain(sw.start_per_batch(_lines(spark, sf_dir, "happy_sad", stream=True), f"{run}/scores",
                                    f"{run}/checkpoint", transform))
    return runner.all_batches(spark, f"{run}/scores").select("line_id", "n_scored", "score")


def lexicon_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every lexicon entry with its uses in the happy and sad lines, and the
    lines that use it; unused entries have zeros."""
    tokens = F.split("line", " ")
    used = F.concat(F.transform(tokens, lambda t: F.struct(t.alias("word"), F.lit(1).alias("use"), F.lit(0).alias("line"))),
                    F.transform(F.array_distinct(tokens),
                                lambda t: F.struct(t.alias("word"), F.lit(0).alias("use"), F.lit(1).alias("line"))))
    counts = (_lines(spark, sf_dir, "happy_sad", stream=False).select(F.inline(used)).where("word != ''")
              .groupBy("word").agg(F.sum("use").alias("n_uses"), F.sum("line").alias("n_lines")))
    entries = read_table(spark, sf_dir, "sentiment_lexicon").select("word", "score").distinct()
    return entries.join(counts, "word", "left").na.fill(0, ["n_uses", "n_lines"])


def line_word_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines, tokens, distinct words, empty and repeated lines per channel."""
    return ops.line_statistics(read_table(spark, sf_dir, "feed_lines"))


_TOKENS = "list_filter(string_split(line, ' '), lambda t: t <> '')"

RUNNING_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_TOKENS}) AS word FROM feed_lines WHERE channel = 'socket')
GROUP BY word
"""

TUMBLING_WORD_COUNT_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, timezone('UTC', arrived)) AS window_start,
       time_bucket(INTERVAL 10 SECOND, timezone('UTC', arrived)) + INTERVAL 10 SECOND AS window_end,
       word, count(*)::BIGINT AS count
FROM (SELECT arrived, unnest({_TOKENS}) AS word FROM feed_lines WHERE channel = 'socket')
GROUP BY 1, 2, 3
"""

SLIDING_WORD_COUNT_SQL = f"""
WITH t AS (
  SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', arrived)) AS b, unnest({_TOKENS}) AS word
  FROM feed_lines WHERE channel = 'socket'
), w AS (
  SELECT b AS window_start, word FROM t
  UNION ALL
  SELECT b - INTERVAL 5 SECOND AS window_start, word FROM t
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, word,
       count(*)::BIGINT AS count
FROM w GROUP BY 1, 2, 3
"""

WORD_COUNT_PER_BATCH_SQL = f"""
SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', arrived)) AS batch_start, word,
       count(*)::BIGINT AS count
FROM (SELECT arrived, unnest({_TOKENS}) AS word FROM feed_lines WHERE channel = 'wordcount')
GROUP BY 1, 2
"""

WORD_COUNT_PUBLISH_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_TOKENS}) AS word FROM feed_lines WHERE channel = 'wordcount')
GROUP BY word
"""

_SENTIMENT = f"""
WITH c AS (
  SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', arrived)) AS batch_start, word,
         count(*)::BIGINT AS count
  FROM (SELECT arrived, unnest({_TOKENS}) AS word FROM feed_lines WHERE channel = 'happy_sad')
  GROUP BY 1, 2
), s AS (
  SELECT c.batch_start, c.word, l.score, c.count, l.score * c.count AS sentiment
  FROM c JOIN (SELECT DISTINCT word, score FROM sentiment_lexicon) l ON c.word = l.word
)
"""

STREAM_SENTIMENT_SQL = _SENTIMENT + "SELECT * FROM s"

SENTIMENT_LEADERS_SQL = _SENTIMENT + """
, r AS (
  SELECT batch_start, word, sentiment,
         row_number() OVER (PARTITION BY batch_start
                            ORDER BY sentiment DESC, word ASC, score DESC) AS rank
  FROM s
), d AS (SELECT batch_start, count(DISTINCT word)::BIGINT AS scored_words FROM s GROUP BY 1)
SELECT r.batch_start, r.rank::INTEGER AS rank, r.word, r.sentiment, d.scored_words
FROM r JOIN d USING (batch_start) WHERE r.rank <= 5
"""

LINE_WORD_STATISTICS_SQL = f"""
WITH base AS (
  SELECT channel, count(*)::BIGINT AS n_lines,
         count(*) FILTER (WHERE line IS NULL)::BIGINT AS n_null,
         count(*) FILTER (WHERE line IS NOT NULL AND len({_TOKENS}) = 0)::BIGINT AS n_empty,
         coalesce(sum(len({_TOKENS})), 0)::BIGINT AS n_tokens
  FROM feed_lines GROUP BY channel
), dw AS (
  SELECT channel, count(DISTINCT word)::BIGINT AS n_distinct_words
  FROM (SELECT channel, unnest({_TOKENS}) AS word FROM feed_lines) GROUP BY channel
), rep AS (
  SELECT channel, sum(n - 1)::BIGINT AS n_repeated_lines
  FROM (SELECT channel, line, count(*) AS n FROM feed_lines WHERE line IS NOT NULL
        GROUP BY 1, 2) GROUP BY channel
)
SELECT base.channel, n_lines, n_null, n_empty, n_tokens,
       coalesce(n_distinct_words, 0)::BIGINT AS n_distinct_words,
       coalesce(n_repeated_lines, 0)::BIGINT AS n_repeated_lines
FROM base LEFT JOIN dw USING (channel) LEFT JOIN rep USING (channel)
"""

LEXICON_USAGE_SQL = """
WITH lines AS (
  SELECT row_number() OVER () AS k, string_split(line, ' ') AS tokens FROM feed_lines WHERE channel = 'happy_sad'
), used AS (
  SELECT token, count(*) AS n_uses, count(DISTINCT k) AS n_lines
  FROM (SELECT k, unnest(tokens) AS token FROM lines) GROUP BY token
)
SELECT word, score, coalesce(n_uses, 0)::BIGINT AS n_uses, coalesce(n_lines, 0)::BIGINT AS n_lines
FROM (SELECT DISTINCT word, score FROM sentiment_lexicon) LEFT JOIN used ON token = word AND word <> ''
"""

SENTENCE_SENTIMENT_SQL = """
WITH scores AS (SELECT word, sum(DISTINCT score) AS score FROM sentiment_lexicon WHERE word <> '' GROUP BY word),
     tokens AS (SELECT line_id, unnest(string_split(line, ' ')) AS word FROM feed_lines WHERE channel = 'happy_sad'),
     scored AS (SELECT line_id, count(*) AS n, sum(score) AS score FROM tokens JOIN scores USING (word) GROUP BY line_id)
SELECT line_id, coalesce(n, 0)::BIGINT AS n_scored, coalesce(score, 0)::DOUBLE AS score
FROM feed_lines LEFT JOIN scored USING (line_id) WHERE channel = 'happy_sad'
"""
