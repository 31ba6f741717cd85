import pytest
from pyspark.sql import functions as F

from cinder.operators import words as ops
from cinder.plans import words
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (words.tumbling_word_count, words.TUMBLING_WORD_COUNT_SQL),
    (words.sliding_word_count, words.SLIDING_WORD_COUNT_SQL),
    (words.word_count_per_batch, words.WORD_COUNT_PER_BATCH_SQL),
    (words.word_count_publish, words.WORD_COUNT_PUBLISH_SQL),
    (words.stream_sentiment, words.STREAM_SENTIMENT_SQL),
    (words.sentiment_leaders, words.SENTIMENT_LEADERS_SQL),
    (words.line_word_statistics, words.LINE_WORD_STATISTICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_slide_longer_than_window_is_rejected():
    with pytest.raises(ValueError):
        ops.check_window("5 seconds", "10 seconds")


def test_word_count_keeps_tokens_exactly(spark):
    # Lines made up for the test, including blanks, tabs and a null.
    lines = spark.createDataFrame(
        [("Good morning.",), ("Good  day",), (" day bye\tbye ",), ("",), (None,), ("Good",)],
        "line string")
    got = {r["word"]: r["count"] for r in ops.word_count(lines).collect()}
    assert got == {"Good": 3, "morning.": 1, "day": 2, "bye\tbye": 1}


def test_late_aware_runs(spark):
    out = words.late_aware_word_count(spark, data_dir("sf0.001"))
    assert out.columns == ["window_start", "window_end", "word", "count"]
    assert out.where("count <= 0").count() == 0


def test_late_lines_are_dropped_and_others_counted_on(spark, scratch_dir):
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/feed_lines.parquet").schema

    def arrive(sent, line):
        # Lines made up for the test, one file each.
        known = {"channel": "socket", "line": line, "sent": f"2024-01-01 {sent}", "arrived": "2024-01-01 12:00:00"}
        (spark.range(1).select(*[F.lit(known.get(f.name)).cast(f.dataType).alias(f.name) for f in schema])
         .write.mode("append").parquet(f"{scratch_dir}/feed_lines.parquet"))
        counts = words.late_aware_word_count(spark, scratch_dir, slide="10 seconds", work_dir=f"{scratch_dir}/work")
        return {(r["word"], r["count"]) for r in counts.collect()}

    assert arrive("10:00:01", "elm") == {("elm", 1)}
    assert arrive("10:05:01", "oak") == {("elm", 1), ("oak", 1)}
    assert arrive("10:00:02", "elm yew") == {("elm", 1), ("oak", 1)}
    assert arrive("10:04:30", "ash") == {("elm", 1), ("oak", 1), ("ash", 1)}
    assert arrive("10:05:02", "oak") == {("elm", 1), ("oak", 2), ("ash", 1)}


# Lines made up for the test, with counts worked out by hand.
SAMPLES = [
    (["Fog. Rain later", "rain  rain", "later Fog."], {"Fog.": 2, "Rain": 1, "later": 2, "rain": 2}),
    (["  seven  blue seven  "], {"seven": 2, "blue": 1}),
    (["owl fox", "fox hare", "hare hare newt"], {"owl": 1, "fox": 2, "hare": 3, "newt": 1}),
]


@pytest.mark.parametrize("lines,expected", SAMPLES)
def test_sample_counts(spark, lines, expected):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert {r["word"]: r["count"] for r in ops.word_count(df).collect()} == expected


def test_changelog_latest_record_is_current_count(spark, scratch_dir):
    from cinder.streaming import words as sw
    drop = f"{scratch_dir}/lines"
    for i, batch in enumerate([SAMPLES[2][0][:2], SAMPLES[2][0][2:]]):
        spark.createDataFrame([(x,) for x in batch], "line string").write.mode("append").parquet(drop)
        stream = spark.readStream.schema("line string").parquet(drop)
        q = sw.start_changelog(ops.word_count(stream), f"{scratch_dir}/topic", f"{scratch_dir}/ck")
        q.awaitTermination()
    records = spark.read.parquet(f"{scratch_dir}/topic")
    assert records.select("batch_id").distinct().count() == 2
    # The second batch only re-publishes words whose count changed.
    second = {r["key"] for r in records.where("batch_id = 1").collect()}
    assert second == {"hare", "newt"}
    latest = {r["key"]: int(r["value"]) for r in sw.latest_per_key(spark, f"{scratch_dir}/topic").collect()}
    assert latest == SAMPLES[2][1]


def _append_lines(spark, folder, rows):
    spark.createDataFrame(rows, "sent timestamp, arrived timestamp, channel string, line string") \
        .coalesce(1).write.mode("append").parquet(folder)


def test_watermark_drops_late_lines(spark, scratch_dir):
    import datetime as dt
    from cinder.streaming import runner
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    drop, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    # Lines made up for the test: on-time lines, then one line sent 10 minutes late.
    schema = "sent timestamp, arrived timestamp, channel string, line string"

    def run():
        lines = spark.readStream.schema(schema).parquet(drop).withWatermark("sent", "1 minute")
        counts = ops.windowed_word_count(lines, "sent", "10 seconds", "5 seconds")
        q = (counts.writeStream.outputMode("update").option("checkpointLocation", ck)
             .trigger(availableNow=True).foreachBatch(runner.write_batches(out)).start())
        runner.drain(q)

    _append_lines(spark, drop, [(t0, t0, "socket", "a b"), (t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(minutes=5), "socket", "a")])
    run()
    _append_lines(spark, drop, [(t0 + dt.timedelta(seconds=1), t0 + dt.timedelta(minutes=6), "socket", "late")])
    run()
    words_seen = {r["word"] for r in runner.all_batches(spark, out).collect()}
    assert "late" not in words_seen and {"a", "b"} <= words_seen


def test_running_count_resumes_without_double_counting(spark, scratch_dir):
    from cinder.streaming import results, runner
    drop, out, ck = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    lines = SAMPLES[0][0]
    for part in (lines[:2], lines[2:]):
        spark.createDataFrame([(x,) for x in part], "line string").write.mode("append").parquet(drop)
        stream = spark.readStream.schema("line string").parquet(drop)
        runner.drain(results.start_result(ops.word_count(stream), ["word"], out, ck))
    got = {r["word"]: r["count"] for r in results.current_result(spark, out).collect()}
    assert got == SAMPLES[0][1]


def test_memory_sink_and_mode_checks(spark, scratch_dir):
    from pyspark.errors import AnalysisException
    from cinder.streaming import runner
    drop = f"{scratch_dir}/in"
    spark.createDataFrame([("a b a",)], "line string").write.parquet(drop)
    stream = spark.readStream.schema("line string").parquet(drop)
    q = runner.start_sink(ops.word_count(stream), "memory", "complete", f"{scratch_dir}/ck1",
                          query_name="word_counts_mem")
    runner.drain(q)
    assert {r["word"]: r["count"] for r in spark.sql("SELECT * FROM word_counts_mem").collect()} == {"a": 2, "b": 1}
    with pytest.raises(AnalysisException):
        runner.start_sink(ops.word_count(stream), "memory", "append", f"{scratch_dir}/ck2")


def test_per_batch_counts_reset_between_batches(spark, scratch_dir):
    import datetime as dt
    from cinder.streaming import runner
    from cinder.streaming import words as sw
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    drop = f"{scratch_dir}/in"
    schema = "arrived timestamp, line string"
    # Lines made up for the test, in two files landing as two micro-batches.
    spark.createDataFrame([(t0, "a a b")], schema).coalesce(1).write.parquet(drop)
    spark.createDataFrame([(t0 + dt.timedelta(seconds=7), "a")], schema).coalesce(1).write.mode("append").parquet(drop)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(drop)
    q = sw.start_per_batch(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck",
                           lambda b: ops.interval_word_count(b, "arrived", 5))
    runner.drain(q)
    stored = runner.all_batches(spark, f"{scratch_dir}/out")
    assert stored.select("batch_id").distinct().count() == 2
    got = {(r["batch_start"].second, r["word"]): r["count"]
           for r in sw.merged_interval_counts(spark, f"{scratch_dir}/out").collect()}
    assert got == {(0, "a"): 2, (0, "b"): 1, (5, "a"): 1}


def test_sentences_scored_by_a_lexicon_from_text(spark, scratch_dir):
    """The lexicon gets words with every awkward character, made up for the test."""
    from cinder.sources.files import QUOTED_TABS, lexicon_scan
    entries = [('say"so"', 1.5), ("tab\there", -2.0), ("two\nlines", 0.1), ("cr\r\nlf", 3.0), (" blank ", 1.0), ('"', 2.0),
               ("back\\slash", -0.25), ("#", 4.0), ("null", 1.0), ("é", 1e-17)]
    spark.createDataFrame(entries, "word string, score double").write.options(**QUOTED_TABS).csv(f"{scratch_dir}/awkward")
    assert sorted(map(tuple, lexicon_scan(spark, f"{scratch_dir}/awkward", quoted=True).collect())) == sorted(entries)
    for folder in ("sf0.001", "odd"):
        d, path = data_dir(folder), f"{scratch_dir}/{folder}"
        lexicon = spark.read.parquet(f"{d}/sentiment_lexicon.parquet").select("word", "score")
        lexicon.write.options(**QUOTED_TABS).csv(path)
        assert_matches_sql(words.sentence_sentiment(spark, d, path), words.SENTENCE_SENTIMENT_SQL, d)
