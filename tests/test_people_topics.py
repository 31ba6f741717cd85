import json

import pytest

from cinder.plans import people, topics
from tests.conftest import data_dir
from tests.oracle import assert_matches_sql

CASES = [
    (people.people_drop_malformed, people.PEOPLE_DROP_MALFORMED_SQL),
    (topics.topic_relay, topics.TOPIC_RELAY_SQL),
    (topics.topic_archive, topics.TOPIC_ARCHIVE_SQL),
    (topics.records_to_text, topics.RECORDS_TO_TEXT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, folder):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_archive_json_round_trip(spark):
    d = data_dir("odd")
    out = topics.archive_to_json(spark, d).collect()
    src = spark.read.parquet(f"{d}/invoice_feed.parquet").dropDuplicates(
        ["topic", "partition", "offset"])
    assert len(out) == src.count()
    by_pos = {(r["partition"], r["offset"]): r for r in src.collect()}
    for r in out[:500]:
        obj = json.loads(r["json"])
        s = by_pos[(r["partition"], r["offset"])]
        assert obj["offset"] == s["offset"] and obj["topic"] == s["topic"]
        assert obj.get("value") == (s["value"].decode() if s["value"] is not None else None)
        assert obj.get("key") == (s["key"].decode() if s["key"] is not None else None)
        assert ("value" in obj) == (s["value"] is not None)
        assert obj["timestamp"].endswith("Z")


# Lines made up for the test: headers, bad ages, commas, a third field.
PEOPLE_LINES = [
    ("a.txt", 1, "name;age"), ("a.txt", 2, "Ann ; 41"), ("a.txt", 3, "Bob;40"),
    ("a.txt", 4, "Cid;forty"), ("b.txt", 1, "ann;50"), ("b.txt", 2, "Ann;43"),
    ("b.txt", 3, "Dee,44"), ("b.txt", 4, "Eve;45;x"), ("b.txt", 5, ""), ("b.txt", 6, " ;70"),
]


def _drop(spark, folder, rows):
    spark.createDataFrame(rows, people.DROPPED_LINES_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(folder)


def test_people_stream_resumes_without_double_counting(spark, scratch_dir):
    drop = f"{scratch_dir}/drop"
    run = f"{scratch_dir}/run"
    _drop(spark, drop, PEOPLE_LINES[:4])
    first = {r["name"]: (r["avg_age"], r["n"]) for r in people.mean_age_stream(spark, drop, run).collect()}
    assert first == {"Ann": (41.0, 1)}
    _drop(spark, drop, PEOPLE_LINES[4:])
    second = {r["name"]: (r["avg_age"], r["n"]) for r in people.mean_age_stream(spark, drop, run).collect()}
    assert second == {"Ann": (42.0, 2), "ann": (50.0, 1)}
    quarantined = spark.read.parquet(f"{run}/quarantine").count()
    assert quarantined == 6


def test_people_sql_and_filter_streams(spark, scratch_dir):
    drop = f"{scratch_dir}/drop"
    _drop(spark, drop, PEOPLE_LINES)
    via_sql = {r["name"]: r["n"] for r in people.mean_age_stream_sql(spark, drop).collect()}
    assert via_sql == {"Ann": 2, "ann": 1}
    kept = sorted((r["file_name"], r["line_no"]) for r in people.older_than_stream(spark, drop).collect())
    assert kept == [("a.txt", 2), ("b.txt", 1), ("b.txt", 2)]
    published = people.publish_lines(spark, drop)
    assert published.count() == len(PEOPLE_LINES)


def test_relay_restart_writes_each_record_once(spark, scratch_dir):
    d = data_dir("sf0.001")
    src = spark.read.parquet(f"{d}/invoice_feed.parquet")
    feed = f"{scratch_dir}/feed"
    src.where("offset % 2 = 0").write.parquet(f"{feed}/invoice_feed.parquet")
    run = f"{scratch_dir}/relay"
    topics.topic_relay(spark, feed, run)
    src.where("offset % 2 = 1").write.mode("append").parquet(f"{feed}/invoice_feed.parquet")
    out = topics.topic_relay(spark, feed, run)
    n_distinct = src.dropDuplicates(["topic", "partition", "offset"]).count()
    assert out.count() == n_distinct
    assert out.select("source_partition", "source_offset").distinct().count() == n_distinct


def _split_feed(spark, scratch_dir):
    d = data_dir("sf0.001")
    src = spark.read.parquet(f"{d}/invoice_feed.parquet")
    feed = f"{scratch_dir}/feed"
    src.where("offset % 2 = 0").write.parquet(f"{feed}/invoice_feed.parquet")
    return src, feed


def test_people_publish_restart_publishes_each_line_once(spark, scratch_dir):
    drop = f"{scratch_dir}/drop"
    run = f"{scratch_dir}/run"
    _drop(spark, drop, PEOPLE_LINES[:4])
    people.publish_lines(spark, drop, run)
    _drop(spark, drop, PEOPLE_LINES[4:])
    out = people.publish_lines(spark, drop, run)
    assert out.count() == len(PEOPLE_LINES)
    assert out.select("file_name", "line_no").distinct().count() == len(PEOPLE_LINES)
