"""What streams remember, and how they store running results."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinder.operators import words as ops
from cinder.streaming import results, runner
from cinder.streaming.positions import covered, first_at_position, with_offsets


def test_intervals_follow_the_gaps_and_not_the_records():
    rng = random.Random(61)
    missing = {500, 501, 7_000, 9_999}
    offsets = [o for o in range(10_000) if o not in missing]
    rng.shuffle(offsets)
    starts = ends = np.zeros(0, np.int64)
    for at in range(0, len(offsets), 700):
        part = np.array(offsets[at:at + 700])
        assert not covered(part, starts, ends).any()
        starts, ends = with_offsets(part, starts, ends)
        assert covered(part, starts, ends).all()
    assert list(zip(starts.tolist(), ends.tolist())) == [(0, 499), (502, 6_999), (7_001, 9_998)]
    assert not covered(np.array(sorted(missing)), starts, ends).any()


def test_repeats_are_dropped_at_any_distance(spark, scratch_dir):
    """Records made up for the test, repeated within a batch and much later."""
    schema = "topic string, partition int, offset bigint, value binary, big bigint, seen timestamp"
    when = dt.datetime(2026, 3, 29, 1, 30, 0, 123456)

    def rows(offsets):
        return [("t", o % 2, o, None if o % 5 == 0 else bytes([o % 256, 255]), None if o % 3 == 0 else 2**62 + o, when)
                for o in offsets]

    def run(offsets):
        spark.createDataFrame(rows(offsets), schema).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/in")
        runner.drain(runner.start_files(first_at_position(stream), f"{scratch_dir}/out", f"{scratch_dir}/ck"))

    run([*range(50), *range(20)])
    run([*range(60, 90), 3, 4])
    run([*range(40, 65), *range(90)])
    found = spark.read.parquet(f"{scratch_dir}/out")
    assert found.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    expected = spark.createDataFrame(rows(range(90)), schema)
    assert found.count() == 90 and found.exceptAll(expected).count() == 0
    entries = spark.read.format("statestore").load(f"{scratch_dir}/ck").select("value.*")
    sizes = entries.select(F.size(F.col(entries.columns[0])["starts"] if "groupState" in entries.columns else "starts"))
    # Each partition has every second offset, so here each offset is an interval of its own.
    assert sum(r[0] for r in sizes.collect()) == 90


@pytest.fixture
def counted(spark, scratch_dir):
    """Runs one more batch of words through a running count."""
    def run(words):
        spark.createDataFrame([(w,) for w in words], "line string").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema("line string").parquet(f"{scratch_dir}/in")
        runner.drain(results.start_result(ops.word_count(stream), ["word"], f"{scratch_dir}/out", f"{scratch_dir}/ck"))
        return {r["word"]: r["count"] for r in results.current_result(spark, f"{scratch_dir}/out").collect()}
    return run


def test_a_batch_writes_only_what_changed(spark, scratch_dir, counted):
    vocabulary = [f"w{k}" for k in range(200)]
    assert counted(vocabulary) == dict.fromkeys(vocabulary, 1)
    counted(["w1"])  # merges the first table with this change
    found = counted(["w1", "w2", "new"])
    assert found == {**dict.fromkeys(vocabulary, 1), "w1": 3, "w2": 2, "new": 1}
    last = spark.read.parquet(f"{scratch_dir}/out/changes/2")
    assert sorted(r["word"] for r in last.collect()) == ["new", "w1", "w2"]
    files = results.current_result(spark, f"{scratch_dir}/out").inputFiles()
    assert {f.split("/out/")[1].rsplit("/", 1)[0] for f in files} == {"whole/1", "changes/2"}


def test_a_repeated_batch_changes_nothing(spark, scratch_dir, counted):
    before = counted(["a", "b"])
    again = spark.createDataFrame([("a", 99)], "word string, count bigint")
    results.write_changes(f"{scratch_dir}/out")(again, 0)
    assert {r["word"]: r["count"] for r in results.current_result(spark, f"{scratch_dir}/out").collect()} == before


def test_changes_are_merged_now_and_then(spark, scratch_dir):
    """The files written stay in proportion to the changes, and readers merge few of them."""
    counts = spark.createDataFrame([], "word string, count bigint")
    results._replace(spark, f"{scratch_dir}/s/current.json", results.json.dumps({
        "schema": counts.schema.jsonValue(), "keys": ["word"], "last": -1, "whole": None, "whole_rows": 0,
        "changes": [], "changed_rows": 0}))
    write = results.write_changes(f"{scratch_dir}/s")
    expected, written = {}, 0
    for batch in range(12):
        changed = {f"w{(batch * 3 + k) % 20}": batch * 10 + k for k in range(4)}
        expected |= changed
        write(spark.createDataFrame(list(changed.items()), counts.schema).coalesce(1), batch)
        version = results._version(spark, f"{scratch_dir}/s")
        assert version["changed_rows"] < max(version["whole_rows"], 5)
        written += version["whole_rows"] if version["whole"] == batch else 0
    assert {r["word"]: r["count"] for r in results.current_result(spark, f"{scratch_dir}/s").collect()} == expected
    assert written <= 3 * 12 * 4
