import itertools
import os
import random

from pyspark.sql import functions as F

from cinder.llm.source_mixing import earliest_deadline_first, mix_sources
from cinder.llm.token_counts import SpanEncoder, join_fields, read_ranks, section_tokens

from .samples import SCHEMA, odd_rows, prose, with_clashes


def test_every_prefix_is_less_than_one_block_off():
    rng = random.Random(13)
    for _ in range(20):
        weights = {f"s{k}": rng.random() ** 3 + 1e-3 for k in range(rng.randint(1, 30))}
        check_deviation(weights, 5_000)
    check_deviation({"a": 0.0334, "b": 0.9666}, 20_000)


def test_weights_count_with_more_than_a_thousand_sources():
    check_deviation({f"s{k}": 1_000 if k == 0 else 1 for k in range(1_500)}, 2_000)


def check_deviation(weights, slots):
    """Every prefix of a long run is less than a block away from the given weights."""
    total, done = sum(weights.values()), dict.fromkeys(weights, 0)
    order = earliest_deadline_first(weights, dict.fromkeys(weights, slots))
    for at, (slot, source) in enumerate(itertools.islice(order, slots), 1):
        done[source] += 1
        assert slot == at - 1
        assert all(abs(done[s] - w / total * at) < 1 + 1e-9 for s, w in weights.items())


def test_mixture_follows_weights_and_keeps_every_row(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                      F.when(F.col("id") % 3 == 0, "big").when(F.col("id") % 3 == 1, "mid")
                                      .otherwise("low").alias("source"))
    weights = {"big": 5, "mid": 3, "low": 2}
    rows = mix_sources(docs, weights, block_rows=4).orderBy("mix.slot", "mix.place").collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) == 30_000
    done = dict.fromkeys(weights, 0)
    for at, r in enumerate(rows[:18_000], 1):  # until the first source runs out
        done[r["source"]] += 1
        assert all(abs(done[s] - w / 10 * at) <= 8 for s, w in weights.items())
    assert len({(r["mix"]["slot"], r["mix"]["place"]) for r in rows}) == len(rows)


def test_mixing_of_odd_rows(spark):
    docs = with_clashes(spark.createDataFrame(odd_rows(), SCHEMA))
    mixed = mix_sources(docs, {"a": 2.0, None: 1.0})
    assert mixed.drop("mix").exceptAll(docs).count() == 0 and mixed.count() == docs.count()
    assert mix_sources(docs.limit(0)).count() == 0


def ranks_of(spark):
    return read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def test_section_counts_add_up_and_follow_the_middle_character(spark):
    ranks = ranks_of(spark)
    encoder = SpanEncoder(ranks)
    text = "Größe matters.\n\n  Next line 🙂 here\nlast"
    pieces = [encoder.encoding.decode_single_token_bytes(t) for t in encoder.encoding.encode_ordinary(text)]
    lines = [sum(len(line) + 1 for line in text.split("\n")[:k]) for k in range(4)]
    expected, raw, at = [0] * 4, text.encode(), 0
    for piece in pieces:
        first = len(raw[:at + 1].decode(errors="ignore").rstrip("�")) if raw[at] & 0xC0 == 0x80 else len(raw[:at].decode())
        last = len(raw[:at + len(piece)].decode(errors="ignore")) - 1
        middle = (first + max(first, last)) // 2
        expected[sum(middle >= s for s in lines) - 1] += 1
        at += len(piece)
    found = section_tokens(spark.createDataFrame([(text,)], "text string"), ranks).first()["tokens"]
    assert found["per_section"] == expected and found["n_tokens"] == sum(expected) == len(pieces)


def test_fields_are_counted_within_the_joined_text(spark):
    rows = spark.createDataFrame([("A title", None, "The body of it."), ("", "x", "")], "a string, b string, c string")
    text, starts = join_fields({c: F.col(c) for c in "abc"})
    found = section_tokens(rows.select(text.alias("text"), starts.alias("starts")), ranks_of(spark), starts="starts")
    for r in found.collect():
        assert len(r["tokens"]["per_section"]) == 3 and sum(r["tokens"]["per_section"]) == r["tokens"]["n_tokens"]


def test_tokens_of_odd_rows(spark):
    docs = with_clashes(spark.createDataFrame(odd_rows(), SCHEMA))
    found = section_tokens(docs, ranks_of(spark))
    assert found.count() == docs.count()
    assert found.filter("coalesce(text, '') = '' and (tokens.n_tokens > 0 or size(tokens.per_section) > 0)").count() == 0
    assert section_tokens(docs.limit(0), ranks_of(spark)).count() == 0
    rng = random.Random(14)
    whole = spark.createDataFrame([(prose(rng, 5) + "\n" + prose(rng, 2),)], "text string")
    tokens = section_tokens(whole, ranks_of(spark)).first()["tokens"]
    assert sum(tokens["per_section"]) == tokens["n_tokens"] > 0


def test_tokens_of_bytes_that_are_no_text(spark):
    docs = spark.sql("SELECT CAST(unhex('41FF0A42E4') AS string) AS text")
    tokens = section_tokens(docs, ranks_of(spark)).first()["tokens"]
    assert sum(tokens["per_section"]) == tokens["n_tokens"] > 0 and len(tokens["per_section"]) == 2
