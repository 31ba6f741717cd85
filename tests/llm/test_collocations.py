import random
import re
from collections import Counter

from cinder.llm import collocations
from cinder.llm.collocations import find_collocations

from .samples import SCHEMA, odd_rows, with_clashes

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(rows, least=10, best=2_000):
    """Every phrase counted in plain Python."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for i in range(len(words)):
                for size in (1, 2, 3):
                    if i + size <= len(words):
                        counts[lang, tuple(words[i:i + size])] += 1
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    found = []
    for (lang, words), a in frequent.items():
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1_000_000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        longer = [b for (of, other), b in frequent.items() if of == lang and len(other) > len(words)
                  and any(other[i:i + len(words)] == words for i in range(len(other)))]
        if all(100 * b < 50 * a for b in longer):
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    result, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= best:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return result


def made_up(rng, texts):
    """Texts of a few words, so that phrases recur, with all kinds of marks between."""
    words = ["Ab", "ab", "çé", "x", "of", "of", "new", "york", "漢字", "don't", "NEW"]
    marks = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "!? ", " ; "]
    return [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice(marks)
                                                    for _ in range(rng.randint(0, 60)))) for _ in range(texts)]


def rows_of(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.collect())


def test_agrees_with_brute_force(spark, monkeypatch):
    rng = random.Random(31)
    rows = made_up(rng, 300) + [("en", None), (None, ""), ("fr", " \t\n.")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    expected = sorted(brute_force(rows))
    assert len(expected) > 100 and rows_of(find_collocations(docs)) == expected
    assert rows_of(find_collocations(docs, best=7)) == sorted(brute_force(rows, best=7))
    # A filter that is full lets every phrase through and changes nothing.
    monkeypatch.setattr(collocations, "_filter_of", lambda _: __import__("numpy").full(1 << 23, 255, "uint8"))
    assert rows_of(find_collocations(docs)) == expected


def test_a_pair_within_a_longer_phrase_is_left_out(spark):
    rows = [("en", "rio de janeiro, de facto")] * 12 + [("en", "in situ")] * 9
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = {r["phrase"]: (r["a"], r["l"], r["r"], r["score"]) for r in find_collocations(docs).collect()}
    assert found == {"rio de janeiro": (12, 12, 12, 1_000_000), "de facto": (12, 24, 12, 500_000)}


def test_odd_rows(spark):
    docs = with_clashes(spark.createDataFrame(odd_rows(), SCHEMA)).withColumnRenamed("source", "lang")
    rows = [(r["lang"], r["text"]) for r in docs.collect()]
    assert rows_of(find_collocations(docs)) == sorted(brute_force(rows))
    assert find_collocations(docs.limit(0)).count() == 0
    assert find_collocations(docs.selectExpr("'xx' AS lang", "cast(X'6120FF2062' AS string) AS text")).count() > 0
