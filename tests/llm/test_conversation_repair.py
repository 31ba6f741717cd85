"""Conversations here are made up for the tests, with deliberate faults."""

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from cinder.llm.conversation_repair import repair_report, repaired_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BLANK = " \t\n\x0b\f\r"


def cheapest(messages):
    """``cost, letters, repaired`` by a search over all edits, cheapest and then first by letters."""
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, roles, lines = heapq.heappop(waiting)
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, "\n".join(lines)
        state = roles[-2:] if len(roles) > 1 else roles
        if (at, state) in done:
            continue
        done.add((at, state))
        options = [("I", 3, at, role, f"{role}:") for role in ("user", "assistant")]
        if at < len(messages):
            role, text, fault = messages[at]
            options.append(("D", 4, at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [("R", 3 + extra, at + 1, new, f"{new}:{text}") for new in ("user", "assistant")]
                options.append(("K", extra, at + 1, role or "?", f"{role}:{text}"))
        for letter, more, to, role, line in options:
            following = roles + role[:1]
            if re.fullmatch("s?(ua)*u?", following):
                heapq.heappush(waiting, (cost + more, letters + letter, to, following, lines + ((line,) if line is not None else ())))


def brute_force(rows):
    found = []
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    for name, own in groupby(ordered, key=lambda r: r[0]):
        messages, seen, own = [], set(), list(own)
        for _, _, role, text in own:
            role, text = role or "", text or ""
            solid = text.rstrip(BLANK)
            fault = ("blank" if not solid else "duplicate" if (role, text) in seen
                     else "truncated" if solid[-1] not in ".!?" else "")
            seen.add((role, text))
            messages.append((role, text, fault))
        faults = [m[2] for m in messages]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
        turns = [r[1] for r in own if r[1] is not None]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        cost, letters, repaired = cheapest(messages)
        found.append((name, gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal,
                      cost, letters, hashlib.sha256(repaired.encode()).hexdigest()))
    return found


def made_up(rng, name, size):
    texts = ["Yes.", "No?", "and then", " ", "", None, "Ünï!\n", "One. Two", "Three.", "Four.", "Five.", "Six!"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    return [(name, rng.choice([None, *range(size * 2)]), rng.choice(roles), rng.choice(texts)) for _ in range(size)]


def by_name(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("partitions", ["1", "23"])
def test_agrees_with_a_search_over_all_edits(spark, partitions):
    """With many small partitions, most conversations span several blocks."""
    rng = random.Random(51)
    rows = [r for k in [None, *range(150)] for r in made_up(rng, k, rng.choice([1, 2, 3, 4, 6, 9]))]
    rows += [r for r in rng.sample(rows, 60)] + made_up(rng, -7, 300)
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert by_name(found) == by_name(brute_force(rows))


def test_repaired_messages(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello there."), (1, 1, "user", "Hello there."),
            (1, 2, "assistant", " "), (1, 3, "user", "Are you there?"), (1, 4, "assistant", "I am.")]
    found = repaired_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(r["role"], r["text"]) for r in found] == [
        ("system", "Be brief."), ("user", "Hello there."), ("assistant", ""), ("user", "Are you there?"), ("assistant", "I am.")]


def test_empty_tables_and_extra_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Hi!")], SCHEMA)
    extra = turns.selectExpr("*", "'x' AS block", "'x' AS content", "'x' AS conversation", "'x' AS fault")
    assert repair_report(extra).first()["audit"] == "KK"
    assert repair_report(turns.limit(0)).count() == 0 and repaired_conversations(turns.limit(0)).count() == 0
