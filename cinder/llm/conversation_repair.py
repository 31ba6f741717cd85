"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system message followed by
pairs of a user and an assistant message.  Each message can be kept, given
another role or deleted, and empty messages can be inserted; the cheapest
edits win, and of equally cheap ones those whose letters come first.

Backward dynamic programming gives, before each message, the cost of the rest
for every state that the conversation may be in.  These cost vectors are kept
only at every ``sqrt(n)``-th message; the walk forward, which reads off the
edits, computes the ones between again.  Rows lie in order in many blocks, so
one conversation may span any number of tasks: a block turns the costs behind
it into those before it, which links the blocks without their rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from math import inf, isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinder.llm.rows import col, stored

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

# States: nothing yet (0), after a system (1), a user (2) or an assistant message (3).
FREE = (2, 2, 3, 2)  # the state after a message whose role can be chosen
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
ROLE = {2: "user", 3: "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}

Costs = tuple[float, ...]
# What matters of a message: the first letter of its role and its first fault.
Message = tuple[str, str]


def _inserting(costs: list[float]) -> Costs:
    """The costs if messages may be inserted first."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[FREE[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


END = _inserting([0, inf, inf, 0])


def _choices(message: Message, state: int) -> Iterator[tuple[str, int, int]]:
    """``letter, cost, next state`` of all that can be done with a message, by letter."""
    initial, fault = message
    yield "D", DELETE, state
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        kept = KEPT[initial][state] if initial in KEPT else None
        if kept is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, FREE[state]


def costs_before(messages: list[Message], after: Costs) -> Costs:
    """The cheapest cost from before ``messages`` on, for each state."""
    for message in reversed(messages):
        after = _inserting([min(cost + after[to] for _, cost, to in _choices(message, s)) for s in range(4)])
    return after


def edits(messages: list[Message], state: int, after: Costs) -> Iterator[tuple[str, int]]:
    """Per message, the letters of its edits (``I`` for each message inserted
    before it) and the state that follows."""
    step = isqrt(len(messages)) + 1
    checkpoints = [after]
    for start in range((len(messages) - 1) // step * step, 0, -step):
        checkpoints.append(costs_before(messages[start:start + step], checkpoints[-1]))
    for start in range(0, len(messages), step):
        block, costs = messages[start:start + step], [checkpoints.pop()]
        for message in reversed(block):
            costs.append(costs_before([message], costs[-1]))
        for message in block:
            left, behind, letters = costs.pop(), costs[-1], ""
            while not letters or letters[-1] == "I":
                options = [(letter, to, behind[to] + cost) for letter, cost, to in _choices(message, state)]
                options.append(("I", FREE[state], left[FREE[state]] + INSERT))
                letter, state, _ = min(o for o in options if o[2] == left[state])
                letters += letter
            yield letters, state


def _runs(block: pd.DataFrame) -> list[tuple[str, list[Message]]]:
    """The conversations in a block and their messages, in order."""
    rows = zip(block["conversation"], block["initial"], block["fault"])
    return [(name, [r[1:] for r in run]) for name, run in groupby(rows, key=lambda r: r[0])]


def _first_run(block: pd.DataFrame) -> pd.DataFrame:
    """What a block's first conversation does to the costs behind it: per state
    behind it the cost before it, for each state there."""
    runs = _runs(block.sort_values("row"))
    units = [tuple(0 if s == to else inf for s in range(4)) for to in range(4)]
    return pd.DataFrame({"block": [block["block"].iloc[0]], "first": [runs[0][0]], "last": [runs[-1][0]],
                         "initial": [runs[-1][1][-1][0]],
                         "costs": [[c for unit in units for c in costs_before(runs[0][1], unit)]]})


def _costs_behind(blocks: list) -> dict[int, Costs]:
    """The costs behind the last conversation of each block that doesn't end in it."""
    behind: dict[int, Costs] = {}
    for here, following in zip(blocks[-2::-1], blocks[:0:-1]):
        if here["last"] == following["first"]:
            through = following["first"] == following["last"]
            after = behind.get(following["block"], END) if through else END
            behind[here["block"]] = tuple(min(following["costs"][4 * to + s] + after[to] for to in range(4))
                                          for s in range(4))
    return behind


def _in_blocks(messages: DataFrame) -> DataFrame:
    """Different messages of each conversation in their order, with the number
    of their copies and their first fault."""
    solid = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r"))
    fault = (F.when(solid == "", "blank").when(~F.substring(solid, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
    different = (messages.withColumn("opening", F.substring("text", 1, 100)).withColumn("fault", fault)
                 .groupBy("conversation", "turn", "role", "opening", "content", "fault").agg(F.count("*").alias("copies")))
    when = F.struct(F.col("turn").isNotNull(), "turn")
    earliest = different.groupBy("conversation", "content").agg(F.min(when).alias("earliest"))
    repeated = (F.col("fault") != "blank") & (F.col("earliest") < when)
    order = ["conversation", "turn", "role", "opening", "content"]
    return stored(different.join(earliest, ["conversation", "content"])
                  .withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault")))
                  .select(*order, "fault", "copies", F.substring("role", 1, 1).alias("initial"))
                  .repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("*", F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("row")),
                  "conversation_blocks")


PLAN = ("conversation string, turn bigint, content string, block int, row bigint, copies bigint, fault string, "
        "edits string, roles array<string>, own int, illegal bigint")


def _plan(messages: DataFrame) -> DataFrame:
    """The edits of every different message; see ``PLAN``.  ``roles`` are those
    of the messages that come out in its place, ``own`` tells which of them
    has its text, and ``illegal`` counts bad pairs of roles that end here."""
    ordered = _in_blocks(messages)
    narrow = ordered.select("conversation", "initial", "fault", "block", "row")
    # One row per block, that is per task of the shuffle before.
    blocks = (narrow.groupBy("block").applyInPandas(
        _first_run, "block int, first string, last string, initial string, costs array<double>").orderBy("block").collect())
    behind = _costs_behind(blocks)

    def leave(block: pd.DataFrame) -> pd.DataFrame:
        """The state in which the last conversation leaves a block, for each state before it."""
        number, last = block["block"].iloc[0], _runs(block.sort_values("row"))[-1][1]
        ends = [[state for _, state in edits(last, s, behind[number])][-1] for s in range(4)]
        return pd.DataFrame({"block": [number], "ends": [ends]})

    going_on = F.broadcast(ordered.sparkSession.createDataFrame([(b,) for b in behind], "block int"))
    left = {r["block"]: r["ends"] for r in narrow.join(going_on, "block").groupBy("block").applyInPandas(
        leave, "block int, ends array<int>").collect()} if behind else {}
    entered, before = {}, {}
    for here, following in zip(blocks, blocks[1:]):
        if here["block"] in behind:
            state = entered.get(here["block"], 0) if here["first"] == here["last"] else 0
            entered[following["block"]], before[following["block"]] = left[here["block"]][state], here["initial"]

    def emit(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("row")
        number, runs, found = block["block"].iloc[0], _runs(block), []
        copies = iter(block["copies"])
        for k, (_, messages) in enumerate(runs):
            state, previous = (entered.get(number, 0), before.get(number)) if k == 0 else (0, None)
            after = behind.get(number) if k == len(runs) - 1 else None
            for (letters, to), (initial, _), n in zip(edits(messages, state, after or END), messages, copies):
                roles, kept = [], letters[-1]
                for letter in letters:
                    if letter == "I" or letter == "R":
                        state = FREE[state]
                        roles.append(ROLE[state])
                if kept == "K":
                    roles.append(None)  # the role that it has
                bad = (previous is not None and previous + initial not in SOUND_PAIRS) + n - 1
                found.append([letters + "D" * (n - 1), roles, -1 if kept == "D" else len(roles) - 1, bad])
                state, previous = to, initial
            while after is None and END[state]:
                state = FREE[state]
                found[-1][0] += "I"
                found[-1][1].append(ROLE[state])
        block["edits"], block["roles"], block["own"], block["illegal"] = zip(*found)
        return block[[field.split()[0] for field in PLAN.split(", ")]]

    return stored(ordered.drop("role", "opening").groupBy("block").applyInPandas(emit, PLAN), "conversation_edits")


def _label(conversation: str) -> Column:
    """A conversation's id as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), col(conversation).cast("string")), F.lit(""))


def _messages(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    rows = turns.select(_label(conversation).alias("conversation"), col(turn).cast("bigint").alias("turn"),
                        *(F.make_valid_utf8(F.coalesce(col(c).cast("string"), F.lit(""))).alias(name)
                          for c, name in ((role, "role"), (text, "text"))))
    return rows.withColumn("content", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))


def _repaired(messages: DataFrame, plan: DataFrame) -> DataFrame:
    """``conversation, block, row, number, role, text`` of the messages after all edits."""
    coming = plan.filter("size(roles) > 0").withColumn("at", F.coalesce("turn", F.lit(0)))
    # Copies of a message are alike, so any of them gives the text.
    texts = (messages.withColumn("at", F.coalesce("turn", F.lit(0))).withColumn("timed", F.col("turn").isNotNull())
             .join(coming.select("conversation", "at", F.col("turn").isNotNull().alias("timed"), "content", "block", "row",
                                 "roles", "own"), ["conversation", "at", "timed", "content"])
             .groupBy("conversation", "block", "row").agg(*(F.any_value(c).alias(c) for c in ("role", "text", "roles", "own"))))
    return (texts.select("*", F.posexplode("roles").alias("number", "new_role"))
            .select("conversation", "block", "row", "number", F.coalesce("new_role", "role").alias("role"),
                    F.when(F.col("number") == F.col("own"), F.col("text")).otherwise("").alias("text")))


def repaired_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                           text: str = "text") -> DataFrame:
    """``conversation, place, role, text``: all messages of the repaired
    conversations; ``place`` gives their order.

    Messages follow each other by turn, null first, then by role and text.
    Blank messages and those whose role and text came before are deleted.
    Null roles and texts are empty ones; null is a conversation of its own.
    """
    messages = _messages(turns, conversation, turn, role, text)
    name = F.when(F.col("conversation") != "", F.substring("conversation", 2, 2**31 - 1)).cast(turns.schema[conversation].dataType)
    return _repaired(messages, _plan(messages)).select(
        name.alias(conversation), F.struct("block", "row", "number").alias("place"), "role", "text")


def _digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation, its messages as lines of role and text.
    Tasks read their messages in order and hold one at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ((c.as_py(), line.as_py()) for batch in batches for c, line in zip(batch.column(0), batch.column(1)))
        for name, own in groupby(lines, key=lambda r: r[0]):
            digest = hashlib.sha256(next(own)[1].encode())
            for _, line in own:
                digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])],
                                             names=["conversation", "repaired_sha256"])

    return (messages.repartition("conversation").sortWithinPartitions("conversation", "block", "row", "number")
            .select("conversation", F.concat("role", F.lit(":"), "text"))
            .mapInArrow(run, "conversation string, repaired_sha256 string"))


def repair_report(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """A row per conversation: missing turns (``gaps``), messages by first
    fault (``blank``, ``duplicate``, ``truncated``), neighbours whose roles
    don't fit (``illegal``), the ``cost`` of the cheapest repair, its edits as
    letters (``audit``: Delete, Insert, Keep, Rerole) and a checksum of the
    repaired messages.  See ``repaired_conversations`` for odd rows.
    """
    messages = _messages(turns, conversation, turn, role, text)
    plan = _plan(messages)

    def letters(letter: str) -> Column:
        return F.length("edits") - F.length(F.replace("edits", F.lit(letter), F.lit("")))

    def in_order(*place: str) -> Column:
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(*place, "edits"))), lambda r: r["edits"]), "")

    truncated = (F.col("fault") == "truncated").cast("bigint")
    cost = (DELETE * letters("D") + INSERT * letters("I") + REROLE * letters("R")
            + TRUNCATED * F.when(F.col("own") >= 0, truncated).otherwise(0))
    by_block = plan.groupBy("conversation", "block").agg(
        F.sum(F.when(F.col("fault") == "blank", F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("fault") == "blank", 0).when(F.col("fault") == "duplicate", F.col("copies"))
              .otherwise(F.col("copies") - 1)).alias("duplicate"),
        F.sum(truncated).alias("truncated"), F.sum("illegal").alias("illegal"), F.sum(cost).alias("cost"),
        in_order("row").alias("edits"))
    whole = by_block.groupBy("conversation").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")), in_order("block").alias("audit"))
    turn_gaps = (plan.groupBy("conversation", "turn").agg(F.lit(1)).groupBy("conversation")
                 .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")))
    name = F.when(F.col("conversation") != "", F.substring("conversation", 2, 2**31 - 1)).cast(turns.schema[conversation].dataType)
    return (whole.join(turn_gaps, "conversation").join(_digests(_repaired(messages, plan)), "conversation", "left")
            .select(name.alias(conversation), "gaps", "blank", "duplicate", "truncated", "illegal",
                    F.col("cost").cast("bigint").alias("cost"), "audit",
                    F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))
