"""Interleave the sources of a corpus so that their shares follow target weights.

Documents of a source are dealt into blocks.  As in proportionate-fair
scheduling, block ``k`` of a source with share ``w`` is released at slot
``floor(k / w)`` and due by slot ``ceil((k + 1) / w)``; of the released
blocks the one due earliest takes the next slot.  Up to any slot every
source is then less than one block away from its exact share.

Shares are exact fractions, and the schedule covers the whole run: one task
deals the blocks out, holding one entry per source, and every document's slot
follows from its number within its source.  A source that has run out leaves
its slots to blocks that are released already, and the others go on in their
own proportions.  Every document appears exactly once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinder.llm.rows import col, free_name, stored
from cinder.operators.relational import checked_broadcast

BLOCK_ROWS = 8
# Blocks of a source whose slots are kept in one row of the schedule.
CHUNK_BLOCKS = 1_024
# Rows of a source that are numbered together; a large source has many such buckets.
BUCKET_ROWS = 4_096


def earliest_deadline_first(weights: Mapping[str, float], blocks: Mapping[str, int]) -> Iterator[tuple[int, str]]:
    """``slot, source`` for each of the ``blocks`` of every source, in order of slots."""
    exact = {s: Fraction(weights[s]) for s in blocks}
    total = sum(exact.values())
    # A block lasts total / weight slots, as a pair of whole numbers.
    length = {s: (total / w).as_integer_ratio() for s, w in exact.items()}
    waiting = [(0, s, 0) for s in sorted(blocks) if blocks[s]]
    due: list[tuple[int, str, int]] = []
    slot = 0
    while waiting or due:
        if not due:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, s, k = heapq.heappop(waiting)
            heapq.heappush(due, (-(-(k + 1) * length[s][0] // length[s][1]), s, k))
        _, s, k = heapq.heappop(due)
        yield slot, s
        slot += 1
        if k + 1 < blocks[s]:
            heapq.heappush(waiting, ((k + 1) * length[s][0] // length[s][1], s, k + 1))


def _schedule(weights: Mapping[str, float], blocks: Mapping[str, int]) -> Iterator[pd.DataFrame]:
    """``source, chunk, slots``: the slots of each source's blocks, a chunk of blocks a row."""
    taken: dict[str, list[int]] = {s: [] for s in blocks}
    chunks = dict.fromkeys(blocks, 0)
    for slot, s in earliest_deadline_first(weights, blocks):
        taken[s].append(slot)
        if len(taken[s]) == CHUNK_BLOCKS:
            yield pd.DataFrame({"source": [s], "chunk": [chunks[s]], "slots": [taken[s]]})
            taken[s], chunks[s] = [], chunks[s] + 1
    rest = [s for s in taken if taken[s]]
    if rest:
        yield pd.DataFrame({"source": rest, "chunk": [chunks[s] for s in rest], "slots": [taken[s] for s in rest]})


def _label(source: str):
    """A source as text that is never null: null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), col(source).cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                source: str = "source", doc_id: str = "doc_id", flattening: float = 0.7,
                block_rows: int = BLOCK_ROWS, seed: int = 1, into: str = "mix") -> DataFrame:
    """``docs`` with a struct ``into`` of ``block`` (number within the
    source), ``slot`` (place of that block in the mixture) and ``place``
    (row within the block).  Reading in order of slot and place gives the
    mixture.

    ``weights`` maps sources to target weights; a source that it leaves out
    gets the smallest given one.  Without weights a source's weight is its
    number of documents to the power ``flattening``, which lifts small
    sources.  Rows of a source come in a seeded random order.  Null is a
    source of its own, identical rows are all kept, and an empty table
    gives an empty one.
    """
    spark = docs.sparkSession
    name, draw, bucket, first = (free_name(docs, n) for n in ("source_label", "draw", "bucket", "first_row"))
    sizes = {r[0]: r[1] for r in docs.groupBy(_label(source)).count().collect()}
    if weights is None:
        targets = {s: float(n) ** flattening for s, n in sizes.items()}
    else:
        given = {"" if s is None else f"={s}": w for s, w in weights.items() if w > 0}
        targets = {s: given.get(s, min(given.values(), default=1)) for s in sizes}
    blocks = {s: -(-n // block_rows) for s, n in sizes.items()}
    plan = spark.createDataFrame([(s, -(-n // BUCKET_ROWS)) for s, n in sizes.items()], f"`{name}` string, buckets int")
    chunk, slots = (free_name(docs, n) for n in ("chunk", "slots"))
    schedule = stored(spark.range(1, numPartitions=1).mapInPandas(
        lambda _: _schedule(targets, blocks), "source string, chunk bigint, slots array<bigint>"), "source_mixing")
    schedule = schedule.toDF(name, chunk, slots)

    drawn = (docs.withColumn(name, _label(source))
             .withColumn(draw, F.xxhash64(col(doc_id), F.lit(seed)))
             .join(F.broadcast(plan.select(name, F.col("buckets").alias(bucket))), name)
             .withColumn(bucket, F.pmod(F.shiftright(draw, 16), F.col(bucket))))
    before = Window.partitionBy(name).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (drawn.groupBy(name, bucket).count()
              .select(name, bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first)))
    row = F.row_number().over(Window.partitionBy(name, bucket).orderBy(draw, col(doc_id))) - 1
    numbered = drawn.withColumn(draw, row).join(firsts, [name, bucket]).withColumn(draw, F.col(draw) + F.col(first))
    block = F.floor(F.col(draw) / block_rows)
    numbered = (numbered.withColumn(chunk, F.floor(block / CHUNK_BLOCKS))
                .join(checked_broadcast(schedule), [name, chunk]))
    slot = F.get(slots, (block % CHUNK_BLOCKS).cast("int"))
    return numbered.select(*map(col, docs.columns), F.struct(
        block.alias("block"), slot.alias("slot"),
        (F.col(draw) % block_rows).cast("int").alias("place")).alias(into))


def in_mixing_order(mixed: DataFrame, into: str = "mix") -> DataFrame:
    """``mixed`` laid out so that files read in order give the mixture."""
    return mixed.orderBy(F.col(into)["slot"], F.col(into)["place"])
