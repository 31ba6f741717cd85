"""Recognise records that a stream has seen, with little memory.

A topic partition numbers its records, so what was seen is a few unbroken
intervals of numbers, not a list of them.  State grows with the gaps between
the intervals, and a repeat is recognised at any distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

POSITION = ["topic", "partition", "offset"]
# Offsets of a partition whose intervals are kept together; a busy partition
# is spread over the tasks by such stretches.
STRETCH = 1_000_000

INTERVALS = "starts array<bigint>, ends array<bigint>"


def covered(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each offset lies in one of the sorted, disjoint intervals."""
    if not len(starts):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(starts, offsets, "right") - 1
    return (at >= 0) & (offsets <= ends[at])


def with_offsets(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals after adding offsets that none of them covers."""
    starts, ends = np.concatenate([starts, offsets]), np.concatenate([ends, offsets])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1] + 1
    return starts[np.append(True, apart)[:len(starts)]], ends[np.append(apart, True)[-len(ends):]]


def _first_seen(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(a, np.int64) for a in (state.get if state.exists else ([], [])))
    for part in parts:
        offsets = part["offset"].to_numpy(np.int64)
        new = ~covered(offsets, starts, ends) & ~part["offset"].duplicated().to_numpy()
        if new.any():
            starts, ends = with_offsets(offsets[new], starts, ends)
            yield part[new]
    state.update((starts.tolist(), ends.tolist()))


def first_at_position(records: DataFrame) -> DataFrame:
    """The first record of every ``topic, partition, offset`` in a stream.

    Other columns pass unchanged.  Numbers and times travel as text, since
    data frames of pandas can't hold every one of them beside a null.
    """
    kinds = {f.name: f.dataType for f in records.schema.fields if f.name not in POSITION}
    plain = {n for n, kind in kinds.items() if isinstance(kind, (T.StringType, T.BinaryType))}
    times = {n for n, kind in kinds.items() if isinstance(kind, T.TimestampType)}
    packed = records.select(*POSITION, *(
        n if n in plain else (F.unix_micros(n) if n in times else F.col(n)).cast("string").alias(n) for n in kinds),
        F.floor(F.col("offset") / STRETCH).alias("_stretch"))
    found = packed.groupBy("topic", "partition", "_stretch").applyInPandasWithState(
        _first_seen, packed.schema, INTERVALS, "append", GroupStateTimeout.NoTimeout)
    return found.select(*(
        n if n in plain or n in POSITION else F.timestamp_micros(F.col(n).cast("bigint")).alias(n) if n in times
        else F.col(n).cast(kinds[n]).alias(n) for n in records.columns))
