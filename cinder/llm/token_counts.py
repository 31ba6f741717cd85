"""Count the tokens of each section of a text as part of the whole text.

Tokens depend on what surrounds them, so counts of separately encoded
sections don't add up to the count of the text.  Here a text is encoded
once, each token's character span is matched with the spans of the
sections, and a token that crosses a boundary belongs to the section that
holds its middle character (of two middle ones the first).
"""

from __future__ import annotations

import base64

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.rows import col, free_name, map_texts

# How text is split before byte pairs are merged: contractions, then runs of
# letters, digits or other marks with at most one blank before, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A byte-pair vocabulary: lines of a base64 token and its rank."""
    lines = spark.read.text(path).filter("value <> ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r[0].split() for r in lines)}


class SpanEncoder:
    """Encodes text into tokens with their character spans."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding("spans", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    def spans(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First and last character of every token; those of a split character share it."""
        tokens = np.array(self.encoding.encode_ordinary(text.decode("utf-8", "replace")), np.int64)
        ends = np.cumsum(self.sizes[tokens])
        character = np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80) - 1
        return character[ends - self.sizes[tokens]], character[ends - 1]


def line_starts(text: bytes) -> np.ndarray:
    """Characters at which the lines of a text start."""
    raw = np.frombuffer(text, np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80)
    return np.concatenate(([0], character[raw == 10]))


def join_fields(fields: dict[str, Column]) -> tuple[Column, Column]:
    """One text from several columns, a line break between them, and the
    characters at which each field starts.  Null fields are empty."""
    values = [F.coalesce(c.cast("string"), F.lit("")) for c in fields.values()]
    starts, at = [], F.lit(0)
    for value in values:
        starts.append(at.cast("int"))
        at = at + F.length(value) + 1
    return F.concat_ws("\n", *values), F.array(*starts)


def section_tokens(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", starts: str | None = None,
                   into: str = "tokens") -> DataFrame:
    """``docs`` with a struct ``into``: ``n_tokens`` of the whole text,
    ``per_section`` (counts that add up to it) and ``n_crossing``, the
    tokens that lie in more than one section.

    ``starts`` names a column of increasing character positions at which
    sections start, the first being 0; without it every line is a section.
    A null or empty text has no tokens and no sections by lines; bytes that
    are no UTF-8 count as replacement characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    given = free_name(docs, "joined")

    def make():
        encoder = SpanEncoder(shared.value)

        def one(text: bytes | None, begins: np.ndarray | None) -> tuple[int, list[int], int]:
            if not text:
                return 0, [0] * len(begins if begins is not None else ()), 0
            text = text.decode("utf-8", "replace").encode()
            begins = line_starts(text) if begins is None else begins
            first, last = encoder.spans(text)
            section = np.searchsorted(begins, (first + last) // 2, "right") - 1
            crossing = np.searchsorted(begins, first, "right") != np.searchsorted(begins, last, "right")
            return len(first), np.bincount(section, minlength=len(begins)).tolist(), int(crossing.sum())

        def score(texts: list) -> dict[str, object]:
            if starts is None:
                found = [one(t, None) for t in texts]
            else:
                found = []
                for value in texts:
                    head, _, rest = (value or b"\n").partition(b"\n")
                    found.append(one(rest, np.array(head.split(b",") if head else [0], np.int64)))
            return {name: [f[i] for f in found] for i, name in enumerate(kinds)}
        return score

    kinds = {"n_tokens": "bigint", "per_section": "array<int>", "n_crossing": "bigint"}
    if starts is None:
        return map_texts(docs, text, kinds, make, into)
    # The positions travel as a first line before the text.
    joined = docs.withColumn(given, F.concat(F.array_join(col(starts).cast("array<string>"), ","), F.lit("\n"),
                                             F.coalesce(col(text), F.lit(""))))
    return map_texts(joined, given, kinds, make, into).drop(given)
