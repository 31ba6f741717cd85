"""Find and remove documents that hold passages of benchmark items.

A prefix-filtered containment join.  Every window of an item must occur
whole, so one of its words is enough as join prefix: the rarest one, by
counts over all documents.  Only where a document has such a word, and room for
the window around it, is the window looked up by its hash and compared word by
word.  The time for a text grows with its length, however often words recur.

Items are joined in blocks of a bounded number of text bytes, so a
benchmark of any size is searched with bounded memory per task.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.llm.rows import col, free_name, map_texts

WINDOW_WORDS = 10
# Item text held by every task at once.
BLOCK_BYTES = 32_000_000

# A-Z become a-z; every other ASCII character that is no digit or a-z parts words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, lower-cased in ASCII."""
    return text.translate(_FOLD).split() if text else []


def word_counts(docs: DataFrame, text: str, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs in all documents; one row per word
    and task is shuffled."""
    known = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(filter(known.value.__contains__, words_of(value)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
            names=["word", "n"])

    counted = docs.select(col(text).cast("string")).mapInArrow(count, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _hash(words: list[bytes]) -> int:
    return xxhash.xxh64_intdigest(b" ".join(words))


class PassageIndex:
    """Windows of benchmark items, reached through their rarest words.

    ``around`` tells for each such word how many words a window has before it
    and in all.  ``hashes`` holds the hashes of all windows in order, ``item``
    and ``start`` where they stand; a window that recurs in its item is held once.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], counts: dict[bytes, int],
                 window: int) -> None:
        shared: dict[bytes, bytes] = {}
        self.items = [(one, [shared.setdefault(w, w) for w in words]) for one, words in items]
        around: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        hashes, places = array("Q"), (array("I"), array("I"))
        for k, (_, words) in enumerate(self.items):
            size = min(window, len(words))
            ranks = [(counts.get(w, 0), w) for w in words]
            own: dict[int, int] = {}
            for start in range(len(words) - size + 1 if words else 0):
                known = _hash(words[start:start + size])
                first = own.setdefault(known, start)
                if first < start and words[first:first + size] == words[start:start + size]:
                    continue
                part = ranks[start:start + size]
                before = part.index(min(part))
                around[words[start + before]].add((before, size))
                hashes.append(known)
                places[0].append(k)
                places[1].append(start)
        self.around = {word: sorted(found) for word, found in around.items()}
        values = np.array(hashes, np.uint64)
        order = np.argsort(values, kind="stable")
        self.hashes = values[order]
        self.item, self.start = (np.array(p, np.uint32)[order] for p in places)

    def search(self, words: list[bytes]) -> tuple[set[int], set[int]]:
        """Positions of ``words`` inside an occurring window, and the items that have one."""
        around, total = self.around, len(words)
        spans = [(at - before, size) for at, word in enumerate(words) if word in around
                 for before, size in around[word] if before <= at <= total - size + before]
        hit: set[int] = set()
        found: set[int] = set()
        if not spans:
            return hit, found
        wanted = np.array([_hash(words[start:start + size]) for start, size in spans], np.uint64)
        first, last = (np.searchsorted(self.hashes, wanted, side) for side in ("left", "right"))
        seen: dict[int, list[bytes]] = {}
        for i in np.flatnonzero(first < last).tolist():
            start, size = spans[i]
            passage = words[start:start + size]
            if seen.get(int(first[i])) != passage:
                same = [k for k, at in zip(self.item[first[i]:last[i]].tolist(), self.start[first[i]:last[i]].tolist())
                        if self.items[k][1][at:at + size] == passage]
                if not same:
                    continue
                found.update(same)
                seen[int(first[i])] = passage
            hit.update(range(start, start + size))
        return hit, found


def passage_indexes(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str,
                    window: int) -> Iterator[PassageIndex]:
    """One index per block of items; only one block is on the driver at a time."""
    rows = items.select(col(item_id).cast("string").alias("id"), col(item_text).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        held = [(r["id"], words_of((r["text"] or "").encode())) for r in part.collect()]
        yield PassageIndex(held, word_counts(docs, text, {w for _, ws in held for w in ws}), window)


def _searcher(docs: DataFrame, index: PassageIndex):
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def make():
        index = shared.value

        def score(texts: list) -> dict[str, object]:
            split = [words_of(t) for t in texts]
            found = [index.search(words) for words in split]
            return {"n_words": [len(words) for words in split],
                    "hit": [sorted(hit) for hit, _ in found],
                    "items": [sorted({i for k in ks if (i := index.items[k][0]) is not None})
                              for _, ks in found]}
        return score
    return make


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW_WORDS) -> DataFrame:
    """What each document shares with the benchmark items.

    Returns ``doc_id, n_words, hit`` (positions of the words inside an
    occurring window, in order) and ``items`` (ids with such a window,
    sorted as strings).  An item shorter than ``window`` words is one
    window.  A null or empty text has no words and no hits; items without
    words match nothing; an item without an id marks words but adds no id.
    Repeated rows of a document give one row; an empty table gives none.
    """
    plain = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    kinds = {"n_words": "bigint", "hit": "array<int>", "items": "array<string>"}
    scans = [map_texts(plain, "text", kinds, _searcher(docs, index))
             .select("doc_id", F.xxhash64("text").alias("content"), "result.*")
             for index in passage_indexes(docs, items, text, item_id, item_text, window)]
    merged = reduce(DataFrame.unionByName, scans).groupBy("doc_id", "content").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("hit")))).alias("hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return merged.drop("content")


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the rows that hold a window of any item.

    All columns stay as they are; rows with a null or empty text are kept.
    No row is shuffled.
    """
    kept, into = docs, free_name(docs, "passages")
    kinds = {"n_words": "bigint", "hit": "array<int>", "items": "array<string>"}
    for index in passage_indexes(docs, items, text, item_id, item_text, window):
        kept = (map_texts(kept, text, kinds, _searcher(docs, index), into)
                .filter(F.size(F.col(into)["hit"]) == 0).drop(into))
    return kept
