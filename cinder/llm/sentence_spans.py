"""Remove passages that repeat across documents, sentence by sentence.

Every run of several consecutive sentences is hashed, runs are joined over
all documents, and the sentences of every occurrence but the first are cut.
The shortest runs with enough sentences and words are taken from each sentence
on and up to each sentence, so a repeated passage is covered to its last word,
and runs of very short sentences, which recur by chance, never count.  In
scripts that put no blanks between words, such as Chinese or Thai, two
characters count as a word.  Long stretches without an end mark are parted after
words that a hash picks, so a passage is parted alike whatever stands before
it, and an edited word only disturbs the parts around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.llm.rows import col, free_name, stored
from cinder.operators.relational import checked_broadcast

SPAN_SENTENCES = 3
SPAN_WORDS = 16
# Longer sentences are parted after one word in PART_EVERY, at the latest after this many.
SENTENCE_WORDS = 12
PART_EVERY = 8

# A sentence ends at an end mark before white space, or at a line break.
_SENTENCE = re.compile(rb"[^\n.!?]*+(?:[.!?]++(?!\s)[^\n.!?]*+)*+(?:[.!?]++|\n|$)\s*")
_WORD = re.compile(rb"\s*\S+\s*")
# Characters of scripts without blanks: Thai, Lao, Burmese, Khmer, Japanese and Chinese, in UTF-8.
_CHARACTER = (rb"[\xe0\xe1\xe3-\xe9]"
              rb"(?:(?<=\xe0)[\xb8-\xbb]|(?<=\xe1)[\x80-\x82\x9e\x9f]|(?<=[\xe3-\xe9])[\x80-\xbf])[\x80-\xbf]")
_UNSPACED = re.compile(_CHARACTER)
_CHARACTER_OR_WORD = re.compile(rb"\s*(?:%b|(?:(?!%b)\S)+)\s*" % (_CHARACTER, _CHARACTER))
# Full-width end marks need no white space after them.
_AFTER_WIDE_MARK = re.compile(rb"(?<=\xe3\x80\x82)|(?<=\xef\xbc[\x81\x9f])")


def _is_unspaced(text: bytes) -> bool:
    return not text.isascii() and _UNSPACED.search(text) is not None


def _parted(text: bytes | None) -> tuple[list[bytes], list[bytes], list[int]]:
    """The pieces of a text, the same with one blank between words, and their numbers of words."""
    text = text or b""
    if _is_unspaced(text):
        return _parted_unspaced(text)
    pieces: list[bytes] = []
    plain: list[bytes] = []
    sizes: list[int] = []
    for piece in filter(None, _SENTENCE.findall(text)):
        words = piece.split()
        joined = b" ".join(words)
        if len(words) <= SENTENCE_WORDS:
            pieces.append(piece)
            plain.append(joined)
            sizes.append(len(words))
            continue
        # Where single blanks part the words, lengths tell where to cut.
        whole = None if piece.startswith(joined) else _WORD.findall(piece)
        at = 0
        for start, end in _cuts(words):
            joined = b" ".join(words[start:end])
            after = len(piece) if end == len(words) else at + len(joined) + 1
            pieces.append(b"".join(whole[start:end]) if whole else piece[at:after])
            plain.append(joined)
            sizes.append(end - start)
            at = after
    return pieces, plain, sizes


def _parted_unspaced(text: bytes) -> tuple[list[bytes], list[bytes], list[int]]:
    pieces: list[bytes] = []
    sizes: list[int] = []
    for part in _AFTER_WIDE_MARK.split(text):
        for piece in filter(None, _SENTENCE.findall(part)):
            whole = _CHARACTER_OR_WORD.findall(piece)
            words = [w.strip() for w in whole]
            short = len(words) <= SENTENCE_WORDS
            for start, end in [(0, len(words))] if short else _cuts(words):
                pieces.append(piece if short else b"".join(whole[start:end]))
                sizes.append(end - start - sum(map(bool, map(_UNSPACED.match, words[start:end]))) // 2)
    return pieces, [b" ".join(piece.split()) for piece in pieces], sizes


def _cuts(words: list[bytes]) -> list[tuple[int, int]]:
    """Where a long sentence is parted: after words picked by a hash, or at the greatest length."""
    found, start = [], 0
    for cut in [*[i for i, word in enumerate(words, 1) if not crc32(word) % PART_EVERY], len(words)]:
        while start < cut:
            end = min(start + SENTENCE_WORDS, cut)
            found.append((start, end))
            start = end
    return found


def sentences(text: bytes | None) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a text, which joined give it back, and their numbers of words."""
    pieces, _, sizes = _parted(text)
    return pieces, np.array(sizes, np.int64)


def spans(sizes: np.ndarray, least_sentences: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the shortest runs that begin or end at each sentence."""
    count = len(sizes)
    total, at = np.concatenate(([0], np.cumsum(sizes))), np.arange(count)
    ends = np.maximum(np.searchsorted(total, total[:-1] + least_words), at + least_sentences)
    starts = np.minimum(np.searchsorted(total, total[1:] - least_words, side="right"), at + 2 - least_sentences) - 1
    runs = np.concatenate(((at * (count + 1) + ends)[ends <= count], (starts * (count + 1) + at + 1)[starts >= 0]))
    return np.divmod(np.unique(runs), count + 1)


def _span_rows(docs: DataFrame, least_sentences: int, least_words: int) -> DataFrame:
    """``doc_id, content, at, size, span``: one row per run of sentences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            for first in range(0, len(texts), 500):
                rows, starts, lengths, hashes = [], [], [], []
                for row, text in enumerate(texts[first:first + 500], first):
                    _, parts, sizes = _parted(text)
                    begins, ends = spans(np.array(sizes, np.int64), least_sentences, least_words)
                    # A run is known by its words alone: white space may differ between copies.
                    plain = b" ".join(filter(None, parts))
                    places = np.cumsum([0, *[len(part) + 1 if part else 0 for part in parts]])
                    hashes += [xxhash.xxh64_intdigest(plain[a:b - 1])
                               for a, b in zip(places[begins].tolist(), places[ends].tolist())]
                    rows.append(np.full(len(ends), row))
                    starts.append(begins)
                    lengths.append(ends - begins)
                taken = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(taken), batch.column(1).take(taken),
                     pa.array(np.concatenate(starts), pa.int32()), pa.array(np.concatenate(lengths), pa.int32()),
                     pa.array(np.array(hashes, np.uint64).view(np.int64))],
                    names=["doc_id", "content", "at", "size", "span"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "content", "text").mapInArrow(
        run, f"doc_id {kind}, content bigint, at int, size int, span bigint")


def repeated_sentences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       least_sentences: int = SPAN_SENTENCES, least_words: int = SPAN_WORDS) -> DataFrame:
    """``doc_id, content`` (hash of the text) and ``repeated``: positions of
    the sentences inside a run that occurred before, in order of document
    id, then position.  Documents without any are absent."""
    plain = docs.select(col(doc_id).alias("doc_id"), col(text).cast("string").alias("text"))
    rows = _span_rows(plain.withColumn("content", F.xxhash64("text")), least_sentences, least_words)
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "content", "at")
    # Stored, so that the join below deals both sides anew and a span with very many rows is split.
    seen = stored(rows.groupBy("span").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                  .filter("n > 1").drop("n"), "sentence_spans")
    again = rows.join(seen, "span").filter(~place.eqNullSafe(F.col("first")))
    return (again.groupBy("doc_id", "content")
            .agg(F.collect_set(F.struct("at", "size")).alias("runs"))
            .select("doc_id", "content", F.array_sort(F.array_distinct(F.flatten(F.transform(
                "runs", lambda r: F.sequence(r["at"], r["at"] + r["size"] - 1))))).alias("repeated")))


def remove_repeated_sentences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                              least_sentences: int = SPAN_SENTENCES, least_words: int = SPAN_WORDS,
                              into: str = "cut") -> DataFrame:
    """``docs`` with the sentences of repeated passages cut out of ``text``,
    and a struct ``into`` of ``n_sentences`` and ``n_removed``.

    The first occurrence of a passage stays, so a later exact copy of a
    whole document is left with an empty text.  Nothing else changes: null
    texts stay null, texts shorter than a run stay as they are, and every
    row is returned.  Identical rows count as one document.
    """
    found = stored(repeated_sentences(docs, doc_id, text, least_sentences, least_words), "sentence_spans")
    names = [free_name(docs, n) for n in ("content", "repeated", "row")]
    keyed = docs.withColumn(names[0], F.xxhash64(col(text).cast("string")))
    found = found.select(F.col("doc_id").alias(names[2]), F.col("content").alias("same"),
                         F.col("repeated").alias(names[1]))
    joined = keyed.join(checked_broadcast(found), col(doc_id).eqNullSafe(F.col(names[2]))
                        & (F.col(names[0]) == F.col("same")), "left")
    joined = joined.select(*map(col, docs.columns), names[1])
    return _cut(joined, text, names[1], into)


def _cut(df: DataFrame, text: str, repeated: str, into: str) -> DataFrame:
    """``df`` with the listed sentences cut out of the text, in place of the list."""
    kept = df.drop(repeated)
    at, whole, names = df.columns.index(repeated), df.columns.index(text), [*kept.columns, into]

    def without(pieces: list[bytes], gone: list[int]) -> bytes:
        dropped = set(gone)
        return b"".join(p for i, p in enumerate(pieces) if i not in dropped)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(whole).cast(pa.binary()).to_pylist()
            lists = batch.column(at).to_pylist()
            counts = []
            for i, (value, gone) in enumerate(zip(texts, lists)):
                pieces, _ = sentences(value)
                counts.append((len(pieces), len(gone or ())))
                if gone:
                    texts[i] = without(pieces, gone)
            struct = pa.StructArray.from_arrays(
                [pa.array([c[k] for c in counts], pa.int64()) for k in (0, 1)], names=["n_sentences", "n_removed"])
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            columns[whole] = pa.array(texts, pa.binary()).view(pa.string())  # bytes that are no UTF-8 stay as they are
            yield pa.RecordBatch.from_arrays([*columns, struct], names=names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return df.mapInArrow(run, f"{fields}, `{into}` struct<n_sentences: bigint, n_removed: bigint>")
