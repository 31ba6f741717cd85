"""Encode texts into binary token files that give access to any single token.

A file stores ids as directly addressable codes.  An id is cut into chunks of
eight bits, lowest first.  Level 0 has the first chunk of every id, level 1
the second chunk of the ids that need one, and so on.  A bitmap per level
tells which ids go on, and a directory counts its set bits up to every 512th,
so the place of an id on the next level takes one look-up and a few bytes to
count.  Frequent tokens with small ids take one byte, and nothing has to be
decoded but the token that is asked for.

Layout of a file, in order: the eight bytes ``TOKENS01``; five big-endian
64-bit numbers (task, file of that task, tokens, documents, levels); per
document its id, whether it has one (one byte each) and the number of its
first token; per level its length, chunks, bitmap and directory.  Arrays are
little-endian.  A line break ends the file.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinder.llm.rows import col, stored
from cinder.operators.relational import checked_broadcast

MAGIC = b"TOKENS01"
HEAD = struct.Struct(">8s5Q")
BLOCK = 512
# Tokens of a file; a longer text has a file of its own.
FILE_TOKENS = 16_000_000
# Pieces whose ids a worker remembers, and bytes that they and their ids may take.
CACHED_PIECES = 1_000_000
CACHED_BYTES = 64 << 20
# New pieces that are encoded together.
JOINT_PIECES = 10_000
# Bytes of ids in an outgoing Arrow batch.
BATCH_BYTES = 16 << 20
# Texts that are parted into pieces at a time.
TEXTS = 1_024


def _endings(belongs: Callable[[str], bool], stop: int) -> np.ndarray:
    """Whether two bytes of a text end in such a character below ``stop``."""
    found = np.zeros((256, 256), bool)
    for character in filter(belongs, map(chr, range(stop))):
        *before, last = character.encode()
        found[before[-1:] or slice(None), last] = True
    return found


BLANK_END = _endings(str.isspace, 0x3001)
LETTER_END = _endings(str.isalpha, 0x800)


def _from_offsets(offsets: np.ndarray, data: bytes | np.ndarray, kind: pa.DataType) -> pa.Array:
    """Strings or binaries that lie one after another in ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype("<i8")), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


class PieceEncoder:
    """Ids of whole texts, as little-endian 32-bit numbers; recurring pieces are encoded once.

    In byte-level vocabularies a space after any other character than a blank
    always starts a new token, and so does a stop after a letter.  Texts are
    parted there and each piece is encoded alone.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known, self.found = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        size = self.tokenizer.get_vocab_size()
        self.blank_first = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)])
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.stops = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n" if c not in added])

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_joined(self, pieces: list[str]) -> pa.Array:
        """Ids of pieces whose only space comes first: no other token of their joined text starts with one."""
        ids = self._encode("".join(pieces))
        starts = np.flatnonzero(self.blank_first[ids])
        if len(starts) != len(pieces):
            raise ValueError("the vocabulary joins words across spaces")
        return _from_offsets(np.append(starts, len(ids)) * 4, ids, pa.large_binary())

    def _learn(self, pieces: pa.Array) -> None:
        places = pc.index_in(pieces, self.known)
        new = pieces.filter(places.is_null())
        if len(self.known) + len(new) > CACHED_PIECES or self.known.nbytes + self.found.nbytes > CACHED_BYTES:
            met = places.drop_null()
            self.known, self.found = self.known.take(met), self.found.take(met)
        joined, alone = [], []
        for p in new.to_numpy(zero_copy_only=False):
            (joined if p[0] == " " and p.count(" ") == 1 and not p[-1].isspace() else alone).append(p)
        found = [self._encode_joined(joined[at:at + JOINT_PIECES]) for at in range(0, len(joined), JOINT_PIECES)]
        found.append(pa.array([self._encode(p).tobytes() for p in alone], pa.large_binary()))
        self.known = pa.concat_arrays([self.known, pa.array(joined + alone, pa.large_string())])
        self.found = pa.concat_arrays([self.found, *found])

    def ids(self, texts: list[str] | pa.Array) -> list[bytes]:
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, "<i8")[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", "u1")[ends[0]:ends[-1]]
        ends = ends - ends[0]
        spaces, stops = np.flatnonzero(data == 0x20), np.flatnonzero(self.stops[data])
        starts = np.zeros(len(data) + 1, bool)
        starts[spaces[~BLANK_END[data[spaces - 2], data[spaces - 1]]]] = True
        starts[stops[LETTER_END[data[stops - 2], data[stops - 1]]]] = True
        starts[ends] = True
        starts = np.flatnonzero(starts)
        pieces = _from_offsets(starts, data, pa.large_string()).dictionary_encode()
        self._learn(pieces.dictionary)
        found = self.found.take(pc.index_in(pieces.dictionary, self.known)).take(pieces.indices)
        _, places, content = found.buffers()
        cuts = np.frombuffer(places, "<i8")[np.searchsorted(starts, ends)].tolist()
        content = memoryview(content or b"")
        return [bytes(content[a:b]) for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> PieceEncoder:
    """Kept between the tasks of a Python worker, with the pieces it knows."""
    return PieceEncoder(vocabulary)


def pack(ids: np.ndarray, starts: list[int], doc_ids: list[int | None], task: int = 0, file: int = 0) -> bytes:
    """The content of a token file."""
    levels, rest = [], ids
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64) if len(more) else np.zeros(0, np.int64)
        before = np.concatenate([[0], np.cumsum(ones)[:-1]]) if len(ones) else ones
        levels += [struct.pack("<Q", len(rest)), (rest & 0xFF).astype(np.uint8).tobytes(), bits.tobytes(),
                   before.astype("<u4").tobytes()]
        rest = rest[more] >> np.uint32(8)
    has_id = np.array([d is not None for d in doc_ids], np.uint8)
    return b"".join([HEAD.pack(MAGIC, task, file, len(ids), len(doc_ids), len(levels) // 4),
                     np.array([d or 0 for d in doc_ids], "<i8").tobytes(), has_id.tobytes(),
                     np.array(starts, "<u8").tobytes(), *levels])


class TokenFile:
    """A token file in memory; arrays are views of its bytes."""

    def __init__(self, content: bytes) -> None:
        magic, self.task, self.file, self.size, docs, levels = HEAD.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a token file")
        self._content, self._at = content, HEAD.size
        ids, has_id = self._array("<i8", docs), self._array("u1", docs)
        self.doc_ids = [d if known else None for d, known in zip(ids.tolist(), has_id.tolist())]
        self.starts = [*self._array("<u8", docs).tolist(), self.size]
        self.levels = []
        for _ in range(levels):
            n = int(self._array("<u8", 1)[0])
            self.levels.append((self._array("u1", n), self._array("u1", -(-n // 8)), self._array("<u4", -(-n // BLOCK))))

    def _array(self, kind: str, n: int) -> np.ndarray:
        found = np.frombuffer(self._content, kind, n, self._at)
        self._at += found.nbytes
        return found

    def _rank(self, level: int, i: int) -> int:
        """Ids before number ``i`` of a level that go on to the next one."""
        _, bits, before = self.levels[level]
        if i // BLOCK == len(before):  # the end of a level that fills its last block
            return len(self.levels[level + 1][0]) if level + 1 < len(self.levels) else 0
        partial = int.from_bytes(bits[i // BLOCK * (BLOCK // 8):-(-i // 8)].tobytes(), "little")
        return int(before[i // BLOCK]) + (partial & ((1 << i % BLOCK) - 1)).bit_count()

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        """The token at place ``i``; touches one chunk per level and one block of each bitmap."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            i = self._rank(level, i)
        return value

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The tokens from ``start`` up to ``stop``."""
        found = np.zeros(stop - start, "<u4")
        at = np.arange(stop - start)
        for level, (chunks, bits, _) in enumerate(self.levels):
            found[at] |= chunks[start:stop].astype("<u4") << np.uint32(8 * level)
            more = np.unpackbits(bits[start >> 3:-(-stop // 8)], bitorder="little")[start & 7:][:stop - start]
            at = at[more.astype(bool)]
            if not len(at):
                break
            start = self._rank(level, start)
            stop = start + len(at)
        return found


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0, doc_id: str = "doc_id",
                      text: str = "text", file_tokens: int = FILE_TOKENS) -> None:
    """Encode every text, append ``end_id`` to each and write token files into
    the new ``folder``, in ascending order of ``doc_id``.

    ``vocabulary`` is the JSON text of a byte-level tokenizer.  A null text is
    an empty one, null ids come first, and rows of the same id are all
    written, in an order of their own.  An empty table gives no token files.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, file = _encoder(shared.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        pieces, starts, ids, size = [], [], [], 0

        def packed() -> pa.RecordBatch:
            content = pack(np.frombuffer(b"".join(pieces), "<u4"), starts, ids, task, file)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["value"])

        parts = (batch.slice(at, TEXTS) for batch in batches for at in range(0, len(batch), TEXTS))
        for part in parts:
            for one, found in zip(part.column(0).to_pylist(), encoder.ids(part.column(1))):
                found += end
                if pieces and size + len(found) // 4 > file_tokens:
                    yield packed()
                    pieces, starts, ids, size, file = [], [], [], 0, file + 1
                pieces.append(found)
                starts.append(size)
                ids.append(one)
                size += len(found) // 4
        if pieces:
            yield packed()

    # The content's hash and the row's place part and order the rows of one id.
    rows = docs.select(col(doc_id).cast("bigint").alias("doc_id"),
                       F.coalesce(F.make_valid_utf8(col(text).cast("string")), F.lit("")).alias("text"))
    rows = rows.select("*", F.xxhash64("text").alias("content"), F.monotonically_increasing_id().alias("row"))
    order = ["doc_id", "content", "row"]
    # Spark's text writer puts the bytes of a string into the file as they are.
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the token files of
    ``folder``: the number of tokens before it in all files and its own ids as
    little-endian 32-bit numbers."""
    files = spark.read.format("binaryFile").load(folder).filter("length > 1").select("content")

    def number(k: int):
        """The k-th number of a file's head."""
        return F.conv(F.hex(F.substring("content", 9 + 8 * k, 8)), 16, 10).cast("bigint")

    sizes = files.select(number(0).alias("task"), number(1).alias("file"), number(2).alias("size"))
    earlier = Window.orderBy("task", "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(sizes.select("task", "file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset")),
                     "token_offsets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["task", "file", "doc_id", "start", "ids"]
        for batch in batches:
            for content in batch.column(0):
                tokens = TokenFile(content.as_py())
                rows, size = [], 0
                for one, start, stop in zip(tokens.doc_ids, tokens.starts, tokens.starts[1:]):
                    rows.append((tokens.task, tokens.file, one, start, tokens.tokens(start, stop).tobytes()))
                    size += 4 * (stop - start)
                    if size > BATCH_BYTES:
                        yield _batch(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, names)

    found = files.mapInArrow(run, "task bigint, file bigint, doc_id bigint, start bigint, ids binary")
    return (found.join(checked_broadcast(offsets), ["task", "file"])
            .select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "ids"))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
