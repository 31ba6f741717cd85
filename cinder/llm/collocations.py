"""Phrases whose words occur together far more often than by chance.

Counting follows the stripes pattern: a stripe belongs to a prefix of none,
one or more words and holds a counter of the words that come next.  Tasks
build stripes from whole texts, and stripes of the same prefix are merged
entry by entry.  The merged stripes then give everything else: an entry is
the count of an extension, the sum of a stripe that of its prefix, and the
largest entries tell which phrases are mere parts of longer ones.

Stripes grow by one word a pass.  A phrase can't be more frequent than its
parts, so a pass follows only prefixes whose parts were frequent; a bit filter
of fixed size holds them.  The filter may let rare ones through, whose exact
counts then rule them out, but never stops a frequent one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinder.llm.rows import col, stored

# Bytes of text that a task counts together.
FLUSH_BYTES = 16 << 20
# Bits of the filter; 8 MB hold a few million frequent phrases sharply.
FILTER_BITS = 26
# A prefix with more than this part of all words has its stripe parted by the next word.
SHARE = 500
# Rows of an outgoing Arrow batch.
BATCH_ROWS = 50_000

STRIPES = "lang string, prefix string, part int, next array<string>, count array<bigint>"

# A-Z become lower-case, tabs blanks, and what ends a piece a line break.
_FOLD = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b
              for b in range(256))
_END = b"\xff"  # never part of valid UTF-8


def _words(texts: list[bytes]) -> list[bytes]:
    """The words of all texts in a row, with a mark after every piece."""
    folded = b"\n".join(texts).translate(_FOLD)
    return (folded.replace(b"\n", b" " + _END + b" ") + b" " + _END).split()


def _mix(hashes: list[np.ndarray]) -> np.ndarray:
    """Place in the filter of phrases given by the hashes of their first, second, ... words."""
    mixed = hashes[0]
    for other in hashes[1:]:
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) ^ other
    return (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - FILTER_BITS)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def count_stripes(texts: list[bytes], order: int, frequent: np.ndarray | None, parts: dict[str, int]) -> pa.Table:
    """Stripes of all prefixes of ``order`` words in ``texts``.

    Only prefixes in the filter ``frequent`` are followed.  What comes next
    has an entry of its own if the phrase without the first word is in the
    filter too; all else, and the end of a piece, counts under "".
    """
    coded = pa.array(_words(texts), pa.binary()).dictionary_encode()
    codes, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    size = len(known)
    ends = codes == pc.index(known, pa.scalar(_END, pa.binary())).as_py()
    if order == 0:
        starts, following = np.flatnonzero(~ends), codes[~ends]
    else:
        # alive[i]: the ``order`` words from i on are a frequent phrase of one piece.
        n = max(len(codes) - order + 1, 0)
        hashed = _hashes(known.to_pylist())[codes]
        place = _mix([hashed[j:j + n] for j in range(order)])
        alive = np.concatenate([frequent[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0, [False]])
        for j in range(order):
            alive[:n] &= ~ends[j:j + n]
        starts = np.flatnonzero(alive)
        following = np.where(alive[starts + 1], codes[np.minimum(starts + order, len(codes) - 1)], size)
    # Prefixes get dense numbers, word by word, so that a pair of numbers always fits 64 bits.
    prefix, firsts = np.zeros(len(starts), np.int64), starts[:1]
    for j in range(order):
        _, at, prefix = np.unique(prefix * size + codes[starts + j], return_index=True, return_inverse=True)
        firsts = starts[at]
    entry, count = np.unique(prefix * (size + 1) + following, return_counts=True)
    prefix, following = entry // (size + 1), entry % (size + 1)

    names = [known.take(pa.array(codes[firsts + j])) for j in range(order)]
    names = pc.binary_join_element_wise(*names, b" ") if order else pa.array([b""] * len(firsts), pa.binary())
    part = np.zeros(len(entry), np.int64)
    listed = pc.index_in(names, pa.array([p.encode() for p in parts], pa.binary())).fill_null(-1).to_numpy()
    hot = np.flatnonzero(listed[prefix] >= 0)
    if len(hot):
        words = known.take(pa.array(np.minimum(following[hot], size - 1))).to_pylist()
        part[hot] = _hashes(words) % np.array(list(parts.values()), np.uint64)[listed[prefix[hot]]]
        order_by = np.lexsort((part, prefix))
        prefix, following, part, count = (a[order_by] for a in (prefix, following, part, count))
    edges = np.flatnonzero(np.concatenate([[True], (np.diff(prefix) != 0) | (np.diff(part) != 0)])[:len(prefix)])
    offsets = pa.array(np.append(edges, len(prefix)).astype(np.int32))
    following = pa.concat_arrays([known, pa.array([b""], pa.binary())]).take(pa.array(following))
    return pa.table({
        "prefix": names.take(pa.array(prefix[edges])).cast(pa.string()), "part": pa.array(part[edges], pa.int32()),
        "next": pa.ListArray.from_arrays(offsets, _text(following)),
        "count": pa.ListArray.from_arrays(offsets, pa.array(count, pa.int64()))})


def _text(words: pa.Array) -> pa.Array:
    """Words as text; the mark of a piece's end is none."""
    return pc.if_else(pc.equal(words, pa.scalar(_END, pa.binary())), pa.scalar(b"", pa.binary()), words).cast(pa.string())


def _merged(docs: DataFrame, order: int, frequent: np.ndarray | None, parts: dict[tuple, int],
            least: int) -> DataFrame:
    """``lang, prefix, next, count`` of all stripes of one order, merged over
    all texts.  Entries below ``least`` are put together under ""."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, hot = shared.value
        waiting, size = defaultdict(list), 0

        def flush():
            for lang, texts in waiting.items():
                own = {p: k for (of, p), k in hot.items() if of in (lang, None)}
                found = count_stripes(texts, order, bits, own)
                found = found.add_column(0, "lang", pa.array([lang] * len(found), pa.string()))
                yield from found.combine_chunks().to_batches(BATCH_ROWS)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                waiting[lang].append(text)
                size += len(text)
                if size > FLUSH_BYTES:
                    yield from flush()
                    waiting.clear()
                    size = 0
        yield from flush()

    entries = (docs.mapInArrow(run, STRIPES).repartition("lang", "prefix", "part")
               .select("lang", "prefix", "part", F.explode(F.arrays_zip("next", "count")).alias("entry"))
               .groupBy("lang", "prefix", "part", F.col("entry.next").alias("next"))
               .agg(F.sum("entry.count").alias("count")))
    kept = F.when(F.col("count") >= least, F.col("next")).otherwise("")
    return entries.groupBy("lang", "prefix", "part", kept.alias("next")).agg(F.sum("count").alias("count"))


def _filter_of(stripes: DataFrame) -> np.ndarray:
    """The bit filter of all phrases that the entries of ``stripes`` spell."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = [p.encode().split(b" ") for p in batch.column(0).to_pylist()]
            if phrases:
                yield pa.RecordBatch.from_arrays([pa.array(_mix([_hashes(list(w)) for w in zip(*phrases)]).astype(np.int64))],
                                                 names=["place"])

    phrases = stripes.filter("next <> ''").select(F.ltrim(F.concat_ws(" ", "prefix", "next")))
    blocks = (phrases.mapInArrow(places, "place bigint").groupBy(F.expr("place div 32").alias("block"))
              .agg(F.expr("bit_or(shiftleft(1L, cast(place % 32 as int)))").alias("bits")).toArrow())
    filled = np.zeros(1 << FILTER_BITS - 5, "<u4")
    filled[blocks["block"].to_numpy()] = blocks["bits"].to_numpy()
    return filled.view(np.uint8)


def find_collocations(docs: DataFrame, least: int = 10, longest: int = 3, covered: int = 50, best: int = 2_000,
                      text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``best`` collocations of each language: ``lang, rank, phrase, a, l,
    r, n, score``.

    A candidate is a phrase of 2 to ``longest`` words within one piece of text
    that occurs at least ``least`` times (``a``).  Parted after some of its
    words, the parts occur ``l`` and ``r`` times, and the lowest millionths of
    ``a * a / (l * r)`` over all ways to part it are its score.  Candidates of which at
    least ``covered`` per cent lie in one and the same longer candidate are
    left out.  ``n`` is the number of words in the language.

    A null language is ``und``.  Null and empty texts have no words, repeated
    rows count each time, and bytes that are no valid UTF-8 count as U+FFFD.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.make_valid_utf8(col(lang).cast("string")), F.lit("und")).alias("lang"),
                        F.make_valid_utf8(col(text).cast("string")).alias("text")).filter("text <> ''")
    levels, frequent, parts, total = [], None, {(None, ""): SHARE}, None
    for order in range(longest):
        level = stored(_merged(texts, order, frequent, parts, least), f"collocations/{order}")
        levels.append(level)
        if order + 1 < longest:
            total = total or level.agg(F.sum("count")).first()[0] or 1
            # At most SHARE phrases have so large a share of all words.
            hot = level.filter(f"next <> '' AND count * {SHARE} > {total}").collect()
            parts = {(r["lang"], f"{r['prefix']} {r['next']}".removeprefix(" ")): 1 + r["count"] * SHARE // total for r in hot}
            frequent = _filter_of(level)

    words = levels[0].groupBy("lang").agg(F.sum("count").alias("n"))
    stripes = levels[1]
    for level in levels[2:]:
        stripes = stripes.unionByName(level)
    totals = stripes.groupBy("lang", "prefix").agg(F.sum("count").alias("times"))
    found = stripes.filter("next <> ''").select(
        "lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.col("count").alias("a"))

    spelled = F.split("phrase", " ")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.size(spelled) - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice(spelled, F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice(spelled, F.col("k") + 1, F.size(spelled)), " ").alias("right"))
    scored = (cuts.join(totals.toDF("lang", "left", "l"), ["lang", "left"])
              .join(totals.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("(1000000 * cast(a AS decimal(19, 0)) * a) div (cast(l AS decimal(19, 0)) * r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    longer = found.filter(F.size(spelled) > 2).select("lang", "a", spelled.alias("w"))
    inner = longer.select("lang", "a", "w", F.explode(F.sequence(F.lit(2), F.size("w") - 1)).alias("size"))
    inner = inner.select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)).alias("at"))
    within = (inner.groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase"))
              .agg(F.max("a").alias("most")))
    kept = (scored.join(within, ["lang", "phrase"], "left")
            .filter(F.coalesce(F.col("most"), F.lit(0)) * 100 < F.col("a") * covered)
            .select("lang", "phrase", "a", "cut.*"))

    # Ranked in parts first, so that no task sees all phrases of a language.
    order_by = [F.desc("score"), F.desc("a"), F.col("phrase")]
    some = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order_by))
    ranked = kept.withColumn("rank", some).filter(F.col("rank") <= best)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order_by)))
    return (ranked.filter(F.col("rank") <= best).join(words, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
