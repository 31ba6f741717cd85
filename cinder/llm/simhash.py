"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints within ``max_bits`` differ by at most half of that in one
of their 32-bit halves.  Each half gets a vantage-point tree: an inner node
parts the values by their Hamming distance to a vantage value, and the
triangle inequality tells which sides can hold a partner.  A fingerprint is
at home in one leaf and visits the few others that its radius reaches;
within a leaf, whole fingerprints are compared, so every pair is exact.

Halves are used because whole random fingerprints are nearly all equally
far apart: a radius of three then reaches both sides of most nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.llm.components import connected_components
from cinder.llm.rows import col, free_name, map_texts, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints that the trees are fitted on; the trees only decide where
# fingerprints meet, never which pairs count.
SAMPLE_ROWS = 16_384
LEAF_ROWS = 1_024
# A leaf of more rows than this is compared in several groups.
GROUP_ROWS = 16_384
_HASHED_AT_ONCE = 65_536


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are parted by ASCII white space and lower-cased in ASCII.  Fewer
    words than a shingle are one shingle; no words give zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    stops = ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), _HASHED_AT_ONCE):
        hashes = np.array([digest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[k:k + _HASHED_AT_ONCE], stops[k:k + _HASHED_AT_ONCE])],
                          dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str, shingle_words: int, into: str) -> DataFrame:
    """``docs`` with a struct ``into`` holding ``print``, the fingerprint as a signed 64-bit number."""
    def make():
        return lambda texts: {"print": [fingerprint(t, shingle_words) for t in texts]}
    return map_texts(docs, text, {"print": "bigint"}, make, into)


class VantageTree:
    """A balanced vantage-point tree over 32-bit values under Hamming distance."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        rng = np.random.default_rng(7)
        self.depth = depth
        inner = (1 << depth) - 1
        self.vantage = np.zeros(inner, np.uint32)
        self.radius = np.zeros(inner, np.int64)
        parts = {0: sample}
        for node in range(inner):
            part = parts.pop(node)
            self.vantage[node] = part[rng.integers(len(part))] if len(part) else rng.integers(1 << 32)
            away = np.bitwise_count(part ^ self.vantage[node]).astype(np.int64)
            self.radius[node] = np.median(away) if len(part) else 16
            parts[2 * node + 1], parts[2 * node + 2] = (part[away <= self.radius[node]],
                                                        part[away > self.radius[node]])

    def leaves(self, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that may hold a value within ``reach`` of the row's."""
        rows = np.arange(len(values))
        nodes = np.zeros(len(values), np.int64)
        for _ in range(self.depth):
            away = np.bitwise_count(values[rows] ^ self.vantage[nodes]).astype(np.int64)
            near = away - reach <= self.radius[nodes]
            far = away + reach > self.radius[nodes]
            rows, nodes = (np.concatenate((rows[near], rows[far])),
                           np.concatenate((2 * nodes[near] + 1, 2 * nodes[far] + 2)))
        return rows, nodes


def halves(prints: np.ndarray) -> list[np.ndarray]:
    whole = prints.astype(np.int64).view(np.uint64)
    return [(whole >> np.uint64(32)).astype(np.uint32), whole.astype(np.uint32)]


def links_within(group: np.ndarray, home: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs of a ``group`` row and a ``home`` row that differ in 1 to
    ``max_bits`` bits, thinned: rows already joined are not joined again."""
    found: list[tuple[int, int]] = []
    root = np.arange(len(home))
    for start in range(0, len(group), 256):
        block = group[start:start + 256]
        near = np.bitwise_count(block[:, None] ^ home[None, :]) <= max_bits
        for row in np.flatnonzero(near.sum(axis=1) > np.isin(block, home)):
            own = np.flatnonzero(near[row])
            roots, first = np.unique(root[own], return_index=True)
            found += [(block[row], home[own[at]]) for at in first if home[own[at]] != block[row]]
            for other in roots[1:]:
                root[root == other] = roots[0]
    return found


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of the distinct values of ``prints.print`` that differ
    in 1 to ``max_bits`` bits, thinned to what keeps every group connected."""
    spark = prints.sparkSession
    total = prints.count()
    sample = np.array([r[0] for r in prints.select("print").orderBy(F.xxhash64("print"))
                      .limit(SAMPLE_ROWS).collect()], dtype=np.int64)
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / LEAF_ROWS))))
    trees = [VantageTree(half, depth) for half in halves(sample)]
    groups = []
    for tree, half in zip(trees, halves(sample)):
        share = np.bincount(tree.leaves(half, 0)[1], minlength=(2 << depth) - 1) / max(len(sample), 1)
        groups.append(np.maximum(1, np.ceil(share * total / GROUP_ROWS)).astype(np.int64))
    model = spark.sparkContext.broadcast((trees, groups))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees, groups = model.value
        for frame in frames:
            values = frame["print"].to_numpy()
            for k, half in enumerate(halves(values)):
                home = trees[k].leaves(half, 0)
                at = np.empty(len(values), np.int64)
                at[home[0]] = home[1]
                # Of two leaves that reach each other, only the later one is visited.
                rows, leaf = trees[k].leaves(half, max_bits // 2)
                rows, leaf = rows[leaf >= at[rows]], leaf[leaf >= at[rows]]
                for part in range(int(groups[k].max())):
                    asks = groups[k][leaf] > part
                    own = (leaf == at[rows]) & (values[rows] % groups[k][leaf] == part)
                    yield pd.DataFrame({"tree": k, "leaf": leaf[asks], "part": part,
                                        "print": values[rows[asks]], "home": own[asks]})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values = group["print"].to_numpy().view(np.uint64)
        found = links_within(values, values[group["home"].to_numpy()], max_bits)
        return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    placed = prints.select("print").mapInPandas(
        place, "tree int, leaf bigint, part int, print bigint, home boolean")
    return placed.groupBy("tree", "leaf", "part").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id, fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest document id reachable over fingerprints
    that differ in at most ``max_bits`` bits.  Texts without words have
    fingerprint zero and link like any other.  Every input row gives one
    row; a group whose ids are all null has a null ``component_id``.
    """
    plain = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    marked = stored(fingerprints(plain, "text", shingle_words, "mark").select("doc_id", "mark.print"),
                    "simhash")
    groups = _groups(marked, "doc_id", max_bits)
    return marked.join(groups, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first").alias("component_id"))


def _groups(marked: DataFrame, rank: str, max_bits: int) -> DataFrame:
    """``print, first``: each distinct fingerprint with the smallest ``rank`` of its group."""
    prints = stored(marked.groupBy("print").agg(F.min(rank).alias("first")), "simhash")
    parts = stored(connected_components(near_links(prints, max_bits))
                   .select(F.col("node").alias("print"), "root"), "simhash")
    linked = prints.join(parts, "print")
    firsts = linked.groupBy("root").agg(F.min("first").alias("group_first"))
    return (prints.join(linked.select("print", "root").join(firsts, "root").drop("root"), "print", "left")
            .select("print", F.coalesce("group_first", "first").alias("first")))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: the one with the
    smallest id, of equal ids the one whose text hashes lowest.

    Rows with a null id come after all others.  Identical rows count as
    copies of each other.  All columns stay as they are.
    """
    mark = free_name(docs, "mark")
    order = F.struct(col(doc_id).isNull(), col(doc_id), F.xxhash64(col(text), F.lit(1)))
    marked = stored(fingerprints(docs.select(col(doc_id), col(text)), text, shingle_words, mark)
                    .select(F.col(mark)["print"].alias("print"), order.alias("rank")), "simhash")
    firsts = _groups(marked, "rank", max_bits).select("first").distinct()
    key = free_name(docs, "rank")
    kept = docs.withColumn(key, order).join(firsts.withColumnRenamed("first", key), key, "left_semi")
    return kept.drop(key).dropDuplicates([doc_id, text])
