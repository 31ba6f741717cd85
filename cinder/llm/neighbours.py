"""Approximate nearest neighbours by cosine over shifted Hilbert curves.

Every ordering projects the vectors onto a few random directions, shifts
them, and sorts them along a Hilbert curve through the projected space.
Spark parts each ordering into key ranges; a query is compared with the
ranges around its own place.  Each range ranks its best by their exact
cosine, and the best of all orderings are merged.

A range holds a bounded number of vectors, and the window a fixed share of
the ordering: in many dimensions close vectors are only slightly closer
than others, and a window of fixed length would lose them as a table grows.
Vectors travel unrounded and are compared in double precision, as the near
copies of one vector differ by less than any rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinder.llm.rows import col, stored

ORDERINGS = 20
DIRECTIONS = 8
BITS = 4
# Share of an ordering that a query sees on either side of its own range.
WINDOW_SHARE = 1 / 48
# Vectors in a range: at most as a task can hold, and at least enough that
# the window of a small table is not a handful of rows.
RANGE_ROWS = 16_384
LEAST_RANGE_ROWS = 192
# Vectors that range bounds are read from.
SAMPLE_ROWS = 20_000
# More than the cosines of unit vectors can be off by rounding.
ROUNDING = 1e-12
# Pairs of vectors whose exact cosine is computed at a time.
PAIRS = 1 << 16


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of ``cells``, whole numbers below ``2**bits``."""
    axes = [c.astype(np.uint64) for c in cells.T]
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):  # undo the turns and reflections of each level
        low, bit = np.uint64((1 << level) - 1), np.uint64(level)
        for i in range(len(axes)):
            turned = (axes[i] >> bit & one).astype(bool)
            swap = np.where(turned, np.uint64(0), (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(turned, axes[0] ^ low, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):  # Gray code across the axes
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip = np.where(axes[-1] >> np.uint64(level) & one, flip ^ np.uint64((1 << level) - 1), flip)
    keys = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << one | (axis ^ flip) >> np.uint64(level) & one
    return keys


class Curves:
    """Several Hilbert orderings, with range bounds read from a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, total: int, orderings: int = ORDERINGS) -> None:
        rng = np.random.default_rng(11)
        self.ranges = max(-(-total // RANGE_ROWS), min(round(1 / WINDOW_SHARE), total // LEAST_RANGE_ROWS), 1)
        self.reach = max(1, round(self.ranges * WINDOW_SHARE))
        self.directions = rng.normal(size=(orderings, sample.shape[1], min(DIRECTIONS, 64 // BITS)))
        self.shifts = rng.uniform(-0.3, 0.3, size=(orderings, self.directions.shape[2]))
        self.centre = sample.mean(axis=0)
        self.spread = [np.maximum(((sample - self.centre) @ d).std(axis=0), 1e-12) for d in self.directions]
        self.bounds = [np.sort(self.keys(sample, k))[
            np.linspace(0, len(sample), self.ranges + 1)[1:-1].astype(int)] for k in range(orderings)]

    def keys(self, vectors: np.ndarray, k: int) -> np.ndarray:
        away = (vectors - self.centre) @ self.directions[k] / self.spread[k] + self.shifts[k]
        # The logistic curve makes the cells of a direction about equally full.
        return hilbert_keys(((1 << BITS) / (1 + np.exp(-1.7 * away))).clip(0, (1 << BITS) - 1), BITS)

    def range_of(self, vectors: np.ndarray, k: int) -> np.ndarray:
        return np.searchsorted(self.bounds[k], self.keys(vectors, k), "right")


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.cumsum(vectors * vectors, axis=1)[:, -1])


def _best(asking: np.ndarray, data: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, row, cosine`` of the ``most`` nearest rows of each query, ties to
    the smaller id.  Cosines of unit vectors choose who is compared exactly:
    all that come within rounding of the last one wanted."""
    near = _unit(asking) @ _unit(data).T
    least = np.partition(near, -most, axis=1)[:, -most] - ROUNDING
    q, d = np.nonzero(near >= least[:, None])
    # Summed from first to last, so equal vectors have equal cosines everywhere.
    dots = [np.cumsum(asking[q[at:at + PAIRS]] * data[d[at:at + PAIRS]], axis=1)[:, -1] for at in range(0, len(q), PAIRS)]
    score = np.concatenate(dots) / (_length(asking)[q] * _length(data)[d]) + 0.0
    order = np.lexsort((ids[d], -score, q))
    q, d, score = q[order], d[order], score[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < most
    return q[first], d[first], score[first]


def nearest_neighbours(vectors: DataFrame, is_query, neighbours: int = 5, vec_id: str = "vec_id",
                       embedding: str = "embedding", orderings: int = ORDERINGS) -> DataFrame:
    """The nearest rows by cosine of every row for which ``is_query`` holds.

    Returns ``query_id, rank`` (from 1)``, vec_id, score``: the exact cosine
    in double precision, nearest first, ties to the smaller id.  Every other
    row is a candidate.  Vectors that are null, zero, or hold a null or a
    non-finite number take no part, nor do those of another length than
    most.  Equal vectors are searched once and listed by their smallest ids,
    so no number of copies crowds out a neighbour.
    """
    spark = vectors.sparkSession
    numbers = col(embedding).cast("array<double>")
    sound = (~F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
             & F.exists(numbers, lambda x: x != 0))
    rows = (vectors.select(col(vec_id).alias("vec_id"), numbers.alias("vector"), is_query.alias("asks"))
            .filter("vec_id is not null").filter(sound))
    common = rows.groupBy(F.size("vector")).count().orderBy(F.desc("count"), "size(vector)").first()
    rows = rows.filter(F.size("vector") == (common[0] if common else 0))
    # Single precision holds the numbers of a float column as they are.
    number = np.float32 if vectors.select(col(embedding)).dtypes[0][1] == "array<float>" else np.float64

    # Of equal vectors only the smallest ids can be listed, one more than asked for as a query skips itself.
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    listed = stored(rows.withColumn("rank", rank).filter(F.col("rank") <= neighbours + 1)
                    .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
                    .withColumn("key", F.col("ids")[0]), "neighbours")
    queries = stored(rows.filter("asks").select(F.col("vec_id").alias("query_id"), "vector"), "neighbours")
    drawn = listed.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).collect()
    if not drawn:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    curves = spark.sparkContext.broadcast(
        Curves(_unit(np.array([r[0] for r in drawn])), listed.count(), orderings))

    def place(asking: bool):
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            curve = curves.value
            for frame in frames:
                if frame.empty:
                    continue
                whole = np.stack(frame["vector"].to_numpy())
                unit, codes = _unit(whole), [row.tobytes() for row in whole.astype(number)]
                for k in range(orderings):
                    own = curve.range_of(unit, k)
                    for step in range(-curve.reach, curve.reach + 1) if asking else (0,):
                        inside = (own + step >= 0) & (own + step < curve.ranges)
                        yield pd.DataFrame({"ordering": k, "range": own + step, "id": frame["id"],
                                            "code": codes, "asks": asking})[inside]
        return run

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks, ids = group["asks"].to_numpy(), group["id"].to_numpy()
        whole = np.frombuffer(b"".join(group["code"]), number).reshape(len(group), -1).astype(np.float64)
        # One more than asked for, as a query may meet itself.
        most, found = min(int((~asks).sum()), neighbours + 1), []
        for start in range(0, int(asks.sum()) if most else 0, 512):
            own = slice(start, start + 512)
            q, d, score = _best(whole[asks][own], whole[~asks], ids[~asks], most)
            found.append(pd.DataFrame({"query_id": ids[asks][own][q], "key": ids[~asks][d], "score": score}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "key": [], "score": []})

    kind = "ordering int, range int, id bigint, code binary, asks boolean"
    placed = (listed.select(F.col("key").alias("id"), "vector").mapInPandas(place(False), kind)
              .unionAll(queries.select(F.col("query_id").alias("id"), "vector").mapInPandas(place(True), kind)))
    near = (placed.groupBy("ordering", "range").applyInPandas(compare, "query_id bigint, key bigint, score double")
            .groupBy("query_id", "key").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    merged = near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours + 1)
    scored = (merged.join(listed.select("key", "ids"), "key")
              .select("query_id", F.explode("ids").alias("vec_id"), "score").filter("vec_id <> query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
