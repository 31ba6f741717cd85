"""A text quality classifier that can be read as a set of small tables.

A generalised additive model with pairwise interactions: a text is
described by a dozen measures of its form, each is binned, and the score
adds one table entry per measure and per chosen pair of measures.  The
tables are learned by cyclic boosting: in every round each measure in turn
gets one shallow tree on what the others leave unexplained.

The model is fitted on a sample of at most ``FIT_ROWS`` labelled rows; every
text is measured and scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.llm.rows import col, map_texts

# Labelled rows that the model is fitted on.
FIT_ROWS = 20_000
BINS = 24
ROUNDS = 200
PAIR_ROUNDS = 60
PAIRS = 6
LEARNING_RATE = 0.1

MEASURES = ("words", "word_length", "upper", "digits", "marks", "symbols", "distinct_words",
            "repeated_next", "distinct_lines", "line_words", "sentence_words", "short_words")

_KIND = np.zeros(256, np.int64)  # 0 white space and control, then:
_KIND[ord("a"):ord("z") + 1] = 1
_KIND[128:] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 3
_KIND[list(b".,;:!?'\"()-")] = 4
_KIND[[b for b in range(33, 127) if _KIND[b] == 0]] = 5


def measure(text: bytes | None) -> list[float]:
    """The values of ``MEASURES`` for one text; all zero if it has no words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(MEASURES)
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=6)
    visible, letters = kinds[1:].sum(), max(kinds[1] + kinds[2], 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n = len(words)
    ends = text.count(b". ") + text.count(b".\n") + text.count(b"! ") + text.count(b"? ") + 1
    return [np.log1p(n), visible / n, kinds[2] / letters, kinds[3] / visible, kinds[4] / visible,
            kinds[5] / visible, len(set(words)) / n ** 0.8, sum(map(eq, words, words[1:])) / n,
            len(set(lines)) / len(lines), np.log1p(n / len(lines)), np.log1p(n / ends),
            sum(len(w) < 4 for w in words) / n]


def _measurer():
    def score(texts: list) -> dict[str, object]:
        return {"values": [list(map(float, measure(t))) for t in texts]}
    return score


@dataclass
class AdditiveModel:
    """``bias`` plus a table entry for each measure's bin and each pair of bins."""

    cuts: list[np.ndarray]
    bias: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, values[:, j], "right") for j, c in enumerate(self.cuts)])

    def scores(self, values: np.ndarray) -> np.ndarray:
        at = self.bins(values)
        total = self.bias + sum(table[at[j]] for j, table in enumerate(self.tables))
        for (j, k), table in self.pairs.items():
            total = total + table[at[j], at[k]]
        return 1 / (1 + np.exp(-total))


def _step(slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
    return -slope / (bend + 1.0)


def _shallow_tree(slope: np.ndarray, bend: np.ndarray, splits: int = 2) -> np.ndarray:
    """Steps per bin of a tree with at most ``splits`` cuts over sums per bin."""
    edges = [0, len(slope)]
    gain = lambda a, b: slope[a:b].sum() ** 2 / (bend[a:b].sum() + 1.0)
    for _ in range(splits):
        best = max(((gain(a, c) + gain(c, b) - gain(a, b), c) for a, b in zip(edges, edges[1:])
                    for c in range(a + 1, b)), default=(0, 0))
        if best[0] <= 1e-6:
            break
        edges = sorted([*edges, best[1]])
    return np.concatenate([np.full(b - a, _step(slope[a:b].sum(), bend[a:b].sum()))
                           for a, b in zip(edges, edges[1:])])


def _quadrants(slope: np.ndarray, bend: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree with one cut along each axis of a grid: its gain and its steps."""
    best, steps = 0.0, np.zeros_like(slope)
    sums = [np.pad(s.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for s in (slope, bend)]
    rows, columns = slope.shape
    a, b = np.meshgrid(np.arange(1, rows), np.arange(1, columns), indexing="ij")
    parts = []
    for s in sums:
        corner, left, top, whole = s[a, b], s[a, columns], s[rows, b], s[rows, columns]
        parts.append((corner, left - corner, top - corner, whole - left - top + corner))
    gains = sum(g * g / (h + 1.0) for g, h in zip(*parts))
    if gains.size:
        i, j = np.unravel_index(gains.argmax(), gains.shape)
        best = float(gains[i, j])
        corner = [_step(g[i, j], h[i, j]) for g, h in zip(*parts)]
        steps[:i + 1, :j + 1], steps[:i + 1, j + 1:], steps[i + 1:, :j + 1], steps[i + 1:, j + 1:] = corner
    return best, steps


def fit_additive(values: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Cyclic boosting of the tables, then of the pairs that explain most of the rest."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    cuts = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.zeros(0)
            for v in values.T]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts])
    if not len(y):
        return model
    at, total = model.bins(values), np.full(len(y), model.bias)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return p - y, p * (1 - p)

    for _ in range(ROUNDS):
        for j, table in enumerate(model.tables):
            slope, bend = (np.bincount(at[j], r, len(table)) for r in rest())
            step = LEARNING_RATE * _shallow_tree(slope, bend)
            table += step
            total += step[at[j]]

    def grid(j: int, k: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[j]), len(model.tables[k])
        both = at[j] * shape[1] + at[k]
        return _quadrants(*(np.bincount(both, r, shape[0] * shape[1]).reshape(shape) for r in rest()))

    ranked = sorted(combinations(range(len(cuts)), 2), key=lambda jk: -grid(*jk)[0])
    model.pairs = {(j, k): np.zeros((len(model.tables[j]), len(model.tables[k]))) for j, k in ranked[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for (j, k), table in model.pairs.items():
            step = LEARNING_RATE * grid(j, k)[1]
            table += step
            total += step[at[j], at[k]]
    return model


def learn_quality(labelled: DataFrame, text: str = "text", label: str = "quality") -> AdditiveModel:
    """Fit on all of ``labelled``, a bounded sample of rows with a 0/1 label;
    other labels are left out and null texts count as empty."""
    sample = (labelled.select(col(text).alias("text"), col(label).cast("int").alias("label"))
              .filter("label in (0, 1)"))
    rows = (map_texts(sample, "text", {"values": "array<double>"}, lambda: _measurer())
            .select("label", "result.values").collect())
    values = np.array([r["values"] for r in rows], np.float64).reshape(-1, len(MEASURES))
    return fit_additive(values, np.array([r["label"] for r in rows], np.float64))


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct ``into`` of ``score``, the chance (0 to 1) that
    a text is of good quality.  Null and empty texts are measured as texts
    without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def score(texts: list) -> dict[str, object]:
            values = np.array([measure(t) for t in texts]).reshape(-1, len(MEASURES))
            return {"score": shared.value.scores(values)}
        return score
    return map_texts(docs, text, {"score": "double"}, make, into)
