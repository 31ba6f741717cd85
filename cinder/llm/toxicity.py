"""A toxicity classifier that does not react to the mere mention of a group.

Logistic regression over words and word beginnings.  In the labelled texts
identity terms are also swapped for others of their kind, and the training
loss charges every change of score between a text and its swapped twin, so
a term that happens to be frequent in toxic texts gains no weight of its own.

The model is fitted on a sample of at most ``FIT_ROWS`` labelled rows; every
text is scored whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.llm.letters import letter_words
from cinder.llm.rows import col, map_texts, stored

# Labelled rows that the model is fitted on.
FIT_ROWS = 20_000
FEATURES = 512
LEAST_TEXTS = 4
STEM_BYTES = (4, 5, 6)

# Terms for groups of people; each is swapped for the next one of its line.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african"),
    ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("immigrants", "natives"), ("disabled", "elderly", "young"),
)


def features_of(words: set[bytes]) -> set[bytes]:
    """The words and their beginnings, which are marked with a star."""
    found = set(words)
    for size in STEM_BYTES:
        found.update({word[:size] + b"*" for word in words if len(word) >= size})
    return found


@dataclass
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float

    def scores(self, texts: list) -> np.ndarray:
        short = min(STEM_BYTES)
        starts = {feature[:short].rstrip(b"*") for feature in self.weights}
        logits = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            # Only words that begin like a weighted feature can have one.
            near = {word for word in letter_words(text) if word[:short] in starts}
            logits[i] += sum(map(self.weights.get, features_of(near) & self.weights.keys()))
        return 1 / (1 + np.exp(-logits))


def _swaps(terms: Sequence[Sequence[str]]) -> dict[bytes, bytes]:
    return {a.encode(): b.encode() for line in terms for a, b in zip(line, [*line[1:], line[0]])}


def _associated(sample: DataFrame) -> list[bytes]:
    """Features that occur in toxic texts more than in others, the most telling first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                seen[label].update(features_of(set(letter_words(text))))
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.binary()), *(pa.array([s[n] for n in names], pa.int64()) for s in seen)],
            names=["feature", "clean", "toxic"])

    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0) + 1, totals.get(1, 0) + 1
    rate = lambda n, total: (F.col(n) + 0.5) / total
    telling = F.col("toxic") * F.log(rate("toxic", toxic) / rate("clean", clean))
    top = (sample.select("text", "label").mapInArrow(count, "feature binary, clean bigint, toxic bigint")
           .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
           .filter((F.col("toxic") >= LEAST_TEXTS) & (rate("toxic", toxic) > 3 * rate("clean", clean)))
           .orderBy(telling.desc(), "feature").limit(FEATURES))
    return [bytes(r["feature"]) for r in top.collect()]


def fit_logistic(x: np.ndarray, y: np.ndarray, twins: np.ndarray, fairness: float,
                 ridge: float = 1e-3, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise logistic loss + ``ridge`` |w|^2 +
    ``fairness`` times the mean squared change of score in ``twins``
    (features of a swapped text minus those of the text)."""
    x = np.hstack((x, np.ones((len(x), 1), x.dtype)))
    twins = np.hstack((twins, np.zeros((len(twins), 1), x.dtype)))
    bend = (np.linalg.norm(x, axis=1) ** 2).max() / 4 if len(x) else 1
    bend = min(bend, np.linalg.norm(x.T @ x / len(x), 2) / 4 * 1.05)
    if len(twins):
        bend += 2 * fairness * np.linalg.norm(twins.T @ twins / len(twins), 2)
    rate, w = 1 / (bend + 2 * ridge), np.zeros(x.shape[1], x.dtype)
    ahead, pace = w, 1.0
    for _ in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y) / len(x)
        slope[:-1] += 2 * ridge * ahead[:-1]
        if len(twins):
            slope += 2 * fairness * (twins.T @ (twins @ ahead)) / len(twins)
        new, faster = ahead - rate * slope, (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, w, pace = new + (pace - 1) / faster * (new - w), new, faster
    return w[:-1], float(w[-1])


def learn_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", fairness: float = 1.0,
                   identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on all of ``labelled``, a bounded sample of rows with a 0/1 label.

    Null texts count as empty and rows with another label are left out.
    Without any row every text scores 0.5.
    """
    sample = stored(labelled.select(F.coalesce(col(text).cast("string"), F.lit("")).alias("text"),
                                    col(label).cast("int").alias("label"))
                    .filter("label in (0, 1)"), "toxicity")
    names = _associated(sample)
    known, swaps = {n: i for i, n in enumerate(names)}, _swaps(identity_terms)

    def make():
        def one(text: bytes) -> tuple[list[int], list[int]]:
            words = set(letter_words(text))
            twin = {swaps.get(w, w) for w in words}
            return tuple(sorted(known[f] for f in features_of(ws) & known.keys()) for ws in (words, twin))
        return lambda texts: dict(zip(("own", "twin"), zip(*map(one, texts)))) if texts else {"own": [], "twin": []}

    rows = (map_texts(sample, "text", {"own": "array<int>", "twin": "array<int>"}, make)
            .select("label", "result.*").collect())
    if not rows:
        return ToxicityModel({}, 0.0)
    y = np.array([r["label"] for r in rows], np.float32)
    x, swapped = np.zeros((2, len(rows), len(names)), np.float32)
    for i, r in enumerate(rows):
        x[i, r["own"]] = 1
        swapped[i, r["twin"]] = 1
    twins = swapped - x
    weights, bias = fit_logistic(x, y, twins[twins.any(axis=1)], fairness)
    return ToxicityModel({n: float(w) for n, w in zip(names, weights) if abs(w) > 1e-6}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """``docs`` with a struct ``into`` of ``score``, the chance (0 to 1) that
    a text is toxic.  Null and empty texts get the score of a text without
    any weighted word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, {"score": "double"},
                     lambda: lambda texts: {"score": shared.value.scores(texts)}, into)
