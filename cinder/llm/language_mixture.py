"""Identify the languages of a text as a mixture, from n-gram likelihoods.

Learning counts hashed four-byte grams of every labelled text.  A text is
then explained as a mixture of languages: expectation-maximisation finds
the proportions, and a language joins the set only if the likelihood gains
more than a penalty that grows with the text's length.  A uniform
background competes as one more component and takes what no learned
language explains, such as random characters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinder.llm.letters import has_letter, letter_words
from cinder.llm.rows import col, free_name, map_texts

UNDETERMINED = "und"
HASH_BITS = 16
# Share of each language's probability that is spread over all grams alike.
UNSEEN_SHARE = 0.02
EM_STEPS = 25
# Neighbouring grams share characters, so each counts as less than one observation.
GRAM_BYTES = 4


def gram_counts(words: list[bytes]) -> np.ndarray:
    """How often each hashed gram of the blank-joined words occurs."""
    text = np.frombuffer(b"  " + b" ".join(words) + b"  ", np.uint8).astype(np.uint32)
    grams = text[:-3] | text[1:-2] << np.uint32(8) | text[2:-1] << np.uint32(16) | text[3:] << np.uint32(24)
    hashed = grams * np.uint32(2654435761) >> np.uint32(32 - HASH_BITS)
    return np.bincount(hashed, minlength=1 << HASH_BITS)


@dataclass
class LanguageModel:
    """``chances[g, l]`` is the probability of gram g in language l; the last column is the background."""

    languages: list[str]
    chances: np.ndarray

    def mixture(self, words: list[bytes]) -> dict[int, float]:
        """Proportions of the components chosen for a text, by column of ``chances``."""
        counts = gram_counts(words)
        seen = np.flatnonzero(counts)
        weight, chances = counts[seen].astype(np.float64), self.chances[seen]
        total = weight.sum()
        penalty = GRAM_BYTES * 0.5 * math.log(total + 1)
        single = weight @ np.log(chances)
        chosen, shares = [int(np.argmax(single[:-1]))], np.ones(1)
        best = single[chosen[0]]
        while len(chosen) < chances.shape[1]:
            # The likelihood is concave in the shares: a component whose slope
            # is below one cannot improve it.
            slope = (weight / (chances[:, chosen] @ shares)) @ chances / total
            slope[chosen] = 0
            extra = int(np.argmax(slope))
            if slope[extra] <= 1.001:
                break
            trial = [*chosen, extra]
            parts, new = chances[:, trial], np.append(shares * 0.9, 0.1)
            for _ in range(EM_STEPS):
                new = new * ((weight / (parts @ new)) @ parts) / total
            likelihood = weight @ np.log(parts @ new)
            if likelihood - best <= penalty:
                break
            chosen, shares, best = trial, new / new.sum(), likelihood
        return dict(zip(chosen, shares.tolist()))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Gram statistics per language over every row with a text and a language.

    One row per language, gram and task is shuffled; the result has a fixed
    number of grams per language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                if words := letter_words(value):
                    seen.setdefault(name, np.zeros(1 << HASH_BITS, np.int64))
                    seen[name] += gram_counts(words)
        for name, counts in seen.items():
            grams = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int32()), pa.array(counts[grams])],
                names=["lang", "gram", "n"])

    known = labelled.select(col(text).cast("string").alias("text"), col(lang).cast("string").alias("lang")).dropna()
    counted = (known.mapInArrow(count, "lang string, gram int, n bigint").groupBy("lang", "gram")
               .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((1 << HASH_BITS, len(languages) + 1))
    counts[counted["gram"], counted["lang"].map(languages.index).astype(int)] = counted["n"]
    counts[:, -1] = 1
    chances = counts / counts.sum(axis=0)
    return LanguageModel(languages, (1 - UNSEEN_SHARE) * chances + UNSEEN_SHARE / len(chances))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       into: str = "language") -> DataFrame:
    """``docs`` with a struct ``into``: ``lang`` (largest share), ``score``
    (that share, 0 to 1), ``languages`` and ``shares`` of the whole mixture,
    and ``unexplained``, the background's share.

    A null text or one without a letter is ``und`` with score 0, as is every
    text if the model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def one(text: bytes | None) -> tuple:
            words = letter_words(text)
            if not model.languages or not has_letter(words):
                return UNDETERMINED, 0.0, [], [], 0.0
            parts = model.mixture(words)
            unexplained = parts.pop(len(model.languages), 0.0)
            order = sorted(parts, key=lambda k: (-parts[k], k))
            return (model.languages[order[0]], min(1.0, parts[order[0]]), [model.languages[k] for k in order],
                    [parts[k] for k in order], unexplained)

        return lambda texts: dict(zip(kinds, zip(*map(one, texts)))) if texts else {k: [] for k in kinds}

    kinds = {"lang": "string", "score": "double", "languages": "array<string>",
             "shares": "array<double>", "unexplained": "double"}
    return map_texts(docs, text, kinds, make, into)


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text",
                    most_unexplained: float = 0.5) -> DataFrame:
    """``docs`` without the rows that have no letters or are mostly in no
    learned language.  All columns stay as they are."""
    into = free_name(docs, "language")
    found = identify_languages(docs, model, text, into)
    language = F.col(into)
    return found.filter((language["lang"] != UNDETERMINED)
                        & (language["unexplained"] <= most_unexplained)).drop(into)
