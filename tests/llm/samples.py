"""Small document tables made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, source string"

SYLLABLES = "ba ke lo mi nu pa re si to vu za di fe go".split()


def sentence(rng: random.Random, words: int = 9) -> str:
    """A sentence of invented words."""
    made = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(made).capitalize() + "."


def prose(rng: random.Random, sentences: int = 8) -> str:
    return " ".join(sentence(rng) for _ in range(sentences))


def odd_rows(text: str = "A plain text of several words.") -> list[tuple]:
    """Null ids, texts and sources, empty and blank texts, repeated rows and ids."""
    return [(1, text, "a"), (1, text, "a"), (1, "Another text under the same id.", "b"), (None, text, "a"),
            (None, None, None), (2, None, "b"), (3, "", "b"), (4, " \n\t ", None), (5, "word " * 30_000, "c"),
            (6, "Ünïcödé — 漢字 🙂", "c"), (7, "...", "c")]


def with_clashes(df):
    """The table with extra columns named like those that operators use or return."""
    names = ("content", "result", "score", "print", "mark", "rank", "gone", "repeated", "draw", "bucket",
             "n_words", "joined", "key")
    return df.selectExpr("*", *(f"'kept' AS `{n}`" for n in names))
