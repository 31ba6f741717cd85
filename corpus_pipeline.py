"""From raw documents to a clean, mixed training corpus.

Each stage is ``(name, function)``; a function takes the session, the
documents that the stage before kept, and the folder with the other
tables, and returns documents.  ``run`` applies them in order and stores
the result of each, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinder.llm import decontamination, language_mixture, line_templates, simhash, source_mixing
from cinder.llm.rows import free_name, stored
from cinder.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; others go."""
    return language_mixture.keep_identified(docs, language_mixture.learn_languages(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    into = free_name(docs, "lines")
    return line_templates.drop_recurring_lines(docs, into=into).drop(into)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in the order of the mixture, with their place in it."""
    into = free_name(docs, "mix")
    return source_mixing.in_mixing_order(source_mixing.mix_sources(docs, into=into), into)


STAGES = [
    ("language", identify_language),
    ("boilerplate", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus made from the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name}")
    return docs
