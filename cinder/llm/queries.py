"""The corpus operators applied to the tables of a folder.

Each job is a function ``(spark, folder)``.  Rows held out for measuring a
model are chosen by a checksum of the document id, and never taught.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm import (collocations, decontamination, language_mixture, line_templates, neighbours, quality,
                        sentence_spans, simhash, source_mixing, token_counts, token_files, toxicity)
from cinder.llm.rows import labelled_sample
from cinder.session import run_folder
from cinder.sources.tables import read_table

LIKELY = 0.3


def fold_of(doc_id: str, folds: int) -> Column:
    """One of ``folds`` groups, by CRC-32 of the id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that lie in passages of
    benchmark items, and a digest of those items."""
    found = decontamination.contamination(read_table(spark, folder, "documents"),
                                          read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hit").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit") > 0).alias("contaminated"))


def recurring_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines that recur across documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs).select("doc_id", "text", "lines.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 3) == 1
    model = language_mixture.learn_languages(docs.filter(~held_out))
    found = language_mixture.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.languages", "language.shares", "language.unexplained")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the sentences of passages that an earlier document has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sentence_spans.remove_repeated_sentences(docs).select("doc_id", "text", "cut.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The slot of every document in a mixture that lifts small sources."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return source_mixing.in_mixing_order(source_mixing.mix_sources(docs)).select("doc_id", "source", "mix.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from a sample of the labels of three quarters."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), fold_of("doc_id", 4) == 2
    model = toxicity.learn_toxicity(
        labelled_sample(docs, read_table(spark, folder, "labels").filter(~held_out), "toxic", toxicity.FIT_ROWS),
        label="label")
    return _judged(toxicity.score_toxicity(docs, model), "toxicity", held_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from a sample of the labels of four fifths."""
    docs, held_out = read_table(spark, folder, "documents").select("doc_id", "text"), fold_of("doc_id", 5) == 0
    model = quality.learn_quality(
        labelled_sample(docs, read_table(spark, folder, "labels").filter(~held_out), "quality", quality.FIT_ROWS),
        label="label")
    return _judged(quality.score_quality(docs, model), "quality", held_out)


def _judged(scored: DataFrame, into: str, held_out: Column) -> DataFrame:
    score = F.col(into)["score"]
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"),
                         (score >= LIKELY).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector id, among all vectors."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def line_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines.

    ``vocabulary`` is a file of base64 tokens and ranks; by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.tiktoken"
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.section_tokens(docs, token_counts.read_ranks(spark, path)).select("doc_id", "tokens.*")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))


def document_token_files(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document into token files and say, from the files, where
    each document starts, how many tokens it has and their checksum.

    ``vocabulary`` is a tokenizer's JSON file on the driver's machine; by
    default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    files = run_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path.read_text(), files)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
