"""Case-insensitive word search over text fields of documents.

A term is a maximal run of Unicode letters or digits, lower-cased; there
is no stemming and no stop-word list.  Documents are tokenised once, for a
stored index: postings in order of term, and the length of every document.
A search reads the postings of its own terms only.
"""

from __future__ import annotations

import math
from typing import Sequence

import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Pattern of one term: a maximal run of Unicode letters or digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def terms(text: Column) -> Column:
    """The lower-cased terms of a text column, in order (null stays null)."""
    return F.transform(F.regexp_extract_all(text, F.lit(f"({TERM_PATTERN})"), 1),
                       lambda t: F.lower(t))


def query_terms(query: str | Sequence[str]) -> list[str]:
    """Terms of a query, by the same rule as document terms, in first-seen order."""
    words = [query] if isinstance(query, str) else list(query)
    out: list[str] = []
    for w in words:
        for t in regex.findall(TERM_PATTERN, w):
            t = t.lower()
            if t not in out:
                out.append(t)
    return out


def text_index(docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """Postings: one row per (term, id, field) with the term's count there."""
    per_field = [docs.select(F.col(id_col), F.lit(f).alias("field"),
                             F.explode(terms(F.col(f))).alias("term"))
                 for f in fields]
    exploded = per_field[0]
    for p in per_field[1:]:
        exploded = exploded.unionByName(p)
    return (exploded.groupBy("term", id_col, "field")
            .agg(F.count(F.lit(1)).cast("int").alias("tf"))
            .select("term", id_col, "field", "tf"))


def document_lengths(docs: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """Terms of every document over all fields, as ``n_terms``."""
    sizes = [F.coalesce(F.array_size(terms(F.col(f))), F.lit(0)) for f in fields]
    return docs.select(id_col, sum(sizes, F.lit(0)).alias("n_terms"))


def write_index(docs: DataFrame, id_col: str, fields: Sequence[str], folder: str) -> None:
    """Write postings and document lengths to a new folder.

    Postings are laid out in order of term, so a search skips the files and
    row groups without its terms; a very frequent term spans several files.
    """
    (text_index(docs, id_col, fields).repartitionByRange("term", id_col)
     .sortWithinPartitions("term", id_col).write.parquet(f"{folder}/postings"))
    document_lengths(docs, id_col, fields).write.parquet(f"{folder}/lengths")


def postings(spark: SparkSession, folder: str) -> DataFrame:
    """The postings of a written index."""
    return spark.read.parquet(f"{folder}/postings")


def search_any(docs: DataFrame, id_col: str, index: str, query: str | Sequence[str]) -> DataFrame:
    """Documents holding any query term in any indexed field."""
    hits = postings(docs.sparkSession, index).where(F.col("term").isin(query_terms(query)))
    return docs.join(hits, id_col, "left_semi")


def search_phrase(docs: DataFrame, id_col: str, fields: Sequence[str], index: str,
                  phrase: str) -> DataFrame:
    """Documents where the phrase's terms appear consecutively within one field.

    Only documents with all of its terms in one field are looked at.  Terms
    never contain blanks, so joining a field's terms with single blanks and
    padding both ends turns adjacency into a substring test.
    """
    words = [t.lower() for t in regex.findall(TERM_PATTERN, phrase)]
    whole = (postings(docs.sparkSession, index).where(F.col("term").isin(words))
             .groupBy(id_col, "field").count().where(F.col("count") == len(set(words))))
    needle = " " + " ".join(words) + " "
    hit = F.lit(False)
    for f in fields:
        padded = F.concat(F.lit(" "), F.array_join(terms(F.col(f)), " "), F.lit(" "))
        hit = hit | F.coalesce(padded.contains(needle), F.lit(False))
    return docs.join(whole, id_col, "left_semi").where(hit)


def bm25_top_k(docs: DataFrame, id_col: str, index: str, query: str | Sequence[str],
               k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The ``k`` documents with the highest BM25 score for the query terms,
    over all indexed fields together, with their ``rank`` and ``score``.

    Collection statistics come as one row from the document lengths and one
    from the postings of the query terms.  The top ``k`` are taken without a
    total sort and then looked up in ``docs``.
    """
    spark, words = docs.sparkSession, query_terms(query)
    lengths = spark.read.parquet(f"{index}/lengths")
    hits = (postings(spark, index).where(F.col("term").isin(words)).groupBy(id_col)
            .agg(F.count("tf").alias("n_hits"),
                 *[F.sum(F.when(F.col("term") == t, F.col("tf"))).alias(f"tf{i}") for i, t in enumerate(words)]))
    n, mean_length = lengths.agg(F.count(F.lit(1)), F.avg("n_terms")).first()
    holding = hits.agg(F.count(F.lit(1)), *[F.count(f"tf{i}") for i in range(len(words))]).first()[1:]
    norm = k1 * (1 - b + b * F.col("n_terms") / F.lit(mean_length or 1.0))
    score = F.lit(0.0)
    for i, held in enumerate(holding):
        tf = F.col(f"tf{i}")
        weight = math.log(1 + (n - held + 0.5) / (held + 0.5)) * (k1 + 1)
        score = score + F.coalesce(weight * tf / (tf + norm), F.lit(0.0))
    best = (F.desc("score"), F.asc(id_col))
    top = hits.join(lengths, id_col).select(id_col, score.alias("score")).orderBy(*best).limit(k)
    return (docs.join(F.broadcast(top), id_col)
            .select(F.row_number().over(Window.orderBy(*best)).alias("rank"), *docs.columns, "score"))
