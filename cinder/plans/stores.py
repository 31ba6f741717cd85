"""Text-search jobs bound to the ``store_docs`` table (name and description)."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinder.operators import search
from cinder.session import run_folder
from cinder.sources.tables import read_table

FIELDS = ("name", "description")
DEFAULT_TERMS = ("java", "coffee", "shop")


def _stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "store_docs")


def build_index(spark: SparkSession, sf_dir: str) -> str:
    """Write the text index of all stores; returns its folder, which any
    number of searches can share."""
    folder = run_folder(spark, "store_text_index")
    search.write_index(_stores(spark, sf_dir), "_id", FIELDS, folder)
    return folder


def store_text_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Postings over name and description, written as a table and read back."""
    return search.postings(spark, build_index(spark, sf_dir))


def store_search_any(spark: SparkSession, sf_dir: str, terms: Sequence[str] = DEFAULT_TERMS,
                     index: str | None = None) -> DataFrame:
    """Stores whose name or description holds any of the terms.

    ``index``, here and below, is the folder of an index built before;
    without it one is built first.
    """
    stores = _stores(spark, sf_dir).select("_id", "name")
    return search.search_any(stores, "_id", index or build_index(spark, sf_dir), terms)


def store_search_phrase(spark: SparkSession, sf_dir: str, phrase: str = "coffee shop",
                        index: str | None = None) -> DataFrame:
    """Stores where the phrase's words appear in order within one field."""
    return search.search_phrase(_stores(spark, sf_dir), "_id", FIELDS,
                                index or build_index(spark, sf_dir), phrase).select("_id", "name")


def store_search_ranked(spark: SparkSession, sf_dir: str, terms: Sequence[str] = DEFAULT_TERMS,
                        k: int = 10, index: str | None = None) -> DataFrame:
    """The ``k`` stores with the highest BM25 score for the terms."""
    stores = _stores(spark, sf_dir).select("_id", "name")
    return search.bm25_top_k(stores, "_id", index or build_index(spark, sf_dir), terms, k=k)


_TERMS = "list_transform(regexp_extract_all({f}, '[\\p{{L}}\\p{{N}}]+'), lambda x: lower(x))"

STORE_TEXT_INDEX_SQL = f"""
WITH t AS (
  SELECT _id, 'name' AS field, unnest({_TERMS.format(f='name')}) AS term FROM store_docs
  UNION ALL
  SELECT _id, 'description', unnest({_TERMS.format(f='description')}) FROM store_docs
  WHERE description IS NOT NULL
)
SELECT term, _id, field, count(*)::INTEGER AS tf FROM t GROUP BY term, _id, field
"""

STORE_SEARCH_ANY_SQL = f"""
SELECT _id, name FROM store_docs
WHERE list_has_any({_TERMS.format(f='name')}, ['java', 'coffee', 'shop'])
   OR coalesce(list_has_any({_TERMS.format(f='description')}, ['java', 'coffee', 'shop']), false)
"""

STORE_SEARCH_PHRASE_SQL = f"""
SELECT _id, name FROM store_docs
WHERE contains(' ' || array_to_string({_TERMS.format(f='name')}, ' ') || ' ', ' coffee shop ')
   OR coalesce(contains(' ' || array_to_string({_TERMS.format(f='description')}, ' ') || ' ',
                        ' coffee shop '), false)
"""

STORE_SEARCH_RANKED_SQL = f"""
WITH d AS (
  SELECT _id, name,
         {_TERMS.format(f="(name || ' ' || coalesce(description, ''))")} AS toks
  FROM store_docs
), t AS (
  SELECT d._id, d.name, len(d.toks) AS dl, q.term,
         len(list_filter(d.toks, lambda x: x = q.term)) AS tf
  FROM d, (SELECT unnest(['java', 'coffee', 'shop']) AS term) q
), stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d),
dfs AS (SELECT term, count(*) FILTER (WHERE tf > 0) AS df FROM t GROUP BY term),
scored AS (
  SELECT t._id, t.name,
         sum(CASE WHEN t.tf > 0 THEN ln(1 + (stats.n - dfs.df + 0.5) / (dfs.df + 0.5))
                  * t.tf * 2.2 / (t.tf + 1.2 * (0.25 + 0.75 * t.dl / stats.avgdl)) ELSE 0 END)
           AS score,
         max(t.tf) AS any_tf
  FROM t JOIN dfs USING (term), stats
  GROUP BY t._id, t.name
)
SELECT row_number() OVER (ORDER BY score DESC, _id)::INTEGER AS rank, _id, name, score
FROM scored WHERE any_tf > 0
ORDER BY score DESC, _id LIMIT 10
"""
