"""Queries and edits on a collection of nested documents.

A collection is a DataFrame with an ``_id`` column and any mix of scalar,
array and struct fields.  Predicates are ordinary column expressions;
edits return a new DataFrame and are written to a new location, never
over their input.  "First" and "one of" mean the lowest ``_id``, since a
distributed table has no natural order.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = "_id"


def anchored_regex(pattern: str) -> str:
    """Make ``$`` match only at the very end of the value.

    Java's ``$`` also matches before a final line break; document stores
    anchor at the end of the whole string.
    """
    if pattern.endswith("$") and not pattern.endswith(r"\$"):
        return pattern[:-1] + r"\z"
    return pattern


def docs_count(docs: DataFrame, cond: Column | None = None) -> DataFrame:
    """One row: all documents and, if given, those matching ``cond``."""
    aggs = [F.count(F.lit(1)).alias("n_all")]
    if cond is not None:
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias("n_matching"))
    return docs.agg(*aggs)


def docs_find_one(docs: DataFrame, cond: Column) -> DataFrame:
    """The matching document with the lowest id (top-1, no full sort)."""
    return docs.where(cond).orderBy(F.col(ID)).limit(1)


def docs_match_element(docs: DataFrame, field: str, value) -> DataFrame:
    """Array equality means "contains"; null and empty arrays never match,
    and neither does a missing value."""
    if value is None:
        return docs.where(F.lit(False))
    return docs.where(F.coalesce(F.array_contains(F.col(field), value), F.lit(False)))


def docs_match_range(docs: DataFrame, field: str, low) -> DataFrame:
    """``field >= low``, inclusive; missing values never match."""
    return docs.where(F.col(field) >= low)


def docs_match_all(docs: DataFrame, conds: Sequence[Column]) -> DataFrame:
    """Conjunction of scalar and array conditions."""
    cond = F.lit(True)
    for c in conds:
        cond = cond & F.coalesce(c, F.lit(False))
    return docs.where(cond)


def docs_match_not_equal(docs: DataFrame, field: str, value) -> DataFrame:
    """``field != value``, keeping documents where the field is missing."""
    return docs.where(~F.col(field).eqNullSafe(value))


def docs_match_regex(docs: DataFrame, field: str, pattern: str) -> DataFrame:
    """Regex searched anywhere in the field; ``^``/``$`` anchor the whole value."""
    return docs.where(F.col(field).rlike(anchored_regex(pattern)))


def docs_delete_one(docs: DataFrame, cond: Column) -> DataFrame:
    """Remove only the matching document with the lowest id."""
    victim = docs.where(cond).agg(F.min(ID).alias(ID))
    return docs.join(victim, ID, "left_anti")


def docs_group_keys(docs: DataFrame, cond: Column, keys: Sequence[str]) -> DataFrame:
    """Match, then group on a compound key with no accumulator."""
    return docs.where(cond).select(*keys).distinct()


def docs_project(docs: DataFrame, fields: Iterable[str]) -> DataFrame:
    """``_id`` plus each requested field the schema has, in request order."""
    present = set(docs.columns)
    keep = [f for f in fields if f in present and f != ID]
    return docs.select(ID, *keep)


def docs_average(docs: DataFrame, field: str, cond: Column | None = None) -> DataFrame:
    """Mean of ``field`` over all documents, or over those matching ``cond``."""
    out = docs.where(cond) if cond is not None else docs
    return out.agg(F.avg(field).alias(f"avg_{field}"))


def docs_group_average(docs: DataFrame, key: str, field: str) -> DataFrame:
    return docs.groupBy(key).agg(F.avg(field).alias(f"avg_{field}"),
                                 F.count(F.lit(1)).alias("n"))


def docs_group_stddev(docs: DataFrame, key: str, field: str) -> DataFrame:
    """Population and sample deviation per group (the kind is often unstated)."""
    return docs.groupBy(key).agg(F.count(field).alias("n"),
                                 F.stddev_pop(field).alias("stddev_pop"),
                                 F.stddev_samp(field).alias("stddev_samp"))


def docs_argmax(docs: DataFrame, cond: Column, by: str, show: Sequence[str]) -> DataFrame:
    """The matching document with the largest ``by``; ties to the lowest id."""
    return (docs.where(cond & F.col(by).isNotNull())
            .orderBy(F.desc(by), F.asc(ID)).limit(1).select(ID, *show))


def mode_value(docs: DataFrame, col: str | Column, per_document: bool = False):
    """The most frequent value of a column (ties to the smallest value).

    With ``per_document`` an array column counts each value once per
    document.  Returns a Python value: one aggregated row is fetched.
    """
    c = F.col(col) if isinstance(col, str) else col
    if per_document:
        vals = docs.select(F.explode(F.array_distinct(c)).alias("v"))
    else:
        vals = docs.select(c.alias("v"))
    row = (vals.where(F.col("v").isNotNull()).groupBy("v").count()
           .orderBy(F.desc("count"), F.asc("v")).limit(1).collect())
    return row[0]["v"] if row else None


def docs_insert(spark: SparkSession, docs: DataFrame, new: DataFrame):
    """Insert ``new`` into ``docs``.

    Documents with an id already present are rejected, as are all but one of
    several new documents with the same id; documents without
    one get a fresh unique id; others keep theirs.  Returns
    ``(collection, rejected)``; ``collection`` has an ``origin`` column
    ('existing', 'inserted' or 'assigned').  Fresh ids come from
    ``uuid()``, so callers must write the result once and read it back
    before using the ids more than once.
    """
    one_of_each = Window.partitionBy(ID).orderBy(F.xxhash64(*new.columns))
    given = (new.where(F.col(ID).isNotNull()).withColumn("_nth", F.row_number().over(one_of_each))
             .join(docs.select(ID, F.lit(True).alias("_present")).distinct(), ID, "left"))
    free = F.col("_present").isNull() & (F.col("_nth") == 1)
    rejected = given.where(~free).select(*new.columns)
    kept = given.where(free).select(*new.columns).withColumn("origin", F.lit("inserted"))
    assigned = (new.where(F.col(ID).isNull())
                .withColumn(ID, F.expr("uuid()")).withColumn("origin", F.lit("assigned")))
    collection = (docs.withColumn("origin", F.lit("existing"))
                  .unionByName(kept, allowMissingColumns=True)
                  .unionByName(assigned, allowMissingColumns=True))
    return collection, rejected


def rating_problems(docs: DataFrame, low: float = 0.0, high: float = 5.0) -> DataFrame:
    """Documents whose nested rating is missing or inconsistent, with the reason."""
    r_min, r_max = F.col("rating.min"), F.col("rating.max")
    problem = (F.when(F.col("rating").isNull(), "no_rating")
               .when(r_min.isNull(), "no_min")
               .when(r_min > r_max, "min_above_max")
               .when((r_min < low) | (r_min > high) | (r_max < low) | (r_max > high),
                     "out_of_range"))
    return (docs.select(ID, problem.alias("problem"), r_min.alias("rating_min"),
                        r_max.alias("rating_max"))
            .where(F.col("problem").isNotNull()))


def flatten_struct(docs: DataFrame, field: str, prefix: str | None = None) -> DataFrame:
    """Replace a struct column by one column per sub-field."""
    st = docs.schema[field].dataType
    assert isinstance(st, T.StructType)
    p = prefix if prefix is not None else field
    cols = [F.col(c) for c in docs.columns if c != field]
    return docs.select(*cols, *[F.col(f"{field}.{s.name}").alias(f"{p}_{s.name}")
                                for s in st.fields])


def collection_catalog(spark: SparkSession, docs: DataFrame, database: str, table: str,
                       location: str) -> tuple[list[tuple[str, str, int]], bool]:
    """Create ``database`` if absent, save ``docs`` as ``table`` and list it.

    Returns the listing ``(database, table_name, n_rows)`` for every table
    of the database (session temporary views are not part of it), and
    whether this call created the database.  Saving fails, touching
    nothing, if the table already exists.
    """
    created = not spark.catalog.databaseExists(database)
    if created:
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location}'")
    docs.write.mode("errorifexists").saveAsTable(f"`{database}`.`{table}`")
    listing = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        n = spark.table(f"`{database}`.`{t.name}`").count()
        listing.append((database, t.name, n))
    return listing, created


def drop_collection(spark: SparkSession, database: str, table: str,
                    drop_database: bool = True) -> None:
    """Drop the table and, when asked, the then-empty database.

    Both drops tolerate absence, so repeating them is not an error; the
    database is never dropped together with tables it still holds.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    if drop_database:
        spark.sql(f"DROP DATABASE IF EXISTS `{database}` RESTRICT")
