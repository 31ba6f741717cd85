"""Projections, filters, joins, set operations and checked broadcasts.

Everything here composes built-in DataFrame operations, so Catalyst can
push filters into scans, prune columns and pick join strategies.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bounds under which a table is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64_000_000


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: what its texts and lists hold, eight for any other value."""
    def size(field: T.StructField) -> Column:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            return F.octet_length(column) + 8
        if isinstance(field.dataType, (T.AtomicType, T.NullType)):
            return F.lit(8)
        return F.octet_length(F.to_json(F.struct(column))) + 8
    return reduce(lambda a, b: a + F.coalesce(b, F.lit(8)), map(size, df.schema.fields), F.lit(0).cast("bigint"))


def fits(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap even
    when the table turns out to be large.
    """
    rows, size = (df.select(_row_bytes(df).alias("n")).limit(max_rows + 1)
                  .agg(F.count(F.lit(1)), F.sum("n")).first())
    return rows <= max_rows and (size or 0) <= max_bytes


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the table is proven small, in rows and bytes.

    A larger table is returned unchanged and joins by shuffle, where
    adaptive execution can still switch to a broadcast at run time.
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def select_columns(df: DataFrame, cols: Iterable[str | Column]) -> DataFrame:
    return df.select(*cols)


def select_range(df: DataFrame, first: str | int, last: str | int) -> DataFrame:
    """Columns from ``first`` to ``last`` inclusive, by name or position."""
    names = df.columns
    i = names.index(first) if isinstance(first, str) else first
    j = names.index(last) if isinstance(last, str) else last
    return df.select(names[i:j + 1])


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """``kind='numeric'`` keeps number columns, ``'string'`` text columns."""
    if kind == "numeric":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    elif kind == "string":
        keep = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    else:
        raise ValueError(f"unknown column kind {kind!r}")
    return df.select(keep)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop columns; names the table lacks are ignored."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, cols: Iterable[str], to: str) -> DataFrame:
    """Cast the named columns in one projection; failures become null."""
    wanted = set(cols)
    return df.select([F.col(c).try_cast(to).alias(c) if c in wanted else F.col(c)
                      for c in df.columns])


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append by position; duplicates stay."""
    return reduce(DataFrame.union, dfs)


def sql_query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered under the given view names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column positions, names and types as rows."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "position int, column string, type string, nullable boolean")


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Add or replace computed columns in one projection (SQL text allowed)."""
    return df.withColumns({k: F.expr(v) if isinstance(v, str) else v for k, v in exprs.items()})


def constant_column(df: DataFrame, name: str, value) -> DataFrame:
    """Tag every row with the same value."""
    return df.withColumn(name, F.lit(value))


def select_expr(df: DataFrame, exprs: Iterable[str]) -> DataFrame:
    """Project with SQL expressions."""
    return df.selectExpr(*exprs)


def filter_rows(df: DataFrame, cond: Column | str) -> DataFrame:
    """Keep rows where the condition (a column or SQL text) is true.

    Comparisons are exact: text is not trimmed and case matters.
    """
    return df.where(cond)


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-sensitive wildcard match of the whole value (``%`` and ``_``)."""
    return df.where(F.col(col).like(pattern))


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Regular expression searched anywhere in the value."""
    return df.where(F.col(col).rlike(pattern))


def drop_null_rows(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any (or any of the listed) columns."""
    return df.dropna(how="any", subset=list(cols) if cols else None)


def join_on(left: DataFrame, right: DataFrame, on: Mapping[str, str] | str | list[str],
            how: str = "inner") -> DataFrame:
    """Equi-join; ``on`` maps left key names to right key names (both kept)
    or names shared keys.  ``how`` is inner, left, right or full."""
    if isinstance(on, Mapping):
        cond = reduce(lambda a, b: a & b, [left[k] == right[v] for k, v in on.items()])
        return left.join(right, cond, how)
    return left.join(right, on, how)


def join_sql_implicit(spark: SparkSession, left: DataFrame, right: DataFrame,
                      left_name: str, right_name: str, where: str) -> DataFrame:
    """A comma join whose key equality sits in ``WHERE``; planned as an equi-join."""
    left.createOrReplaceTempView(left_name)
    right.createOrReplaceTempView(right_name)
    return spark.sql(f"SELECT * FROM {left_name}, {right_name} WHERE {where}")


def align_predictions(actual: DataFrame, predicted: DataFrame, key: str) -> DataFrame:
    """Pair labels with predictions by a row key (never by position)."""
    return actual.join(predicted, key)


def sort_rows(df: DataFrame, keys: Iterable[str | Column]) -> DataFrame:
    return df.orderBy(*keys)


def head(df: DataFrame, n: int, order_by: Iterable[str | Column]) -> DataFrame:
    """The first ``n`` rows in a total order (top-n, no full sort)."""
    return df.orderBy(*order_by).limit(n)


def tail(df: DataFrame, n: int, order_by: Iterable[str]) -> DataFrame:
    """The last ``n`` rows in the given order."""
    return df.orderBy(*[F.desc(c) for c in order_by]).limit(n).orderBy(*order_by)


def top_k(df: DataFrame, score: str, k: int, per: str | None = None,
          tie_break: Iterable[str] = ()) -> DataFrame:
    """Highest scores overall (top-n heap) or per group (ranked window).

    Ties are broken by ``tie_break`` so the result is deterministic.
    """
    order = [F.desc(score), *[F.asc(c) for c in tie_break]]
    if per is None:
        return df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(per).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def distinct_values(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.select(*cols).distinct()


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication."""
    return df.dropDuplicates()


def count_distinct_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Exact number of distinct combinations, counting those holding nulls."""
    return df.agg(F.count_distinct(F.struct(*cols)).alias("n_distinct"))


def group_aggregate(df: DataFrame, keys: Iterable[str], spec: Mapping[str, Column]) -> DataFrame:
    """Several named aggregates per group in one pass."""
    return df.groupBy(*keys).agg(*[c.alias(name) for name, c in spec.items()])


def global_aggregate(df: DataFrame, spec: Mapping[str, Column]) -> DataFrame:
    """Named aggregates over the whole table (one row)."""
    return df.agg(*[c.alias(name) for name, c in spec.items()])


def group_count_non_null(df: DataFrame, keys: Iterable[str], col: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(col).alias(f"n_{col}"))


def group_mean(df: DataFrame, keys: Iterable[str], cols: Iterable[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.avg(c).alias(f"avg_{c}") for c in cols])


def column_stddev(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Sample standard deviation of each column (one row)."""
    return df.agg(*[F.stddev_samp(c).alias(c) for c in cols])


class cached:
    """Keep a table in memory and on disk across actions, then release it.

    ``with cached(df) as t: ...`` persists on entry and unpersists on exit.
    """

    def __init__(self, df: DataFrame, level=None):
        from pyspark import StorageLevel
        self.df = df
        self.level = level or StorageLevel.MEMORY_AND_DISK

    def __enter__(self) -> DataFrame:
        return self.df.persist(self.level)

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


def salted_join(big: DataFrame, small: DataFrame, key: str, salts: int = 16,
                how: str = "inner") -> DataFrame:
    """Equi-join that spreads every key of ``big`` over ``salts`` tasks.

    Each row of ``big`` gets a salt from a hash of all its columns (so a
    retried task assigns the same salts) and ``small`` is repeated once per
    salt, so one key holding a large share of ``big`` is split ``salts``
    ways instead of landing in one task.  For dimensions too large to
    broadcast, and for streams, where adaptive skew splitting does not run.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS,
                   salts: int = 16, how: str = "inner") -> DataFrame:
    """Broadcast ``small`` when proven small, otherwise join with salting."""
    if fits(small, max_rows):
        return big.join(F.broadcast(small), key, how)
    return salted_join(big, small, key, salts, how)
