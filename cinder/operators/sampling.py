"""Repeatable sampling and splitting keyed by row content.

Spark's ``rand``-based sampling depends on how rows are partitioned.  A
keyed rule hashes a key and a seed to a number in [0, 1), so a row's
fate depends only on its key: reruns, any row order and any cluster size
give the same parts.  The hash is the first 32 bits of an MD5 digest of
``key:seed``, which other engines can reproduce.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinder.operators.relational import checked_broadcast


def unit_hash(key_cols: Sequence[str], seed: int) -> Column:
    """A number in [0, 1) determined by the key columns and the seed."""
    key = F.concat_ws(":", *[F.col(c).cast("string") for c in key_cols], F.lit(str(seed)))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def row_hash(df: DataFrame, seed: int) -> Column:
    """``unit_hash`` over every column: identical rows share their fate."""
    return unit_hash(df.columns, seed)


def part_of(u: Column, weights: Sequence[float]) -> Column:
    """Index of the part whose share of [0, 1) holds ``u``; weights are normalised."""
    total = float(sum(weights))
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    expr = F.lit(len(weights) - 1)
    for i in reversed(range(len(edges))):
        expr = F.when(u < F.lit(edges[i]), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def keyed_split(df: DataFrame, weights: Sequence[float], key_cols: Sequence[str] | None = None,
                seed: int = 42) -> list[DataFrame]:
    """Disjoint parts by weight; each row's part depends on its key only."""
    u = unit_hash(key_cols, seed) if key_cols else row_hash(df, seed)
    tagged = df.withColumn("_part", part_of(u, weights))
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(len(weights))]


def keyed_sample(df: DataFrame, fraction: float, key_cols: Sequence[str], seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement, stable per key."""
    return df.where(unit_hash(key_cols, seed) < F.lit(fraction))


def keyed_sample_by(df: DataFrame, col: str, fractions: Mapping, key_cols: Sequence[str],
                    seed: int = 42) -> DataFrame:
    """A separate rate per stratum; strata not listed are dropped."""
    rate = F.lit(0.0)
    for value, f in fractions.items():
        rate = F.when(F.col(col) == F.lit(value), F.lit(float(f))).otherwise(rate)
    return df.where(unit_hash(key_cols, seed) < rate)


# Rows that are numbered together when a table is shuffled.
SHUFFLED_ROWS = 100_000


def shuffle_rows(df: DataFrame, key_cols: Sequence[str], seed: int = 42, into: str = "position") -> DataFrame:
    """All rows with their place in a random but repeatable order, from 1.

    Keys and seed alone decide the order.  A hash deals the rows to stretches
    of about ``SHUFFLED_ROWS``; each task numbers those of its stretches, and
    the sizes of the stretches before them give the rest.
    """
    stretches = max(1, -(-df.count() // SHUFFLED_ROWS))
    hashed = F.xxhash64(*key_cols, F.lit(seed))
    # The upper bits choose the stretch, all bits the order within it.
    drawn = df.withColumn("_draw", hashed).withColumn(
        "_stretch", F.pmod(F.shiftright("_draw", 24), F.lit(stretches)))
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = drawn.groupBy("_stretch").agg(F.count(F.lit(1)).alias("_n"))
    earlier = sizes.select("_stretch", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    place = F.row_number().over(Window.partitionBy("_stretch").orderBy("_draw", *key_cols))
    return (drawn.withColumn(into, place).join(checked_broadcast(earlier), "_stretch")
            .withColumn(into, F.col(into) + F.col("_earlier")).drop("_draw", "_stretch", "_earlier"))


def first_n_per_class(df: DataFrame, label: str, order: str, n: int) -> DataFrame:
    """The ``n`` first rows by ``order`` of every class.

    Every task passes on at most ``n`` rows of a class, so a large class is
    never gathered whole.
    """
    rank = F.row_number().over(Window.partitionBy(label).orderBy(order))
    return df.select("*", rank.alias("_rank")).where(F.col("_rank") <= n).drop("_rank")
