"""Table profiles: counts, summaries, missing values, correlations, bins.

Wide profiles are computed in one aggregate pass over the table (one
partial aggregate per task, one small final merge) and only then
reshaped into one row per column with ``stack``.  Nothing is collected
except single summary rows.  Exact quantiles need the values in order and
take several passes.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinder.operators.relational import NUMERIC_TYPES
from cinder.session import run_folder


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, NUMERIC_TYPES)


def _stack(df: DataFrame, keys: Sequence[str], rows: Sequence[Sequence[Column]],
           names: Sequence[str]) -> DataFrame:
    """Reshape one wide row (per key) into one row per entry of ``rows``."""
    arr = F.array(*[F.struct(*[c.alias(n) for c, n in zip(r, names)]) for r in rows])
    return df.select(*keys, F.inline(arr))


def shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).alias("n_columns"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per value of each listed column: (column, value, n).

    Columns are unpivoted into (column, value) pairs and counted in one
    aggregate, combined map-side.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    return (df.select(F.inline(pairs)).groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("n")))


def group_summary(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group and column: n, mean, sample deviation, min and max."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__sd"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    wide = df.groupBy(*by).agg(*aggs)
    rows = [[F.lit(c), F.col(f"{c}__n"), F.col(f"{c}__mean"), F.col(f"{c}__sd"),
             F.col(f"{c}__min").cast("bigint"), F.col(f"{c}__max").cast("bigint")] for c in cols]
    return _stack(wide, by, rows, ["column", "n", "mean", "stddev", "min", "max"])


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min and max of every column.

    Mean and deviation are null for text columns; min and max are text,
    numbers rendered without a fraction when integral.
    """
    cols = list(cols or df.columns)
    aggs = []
    for c in cols:
        num = _is_numeric(df, c)
        aggs += [F.count(c).alias(f"{c}__n"),
                 (F.avg(c) if num else F.lit(None).cast("double")).alias(f"{c}__mean"),
                 (F.stddev_samp(c) if num else F.lit(None).cast("double")).alias(f"{c}__sd"),
                 F.min(c).cast("string").alias(f"{c}__min"),
                 F.max(c).cast("string").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [[F.lit(c), F.col(f"{c}__n"), F.col(f"{c}__mean"), F.col(f"{c}__sd"),
             F.col(f"{c}__min"), F.col(f"{c}__max")] for c in cols]
    return _stack(wide, [], rows, ["column", "count", "mean", "stddev", "min", "max"])


def missing(c: str, df: DataFrame, markers: Sequence[str] = (), nan: bool = False) -> Column:
    """True where the value is missing: null, NaN (optional) or a marker text."""
    cond = F.col(c).isNull()
    dtype = df.schema[c].dataType
    if nan and isinstance(dtype, (T.DoubleType, T.FloatType)):
        cond = cond | F.isnan(c)
    if markers and isinstance(dtype, T.StringType):
        cond = cond | F.trim(F.col(c)).isin(*markers)
    return cond


def null_counts(df: DataFrame, markers: Sequence[str] = (), nan: bool = False) -> DataFrame:
    """Missing values per column in one pass: (column, n_missing, n_rows)."""
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(missing(c, df, markers, nan)).alias(c) for c in df.columns])
    rows = [[F.lit(c), F.col(f"`{c}`"), F.col("__rows")] for c in df.columns]
    return _stack(wide, [], rows, ["column", "n_missing", "n_rows"])


def correlation(a: str, b: str) -> Column:
    """Pearson coefficient over rows where both columns have a value; null
    when either column is constant there."""
    own = F.stddev_samp(F.when(F.col(b).isNotNull(), F.col(a)))
    return F.try_divide(F.covar_samp(a, b), own * F.stddev_samp(F.when(F.col(a).isNotNull(), F.col(b))))


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson coefficient of every unordered pair, in listed order."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    wide = df.agg(*[correlation(a, b).alias(f"{a}__{b}") for a, b in pairs])
    rows = [[F.lit(a), F.lit(b), F.col(f"{a}__{b}")] for a, b in pairs]
    return _stack(wide, [], rows, ["col_a", "col_b", "corr"])


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """``column, q``: the quantiles of each column's values at ``probs``, with
    linear interpolation.  A column without values has no row.

    Distinct values are counted and laid out in order over all tasks.  The
    sizes of these ranges tell which of them hold the wanted ranks, and only
    rows of those are numbered, so no task sees a whole column.
    """
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "quantiles")
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                       for c in cols])
    # Written once: the number of a range must not change between the steps below.
    (df.select(F.inline(values)).where(F.col("value").isNotNull())
     .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
     .repartitionByRange("column", "value").withColumn("range", F.spark_partition_id())
     .write.parquet(folder))
    counted = spark.read.schema("column string, value double, n bigint, range int").parquet(folder)

    by_column = Window.partitionBy("column")
    ranges = (counted.groupBy("column", "range").agg(F.sum("n").alias("size"))
              .withColumn("end", F.sum("size").over(by_column.orderBy("range")))
              .withColumn("start", F.col("end") - F.col("size"))
              .withColumn("total", F.sum("size").over(by_column)))
    places = [F.lit(float(p)) * (F.col("total") - 1) for p in probs]
    ranks = F.array_distinct(F.array(*[side(place) for place in places for side in (F.floor, F.ceil)]))
    wanted = (ranges.withColumn("ranks", F.filter(ranks, lambda k: (k >= F.col("start")) & (k < F.col("end"))))
              .where(F.size("ranks") > 0).select("column", "range", "start", "total", "ranks"))

    end = F.col("start") + F.sum("n").over(Window.partitionBy("column", "range").orderBy("value"))
    found = (counted.join(F.broadcast(wanted), ["column", "range"]).withColumn("end", end)
             .select("column", "total", "value", F.explode(F.filter(
                 "ranks", lambda k: (k >= F.col("end") - F.col("n")) & (k < F.col("end")))).alias("rank"))
             .groupBy("column", "total")
             .agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at")))
    low, high = ([F.col("at")[side(place)] for place in places] for side in (F.floor, F.ceil))
    return found.select("column", F.array(*[
        a + (b - a) * (place - F.floor(place)) for a, b, place in zip(low, high, places)]).alias("q"))


def quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Exact 25/50/75% points, mean and sample deviation of each column."""
    wide = df.agg(*[f(c).alias(f"{c}__{name}") for c in cols
                    for name, f in (("mean", F.avg), ("sd", F.stddev_samp))])
    moments = _stack(wide, [], [[F.lit(c), F.col(f"{c}__mean"), F.col(f"{c}__sd")] for c in cols],
                     ["column", "mean", "stddev"])
    points = exact_quantiles(df, cols, (0.25, 0.5, 0.75))
    return moments.join(points, "column", "left").select(
        "column", *[F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
        "mean", "stddev")


def column_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Min and max of each column, fetched as one summary row."""
    row = df.agg(*[F.min(c).alias(f"{c}__min") for c in cols],
                 *[F.max(c).alias(f"{c}__max") for c in cols]).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in cols}


def equal_width_bin(c: str, lo, hi, bins: int) -> Column:
    """Bin index in [0, bins): the maximum goes to the last bin and a
    constant column entirely to bin 0.  A null has no bin."""
    if lo is None or hi is None or hi == lo:
        return F.when(F.col(c).isNotNull(), 0)
    raw = F.floor(F.lit(float(bins)) * (F.col(c) - F.lit(lo)) / F.lit(float(hi - lo)))
    return F.when(F.col(c).isNotNull(), F.least(raw, F.lit(bins - 1))).cast("int")


def pairwise_profile(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Scatter-matrix data: per ordered pair (a before or equal to b) and
    per non-empty pair of equal-width bins, the number of rows.  Rows with a
    null in either column are left out."""
    ranges = column_ranges(df, cols)
    binned = df.select(*[equal_width_bin(c, *ranges[c], bins).alias(c) for c in cols])
    pairs = [(a, b) for a, b in combinations_with_replacement(cols, 2)]
    arr = F.array(*[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                             F.col(a).alias("bin_a"), F.col(b).alias("bin_b")) for a, b in pairs])
    return (binned.select(F.inline(arr)).dropna().groupBy("col_a", "col_b", "bin_a", "bin_b")
            .agg(F.count(F.lit(1)).alias("n")))


def row_mean(cols: Sequence[str]) -> tuple[Column, Column]:
    """Per-row count of non-null values and their mean (null when none)."""
    vals = F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))
    n = F.size(vals)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return n, F.when(n > 0, total / n)


def class_balance(df: DataFrame, label: str, positive: str, negative: str) -> DataFrame:
    """Rows per class and, on every row, the ratio of positives to negatives.

    The ratio is taken over the per-class counts (one row per class), so
    the unpartitioned window only ever sees a handful of rows.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    pos = F.sum(F.when(F.col(label) == positive, F.col("n"))).over(everything)
    neg = F.sum(F.when(F.col(label) == negative, F.col("n"))).over(everything)
    return counts.withColumn("ratio", F.try_divide(pos.cast("double"), neg.cast("double")))


def min_max_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - min) / (max - min) per column; 0.5 for a constant column."""
    ranges = column_ranges(df, cols)
    out = []
    for c in cols:
        lo, hi = ranges[c]
        if lo is None or hi == lo:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.5)).alias(f"{c}_scaled"))
        else:
            out.append(((F.col(c) - F.lit(lo)) / F.lit(float(hi - lo))).alias(f"{c}_scaled"))
    return df.select(*out)


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """z = (x - mean) / sample deviation; 0 for a constant column."""
    row = df.agg(*[F.avg(c).alias(f"{c}__m") for c in cols],
                 *[F.stddev_samp(c).alias(f"{c}__s") for c in cols]).first()
    out = []
    for c in cols:
        m, s = row[f"{c}__m"], row[f"{c}__s"]
        z = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
        out.append(z.alias(f"{c}_z"))
    return df.select(*keep, *out)
