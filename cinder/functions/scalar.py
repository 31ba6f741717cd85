"""Scalar column functions: arrays, payload decoding, arithmetic, scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_tokens(col: Column) -> Column:
    """One row per array element (null and empty arrays give none)."""
    return F.explode(col)


def array_item(col: Column, i: int) -> Column:
    """Zero-based element, null past the end."""
    return F.get(col, i)


def decode_payload(df: DataFrame, keep_key: bool = True) -> DataFrame:
    """Binary key and value as UTF-8 text; the key may be dropped."""
    cols = [F.col("value").cast("string").alias("value")]
    if keep_key:
        cols.insert(0, F.col("key").cast("string").alias("key"))
    return df.select(*cols)


def ratio(a: Column, b: Column) -> Column:
    """a / b, null when b is zero or null."""
    return F.try_divide(a, b)


def null_indicator(col: Column) -> Column:
    """1 where the value is missing, else 0."""
    return col.isNull().cast("int")


def threshold_score(col: Column, cut: float = 0.5) -> Column:
    """1 when a probability exceeds ``cut``, else 0."""
    return (col > F.lit(cut)).cast("int")


def sigmoid(col: Column) -> Column:
    """A raw margin turned into a probability."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col))
