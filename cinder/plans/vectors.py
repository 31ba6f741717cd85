"""Vectors loaded from lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinder.sources.files import parse_vectors
from cinder.sources.lines import read_text


def load_vector_lines(spark: SparkSession, path: str, width: int = 64) -> DataFrame:
    """Every line of the keyed text in ``path`` as a vector ``embedding``, or with its ``problem``."""
    return parse_vectors(read_text(spark, path), width, into="embedding")
