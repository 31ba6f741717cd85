"""Streams of ``name;age`` lines from files dropped into a folder.

Lines are parsed against a declared two-field layout with built-in
expressions; lines that do not fit are kept aside for a quarantine table
instead of failing the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared layout of one people line: name;age
PEOPLE_SCHEMA = T.StructType([T.StructField("name", T.StringType()),
                              T.StructField("age", T.IntegerType())])
# Ages are an optional sign followed by digits.
AGE_PATTERN = r"^[+-]?[0-9]+$"


def parse_people(lines: DataFrame, line_col: str = "line", sep: str = ";") -> DataFrame:
    """Add ``name``, ``age`` and ``fits`` to lines.

    A line fits when it has exactly two ``sep``-separated fields, a
    non-empty trimmed name and an integer trimmed age.
    """
    parts = F.split(F.col(line_col), sep, -1)
    name = F.trim(F.get(parts, 0))
    age_text = F.trim(F.get(parts, 1))
    age = F.when(age_text.rlike(AGE_PATTERN), age_text.try_cast("int"))
    fits = (F.col(line_col).isNotNull() & (F.size(parts) == 2)
            & (F.length(name) > 0) & age.isNotNull())
    return lines.withColumns({
        "name": name.cast(PEOPLE_SCHEMA["name"].dataType),
        "age": age.cast(PEOPLE_SCHEMA["age"].dataType),
        "fits": F.coalesce(fits, F.lit(False)),
    })


def older_than(people: DataFrame, min_age: int = 40) -> DataFrame:
    """Fitting lines with age strictly above ``min_age`` (stateless)."""
    return people.where(F.col("fits") & (F.col("age") > min_age))


def mean_age_by_name(people: DataFrame, min_age: int = 40) -> DataFrame:
    """Running mean age and count per name over ages above ``min_age``."""
    return (older_than(people, min_age).groupBy("name")
            .agg(F.sum("age").alias("sum_age"), F.count(F.lit(1)).alias("n")))


def with_mean_age(totals: DataFrame) -> DataFrame:
    return totals.select("name", (F.col("sum_age") / F.col("n")).alias("avg_age"), "n")


# Running totals per name over a view of parsed people lines.
MEAN_AGE_SQL = """
SELECT name, sum(age) AS sum_age, count(*) AS n
FROM {people}
WHERE fits AND age > 40
GROUP BY name
"""
