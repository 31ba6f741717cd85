"""Loading tables that arrive as comma-separated text with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinder.session import run_folder

SHOPPER_SCHEMA = "userid bigint, name string, city string, signup_date date"
DATE_FORMAT = "yyyy-MM-dd"
# Quotes inside a quoted field are doubled, and blanks belong to the text.
TEXT_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False, "dateFormat": DATE_FORMAT}
# What an absent field reads as; any character but this one keeps "" apart from null.
ABSENT = "\u0000"


def shoppers_csv_load(spark: SparkSession, path: str) -> DataFrame:
    """Shoppers from text files, typed as declared; rows that don't fit are skipped.

    Quoted fields may hold line breaks, so a file is read by one task: large
    tables should come as many files.  The typed rows are stored as Parquet,
    which also makes every column be checked, whatever is selected later.
    """
    loaded = (spark.read.options(**TEXT_OPTIONS, multiLine=True, lineSep="\n", nullValue=ABSENT,
                                 mode="DROPMALFORMED")
              .schema(SHOPPER_SCHEMA).csv(path))
    folder = run_folder(spark, "shoppers_csv_load")
    loaded.write.parquet(folder)
    return spark.read.schema(SHOPPER_SCHEMA).parquet(folder)


def _type_name(kind: T.DataType) -> str:
    if isinstance(kind, T.DecimalType):
        return "double"
    return kind.simpleString() if isinstance(kind, (T.IntegerType, T.LongType, T.DoubleType, T.DateType)) else "string"


def csv_found_types(spark: SparkSession, path: str) -> DataFrame:
    """The type that fits all values of each column of a text table, and how
    many values it has.  Types other than numbers and dates count as text."""
    loaded = spark.read.options(**TEXT_OPTIONS, inferSchema=True).csv(path)
    counts = loaded.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in loaded.columns]).first()
    return spark.createDataFrame(
        [(i, f.name, _type_name(f.dataType), n) for i, (f, n) in enumerate(zip(loaded.schema, counts), 1)],
        "position int, column string, type string, n_values bigint")
