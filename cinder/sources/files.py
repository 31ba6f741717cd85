"""File and catalog sources and sinks.

Readers take explicit schemas where the data has one, which saves the
inference pass over the input; sinks default to failing when the target
exists, so a derived table is never overwritten by accident.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's Avro file format, addressed by class name: the short name needs
# the external Avro package, the class ships with Spark's SQL jars.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def csv_scan(spark: SparkSession, path: str, sep: str = ",", header: bool = True,
             schema: T.StructType | str | None = None) -> DataFrame:
    """Delimited text; types are inferred unless a schema is given."""
    reader = spark.read.option("sep", sep).option("header", header)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def csv_scan_strings(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header row for names; every column read as a string."""
    return spark.read.option("sep", sep).option("header", True).csv(path)


def csv_scan_dates(spark: SparkSession, path: str, schema: T.StructType | str,
                   date_format: str = "yyyy-MM-dd",
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Delimited text with dates and times parsed on read by declared formats."""
    return (spark.read.option("header", True).option("dateFormat", date_format)
            .option("timestampFormat", timestamp_format).schema(schema).csv(path))


def csv_drop_malformed(spark: SparkSession, path: str, schema: T.StructType | str,
                       sep: str = ",", header: bool = False) -> DataFrame:
    """Rows that fit ``schema``; the rest are skipped by the reader."""
    return (spark.read.option("sep", sep).option("header", header)
            .option("mode", "DROPMALFORMED").schema(schema).csv(path))


def parquet_write_new(df: DataFrame, path: str,
                      partition_by: Iterable[str] | None = None) -> None:
    """Store a derived table; fails, leaving the folder as it was, if it exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its stored schema."""
    return spark.read.parquet(path)


def catalog_write(df: DataFrame, name: str, key: str | None = None, buckets: int = 64) -> None:
    """Save a new table under a name of the catalog; fails if it exists.

    With a ``key`` its rows are parted into ``buckets`` by it, once and for
    all: tables with equal buckets join, and group by the key, without a shuffle.
    """
    writer = df.write.mode("errorifexists")
    if key:
        writer = writer.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(name)


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the catalog, by qualified or bare name."""
    return spark.table(name)


def libsvm_write(df: DataFrame, path: str, label: str = "label",
                 features: str = "features") -> None:
    """Headerless LIBSVM text: label then 1-based index:value of non-zeros."""
    df.select(F.col(label).cast("double").alias("label"),
              F.col(features).alias("features")) \
        .write.mode("errorifexists").format("libsvm").save(path)


def libsvm_scan(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """Label and sparse feature vectors of a fixed width."""
    return spark.read.format("libsvm").option("numFeatures", n_features).load(path)


# Tab-separated text in which every value is quoted, so it may hold any character.
QUOTED_TABS = {"sep": "\t", "quote": '"', "escape": '"', "quoteAll": True, "lineSep": "\n", "emptyValue": "",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def lexicon_scan(spark: SparkSession, path: str, quoted: bool = False) -> DataFrame:
    """Tab-separated ``word<TAB>score`` lines.

    Quotes are ordinary characters, unless the text was written ``quoted``
    (with ``QUOTED_TABS``), where words may hold tabs, quotes and line breaks.
    """
    reader = (spark.read.options(**QUOTED_TABS, multiLine=True) if quoted
              else spark.read.option("sep", "\t").option("quote", ""))
    return reader.schema("word string, score double").csv(path)


def range_table(spark: SparkSession, n: int) -> DataFrame:
    """Ids 0 to n-1, generated in parallel."""
    return spark.range(n)


def from_records(spark: SparkSession, data, schema: T.StructType | str | None = None) -> DataFrame:
    """A table from tuples, dicts, Rows or a pandas frame."""
    return spark.createDataFrame(data, schema)


def avro_write(df: DataFrame, path: str, partition_by: Iterable[str] | None = None,
               mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode).format(AVRO_FORMAT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def avro_scan(spark: SparkSession, path: str,
              schema: T.StructType | str | None = None) -> DataFrame:
    """Avro files; a declared schema also reads a folder that holds no file yet."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# ISO-8601 instant with microseconds and the UTC offset written as Z.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def json_line(columns: Iterable[str]):
    """The named columns rendered as one JSON object; null fields are omitted."""
    return F.to_json(F.struct(*columns), {"timestampFormat": JSON_TIMESTAMP_FORMAT, "timeZone": "UTC"})


# A decimal number, or one of the names of the special ones.
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?Infinity|NaN"


def parse_vectors(lines: DataFrame, width: int, line: str = "value", into: str = "vector") -> DataFrame:
    """Lines of numbers parted by single blanks as lists of ``width`` floats.

    ``problem`` is ``length`` for a line with another number of fields,
    ``number`` for one with a field that isn't a number, and null for a good
    line; only good lines have a vector.
    """
    fields = F.split(F.coalesce(line, F.lit("")), " ", -1)
    problem = (F.when(F.size(fields) != width, "length")
               .when(F.exists(fields, lambda f: ~f.rlike(f"^({NUMBER})$")), "number"))
    numbers = F.transform(fields, lambda f: f.try_cast("float"))
    return lines.select(*(c for c in lines.columns if c != line), problem.alias("problem"),
                        F.when(problem.isNull(), numbers).alias(into))
