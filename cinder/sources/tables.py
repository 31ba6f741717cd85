"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of ``base_dir``, stored as ``<name>.parquet``.

    Column pruning and filters applied later reach the Parquet scan.
    """
    return spark.read.parquet(table_path(base_dir, name))


def is_single_file(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Whether the table is one Parquet file rather than a folder.

    One row's source file answers this without shipping the table's whole
    file list to Python.
    """
    batch = read_table(spark, base_dir, name)
    first = batch.select(F.col("_metadata.file_path").alias("f")).limit(1).collect()
    files = [first[0]["f"]] if first else batch.inputFiles()
    return bool(files) and all(f.rstrip("/").endswith(f"/{name}.parquet") for f in files)


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream of files.

    A table stored as a folder is streamed as it is; a table stored as a
    single file is streamed through its parent folder, taking only files
    of that name.  Files that appear later become new micro-batches.
    """
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_single_file(spark, base_dir, name):
        # A lone file cannot be watched; watch its folder for that name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(table_path(base_dir, name))
