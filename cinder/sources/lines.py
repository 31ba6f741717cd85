"""Text files without keys, and a file of keys beside them.

Formats of one row a line, such as plain text or LIBSVM, have no room for a
row's key.  Here rows are dealt to files by their key and sorted within each,
and the keys go into a small Parquet table in the same order.  A line is then
matched with its key by the number of its file and its line number, never by
its content.  Values with line breaks take several lines and come back whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Low bits of ``monotonically_increasing_id``: the row's number within its task.
_ROW_BITS = 33


def write_with_keys(rows: DataFrame, keys: Sequence[str], folder: str, write: Callable[[DataFrame, str], None],
                    lines: Column | None = None, batch: int = 0) -> None:
    """Write rows with ``write(rows without keys, folder of lines)``, which puts
    each on ``lines`` lines (by default one), and their keys beside them.

    Writing the same ``batch`` again replaces it.  Rows of equal keys are
    ordered by their content.
    """
    files = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = [c for c in rows.columns if c not in keys]
    order = [*keys, F.md5(F.to_json(F.struct(*content)))]
    dealt = rows.repartition(files, *keys).sortWithinPartitions(*order).persist()
    write(dealt.select(*content), f"{folder}/lines/batch={batch}")
    (dealt.select(F.spark_partition_id().alias("file"),
                  F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1).alias("row"),
                  (F.lit(1) if lines is None else lines).cast("int").alias("lines"), *keys)
     .write.mode("overwrite").parquet(f"{folder}/keys/batch={batch}"))
    dealt.unpersist()


def numbered_lines(scan: DataFrame) -> DataFrame:
    """``scan`` of text files with the number of each line's ``file`` and its
    ``line`` number, from 0.  Lines aren't moved: a task counts those it reads,
    and a few numbers per block of a file tell where they start."""
    rows = scan.select("*", F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int").alias("file"),
                       F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_at"))
    blocks = rows.groupBy("_path", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (rows.join(blocks, ["_path", "_block"]).withColumn("line", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_path", "_block", "_at", "_first", "_before"))


def line_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``batch, file, line, lines`` and the keys of every row written to ``folder``."""
    keys = spark.read.parquet(f"{folder}/keys")
    before = Window.partitionBy("batch", "file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return keys.withColumn("line", F.coalesce(F.sum("lines").over(before), F.lit(0))).drop("row")


def write_text(rows: DataFrame, value: str, keys: Sequence[str], folder: str, batch: int = 0) -> None:
    """Write the text column ``value``, as it is, into lines; see ``write_with_keys``."""
    breaks = F.length(value) - F.length(F.replace(value, F.lit("\n"), F.lit("")))
    write_with_keys(rows.select(*keys, value), keys, folder, lambda df, path: df.write.mode("overwrite").text(path),
                    breaks + 1, batch)


def read_text(spark: SparkSession, folder: str, value: str = "value") -> DataFrame:
    """The keys and values written by ``write_text``."""
    rows = line_keys(spark, folder)
    keys = [c for c in rows.columns if c not in ("batch", "file", "line", "lines")]
    text = numbered_lines(spark.read.option("lineSep", "\n").text(f"{folder}/lines").withColumnRenamed("value", "_text"))
    of_rows = rows.select("*", F.posexplode(F.sequence(F.col("line"), F.col("line") + F.col("lines") - 1)).alias("_part", "_line"))
    found = (text.withColumnRenamed("line", "_line")
             .join(of_rows, ["batch", "file", "_line"]))
    whole = found.filter("lines = 1").select(*keys, "_text")
    parts = F.array_sort(F.collect_list(F.struct("_part", "_text")))
    joined = (found.filter("lines > 1").groupBy("batch", "file", "line", *keys)
              .agg(F.array_join(F.transform(parts, lambda p: p["_text"]), "\n").alias("_text")).select(*keys, "_text"))
    return whole.unionByName(joined).withColumnRenamed("_text", value)
