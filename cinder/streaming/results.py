"""Running results stored as changes, with a pointer to the current version.

A running aggregate changes a few groups in each trigger.  Only those are
written, into a folder of their own per batch.  Once the changes together hold
as many rows as the last whole table, both are merged into a new whole table,
so writing stays in proportion to what changed.  The small file
``current.json`` names the folders that make up the current result and is
replaced in one step: readers open only those folders, and see a batch either
whole or not at all.  A batch that is tried again changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Folders of changes that a reader merges at most.
MOST_CHANGES = 50


def _file(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def _replace(spark: SparkSession, path: str, text: str) -> None:
    """Give a file new content in one step."""
    fs = spark._jvm.org.apache.hadoop.fs
    target, system = _file(spark, path)
    draft = system.makeQualified(fs.Path(f"{path}.draft"))
    out = system.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    options[0] = fs.Options.Rename.OVERWRITE
    target = system.makeQualified(target)
    fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(draft, target, options)


def _version(spark: SparkSession, folder: str) -> dict:
    return json.loads(spark.read.text(f"{folder}/current.json", wholetext=True).first()[0])


def _read(spark: SparkSession, folder: str, version: dict) -> DataFrame:
    """The newest row of every group in the folders of a version."""
    schema = T.StructType.fromJson(version["schema"])
    parts = ([("whole", version["whole"])] if version["whole"] is not None else []) + [("changes", n) for n in version["changes"]]
    tables = [spark.read.schema(schema).parquet(f"{folder}/{kind}/{n}").withColumn("_batch", F.lit(n)) for kind, n in parts]
    if not tables:
        return spark.createDataFrame([], schema)
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    values = [c for c in schema.names if c not in version["keys"]]
    if len(tables) == 1:
        return rows.drop("_batch")
    newest = rows.groupBy(*version["keys"]).agg(F.max_by(F.struct(*values), "_batch").alias("_newest"))
    return newest.select(*(F.col(f"_newest.{c}").alias(c) if c in values else c for c in schema.names))


def write_changes(folder: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's changed groups to the store."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = _version(spark, folder)
        if batch_id <= version["last"]:
            return
        schema = T.StructType.fromJson(version["schema"])
        batch.write.mode("overwrite").parquet(f"{folder}/changes/{batch_id}")
        rows = spark.read.schema(schema).parquet(f"{folder}/changes/{batch_id}").count()
        version["last"] = batch_id
        if rows:
            version["changes"].append(batch_id)
            version["changed_rows"] += rows
        if len(version["changes"]) > 1 and (version["changed_rows"] >= version["whole_rows"]
                                            or len(version["changes"]) >= MOST_CHANGES):
            _read(spark, folder, version).write.mode("overwrite").parquet(f"{folder}/whole/{batch_id}")
            whole = spark.read.schema(schema).parquet(f"{folder}/whole/{batch_id}").count()
            version |= {"whole": batch_id, "whole_rows": whole, "changes": [], "changed_rows": 0}
        _replace(spark, f"{folder}/current.json", json.dumps(version))
    return write


def start_result(totals: DataFrame, keys: Sequence[str], folder: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep the result of a running aggregate over ``keys`` in ``folder``.

    Started again with the same folders, it goes on where it stopped.
    """
    spark = totals.sparkSession
    target, system = _file(spark, f"{folder}/current.json")
    if not system.exists(target):
        _replace(spark, f"{folder}/current.json", json.dumps({
            "schema": totals.schema.jsonValue(), "keys": list(keys), "last": -1, "whole": None, "whole_rows": 0,
            "changes": [], "changed_rows": 0}))
    return (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(write_changes(folder)).start())


def current_result(spark: SparkSession, folder: str) -> DataFrame:
    """The complete result after the last finished batch."""
    return _read(spark, folder, _version(spark, folder))
