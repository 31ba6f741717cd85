"""Shared plumbing of the corpus operators.

``map_texts`` runs a Python scorer over whole texts in Arrow batches and
puts what it returns into one struct column, so an input may carry any
extra columns without a clash.  ``stored`` cuts a plan by writing a table
to the cluster's shared folder, where it outlives a lost executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinder.session import run_folder

ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()), "array<double>": pa.list_(pa.float64()),
}

Scorer = Callable[[list], dict[str, object]]


def col(name: str) -> Column:
    """A column by its exact name, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def map_texts(df: DataFrame, text: str, results: dict[str, str],
              make_scorer: Callable[[], Scorer], into: str = "result") -> DataFrame:
    """``df`` with a struct column ``into`` computed from each whole text.

    ``make_scorer()`` is called once per task and returns a function from a
    batch of texts (UTF-8 bytes, None for null) to one list or array per
    entry of ``results`` (name to Spark type).  Memory is one Arrow batch.
    """
    kinds = [ARROW_TYPES[kind] for kind in results.values()]
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = make_scorer()
        for batch in batches:
            found = score(batch.column(at).cast(pa.binary()).to_pylist())
            struct = pa.StructArray.from_arrays(
                [pa.array(found[name], kind) for name, kind in zip(results, kinds)],
                names=list(results))
            yield pa.RecordBatch.from_arrays([*batch.columns, struct],
                                             names=[*batch.schema.names, into])

    struct = T.StructType.fromDDL(", ".join(f"{n} {k}" for n, k in results.items()))
    plain = df.withColumn(text, col(text).cast("string"))
    return plain.mapInArrow(run, T.StructType([*plain.schema.fields, T.StructField(into, struct)]))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint
    folder and read back: later steps start from the files."""
    spark = df.sparkSession
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents, drawn evenly
    by a hash of their id.  The drawn labels are bounded by ``rows``, so they
    are sent to the documents and no text is shuffled."""
    drawn = (labels.select(col(doc_id).alias("doc_id"), col(label).cast("int").alias("label"))
             .filter("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "label").limit(rows))
    return (docs.select(col(doc_id).alias("doc_id"), col(text).cast("string").alias("text"))
            .join(F.broadcast(drawn), "doc_id").select("text", "label"))
