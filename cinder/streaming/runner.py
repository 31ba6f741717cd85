"""Starting, draining and reading back streaming queries.

Results of single batches are written by ``foreachBatch`` into one folder per
batch id (``batch_id=N``).  A retried batch overwrites its own folder, so
the sink is idempotent.  Running results are kept by ``cinder.streaming.results``.
Append-mode results go to file sinks, whose commit log makes them
exactly-once across restarts.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

OUTPUT_MODES = ("append", "complete", "update")


def _writer(sdf: DataFrame, checkpoint: str, mode: str, trigger: dict | None):
    if mode not in OUTPUT_MODES:
        raise ValueError(f"output mode must be one of {OUTPUT_MODES}, got {mode!r}")
    writer = sdf.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True}))


def write_batches(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch under its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def start_files(sdf: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                trigger: dict | None = None, partition_by: list[str] | None = None,
                options: dict | None = None) -> StreamingQuery:
    """Start an append-mode query into an exactly-once file sink."""
    writer = _writer(sdf, checkpoint, "append", trigger).format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def start_sink(sdf: DataFrame, sink: str, mode: str, checkpoint: str,
               query_name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start a query into a named sink such as ``memory`` or ``console``.

    Spark rejects invalid combinations when the query starts (an append
    aggregate without a watermark, a sort outside complete mode), so they
    fail before any data is processed.
    """
    writer = _writer(sdf, checkpoint, mode, trigger).format(sink)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def drain(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger to finish."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available, then stop (for processing-time and
    continuous triggers, which otherwise run until stopped)."""
    query.processAllAvailable()
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def all_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every stored batch, with its ``batch_id`` column."""
    return spark.read.parquet(out_dir)
