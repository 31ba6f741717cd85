"""Session defaults and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or quarantine
tables put them under the cluster's shared checkpoint folder, which the
session names in ``spark.checkpoint.dir``.  Each run takes a fresh
sub-folder, so a job only ever removes what it created itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every session of this library should carry.  Shuffle partitions
# are left to the caller (size them to the data); adaptive execution
# coalesces small partitions and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (de-duplication keys, running counts) in RocksDB:
    # off the JVM heap, spilled to local disk, changelog-checkpointed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cinder", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: writing to a machine-local folder
    would not survive the loss of an executor on a cluster.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and intermediate tables")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cinder/{job}/{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession, kind: str, key: str) -> str:
    """A stable folder under the checkpoint root for artefacts reused across
    runs (saved models), named by ``kind`` and a content ``key``."""
    return f"{checkpoint_root(spark)}/cinder/{kind}/{key}"
