"""Session settings and the shared work folder.

Jobs that cut lineage (iterative graph rounds, distributed numbering) or keep
state between runs (streams, ingestion ledgers) write to the folder the cluster
names in ``spark.checkpoint.dir``. It is read from the session; only a local
session without one gets a private scratch folder, since a machine-local folder
is invisible to remote executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that suit these jobs on a cluster; the session owner may override any.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stream state (one row per ticket or employee key) lives on local disk in
    # RocksDB instead of executor memory; only changes are uploaded per batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "storeops", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings plus ``conf``; UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session with no ``spark.checkpoint.dir`` gets a fresh scratch folder,
    which is then set on the session; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="storeops-")
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the work folder for one run's files."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


def finish(query: StreamingQuery, timeout_s: int | None) -> None:
    """Wait for a stream over all available data; an unfinished one is an error, not a result."""
    if not query.awaitTermination(timeout_s) and timeout_s is not None:
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_s} s; run it again to resume")


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
