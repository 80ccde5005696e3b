"""Session helpers: a tuned local session for tests and a shared scratch root."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion), UTC timestamps and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "lendscope",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the pipeline's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system; it is read from the session
    and only set here when nothing else has set it (as in local tests).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for it")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Streams started from now on keep their state in RocksDB, so it may outgrow executor memory.

    A setting of the session's own wins; a stream that has run before keeps the store it began with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder where a stream over one source keeps its output and its progress between runs."""
    return f"{checkpoint_root(spark)}/lendscope/streams/{name}/{hashlib.md5(source.encode()).hexdigest()}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/lendscope/{purpose}/{uuid.uuid4().hex}"
