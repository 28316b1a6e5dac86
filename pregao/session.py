"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "spark.pregao.lakeDir"


def build_session(master: str | None = None, app_name: str = "pregao",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    UTC session time, ANSI mode on, adaptive execution with skew-join splitting and
    partition coalescing, streaming state in RocksDB (spilled to local disk and checkpointed,
    not held on the JVM heap), and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; only when none is set, adopt ``fallback``."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, which ``DataFrame.checkpoint`` also uses.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode session without
    one gets a fresh scratch folder, because there every task runs on this machine.
    """
    base = checkpoint_dir(spark)
    if base:
        return base.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="pregao-local-") + "/checkpoints")
    raise ValueError("no shared folder: set spark.checkpoint.dir (and optionally spark.pregao.lakeDir)")


def lake_dir(spark: SparkSession) -> str:
    """Root folder for tables and stream state written by the jobs.

    ``spark.pregao.lakeDir`` wins; otherwise a ``pregao-lake`` folder inside the shared
    checkpoint folder.
    """
    base = shared_dir(spark)
    value = spark.conf.get(LAKE_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    return base + "/pregao-lake"


def source_lake_dir(spark: SparkSession, source_dir: str) -> str:
    """A lake folder owned by one input folder, so two inputs never mix their tables."""
    norm = source_dir.rstrip("/")
    tag = os.path.basename(norm) or "root"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() else "_" for ch in tag)
    return f"{lake_dir(spark)}/{safe}_{digest}"
