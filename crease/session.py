"""Session helpers: building a session for scripts and locating the shared folder.

Jobs never hard-code a scratch location. Tables that cut lineage, streaming
checkpoints and published results live under the folder the cluster names in
``spark.checkpoint.dir``; it must be storage every executor can reach.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit the workload on any cluster: adaptive execution re-plans
# joins from runtime sizes and splits skewed partitions (one match can hold a
# large share of all deliveries), and the RocksDB state store keeps streaming
# state off the JVM heap, uploading only each batch's changes to the
# checkpoint (changelog checkpointing) rather than whole snapshots.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "crease",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's recommended settings.

    ``conf`` entries override the defaults. Jobs also run on a session built
    elsewhere; nothing in the library depends on these settings for
    correctness. On a cluster, pass ``conf=scale_conf(input_bytes)`` to size
    shuffle partitions and scan splits from the input.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(
    input_bytes: int,
    shuffle_partition_bytes: int = 1 << 30,
    split_bytes: int = 512 << 20,
) -> dict[str, str]:
    """Shuffle and scan settings for jobs that read about ``input_bytes``.

    The widest shuffles here (de-duplication, latest record per ball, the
    running-total join-back) move about as much data as they read, so the
    initial shuffle partition count is input over ``shuffle_partition_bytes``
    (1 GiB: large enough that mappers times reducers stays a manageable
    number of shuffle blocks, small enough to sort within a core's memory
    share with spill). Adaptive execution coalesces the small shuffles of the
    pre-aggregated reports back down. Scan splits are ``split_bytes``.
    """
    partitions = max(200, math.ceil(input_bytes / shuffle_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
    }


# How much of a file one task takes on where it sorts whole delivery records: about
# 1.5 million of them, which need some 500 MB of memory.
SORTED_SCAN_BYTES = 32 << 20
SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
# Whole delivery records are shuffled in at least so many parts, and small ones are joined up to
# this size only: compressed, records take a tenth of the memory they are sorted in, or less.
RECORD_PARTITIONS = 200
RECORD_SHUFFLE_BYTES = 16 << 20
PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply some session settings to what runs inside, then restore the earlier ones."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _at_most(spark: SparkSession, key: str, size: int) -> dict[str, str]:
    """The setting ``key``, lowered to ``size`` bytes where it is above."""
    current = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key))
    return {key: str(min(current, size))}


def sorted_scans(spark: SparkSession) -> dict[str, str]:
    """Settings for a step that sorts records as it reads them: scan splits of at most ``SORTED_SCAN_BYTES``."""
    return _at_most(spark, SCAN_BYTES, SORTED_SCAN_BYTES)


def sorted_records(spark: SparkSession) -> dict[str, str]:
    """Settings for a step that also sorts whole records after a shuffle, which keep each of its tasks small."""
    current = spark.conf.get(PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    parts = {PARTITIONS: str(max(int(current), RECORD_PARTITIONS))}
    return sorted_scans(spark) | parts | _at_most(spark, SHUFFLE_BYTES, RECORD_SHUFFLE_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``.
    Raises if neither is set: a job must not invent a machine-local folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    active = spark.sparkContext.getCheckpointDir()
    if active:
        return active.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at storage shared by all executors"
    )


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(configured or fallback)
    return checkpoint_root(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/crease/{job}/{uuid.uuid4().hex}"
