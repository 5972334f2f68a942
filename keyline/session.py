"""Session construction and the shared working folder.

Jobs that must write intermediate data (checkpoints, round trips through files, streaming
state) put it below the folder named by ``spark.checkpoint.dir``. On a cluster this is a
shared file system that every executor and the driver can reach; the library never falls
back to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only when its size was measured at run time (a finished shuffle
    # stage), never on a planning estimate.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    # Streaming state (running counts, seen lines, join buffers) lives in RocksDB on local
    # disk with changelog checkpoints, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


# Bytes of one scan split, input bytes per initial shuffle partition, the cap on shuffle
# width (map tasks times reduce partitions is the number of shuffle blocks), and the size that
# adaptive execution coalesces shuffle partitions towards.
SPLIT_BYTES = 256 * 1024 * 1024
INPUT_BYTES_PER_SHUFFLE_PARTITION = 1024 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 20_000
SHUFFLE_PARTITION_BYTES = 128 * 1024 * 1024


def scale_settings(input_bytes: int, *, cores: int | None = None) -> dict[str, str]:
    """Partition settings for jobs reading about ``input_bytes`` of input.

    Scan splits are 256 MB. Shuffles start one partition per GB of input (at least two per
    core, at most 20,000): map-side aggregation shrinks most shuffles far below the input, and
    adaptive execution coalesces partitions towards 128 MB and splits skewed ones, while the
    cap keeps the number of shuffle blocks manageable on thousands of executors.
    """
    width = -(-input_bytes // INPUT_BYTES_PER_SHUFFLE_PARTITION)
    width = min(MAX_SHUFFLE_PARTITIONS, max(width, 2 * (cores or 1)))
    return {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES),
    }


def build_session(app_name: str = "keyline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ANSI mode makes malformed numbers and 64-bit overflow fail the job instead of
    producing NULLs or wrapped values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch data, from ``spark.checkpoint.dir``.

    Only a local-mode session, whose driver and executors share one machine, gets a new
    temporary folder when none is configured; any other session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyline-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on a file system shared by "
        "the driver and all executors")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
