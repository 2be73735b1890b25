"""Session construction and the shared output location.

Jobs that must leave a table behind (curated loads, exports, logs) write under
``spark.checkpoint.dir``: on a cluster that setting names a shared, durable
folder, so written tables and checkpoints survive the loss of any executor.
When the setting is absent and Spark runs in local mode (tests, a laptop) a
fresh scratch folder is created and recorded in the session; on a cluster an
unset value is an error rather than a silent machine-local folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "bizspark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Rows can be whole files, so batches for Python are limited by bytes, not only by rows.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
        # Streaming state on local disk, backed by the checkpoint, instead of in executor memory.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def output_root(spark: SparkSession) -> str:
    """The shared folder for written tables, read from ``spark.checkpoint.dir``.

    The setting is fixed when the application starts. A local application
    without it gets one scratch folder for its lifetime; a cluster application
    without it is refused, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster")
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="bizspark-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def output_path(spark: SparkSession, source: str, name: str) -> str:
    """Location of table ``name`` derived from input folder ``source``.

    The input folder is hashed into the path so that jobs over different inputs
    never overwrite each other, while a rerun over the same input overwrites its
    own earlier result.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), "bizspark", tag, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def scale_settings(input_bytes: int, total_cores: int, *, partition_bytes: int = 256 << 20,
                   broadcast_bytes: int = 64 << 20) -> dict[str, str]:
    """Settings that size partitions for an input of ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at about one per ``partition_bytes`` of input (at
    least three per core) and adaptive execution coalesces the small ones and
    splits skewed ones at run time; scans read ``partition_bytes`` per task.
    Pass the result to ``SparkSession.builder.config(map=...)``.
    """
    shuffle = max(3 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }
