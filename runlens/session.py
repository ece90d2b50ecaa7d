"""Session helpers: the shared work folder and recommended settings.

Jobs that write tables, checkpoints or stream state place them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster). Only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; applied by ``configure`` where not already set.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings that the session does not set already."""
    for k, v in RECOMMENDED.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder: ``spark.checkpoint.dir`` or the context's checkpoint dir.

    In local mode with neither set, a new local folder is created and registered as the
    checkpoint directory; on a cluster a missing setting is an error.
    """
    conf = spark.sparkContext.getConf()
    d = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if d:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    d = tempfile.mkdtemp(prefix="runlens-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work folder for one job run."""
    return f"{shared_dir(spark)}/runlens/{name}/{uuid.uuid4().hex}"


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024,
                     max_partitions: int = 100_000) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on a cluster.

    Shuffle partitions start at about one per ``target_partition_bytes`` of input, so the
    largest aggregation or join stage spills little; adaptive execution then coalesces
    small ones and splits skewed ones. Scan splits use the same target size.
    """
    partitions = max(200, min(max_partitions, -(-input_bytes // target_partition_bytes)))
    return {
        **RECOMMENDED,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
