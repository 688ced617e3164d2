"""Session settings for running the jobs on a cluster.

The jobs never set session options themselves; a deployment builds its session
with these. Shuffle width follows the input size so that each shuffle
partition stays near ``target_partition_bytes``; adaptive execution then
coalesces small partitions and splits skewed ones at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MIB = 1024 * 1024


def recommended_conf(input_bytes: int, target_partition_bytes: int = 256 * MIB, min_partitions: int = 200) -> dict[str, str]:
    """Settings for a job that reads about ``input_bytes`` of columnar data."""
    shuffle_partitions = max(min_partitions, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
        # Broadcast joins only below 64 MiB of measured size; larger sides are shuffled.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MIB),
        # Checkpoints can hold account numbers: they go when no job refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state, where used, lives in RocksDB rather than on the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def build_session(app_name: str, input_bytes: int, checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured for ``input_bytes`` of input; ``checkpoint_dir`` must be shared storage."""
    builder = SparkSession.builder.appName(app_name)
    for k, v in recommended_conf(input_bytes).items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
