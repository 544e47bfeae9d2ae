"""Session-level settings and the shared working folder jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Duplicate keys in a JSON object keep their last value instead of failing the parse.
DECODER_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def apply_decoder_conf(spark: SparkSession) -> None:
    """Set the runtime options the message decoder relies on."""
    for key, value in DECODER_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    This is the folder the cluster names in ``spark.checkpoint.dir``.  It must be
    visible to every executor (HDFS, object store, shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared working folder."""
    return f"{work_root(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"


# Target bytes per shuffle partition and per scan split: large enough to keep task
# overhead low, small enough to sort and aggregate in executor memory with spill.
SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024
SCAN_SPLIT_BYTES = 512 * 1024 * 1024


def cluster_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Session settings sized for reading ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions start at about one per 256 MB of input (at least two
    waves of tasks) and adaptive execution coalesces them when aggregation
    shrinks the data and splits skewed join partitions.  At 100 TB this gives
    about 400,000 shuffle partitions before coalescing.
    """
    partitions = max(2 * cores, -(-input_bytes // SHUFFLE_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLE_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SCAN_SPLIT_BYTES),
    }
