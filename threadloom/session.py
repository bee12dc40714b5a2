"""Session helpers: tuning for skewed forum data and the shared work folder."""

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the jobs rely on. Adaptive execution re-plans joins from
# measured sizes (broadcasting a side only when it is measured small), splits the
# partitions of hot threads in sort-merge joins and coalesces tiny shuffle outputs.
TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Streaming state (post ids seen, join buffers, window counts) lives in RocksDB
    # on local disk with changelog checkpoints, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the adaptive-execution settings above to the session."""
    for key, value in TUNING.items():
        spark.conf.set(key, value)
    return spark


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser take objects with a repeated key; the last value wins."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Jobs write
    their state, stream checkpoints and sink outputs below it, so a lost executor can
    be replaced without losing progress.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/threadloom/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared checkpoint folder.

    The rows are persisted while the checkpoint is written, so the checkpoint reads
    them back instead of computing them a second time; the returned DataFrame reads
    the checkpoint files, which survive the loss of the executors that made them.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
