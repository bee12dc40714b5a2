"""How much room Spark's scratch files take."""

import os


def scratch_bytes(spark) -> int:
    """Bytes of shuffle and spill files that the local session holds on disk."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return sum(os.path.getsize(os.path.join(at, f)) for d in folders for at, _, files in os.walk(str(d.getPath())) for f in files)
