"""Tables laid out for repeated joins on one key."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def bucketed(df: DataFrame, folder: str, keys: list[str]) -> Iterator[DataFrame]:
    """``df`` stored below ``folder`` in buckets by ``keys``, readable inside the block.

    A join on all of ``keys`` reads the buckets as they are and shuffles only its other
    side, however often it runs. There are as many buckets as the session has shuffle
    partitions, one file each. Only the table's name ends with the block; its files stay.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"bucketed_{uuid.uuid4().hex}"
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys).option(
        "path", f"{folder}/{name}"
    ).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
