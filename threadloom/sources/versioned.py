"""Keyed tables updated by merge, stored as versioned parquet snapshots.

Every merge writes the whole next version to a folder of its own and then names that
folder in the table's list of complete versions. Readers follow the newest entry of the
list, so a merge that dies midway leaves the version before it in force, and the files
that it wrote are never read. Old versions can be expired by the owner of the folder.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.operators.dedup import latest_by_key

COMPLETE = "complete"


def read_newest(spark: SparkSession, path: str, before: int | None = None) -> tuple[DataFrame | None, int]:
    """The newest complete version of the table at ``path`` and its number (-1 when none).

    With ``before``, only versions of lower number count.
    """
    try:
        complete = spark.read.schema("version long, rows string").parquet(f"{path}/{COMPLETE}")
    except AnalysisException:
        return None, -1
    if before is not None:
        complete = complete.where(F.col("version") < F.lit(before))
    newest = complete.agg(F.max(F.struct("version", "rows")).alias("newest")).first()["newest"]
    if newest is None:
        return None, -1
    return spark.read.parquet(f"{path}/{newest['rows']}"), newest["version"]


def write_version(spark: SparkSession, path: str, rows: DataFrame, version: int) -> DataFrame:
    """Write ``rows`` as ``version`` of the table at ``path``, which then is complete.

    An empty version counts like any other. Returns the stored rows.
    """
    folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{path}/{folder}")
    # One row in one file: the version becomes complete at once or not at all.
    spark.range(1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("rows")).coalesce(
        1
    ).write.mode("append").parquet(f"{path}/{COMPLETE}")
    return spark.read.schema(rows.schema).parquet(f"{path}/{folder}")


def merge_latest(
    spark: SparkSession, path: str, batch: DataFrame, key: list[str], order: list[str]
) -> DataFrame:
    """Merge ``batch`` into the table at ``path``: per key, the row greatest in ``order``.

    On a tie in ``order`` the stored row stays, so merging the same batch again leaves
    the table unchanged. One aggregation on the key combines stored and new rows.
    Returns the new version.
    """
    current, newest = read_newest(spark, path)
    columns = batch.columns
    tagged = batch.withColumn("_stored", F.lit(0))
    if current is not None:
        tagged = current.select(*columns).withColumn("_stored", F.lit(1)).unionByName(tagged)
    return write_version(spark, path, latest_by_key(tagged, key, [*order, "_stored"]).select(*columns), newest + 1)
