"""Reads and writes of tables, and ranks within large groups."""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.session import checkpoint_root


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` below ``folder``, read by Spark so any store works."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later reads start from these files, so a lost executor costs one read, not the
    work that made the rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/threadloom/{job}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_place(df: DataFrame) -> DataFrame:
    """Add ``place``, a number that rises in the order in which the rows of ``df`` were sorted.

    A sorted table that was written and read back keeps its order in the numbers of its
    files and of the rows in them, while reading deals the files out in any order.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long")
    written = F.shiftleft(F.coalesce(part, F.lit(0)), 40) + F.col("_metadata.row_index")
    try:
        return df.select("*", written.alias("place"))
    except AnalysisException:  # not read from files
        return df.withColumn("place", F.monotonically_increasing_id())


def ranked_within(df: DataFrame, group: str, ids: list[str], hottest: int | None = None) -> DataFrame:
    """Add ``rank``, from 0 among the rows of one ``group``, in a fixed pseudo-random order.

    Each group is split by a hash of ``ids`` into parts of some 200,000 rows, at least
    64, so that a group with a third of all rows is not ranked in one task. ``hottest``
    is the largest group's size; it is counted when not given. ``ids`` tell rows apart.
    """
    if hottest is None:
        hottest = df.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    parts = max(64, -(-hottest // 200_000))
    salted = df.withColumn("part", F.pmod(F.xxhash64(*ids), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = salted.groupBy(group, "part").count().select(
        group, "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    own = Window.partitionBy(group, "part").orderBy(F.xxhash64(F.lit(1), *ids), *ids)
    return (
        salted.withColumn("own", F.row_number().over(own) - 1)
        .join(firsts, [group, "part"])
        .withColumn("rank", F.col("first") + F.col("own"))
        .drop("part", "first", "own")
    )
