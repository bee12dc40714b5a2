"""Batch and streaming reads of the forum tables, always with declared schemas.

A table lives either as ``<folder>/<name>.parquet`` (a file or a folder of parquet
files). Streams read the same location through the file source; when the table is a
single file, the stream watches its folder with a glob filter on the file name.
"""

from pyspark.sql import DataFrame, SparkSession

from threadloom.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def read_comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "comments")


def read_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def read_digest_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "digest_requests")


def read_communities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "communities")


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in whatever store Spark reads it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return store.exists(place) and store.getFileStatus(place).isFile()


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one table: files already present form the history, files
    added later are picked up as they land."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # A single-file table: watch its folder, matching only this file name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(
            folder.rstrip("/")
        )
    return reader.parquet(path)


def read_current_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id: its latest capture (highest ``seen_utc``)."""
    from threadloom.operators.dedup import latest_posts

    return latest_posts(read_posts(spark, folder))


def read_unique_comments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per comment id (repeated ids are exact copies)."""
    from threadloom.operators.dedup import unique_comments

    return unique_comments(read_comments(spark, folder))
