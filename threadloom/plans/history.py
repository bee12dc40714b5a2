"""Post history: dated versions, so that the archive can be read as of any past moment.

Captures of a post that agree in everything but their time form one version. A stored
version keeps the times of its captures, so that a capture that arrives late finds its
place: it may extend a version, split one, or lie before the first.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.schemas import POSTS
from threadloom.session import run_folder
from threadloom.sources.tables import read_posts
from threadloom.sources.versioned import read_newest, write_version

STATE = [c for c in POSTS.names if c not in ("id", "seen_utc")]
HISTORY_COLUMNS = [
    "id", "version", "valid_from", "valid_to", "forum", "author", "title", "body", "num_comments", "score", "edited", "hot_rank",
]


def post_versions(captures: DataFrame) -> DataFrame:
    """One row per version of every post in ``captures`` (copies allowed, any order).

    Columns: id, version from 1, valid_from, valid_to (NULL for the last), the captured
    columns and ``captured``, the times of the version's captures. One shuffle on id
    serves all steps.
    """
    by_time = Window.partitionBy("id").orderBy("seen_utc")
    state = F.struct(*STATE)
    return (
        captures.groupBy("id", "seen_utc").agg(*[F.first(c).alias(c) for c in STATE])
        .repartition("id")
        .withColumn("starts", ~state.eqNullSafe(F.lag(state).over(by_time)))
        .withColumn("version", F.sum(F.col("starts").cast("long")).over(by_time))
        .groupBy("id", "version")
        .agg(F.min("seen_utc").alias("valid_from"), F.array_sort(F.collect_list("seen_utc")).alias("captured"),
             *[F.first(c).alias(c) for c in STATE])
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("id").orderBy("version")))
    )


def merge_history(spark: SparkSession, table: str, captures: DataFrame) -> DataFrame:
    """Put ``captures`` in their places in the history at ``table``; returns all of it.

    Only posts with a new capture are worked out again. Merging the same captures twice
    changes nothing, so a failed run can be repeated.
    """
    stored, version = read_newest(spark, table)
    captures = captures.select("id", "seen_utc", *STATE)
    if stored is None:
        return write_version(spark, table, post_versions(captures), 0)
    arrived = captures.select("id").distinct()
    known = stored.join(arrived, "id", "left_semi").select("id", F.explode("captured").alias("seen_utc"), *STATE)
    merged = post_versions(known.unionByName(captures))
    untouched = stored.join(arrived, "id", "left_anti")
    return write_version(spark, table, untouched.unionByName(merged), version + 1)


def posts_as_of(history: DataFrame, moment: int) -> DataFrame:
    """The version of every post that held at ``moment`` (epoch seconds)."""
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def post_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of all captured posts and return its versions."""
    return merge_history(spark, run_folder(spark, "post-history"), read_posts(spark, folder)).select(*HISTORY_COLUMNS)


# Reference form of the history.
POST_HISTORY_SQL = """
WITH c AS (
  SELECT *, row(forum, author, title, body, url, name, num_comments, score, created_utc, edited, spoiler, hot_rank) AS state
  FROM (SELECT DISTINCT ON (id, seen_utc) * FROM posts)
), m AS (
  SELECT *, row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS starts
  FROM c WINDOW w AS (PARTITION BY id ORDER BY seen_utc)
)
SELECT id, row_number() OVER w AS version, seen_utc AS valid_from, lead(seen_utc) OVER w AS valid_to,
       forum, author, title, body, num_comments, score, edited, hot_rank
FROM m WHERE starts WINDOW w AS (PARTITION BY id ORDER BY seen_utc)
"""
