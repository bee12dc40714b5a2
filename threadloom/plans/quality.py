"""Data-quality jobs: copy counts, orphans, unknown communities and the post state table.

Each check is one aggregation or one join keyed by id; rows that fail a check are
written to a quarantine folder below the checkpoint root as well as returned. The post
state table is merged in place by id (newest capture wins); see
``sources.versioned`` for how a merge stays safe under failures and reruns.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.operators.dedup import comment_copies
from threadloom.session import run_folder
from threadloom.sources.versioned import merge_latest
from threadloom.sources.tables import (
    read_comments,
    read_communities,
    read_current_posts,
    read_posts,
    read_unique_comments,
)

STATE_COLUMNS = ["id", "score", "num_comments", "hot_rank", "seen_utc"]
# Captures seen before this time (2021-04-01 UTC) seed the example state table.
STATE_CUTOFF_UTC = 1617235200


def orphan_comments(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments whose ``link_id`` names no post."""
    return comments.join(posts.select(F.col("id").alias("link_id")), "link_id", "left_anti")


def community_check(posts: DataFrame, communities: DataFrame) -> DataFrame:
    """Posts with ``known``: whether their lower-case forum is a listed community."""
    names = communities.select(F.col("name").alias("_name"), F.lit(True).alias("_listed"))
    return posts.join(names, F.lower(F.col("forum")) == F.col("_name"), "left").select(
        *posts.columns, F.coalesce(F.col("_listed"), F.lit(False)).alias("known")
    )


def upsert_posts(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge post captures into the state table at ``path``; newest seen_utc wins."""
    return merge_latest(spark, path, batch.select(*STATE_COLUMNS), ["id"], ["seen_utc"])


def dedup_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    return comment_copies(read_comments(spark, folder)).select("id", "link_id", "kind", "copies")


def orphan_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans, written to a quarantine table and read back from it."""
    orphans = orphan_comments(read_unique_comments(spark, folder), read_posts(spark, folder))
    path = f"{run_folder(spark, 'orphan-comments')}/quarantine"
    orphans.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("id", "link_id")


def unknown_community_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every current post with ``known``; unknown ones also go to a quarantine."""
    checked = community_check(
        read_current_posts(spark, folder), read_communities(spark, folder)
    ).select("id", "forum", "known")
    path = f"{run_folder(spark, 'unknown-communities')}/checked"
    checked.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    stored.where(~F.col("known")).write.mode("overwrite").parquet(
        f"{os.path.dirname(path)}/quarantine"
    )
    return stored


def upsert_post_state_job(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the state with captures before the cutoff, merge the rest, then merge the
    same batch again (which must change nothing); returns the final state."""
    captures = read_posts(spark, folder)
    path = f"{run_folder(spark, 'post-state')}/state"
    upsert_posts(spark, path, captures.where(F.col("seen_utc") < F.lit(STATE_CUTOFF_UTC)))
    batch = captures.where(F.col("seen_utc") >= F.lit(STATE_CUTOFF_UTC))
    upsert_posts(spark, path, batch)
    return upsert_posts(spark, path, batch)


_POSTS = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_utc DESC) = 1"
_COMMENTS = "SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1"

# Reference forms of the jobs above.
DEDUP_COMMENTS_SQL = "SELECT id, any_value(link_id), any_value(kind), count(*) AS copies FROM comments GROUP BY id"

ORPHAN_COMMENTS_SQL = f"""
SELECT id, link_id FROM ({_COMMENTS}) c WHERE NOT EXISTS (SELECT 1 FROM posts p WHERE p.id = c.link_id)
"""

UNKNOWN_COMMUNITY_POSTS_SQL = f"""
SELECT id, forum, EXISTS (SELECT 1 FROM communities m WHERE m.name = lower(p.forum)) AS known
FROM ({_POSTS}) p
"""

UPSERT_POST_STATE_SQL = f"SELECT id, score, num_comments, hot_rank, seen_utc FROM ({_POSTS})"
