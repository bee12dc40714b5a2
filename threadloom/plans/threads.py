"""Thread jobs over the posts and comments tables: joins, tree shape and transcripts.

Each job reads the tables of one folder, counts every post once (its latest capture)
and every comment once, and returns a DataFrame. Tree walks run level by level (see
``operators.trees``), so a deep or very large thread is spread over many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.time import epoch_seconds
from threadloom.operators.filters import author_passes, drop_placeholders, top_level_comments
from threadloom.operators.threads import (
    attach_transcript,
    comment_counts,
    comment_transcript,
    join_post_comments,
    thread_report,
)
from threadloom.operators.trees import (
    breadth_first,
    comment_depth,
    subtree_sizes,
    unreachable,
    walk_levels,
)
from threadloom.operators.trees import COMMENT_DEPTH_SQL
from threadloom.sources.tables import read_current_posts, read_unique_comments


def _comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_unique_comments(spark, folder)


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_current_posts(spark, folder)


def flatten_comment_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    """link_id, id, depth, position of every reachable comment in thread order."""
    real = _comments(spark, folder).where(F.col("kind") == "comment")
    return breadth_first(real).select("link_id", "id", "depth", "position")


def comment_transcript_job(spark: SparkSession, folder: str) -> DataFrame:
    """link_id, transcript, n_bodies for every thread with a reachable comment."""
    return comment_transcript(_comments(spark, folder))


def attach_transcript_job(spark: SparkSession, folder: str) -> DataFrame:
    """id, transcript for every post ('' without comments)."""
    return attach_transcript(_posts(spark, folder), _comments(spark, folder)).select("id", "transcript")


def comment_depth_job(spark: SparkSession, folder: str) -> DataFrame:
    """id, link_id, depth, root_id of every reachable comment or placeholder."""
    return comment_depth(_comments(spark, folder))


def reply_cycles_job(spark: SparkSession, folder: str) -> DataFrame:
    """id, link_id, in_loop of every comment whose parent chain never reaches a root."""
    nodes = _comments(spark, folder)
    return unreachable(nodes, walk_levels(nodes))


def subtree_size_job(spark: SparkSession, folder: str) -> DataFrame:
    """id, link_id, n_children, n_descendants of every reachable comment."""
    return subtree_sizes(_comments(spark, folder))


def thread_shape_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per thread: comments, reachable top-level comments, deepest level,
    placeholders and unreachable rows."""
    nodes = _comments(spark, folder)
    walked = walk_levels(nodes).join(nodes.select("id", "link_id", "kind"), ["link_id", "id"])
    reach = walked.groupBy("link_id").agg(
        F.max("depth").alias("max_depth"),
        F.count(F.when((F.col("depth") == 0) & (F.col("kind") == "comment"), 1)).alias("n_top"),
        F.count(F.lit(1)).alias("_n_reach"),
    )
    totals = nodes.groupBy("link_id").agg(
        F.count(F.when(F.col("kind") == "comment", 1)).alias("n_comments"),
        F.count(F.when(F.col("kind") == "more", 1)).alias("n_more"),
        F.count(F.lit(1)).alias("_n_all"),
    )
    return totals.join(reach, "link_id", "left").select(
        "link_id",
        F.col("n_comments").cast("long").alias("n_comments"),
        F.coalesce("n_top", F.lit(0)).cast("long").alias("n_top"),
        F.col("max_depth").cast("long").alias("max_depth"),
        F.col("n_more").cast("long").alias("n_more"),
        (F.col("_n_all") - F.coalesce("_n_reach", F.lit(0))).cast("long").alias("n_unreachable"),
    )


def join_post_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    """post_id, forum, post_created_utc, comment_id, kind, author of every comment with a post."""
    joined = join_post_comments(_posts(spark, folder), _comments(spark, folder))
    return joined.select(
        F.col("p_id").alias("post_id"),
        F.col("p_forum").alias("forum"),
        epoch_seconds(F.col("p_created_utc")).alias("post_created_utc"),
        F.col("id").alias("comment_id"),
        "kind",
        "author",
    )


def replies_to_author_job(spark: SparkSession, folder: str, author: str = "AutoModerator") -> DataFrame:
    """Comments by anyone else on the posts of ``author``: post_id, comment_id, comment_author."""
    posts = _posts(spark, folder).where(author_passes(F.col("author"), [author]))
    comments = _comments(spark, folder).where(
        (F.col("kind") == "comment") & author_passes(F.col("author"), ["!" + author])
    )
    return join_post_comments(posts.select("id"), comments).select(
        F.col("p_id").alias("post_id"), F.col("id").alias("comment_id"), F.col("author").alias("comment_author")
    )


def thread_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per post: forum, title, reported and collected comment counts and the gap."""
    return thread_report(_posts(spark, folder), _comments(spark, folder))


def drop_placeholders_job(spark: SparkSession, folder: str) -> DataFrame:
    return drop_placeholders(_comments(spark, folder)).select("id", "link_id", "body")


def top_level_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_level_comments(_comments(spark, folder)).select("id", "link_id", "sibling_pos")


def missing_parent_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replies whose parent is no comment of the same thread: id, link_id, parent_id."""
    nodes = _comments(spark, folder)
    replies = nodes.where(F.col("parent_id").isNotNull())
    present = nodes.select("link_id", F.col("id").alias("parent_id"))
    return replies.join(present, ["link_id", "parent_id"], "left_anti").select("id", "link_id", "parent_id")


def top_comments_per_post_job(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-scored comments of every post: link_id, id, score, rank."""
    from threadloom.operators.ordinal import first_k_within

    scored = _comments(spark, folder).where((F.col("kind") == "comment") & F.col("score").isNotNull())
    top = first_k_within(
        scored, ["link_id"], [F.col("score").desc(), F.col("created_utc").asc_nulls_last(), F.col("id")], k, "rank"
    )
    return top.select("link_id", "id", "score", "rank")


def collected_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return comment_counts(_comments(spark, folder))


_POSTS = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_utc DESC) = 1"
_COMMENTS = "SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1"

# Reference forms of the jobs above, over tables registered under their own names.
THREAD_SHAPE_SQL = COMMENT_DEPTH_SQL.replace("SELECT id, link_id, depth, root_id FROM t", """
, reach AS (SELECT t.link_id, max(depth) AS max_depth,
                   count(*) FILTER (WHERE depth = 0 AND kind = 'comment') AS n_top, count(*) AS n_reach
            FROM t GROUP BY t.link_id)
, tot AS (SELECT link_id, count(*) FILTER (WHERE kind = 'comment') AS n_comments,
                 count(*) FILTER (WHERE kind = 'more') AS n_more, count(*) AS n_all FROM c GROUP BY link_id)
SELECT tot.link_id, n_comments, coalesce(n_top, 0) AS n_top, max_depth, n_more,
       n_all - coalesce(n_reach, 0) AS n_unreachable
FROM tot LEFT JOIN reach ON reach.link_id = tot.link_id
""")

JOIN_POST_COMMENTS_SQL = f"""
SELECT p.id AS post_id, p.forum, CAST(p.created_utc AS BIGINT) AS post_created_utc,
       c.id AS comment_id, c.kind, c.author
FROM ({_COMMENTS}) c JOIN ({_POSTS}) p ON c.link_id = p.id
"""

REPLIES_TO_AUTHOR_SQL = f"""
SELECT p.id AS post_id, c.id AS comment_id, c.author AS comment_author
FROM ({_COMMENTS}) c JOIN ({_POSTS}) p ON c.link_id = p.id
WHERE p.author = 'AutoModerator' AND c.kind = 'comment'
  AND (c.author IS NULL OR c.author <> 'AutoModerator')
"""

THREAD_REPORT_SQL = f"""
WITH n AS (SELECT link_id, count(*) AS collected FROM ({_COMMENTS}) c WHERE kind = 'comment' GROUP BY link_id)
SELECT p.id, p.forum, p.title, p.num_comments AS reported, coalesce(n.collected, 0) AS collected,
       p.num_comments - coalesce(n.collected, 0) AS gap
FROM ({_POSTS}) p LEFT JOIN n ON n.link_id = p.id
"""

DROP_PLACEHOLDERS_SQL = f"SELECT id, link_id, body FROM ({_COMMENTS}) c WHERE kind = 'comment'"

TOP_LEVEL_COMMENTS_SQL = (
    f"SELECT id, link_id, sibling_pos FROM ({_COMMENTS}) c WHERE kind = 'comment' AND parent_id IS NULL"
)

MISSING_PARENT_COMMENTS_SQL = f"""
WITH c AS ({_COMMENTS})
SELECT r.id, r.link_id, r.parent_id FROM c r
WHERE r.parent_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM c p WHERE p.id = r.parent_id AND p.link_id = r.link_id)
"""

TOP_COMMENTS_PER_POST_SQL = f"""
SELECT link_id, id, score,
       row_number() OVER (PARTITION BY link_id ORDER BY score DESC, created_utc NULLS LAST, id) AS rank
FROM ({_COMMENTS}) c WHERE kind = 'comment' AND score IS NOT NULL
QUALIFY rank <= 3
"""
