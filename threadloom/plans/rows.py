"""Row-level jobs: feeds, projections, row builders, time formats and text rendering.

All of these are narrow transformations (filters and projections evaluated inside the
scan's code-generated stage) on top of the id de-duplication and, for the row
builders, one equi-join of comments to their posts. ``sort_by_time`` numbers rows in
a global order with the balanced ordinal of ``operators.ordinal``, so no single task
sorts a whole table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.text import comment_line, fill_missing_author, row_text
from threadloom.functions.time import epoch_seconds, format_epoch, midnight_epoch, utc_day
from threadloom.operators.filters import LIVE_COMMUNITIES, community_is
from threadloom.operators.ordinal import global_ordinal
from threadloom.operators.records import archive_comment_row, live_comment_row, prefixed
from threadloom.sources.tables import (
    read_communities,
    read_current_posts,
    read_posts,
    read_unique_comments,
)

# Columns of the two sides of the archive projection, in output order.
PROJECTED_COLUMNS = [
    "side", "id", "link_id", "forum", "num_comments", "created_utc", "author", "title", "body", "score",
]


def union_feeds(feeds: list[DataFrame]) -> DataFrame:
    """One feed from several, every row kept (no de-duplication, no order)."""
    out = feeds[0]
    for feed in feeds[1:]:
        out = out.unionByName(feed)
    return out


def union_communities(spark: SparkSession, folder: str, communities: list[str] = tuple(LIVE_COMMUNITIES)) -> DataFrame:
    """The captures of each followed community as separate feeds, merged into one."""
    posts = read_posts(spark, folder)
    feeds = [posts.where(community_is(F.col("forum"), [c])) for c in communities]
    return union_feeds(feeds).select("id", "forum", "title", "seen_utc")


def project_archive_fields(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts and comments reduced to the archive fields, as one table with ``side``."""
    post_side = posts.select(
        F.lit("post").alias("side"), "id", F.lit(None).cast("string").alias("link_id"), "forum",
        "num_comments", epoch_seconds(F.col("created_utc")).alias("created_utc"), "author", "title",
        "body", F.lit(None).cast("long").alias("score"),
    )
    comment_side = comments.select(
        F.lit("comment").alias("side"), "id", "link_id", F.lit(None).cast("string").alias("forum"),
        F.lit(None).cast("long").alias("num_comments"), "created_utc", "author",
        F.lit(None).cast("string").alias("title"), "body", "score",
    )
    return post_side.unionByName(comment_side).select(*PROJECTED_COLUMNS)


def _joined(posts: DataFrame, comments: DataFrame) -> DataFrame:
    p = prefixed(posts)
    return comments.where(F.col("kind") == "comment").join(p, F.col("link_id") == F.col("p_id"), "inner")


def sort_by_time(posts: DataFrame, comments: DataFrame, direction: str = "asc") -> DataFrame:
    """Posts and comments numbered by (created_utc, id); comments without a time last."""
    if direction not in ("asc", "desc"):
        raise ValueError("direction must be 'asc' or 'desc'")
    desc = direction == "desc"

    def order(time_col: str, nulls_last: bool):
        t = F.col(time_col)
        i = F.col("id")
        if desc:
            return [t.desc_nulls_last() if nulls_last else t.desc(), i.desc()]
        return [t.asc_nulls_last() if nulls_last else t.asc(), i.asc()]

    post_rows = posts.select("id", epoch_seconds(F.col("created_utc")).alias("created_utc"))
    comment_rows = comments.where(F.col("kind") == "comment").select("id", "created_utc")
    post_pos = global_ordinal(post_rows, order("created_utc", False)).withColumn("side", F.lit("post"))
    comment_pos = global_ordinal(comment_rows, order("created_utc", True)).withColumn("side", F.lit("comment"))
    return post_pos.unionByName(comment_pos).select("side", "id", "created_utc", "position")


def union_communities_job(spark: SparkSession, folder: str) -> DataFrame:
    return union_communities(spark, folder)


def project_archive_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return project_archive_fields(read_current_posts(spark, folder), read_unique_comments(spark, folder))


def live_comment_row_job(spark: SparkSession, folder: str) -> DataFrame:
    return live_comment_row(_joined(read_current_posts(spark, folder), read_unique_comments(spark, folder)))


def archive_comment_row_job(spark: SparkSession, folder: str) -> DataFrame:
    return archive_comment_row(_joined(read_current_posts(spark, folder), read_unique_comments(spark, folder)))


def sort_by_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return sort_by_time(read_current_posts(spark, folder), read_unique_comments(spark, folder))


def format_epoch_job(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    return read_unique_comments(spark, folder).select(
        "id", format_epoch(F.col("created_utc"), tz).alias("formatted")
    )


def date_to_epoch_job(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    day = utc_day(F.col("created_utc"))
    return read_communities(spark, folder).select(
        "name", day.cast("string").alias("day"), midnight_epoch(day, tz).alias("midnight_utc")
    )


def fill_missing_author_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_unique_comments(spark, folder).select(
        "id", fill_missing_author(F.col("author")).alias("author_filled")
    )


def render_comment_line_job(spark: SparkSession, folder: str) -> DataFrame:
    joined = _joined(read_current_posts(spark, folder), read_unique_comments(spark, folder))
    return joined.select(
        F.col("id").alias("comment_id"),
        comment_line(F.col("p_forum"), F.col("author"), F.col("body")).alias("line"),
    )


def render_row_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return read_unique_comments(spark, folder).select(
        "id", row_text("id", "link_id", "author", "created_utc", "score", "body").alias("line")
    )


_POSTS = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_utc DESC) = 1"
_COMMENTS = "SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1"
_JOINED = f"SELECT c.*, p.forum AS p_forum, p.title AS p_title, p.num_comments AS p_num, p.created_utc AS p_created, p.author AS p_author FROM ({_COMMENTS}) c JOIN ({_POSTS}) p ON c.link_id = p.id WHERE c.kind = 'comment'"
_FMT = "strftime(to_timestamp({}) AT TIME ZONE 'UTC', '%y-%m-%d, %H:%M:%S')"


def _escaped(col: str) -> str:
    return f"coalesce(replace(replace(replace(CAST({col} AS VARCHAR), '\\', '\\\\'), chr(10), '\\n'), chr(13), '\\r'), 'None')"


# Reference forms of the jobs above.
UNION_COMMUNITIES_SQL = "SELECT id, forum, title, seen_utc FROM posts WHERE lower(forum) IN ('mlpapers', 'greengrid')"

PROJECT_ARCHIVE_FIELDS_SQL = f"""
SELECT 'post' AS side, id, NULL AS link_id, forum, num_comments, CAST(trunc(created_utc) AS BIGINT), author, title, body, NULL
FROM ({_POSTS})
UNION ALL
SELECT 'comment', id, link_id, NULL, NULL, created_utc, author, NULL, body, score FROM ({_COMMENTS})
"""

LIVE_COMMENT_ROW_SQL = f"""
SELECT p_forum, p_title, CAST(trunc(p_created) AS BIGINT), p_num, coalesce(author, 'Null'), created_utc, score, body, id
FROM ({_JOINED})
"""

ARCHIVE_COMMENT_ROW_SQL = f"""
SELECT p_forum, link_id, {_FMT.format('CAST(trunc(p_created) AS BIGINT)')}, {_FMT.format('created_utc')}, p_author, p_title,
       p_num, author, id, score, body
FROM ({_JOINED})
"""

SORT_BY_TIME_SQL = f"""
SELECT 'post' AS side, id, CAST(trunc(created_utc) AS BIGINT), row_number() OVER (ORDER BY created_utc, id) FROM ({_POSTS})
UNION ALL
SELECT 'comment', id, created_utc, row_number() OVER (ORDER BY created_utc NULLS LAST, id)
FROM ({_COMMENTS}) WHERE kind = 'comment'
"""

FORMAT_EPOCH_SQL = f"SELECT id, {_FMT.format('created_utc')} FROM ({_COMMENTS})"

DATE_TO_EPOCH_SQL = """
SELECT name, strftime(CAST(to_timestamp(created_utc) AS DATE), '%Y-%m-%d'),
       epoch(CAST(CAST(to_timestamp(created_utc) AS DATE) AS TIMESTAMP))::BIGINT
FROM communities
"""

FILL_MISSING_AUTHOR_SQL = f"SELECT id, coalesce(author, 'Null') FROM ({_COMMENTS})"

RENDER_COMMENT_LINE_SQL = f"SELECT id, p_forum || ' ' || coalesce(author, 'Null') || ' ' || coalesce(body, '') FROM ({_JOINED})"

RENDER_ROW_TEXT_SQL = (
    "SELECT id, "
    + " || ' ' || ".join(_escaped(c) for c in ["id", "link_id", "author", "created_utc", "score", "body"])
    + f" FROM ({_COMMENTS})"
)
