"""Typed reads of the post and comment tables, and the row filters as jobs.

Scans read with declared schemas and send rows they cannot type to a quarantine
folder below the checkpoint root instead of failing. Filters are single predicates
that Catalyst pushes into the parquet scan or evaluates in the scan's code-generated
stage; jobs that count a post once take its latest capture first (one aggregation on
id, combined map-side).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.text import NON_WORD
from threadloom.functions.time import epoch_seconds
from threadloom.operators import filters
from threadloom.operators.dedup import unique_comments
from threadloom.operators.records import flatten_names, select_fields
from threadloom.plans.digest import edited_flag
from threadloom.session import run_folder
from threadloom.sources.tables import (
    read_comments,
    read_current_posts,
    read_posts,
    read_unique_comments,
)

# Keywords of the example text search.
EXAMPLE_KEYWORDS = ["café", "vendelshi"]
# Fields of the example field selection.
EXAMPLE_SELECT_FIELDS = ["name", "score", "title"]
KNOWN_KINDS = ["comment", "more"]


def latest_post_record(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id: its latest capture, all columns but body, url, name, spoiler."""
    return read_current_posts(spark, folder).select(
        "id", "forum", "author", "title", "num_comments", "score", "created_utc",
        "edited", "hot_rank", "seen_utc",
    )


def listing_rows(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed listing captures, rejected captures) from raw post captures."""
    listing = posts.where(F.col("hot_rank").isNotNull())
    bad = F.col("id").isNull() | F.col("created_utc").isNull()
    typed = listing.where(~bad).select(
        "id", "forum", "author", "title", "url", "name", "num_comments", "score",
        epoch_seconds(F.col("created_utc")).alias("created_utc"),
        edited_flag(F.col("edited")).alias("edited"),
        "spoiler", "hot_rank", "seen_utc",
    )
    return typed, listing.where(bad)


def scan_post_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Listing captures as typed rows; rows without id or time go to a quarantine."""
    typed, rejected = listing_rows(read_posts(spark, folder))
    rejected.write.mode("overwrite").parquet(f"{run_folder(spark, 'post-listing')}/rejected")
    return typed


def archive_posts(posts: DataFrame) -> DataFrame:
    """Current posts as archive rows with lower-case ``community``."""
    return posts.select(
        "id", F.lower("forum").alias("community"), "author", "title", "body", "num_comments",
        "score", epoch_seconds(F.col("created_utc")).alias("created_utc"), "seen_utc",
    )


def write_post_archive(posts: DataFrame, path: str) -> None:
    """Write the archive partitioned by community. A rerun replaces all of it, so a post
    that changed community is not left in its old one. Large communities are spread over
    several tasks and files."""
    (
        archive_posts(posts)
        .hint("rebalance", "community")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("community")
        .parquet(path)
    )


def scan_post_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current posts as a community-partitioned archive and read it back."""
    path = f"{run_folder(spark, 'post-archive')}/archive"
    write_post_archive(read_current_posts(spark, folder), path)
    return spark.read.parquet(path).select(
        "id", "community", "author", "title", "body", "num_comments", "score", "created_utc", "seen_utc"
    )


def scan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Comments once per id; rows of unknown kind go to a quarantine."""
    unique = read_unique_comments(spark, folder)
    known = F.col("kind").isin(KNOWN_KINDS)
    unique.where(~known | F.col("kind").isNull()).write.mode("overwrite").parquet(
        f"{run_folder(spark, 'comment-scan')}/quarantine"
    )
    return unique.where(known)


def filter_after(spark: SparkSession, folder: str) -> DataFrame:
    posts = filters.filter_after(read_current_posts(spark, folder), filters.BACKFILL_START_UTC)
    return posts.select("id", epoch_seconds(F.col("created_utc")).alias("created_utc"))


def filter_author(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and comments passing the default author terms, side by side."""
    posts = filters.filter_author(read_current_posts(spark, folder))
    comments = filters.filter_author(read_unique_comments(spark, folder))
    return posts.select(F.lit("post").alias("side"), "id", "author").unionByName(
        comments.select(F.lit("comment").alias("side"), "id", "author")
    )


def filter_comment_count(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_comment_count(read_current_posts(spark, folder)).select("id", "num_comments")


def filter_community(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture of the backfill communities, copies kept."""
    return filters.filter_community(read_posts(spark, folder), filters.BACKFILL_COMMUNITIES).select(
        "id", "forum", "seen_utc"
    )


def filter_keywords(spark: SparkSession, folder: str, keywords: list[str] = tuple(EXAMPLE_KEYWORDS)) -> DataFrame:
    """Posts (title or body) and comments (body) holding a keyword as a whole word."""
    posts = filters.filter_keywords(read_current_posts(spark, folder), list(keywords), ["title", "body"])
    # Copies of a comment are equal, so bodies without a keyword go before copies collapse.
    comments = unique_comments(filters.filter_keywords(read_comments(spark, folder), list(keywords), ["body"]))
    return posts.select(F.lit("post").alias("side"), "id").unionByName(
        comments.select(F.lit("comment").alias("side"), "id")
    )


def select_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    return select_fields(read_current_posts(spark, folder), EXAMPLE_SELECT_FIELDS)


def flatten_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_names(read_posts(spark, folder))


_POSTS = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_utc DESC) = 1"
_COMMENTS = "SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1"

# Reference forms of the jobs above.
LATEST_POST_RECORD_SQL = f"""
SELECT id, forum, author, title, num_comments, score, created_utc, edited, hot_rank, seen_utc FROM ({_POSTS})
"""

SCAN_POST_LISTING_SQL = """
SELECT id, forum, author, title, url, name, num_comments, score, CAST(created_utc AS BIGINT) AS created_utc,
       CASE WHEN edited IS NULL THEN NULL ELSE lower(trim(edited)) <> 'false' END AS edited,
       spoiler, hot_rank, seen_utc
FROM posts WHERE hot_rank IS NOT NULL AND id IS NOT NULL AND created_utc IS NOT NULL
"""

SCAN_POST_ARCHIVE_SQL = f"""
SELECT id, lower(forum) AS community, author, title, body, num_comments, score,
       CAST(created_utc AS BIGINT) AS created_utc, seen_utc
FROM ({_POSTS})
"""

SCAN_COMMENTS_SQL = f"""
SELECT id, link_id, parent_id, kind, sibling_pos, author, created_utc, score, body
FROM ({_COMMENTS}) WHERE kind IN ('comment', 'more')
"""

FILTER_AFTER_SQL = f"SELECT id, CAST(created_utc AS BIGINT) FROM ({_POSTS}) WHERE created_utc > 1614470400"

FILTER_AUTHOR_SQL = f"""
SELECT 'post' AS side, id, author FROM ({_POSTS}) WHERE author IS NULL OR author <> 'AutoModerator'
UNION ALL
SELECT 'comment', id, author FROM ({_COMMENTS}) WHERE author IS NULL OR author <> 'AutoModerator'
"""

FILTER_COMMENT_COUNT_SQL = f"SELECT id, num_comments FROM ({_POSTS}) WHERE num_comments > 2"

FILTER_COMMUNITY_SQL = """
SELECT id, forum, seen_utc FROM posts
WHERE lower(forum) IN ('askthecrowd', 'marketchat', 'stockpicks', 'civicdebate')
"""

FILTER_KEYWORDS_SQL = f"""
SELECT 'post' AS side, id FROM ({_POSTS})
WHERE list_has_any(regexp_split_to_array(lower(coalesce(title, '')), '[^\\p{{L}}\\p{{N}}]+'), ['café', 'vendelshi'])
   OR list_has_any(regexp_split_to_array(lower(coalesce(body, '')), '[^\\p{{L}}\\p{{N}}]+'), ['café', 'vendelshi'])
UNION ALL
SELECT 'comment', id FROM ({_COMMENTS})
WHERE list_has_any(regexp_split_to_array(lower(coalesce(body, '')), '[^\\p{{L}}\\p{{N}}]+'), ['café', 'vendelshi'])
"""

SELECT_FIELDS_SQL = f"SELECT id, name, score, title FROM ({_POSTS})"

FLATTEN_NAMES_SQL = "SELECT id, author AS author_name, forum AS community_name FROM posts"
