"""Historical backfill: qualifying comments of qualifying posts as flat archive rows.

For a set of communities, take the current capture of every post, keep the posts
created after a start time that report enough comments and are not by excluded
authors, cap each community at its first ``post_limit`` posts in time order, and
return each kept post's first ``comment_limit`` qualifying comments as one flat
11-column row per comment. The rows are persisted once, then published as JSON
array messages to one topic per community and appended as text lines, so both sinks
hold exactly the persisted rows.

Plan shape: one aggregation on post id (latest capture, map-side combined), filters
pushed into the post scan, the post cap as a balanced ordinal (a community may hold
a third of all posts), a semi-join that drops comments of other posts before
anything else touches them, the comment cap as a ranking window with a per-task
group limit ahead of the shuffle (a hot thread ships at most ``comment_limit`` rows
per task), and a final equi-join whose post side is bounded by
``communities * post_limit`` rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.json import encode_array
from threadloom.functions.text import row_text
from threadloom.operators.filters import (
    BACKFILL_COMMUNITIES,
    BACKFILL_START_UTC,
    DEFAULT_AUTHOR_TERMS,
    author_passes,
    community_is,
)
from threadloom.functions.text import mentions_any
from threadloom.operators.ordinal import first_k_within
from threadloom.operators.records import archive_comment_row, prefixed
from threadloom.schemas import ARCHIVE_ROW_COLUMNS
from threadloom.session import checkpoint_root, run_folder
from threadloom.operators.dedup import unique_comments
from threadloom.sources.tables import read_comments, read_current_posts
from threadloom.sources.text import append_lines, read_lines
from threadloom.sources.topics import as_messages, publish, read_published


@dataclass(frozen=True)
class BackfillRules:
    """Which posts and comments a backfill takes. Empty term lists switch a filter off."""

    communities: tuple[str, ...] = tuple(BACKFILL_COMMUNITIES)
    start_utc: int = BACKFILL_START_UTC
    min_comments_exclusive: int = 2
    post_authors: tuple[str, ...] = tuple(DEFAULT_AUTHOR_TERMS)
    comment_authors: tuple[str, ...] = tuple(DEFAULT_AUTHOR_TERMS)
    post_keywords: tuple[str, ...] = ()
    comment_keywords: tuple[str, ...] = ()
    post_limit: int = 100_000
    comment_limit: int = 100
    tz: str = "UTC"


def post_predicate(rules: BackfillRules):
    """The row filter on current posts (everything but the per-community cap)."""
    cond = (
        community_is(F.col("forum"), list(rules.communities))
        & (F.col("created_utc") > F.lit(rules.start_utc))
        & (F.col("num_comments") > F.lit(rules.min_comments_exclusive))
        & author_passes(F.col("author"), list(rules.post_authors))
    )
    if rules.post_keywords:
        cond = cond & mentions_any([F.col("title"), F.col("body")], list(rules.post_keywords))
    return cond


def comment_predicate(rules: BackfillRules):
    cond = (F.col("kind") == "comment") & author_passes(F.col("author"), list(rules.comment_authors))
    if rules.comment_keywords:
        cond = cond & mentions_any([F.col("body")], list(rules.comment_keywords))
    return cond


def first_posts_per_community(posts: DataFrame, rules: BackfillRules = BackfillRules()) -> DataFrame:
    """Qualifying current posts with ``community`` (lower case) and ``slot`` from 1,
    the first ``post_limit`` per community by (created_utc, id)."""
    qualified = posts.where(post_predicate(rules)).withColumn("community", F.lower("forum"))
    return first_k_within(
        qualified, ["community"], ["created_utc", "id"], rules.post_limit, "slot"
    )


def first_comments_per_post(
    comments: DataFrame, rules: BackfillRules = BackfillRules()
) -> DataFrame:
    """Qualifying comments with ``slot`` from 1, the first ``comment_limit`` per post
    by created_utc (NULL last), then id."""
    return first_k_within(
        comments.where(comment_predicate(rules)),
        ["link_id"],
        [F.col("created_utc").asc_nulls_last(), F.col("id")],
        rules.comment_limit,
        "slot",
    )


# Post columns the archive rows carry.
KEPT_POST_COLUMNS = ["id", "forum", "author", "title", "num_comments", "created_utc"]


def kept_posts(posts: DataFrame, rules: BackfillRules = BackfillRules()) -> DataFrame:
    """The posts a backfill keeps (current captures, filters and cap), archive columns only."""
    # Ranking sorts and stores its rows, so only the columns used later take part.
    qualified = posts.where(post_predicate(rules)).select(*KEPT_POST_COLUMNS, F.lower("forum").alias("community"))
    return first_k_within(qualified, ["community"], ["created_utc", "id"], rules.post_limit, "slot").select(
        *KEPT_POST_COLUMNS
    )


def rows_for_posts(
    kept: DataFrame, comments: DataFrame, rules: BackfillRules = BackfillRules()
) -> DataFrame:
    """The archive rows of the given kept posts from comments (copies allowed).

    A post's rows depend only on its own kept row and its own comments, so the rows
    of any subset of kept posts can be computed on their own. Copies of a comment id
    are identical, so the comment filters and the semi-join to the kept posts run
    before the copies collapse: the filters reach the parquet scan and only comments
    of kept posts are shuffled.
    """
    post_ids = kept.select(F.col("id").alias("link_id"))
    candidate = unique_comments(
        comments.where(comment_predicate(rules)).join(post_ids, "link_id", "left_semi")
    )
    kept_comments = first_comments_per_post(candidate, rules).drop("slot")
    joined = kept_comments.join(prefixed(kept), F.col("link_id") == F.col("p_id"), "inner")
    return archive_comment_row(joined, rules.tz)


def archive_rows(
    posts: DataFrame, comments: DataFrame, rules: BackfillRules = BackfillRules()
) -> DataFrame:
    """The 11-column archive rows from current posts and comments (copies allowed)."""
    return rows_for_posts(kept_posts(posts, rules), comments, rules)


def archive_messages(rows: DataFrame) -> DataFrame:
    """One JSON array message per archive row, on the row's lower-case community topic."""
    return as_messages(rows, encode_array(*ARCHIVE_ROW_COLUMNS), F.lower(F.col("forum")))


def archive_line(rows: DataFrame):
    """The text line of an archive row: its 11 values, space separated, escaped."""
    return row_text(*ARCHIVE_ROW_COLUMNS)


@dataclass(frozen=True)
class BackfillOutput:
    """Where one backfill run put its rows, topic messages and text lines."""

    rows: str
    topics: str
    text: str


def run_backfill(
    spark: SparkSession,
    posts: DataFrame,
    comments: DataFrame,
    out: str,
    rules: BackfillRules = BackfillRules(),
) -> BackfillOutput:
    """Compute the archive rows once, persist them, then publish and append them.

    The persisted table is what both sinks read, so a lost executor during
    publishing re-reads stored rows instead of recomputing the ranking.
    """
    output = BackfillOutput(f"{out}/rows", f"{out}/topics", f"{out}/text")
    archive_rows(posts, comments, rules).write.mode("overwrite").parquet(output.rows)
    stored = spark.read.parquet(output.rows)
    publish(archive_messages(stored), output.topics)
    append_lines(stored, archive_line(stored), output.text)
    return output


def backfill_job(spark: SparkSession, folder: str, out: str | None = None) -> BackfillOutput:
    """Run the default backfill over the posts and comments tables in ``folder``."""
    out = out or run_folder(spark, "archive-backfill")
    return run_backfill(spark, read_current_posts(spark, folder), read_comments(spark, folder), out)


def archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill rows as persisted by a full run (rows, topics and text written)."""
    output = backfill_job(spark, folder)
    return spark.read.parquet(output.rows)


def routed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The per-community topics of a backfill run, read back: topic, comment_id, value."""
    output = backfill_job(spark, folder)
    published = read_published(spark, output.topics)
    return published.select(
        "topic",
        F.get(F.from_json(F.col("value").cast("string"), "array<string>"), 8).alias("comment_id"),
        "value",
    )


def appended_text(spark: SparkSession, folder: str) -> DataFrame:
    """Append the backfill's lines to one text output that all runs share.

    Returns this run's lines, read back and matched to their rows.
    """
    out = run_folder(spark, "append-text")
    archive_rows(read_current_posts(spark, folder), read_comments(spark, folder)).write.parquet(out)
    rows = spark.read.parquet(out)
    text, run = f"{checkpoint_root(spark)}/threadloom/appended-text", out.rsplit("/", 1)[1]
    append_lines(rows, archive_line(rows), text, run)
    expected = rows.select("comment_id", archive_line(rows).alias("line"))
    return read_lines(spark, text, run).join(expected, "line", "inner").select("comment_id", "line")


def encoded_archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows encoded as JSON arrays: comment_id, value."""
    rows = archive_rows(read_current_posts(spark, folder), read_comments(spark, folder))
    return rows.select("comment_id", encode_array(*ARCHIVE_ROW_COLUMNS).alias("value"))


def first_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """community, id, slot of the posts the default backfill keeps."""
    # The ranking stores its rows, so only the columns that the rules use take part.
    posts = read_current_posts(spark, folder).select("id", "forum", "author", "num_comments", "created_utc")
    return first_posts_per_community(posts).select("community", "id", "slot")


def first_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    """link_id, id, slot of the first 100 qualifying comments of every thread."""
    rules = BackfillRules()
    comments = unique_comments(read_comments(spark, folder).where(comment_predicate(rules)))
    return first_comments_per_post(comments, rules).select(
        "link_id", "id", "slot"
    )


# Reference form of the backfill rows, for checking the Spark plan.
ARCHIVE_BACKFILL_SQL = """
WITH p AS (
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_utc DESC) = 1
), c AS (
  SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
), qp AS (
  SELECT * FROM p
  WHERE lower(forum) IN ('askthecrowd', 'marketchat', 'stockpicks', 'civicdebate')
    AND created_utc > 1614470400 AND num_comments > 2
    AND (author IS NULL OR author <> 'AutoModerator')
  QUALIFY row_number() OVER (PARTITION BY lower(forum) ORDER BY created_utc, id) <= 100000
), qc AS (
  SELECT * FROM c
  WHERE kind = 'comment' AND (author IS NULL OR author <> 'AutoModerator')
  QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY created_utc NULLS LAST, id) <= 100
)
SELECT qp.forum, qp.id AS post_id,
       strftime(to_timestamp(CAST(qp.created_utc AS BIGINT)) AT TIME ZONE 'UTC', '%y-%m-%d, %H:%M:%S') AS post_time,
       strftime(to_timestamp(qc.created_utc) AT TIME ZONE 'UTC', '%y-%m-%d, %H:%M:%S') AS comment_time,
       qp.author AS post_author, qp.title, qp.num_comments,
       qc.author AS comment_author, qc.id AS comment_id, qc.score AS comment_score,
       qc.body AS comment_body
FROM qc JOIN qp ON qc.link_id = qp.id
"""

# Reference form of the per-community post cap.
FIRST_POSTS_PER_COMMUNITY_SQL = """
WITH p AS (
  SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_utc DESC) = 1
)
SELECT lower(forum) AS community, id,
       row_number() OVER (PARTITION BY lower(forum) ORDER BY created_utc, id) AS slot
FROM p
WHERE lower(forum) IN ('askthecrowd', 'marketchat', 'stockpicks', 'civicdebate')
  AND created_utc > 1614470400 AND num_comments > 2
  AND (author IS NULL OR author <> 'AutoModerator')
QUALIFY slot <= 100000
"""

# Reference form of the per-thread comment cap.
FIRST_COMMENTS_PER_POST_SQL = """
WITH c AS (
  SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
)
SELECT link_id, id,
       row_number() OVER (PARTITION BY link_id ORDER BY created_utc NULLS LAST, id) AS slot
FROM c
WHERE kind = 'comment' AND (author IS NULL OR author <> 'AutoModerator')
QUALIFY slot <= 100
"""
