"""Row filters over posts and comments.

All are plain predicates, so Catalyst pushes them into the parquet scan where the
column is stored as is (``>``, ``IN``, ``IS NULL``) and evaluates the rest in the
same code-generated stage as the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions.text import mentions_any

# Communities followed by the historical backfill.
BACKFILL_COMMUNITIES = ["askthecrowd", "marketchat", "stockpicks", "civicdebate"]
# Communities followed live.
LIVE_COMMUNITIES = ["mlpapers", "greengrid"]
# Default start of the backfill: 2021-02-28 00:00:00 UTC.
BACKFILL_START_UTC = 1614470400
# Default author terms: drop the moderation bot.
BOT_NAME = "AutoModerator"
DEFAULT_AUTHOR_TERMS = ["!" + BOT_NAME]


def community_is(forum: Column, names: list[str]) -> Column:
    """Community matches one of ``names``, ignoring case; no trimming."""
    return F.lower(forum).isin([n.lower() for n in names])


def filter_community(posts: DataFrame, names: list[str], column: str = "forum") -> DataFrame:
    return posts.where(community_is(F.col(column), names))


def filter_after(posts: DataFrame, start_utc: int, column: str = "created_utc") -> DataFrame:
    """Posts created strictly after ``start_utc``."""
    return posts.where(F.col(column) > F.lit(start_utc))


def author_passes(author: Column, terms: list[str]) -> Column:
    """Include plain names, exclude ``!name``; exact match.

    NULL passes an exclusion and fails an inclusion; an empty side is left out.
    """
    include = [t for t in terms if t and not t.startswith("!")]
    exclude = [t[1:] for t in terms if t.startswith("!") and len(t) > 1]
    cond = F.lit(True)
    if include:
        cond = cond & F.coalesce(author.isin(include), F.lit(False))
    if exclude:
        cond = cond & (author.isNull() | ~author.isin(exclude))
    return cond


def filter_author(df: DataFrame, terms: list[str] = DEFAULT_AUTHOR_TERMS) -> DataFrame:
    return df.where(author_passes(F.col("author"), terms))


def filter_comment_count(posts: DataFrame, more_than: int = 2) -> DataFrame:
    """Posts whose reported comment count exceeds ``more_than``; NULL counts fail."""
    return posts.where(F.col("num_comments") > F.lit(more_than))


def filter_keywords(df: DataFrame, keywords: list[str], text_columns: list[str]) -> DataFrame:
    """Rows whose texts hold any keyword as a whole word; an empty list keeps all."""
    if not keywords:
        return df
    return df.where(mentions_any([F.col(c) for c in text_columns], keywords))


def drop_placeholders(comments: DataFrame) -> DataFrame:
    """Discard 'more comments' placeholders, keeping real comments."""
    return comments.where(F.col("kind") == "comment")


def top_level_comments(comments: DataFrame) -> DataFrame:
    """Direct replies to the post."""
    return comments.where(F.col("parent_id").isNull() & (F.col("kind") == "comment"))
