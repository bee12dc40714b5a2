"""Row builders: digest field selection, name flattening, live and archive rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.text import fill_missing_author
from threadloom.functions.time import epoch_seconds, format_epoch
from threadloom.schemas import DIGEST_FIELDS


class UnknownFieldError(ValueError):
    """A requested digest field is not one of the known fields."""


def ordered_fields(requested: list[str]) -> list[str]:
    """Requested digest fields in the fixed output order, each once.

    Raises ``UnknownFieldError`` before any data is touched.
    """
    unknown = sorted(set(requested) - set(DIGEST_FIELDS))
    if unknown:
        raise UnknownFieldError(f"unknown digest fields: {', '.join(unknown)}")
    return [f for f in DIGEST_FIELDS if f in set(requested)]


def select_fields(posts: DataFrame, requested: list[str], keep: list[str] = ("id",)) -> DataFrame:
    """Keep ``keep`` columns, then the requested digest fields in the fixed order."""
    fields = ordered_fields(requested)
    return posts.select(*keep, *fields)


def flatten_names(posts: DataFrame) -> DataFrame:
    """Replace nested author and community objects by their plain names."""
    dtype = dict(posts.dtypes)
    author = F.col("author")
    if dtype.get("author", "string").startswith("struct"):
        author = F.col("author.name")
    forum = F.col("forum")
    if dtype.get("forum", "string").startswith("struct"):
        forum = F.col("forum.display_name")
    return posts.select("id", author.alias("author_name"), forum.alias("community_name"))


def live_comment_row(joined: DataFrame) -> DataFrame:
    """Eight-column live row from a post-comment pair (post columns prefixed ``p_``).

    The fourth slot carries the post's creation time, which older readers of the live
    feed call score; here it is named for what it holds.
    """
    return joined.select(
        F.col("p_forum").alias("forum"),
        F.col("p_title").alias("title"),
        epoch_seconds(F.col("p_created_utc")).alias("post_created_utc"),
        F.col("p_num_comments").alias("num_comments"),
        fill_missing_author(F.col("author")).alias("comment_author"),
        F.col("created_utc"),
        F.col("score").alias("upvotes"),
        F.col("body").alias("comment_body"),
        F.col("id").alias("comment_id"),
    )


def archive_comment_row(joined: DataFrame, tz: str = "UTC") -> DataFrame:
    """Eleven-column archive row from a post-comment pair (post columns prefixed ``p_``)."""
    return joined.select(
        F.col("p_forum").alias("forum"),
        F.col("p_id").alias("post_id"),
        format_epoch(F.col("p_created_utc"), tz).alias("post_time"),
        format_epoch(F.col("created_utc"), tz).alias("comment_time"),
        F.col("p_author").alias("post_author"),
        F.col("p_title").alias("title"),
        F.col("p_num_comments").alias("num_comments"),
        F.col("author").alias("comment_author"),
        F.col("id").alias("comment_id"),
        F.col("score").alias("comment_score"),
        F.col("body").alias("comment_body"),
    )


def prefixed(posts: DataFrame, prefix: str = "p_") -> DataFrame:
    return posts.select(*[F.col(c).alias(prefix + c) for c in posts.columns])
