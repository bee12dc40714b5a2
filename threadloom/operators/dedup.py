"""Collapsing repeated captures and copies.

Posts are captured several times; the capture with the highest ``seen_utc`` is the
current one. Comments repeat only as exact copies. Both reductions are aggregations
keyed by id, so Spark combines map-side before the shuffle and no id is hot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: its capture with the highest seen_utc, all columns kept.

    Captures equal in (id, seen_utc) are identical, so taking each column from the
    latest capture separately gives that capture's row. One aggregate per column
    lets the optimizer drop the columns a job never uses, so the parquet scan reads
    only those it needs.
    """
    rest = [c for c in posts.columns if c not in ("id", "seen_utc")]
    return posts.groupBy("id").agg(
        *[F.max_by(c, "seen_utc").alias(c) for c in rest], F.max("seen_utc").alias("seen_utc")
    ).select(*posts.columns)


def unique_comments(comments: DataFrame) -> DataFrame:
    """One row per comment id; repeated ids are exact copies."""
    return comments.dropDuplicates(["id"])


def comment_copies(comments: DataFrame) -> DataFrame:
    """One row per comment id with its link, kind and the number of stored copies."""
    return comments.groupBy("id").agg(
        F.first("link_id").alias("link_id"),
        F.first("kind").alias("kind"),
        F.count(F.lit(1)).alias("copies"),
    )


def latest_by_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (compared left to right)."""
    rest = [c for c in df.columns if c not in key]
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_latest"))
        .select(*key, *[F.col(f"_latest.{c}").alias(c) for c in rest])
    )
