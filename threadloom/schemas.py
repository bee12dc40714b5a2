"""Declared schemas of the forum tables. Nothing is ever inferred."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per capture of a post; a post captured again later repeats its id.
POSTS = _schema(
    ("id", StringType()),
    ("forum", StringType()),
    ("author", StringType()),
    ("title", StringType()),
    ("body", StringType()),
    ("url", StringType()),
    ("name", StringType()),
    ("num_comments", LongType()),
    ("score", LongType()),
    ("created_utc", DoubleType()),
    ("edited", StringType()),
    ("spoiler", BooleanType()),
    ("hot_rank", LongType()),
    ("seen_utc", LongType()),
)

# One row per fetched comment or "more comments" placeholder.
COMMENTS = _schema(
    ("id", StringType()),
    ("link_id", StringType()),
    ("parent_id", StringType()),
    ("kind", StringType()),
    ("sibling_pos", LongType()),
    ("author", StringType()),
    ("created_utc", LongType()),
    ("score", LongType()),
    ("body", StringType()),
)

# One row per message of a JSON message log (the file form of a topic).
TOPIC_MESSAGES = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
)

DIGEST_REQUESTS = _schema(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("topic", StringType()),
    ("body", StringType()),
)

COMMUNITIES = _schema(
    ("name", StringType()),
    ("display_name", StringType()),
    ("created_utc", LongType()),
    ("subscribers", LongType()),
    ("over18", BooleanType()),
    ("description", StringType()),
)

TABLES = {
    "posts": POSTS,
    "comments": COMMENTS,
    "topic_messages": TOPIC_MESSAGES,
    "digest_requests": DIGEST_REQUESTS,
    "communities": COMMUNITIES,
}

# Digest fields a request may switch on, in the fixed order they are emitted.
DIGEST_FIELDS = [
    "comments",
    "author",
    "url",
    "name",
    "num_comments",
    "score",
    "title",
    "created_utc",
    "edited",
    "spoiler",
]

# Fields on when a request does not mention them.
DIGEST_DEFAULT_ON = ["author", "url", "title"]

# The eleven positional values of an archive row, in message order.
ARCHIVE_ROW_COLUMNS = [
    "forum",
    "post_id",
    "post_time",
    "comment_time",
    "post_author",
    "title",
    "num_comments",
    "comment_author",
    "comment_id",
    "comment_score",
    "comment_body",
]

# Columns of a live row, as followed communities emit them.
LIVE_ROW_COLUMNS = [
    "forum",
    "title",
    "post_created_utc",
    "num_comments",
    "comment_author",
    "created_utc",
    "upvotes",
    "comment_body",
    "comment_id",
]
