"""Live jobs: posts (and comments) followed as Structured Streaming queries.

Posts arrive as files in the posts table location and are read with the file source
and the declared schema. Every query writes below one run folder: the sink table and
the checkpoint, so a restarted query resumes from its last committed micro-batch.
Sinks are either the file sink (exactly-once through its commit log) or a
``foreachBatch`` writer that overwrites one folder per batch id, so a retried batch
never lands twice.

State is kept small on purpose: post de-duplication keys on the post id only for the
two followed communities, stream-to-stream joins and windowed counts carry
watermarks so their state is evicted, and running totals keep one row per community.
The comment side of stream-to-table joins is prepared once per run: filtered in the
scan (kind, top level), projected to the columns used, de-duplicated and stored in
buckets by thread, so micro-batches shuffle their posts but never the comments.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from threadloom.functions.text import comment_line, escape_line
from threadloom.functions.time import epoch_seconds
from threadloom.operators.filters import LIVE_COMMUNITIES, community_is
from threadloom.operators.records import live_comment_row, prefixed
from threadloom.session import TUNING, run_folder
from threadloom.operators.dedup import unique_comments
from threadloom.sources.bucketed import bucketed
from threadloom.sources.tables import read_comments, stream_table
from threadloom.sources.versioned import merge_latest
from threadloom.streaming.runner import drain, drain_counting_late

# Watermark delay of the event-time jobs.
LATE_DELAY = "1 hour"
# Width of the follow horizon in seconds: comments up to this long after their post.
FOLLOW_HORIZON_S = 3600
# Parts that each thread's stored comments are cut into.
THREAD_PARTS = 16
LIVE_ROW_COLUMNS = [
    "forum", "title", "post_created_utc", "num_comments", "comment_author", "created_utc",
    "upvotes", "comment_body", "comment_id",
]


def posts_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, "posts", max_files_per_trigger)


def typed_posts(posts: DataFrame) -> DataFrame:
    """Post captures with whole-second creation times (works on streams and tables)."""
    return posts.select(
        "id", "forum", "author", "title",
        epoch_seconds(F.col("created_utc")).alias("created_utc"), "seen_utc",
    )


def followed_posts(posts: DataFrame, communities: list[str] = LIVE_COMMUNITIES) -> DataFrame:
    """Posts of the followed communities, each id once (first capture to arrive)."""
    return posts.where(community_is(F.col("forum"), communities)).dropDuplicates(["id"])


def table_comments(spark: SparkSession, folder: str, keep: Column, columns: list[str]) -> DataFrame:
    """The comments a stream joins against, each id once.

    Copies of a comment id are identical, so the row filter runs before they collapse
    and reaches the scan.
    """
    return unique_comments(read_comments(spark, folder).where(keep).select(*columns))


def top_level_comments(spark: SparkSession, folder: str) -> DataFrame:
    keep = F.col("parent_id").isNull() & (F.col("kind") == "comment")
    return table_comments(spark, folder, keep, ["id", "link_id", "author", "created_utc", "score", "body"])


def by_thread(comments: DataFrame, run: str) -> AbstractContextManager[DataFrame]:
    """``comments`` bucketed by thread; each thread is cut into ``THREAD_PARTS`` parts, so
    that a thread with a large share of all comments spreads over many tasks."""
    part = F.pmod(F.xxhash64("id"), F.lit(THREAD_PARTS)).cast("int")
    return bucketed(comments.withColumn("part", part), f"{run}/comments", ["link_id", "part"])


def with_comments(posts: DataFrame, comments: DataFrame, post_id: str) -> DataFrame:
    """Each of ``posts`` joined to its rows of a table stored by ``by_thread``."""
    parts = posts.withColumn("post_part", F.explode(F.sequence(F.lit(0), F.lit(THREAD_PARTS - 1))))
    return comments.join(parts, (F.col("link_id") == F.col(post_id)) & (F.col("part") == F.col("post_part")))


def live_rows(posts: DataFrame, top: DataFrame) -> DataFrame:
    """Live rows: each post joined to its top-level comments (stream-to-table join)."""
    return live_comment_row(
        with_comments(prefixed(posts.select("id", "forum", "title", "created_utc", "num_comments")), top, "p_id")
    )


def live_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Follow new posts of the live communities and emit their top-level comments."""
    return follow_live(spark, folder, run_folder(spark, "live-comments"))


def follow_live(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Run the live feed with its state in ``run`` and return every row landed so far.

    Each micro-batch writes its rows and their text lines (community, author, body)
    to folders named by the batch id. Calling again with the same ``run`` resumes from
    the checkpoint and lands only posts that arrived since.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # A retried batch overwrites its own folders; the text lines are rendered from
        # the stored rows, so the join runs once per batch.
        target = f"{run}/rows/batch={batch_id}"
        batch.write.mode("overwrite").parquet(target)
        stored = spark.read.parquet(target)
        # Bodies may hold line breaks; escaping keeps one row per line in the file.
        line = escape_line(comment_line(F.col("forum"), F.col("comment_author"), F.col("comment_body")))
        stored.select(line.alias("value")).write.mode("overwrite").text(f"{run}/text/batch={batch_id}")

    with by_thread(top_level_comments(spark, folder), run) as comments:
        rows = live_rows(followed_posts(posts_stream(spark, folder)), comments)
        drain(rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/rows").select(*LIVE_ROW_COLUMNS)


def expand_live_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every arriving post joined to all its comments in the table, at any depth."""
    run = run_folder(spark, "expand-live-posts")
    posts = posts_stream(spark, folder).select(F.col("id").alias("post_id")).dropDuplicates(["post_id"])
    table = table_comments(
        spark, folder, F.col("kind") == "comment", ["id", "link_id", "created_utc", "score", "author", "body"]
    )
    with by_thread(table, run) as comments:
        pairs = with_comments(posts, comments, "post_id").select(
            "post_id", F.col("id").alias("comment_id"), "created_utc", "score", "author", "body"
        )
        drain(
            pairs.writeStream.format("parquet")
            .option("path", f"{run}/table")
            .option("checkpointLocation", f"{run}/checkpoint")
        )
    return spark.read.parquet(f"{run}/table").select(
        "post_id", "comment_id", "created_utc", "score", "author", "body"
    )


def stream_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Post captures followed as a stream into a table, then read back."""
    run = run_folder(spark, "stream-posts")
    drain(
        typed_posts(posts_stream(spark, folder)).writeStream.format("parquet")
        .option("path", f"{run}/table")
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    return spark.read.parquet(f"{run}/table").select(
        "id", "forum", "author", "title", "created_utc", "seen_utc"
    )


def dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each post id once; captures over an hour behind the stream are dropped and
    counted (the count is written beside the table as ``late/``)."""
    run = run_folder(spark, "dedup-stream")
    posts = (
        typed_posts(posts_stream(spark, folder))
        .withColumn("event_time", F.timestamp_seconds("seen_utc"))
        .withWatermark("event_time", LATE_DELAY)
        .dropDuplicates(["id"])
        # The sink keeps the event time; unused, it would be pruned with its watermark.
        .select("id", "forum", "created_utc", "seen_utc", "event_time")
    )
    late = _drain_deduplicated(
        spark,
        posts.writeStream.format("parquet")
        .option("path", f"{run}/table")
        .option("checkpointLocation", f"{run}/checkpoint"),
    )
    spark.createDataFrame([(late,)], "dropped_late long").write.mode(
        "overwrite"
    ).parquet(f"{run}/late")
    return spark.read.parquet(f"{run}/table").drop("event_time")


def _drain_deduplicated(spark: SparkSession, writer: DataStreamWriter) -> int:
    """Drain a query whose only stateful step is de-duplication, counting late rows.

    With several stateful steps allowed, Spark lets rows behind the watermark pass the
    first one; a query with one step must not use that mode. The state, one key per post
    id, is kept in RocksDB rather than on the heap.
    """
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"} | {
        k: v for k, v in TUNING.items() if k.startswith("spark.sql.streaming.stateStore")
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return drain_counting_late(writer)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def follow_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Stream-to-stream join of posts to comments written within an hour of the post.

    Both sides carry a watermark on their event time (post creation, comment
    creation), and the time-range condition lets Spark evict a post's state once the
    comment watermark passes its horizon.
    """
    run = run_folder(spark, "follow-comments")
    posts = (
        posts_stream(spark, folder)
        .withColumn("post_time", F.timestamp_seconds(epoch_seconds(F.col("created_utc"))))
        .withWatermark("post_time", LATE_DELAY)
        .dropDuplicates(["id", "post_time"])
    )
    comments = (
        stream_table(spark, folder, "comments")
        .where((F.col("kind") == "comment") & F.col("created_utc").isNotNull())
        .withColumn("comment_time", F.timestamp_seconds("created_utc"))
        .withWatermark("comment_time", LATE_DELAY)
        .dropDuplicates(["id", "comment_time"])
    )
    p = prefixed(posts.select("id", "forum", "title", "created_utc", "num_comments", "post_time"))
    joined = comments.join(
        p,
        (F.col("link_id") == F.col("p_id"))
        & (F.col("comment_time") >= F.col("p_post_time"))
        & (F.col("comment_time") <= F.col("p_post_time") + F.expr(f"INTERVAL {FOLLOW_HORIZON_S} SECONDS")),
        "inner",
    )
    drain(
        live_comment_row(joined).writeStream.format("parquet")
        .option("path", f"{run}/table")
        .option("checkpointLocation", f"{run}/checkpoint")
    )
    return spark.read.parquet(f"{run}/table").select(*LIVE_ROW_COLUMNS)


def count_hours(spark: SparkSession, folder: str, run: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the comments that have landed since the last call; returns the totals per UTC hour.

    Removing repeated ids is the only stateful step, so the watermark that drops late rows
    is the one they are counted against. Each micro-batch stores its new comments per
    hour, and totals are their sums. Late rows are counted in ``run``/late.
    """
    comments = (
        stream_table(spark, folder, "comments", max_files_per_trigger)
        .where((F.col("kind") == "comment") & F.col("created_utc").isNotNull())
        .select("id", F.timestamp_seconds("created_utc").alias("event_time"))
        .withWatermark("event_time", LATE_DELAY)
        .dropDuplicates(["id", "event_time"])
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(F.date_trunc("hour", "event_time").alias("window_start")).agg(F.count("*").alias("n")).write.mode(
            "overwrite"
        ).parquet(f"{run}/counts/batch={batch_id}")

    late = drain_counting_late(comments.writeStream.foreachBatch(add).option("checkpointLocation", f"{run}/checkpoint"))
    spark.createDataFrame([(late,)], "dropped_late long").write.mode("append").parquet(f"{run}/late")
    counts = spark.read.schema("window_start timestamp, n long").parquet(f"{run}/counts")
    return counts.groupBy("window_start").agg(F.sum("n").alias("n"))


def hourly_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Comments per UTC hour, counted on the comment stream with a one-hour watermark."""
    return count_hours(spark, folder, run_folder(spark, "hourly-comments"))


def live_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-community totals of live rows and of posts with at least one.

    The comment table is first reduced to one count per post (top-level comments), stored
    in buckets; the followed posts stream joins those counts, so the running aggregate
    keeps one state row per community.
    """
    run = run_folder(spark, "live-counts")
    per_post = top_level_comments(spark, folder).groupBy("link_id").agg(F.count(F.lit(1)).alias("rows"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, f"{run}/table", batch.withColumn("batch_id", F.lit(batch_id)),
                     ["community"], ["batch_id"])

    with bucketed(per_post, f"{run}/comments", ["link_id"]) as counts:
        totals = (
            followed_posts(posts_stream(spark, folder))
            .join(counts, F.col("id") == F.col("link_id"), "inner")
            .groupBy(F.lower("forum").alias("community"))
            .agg(F.sum("rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_posts"))
        )
        drain(
            totals.writeStream.outputMode("update").foreachBatch(merge).option(
                "checkpointLocation", f"{run}/checkpoint"
            )
        )
    return _newest(spark, f"{run}/table").select("community", "n_rows", "n_posts")


def _newest(spark: SparkSession, path: str) -> DataFrame:
    from threadloom.sources.versioned import read_newest

    table, _ = read_newest(spark, path)
    return table


_POSTS_ONCE = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_utc DESC) = 1"
_COMMENTS = "SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1"

# Reference forms of the jobs above (columns the stream fixes, not the capture it
# happened to see first).
LIVE_COMMENTS_SQL = f"""
SELECT p.forum, c.created_utc, c.id AS comment_id, coalesce(c.author, 'Null') AS comment_author,
       c.score AS upvotes, c.body AS comment_body, CAST(p.created_utc AS BIGINT) AS post_created_utc
FROM ({_COMMENTS}) c JOIN ({_POSTS_ONCE}) p ON c.link_id = p.id
WHERE c.kind = 'comment' AND c.parent_id IS NULL AND lower(p.forum) IN ('mlpapers', 'greengrid')
"""

EXPAND_LIVE_POSTS_SQL = f"""
SELECT c.link_id AS post_id, c.id AS comment_id, c.created_utc, c.score, c.author, c.body
FROM ({_COMMENTS}) c WHERE c.kind = 'comment' AND c.link_id IN (SELECT id FROM posts)
"""

STREAM_POSTS_SQL = "SELECT id, forum, author, title, CAST(created_utc AS BIGINT), seen_utc FROM posts"

FOLLOW_COMMENTS_SQL = f"""
SELECT c.id AS comment_id, c.created_utc, coalesce(c.author, 'Null') AS comment_author, c.score, c.body,
       CAST(p.created_utc AS BIGINT) AS post_created_utc
FROM ({_COMMENTS}) c JOIN ({_POSTS_ONCE}) p ON c.link_id = p.id
WHERE c.kind = 'comment' AND c.created_utc IS NOT NULL
  AND c.created_utc >= CAST(p.created_utc AS BIGINT) AND c.created_utc <= CAST(p.created_utc AS BIGINT) + 3600
"""

HOURLY_COMMENT_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, to_timestamp(created_utc)) AS window_start, count(*) AS n
FROM ({_COMMENTS}) WHERE kind = 'comment' AND created_utc IS NOT NULL GROUP BY 1
"""

LIVE_COMMENT_COUNTS_SQL = f"""
SELECT lower(p.forum) AS community, count(*) AS n_rows, count(DISTINCT p.id) AS n_posts
FROM ({_COMMENTS}) c JOIN ({_POSTS_ONCE}) p ON c.link_id = p.id
WHERE c.kind = 'comment' AND c.parent_id IS NULL AND lower(p.forum) IN ('mlpapers', 'greengrid')
GROUP BY 1
"""
