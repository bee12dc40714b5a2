"""Replaying topics into a landing table, and a backfill that keeps following.

Replay reads the captured message log as a stream from its first file, keeps the
chosen topics and lands every message with the file sink; the sink's commit log and
the checkpoint make a stopped-and-restarted replay land each message exactly once.

The follow-on backfill takes in new post captures per micro-batch and keeps the rows
equal to a batch backfill of everything that has arrived. It remembers the latest capture
of every post, and computes comment rows only for posts that entered the kept set or
changed. Rows are published when they are new, changed or back; a retried batch rewrites
exactly its own output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadloom.operators.dedup import latest_posts
from threadloom.plans.backfill import (
    KEPT_POST_COLUMNS,
    BackfillRules,
    archive_line,
    archive_messages,
    kept_posts,
    rows_for_posts,
)
from threadloom.schemas import ARCHIVE_ROW_COLUMNS, TABLES
from threadloom.session import run_folder
from threadloom.sources.tables import read_comments, stream_table
from threadloom.sources.topics import MESSAGE_COLUMNS
from threadloom.sources.versioned import read_newest, write_version
from threadloom.streaming.runner import drain

# Topics replayed by the example replay: the four archive communities.
REPLAY_TOPICS = ["askthecrowd", "marketchat", "stockpicks", "civicdebate"]


def replay_writer(spark: SparkSession, source: DataFrame, run: str, topics: list[str]):
    """The landing stream of ``topics`` from ``source`` (a message stream) into ``run``."""
    return (
        source.where(F.col("topic").isin(list(topics)))
        .select(*MESSAGE_COLUMNS)
        .writeStream.format("parquet")
        .option("path", f"{run}/table")
        .option("checkpointLocation", f"{run}/checkpoint")
    )


def replay_topics(
    spark: SparkSession, folder: str, run: str, topics: list[str] = tuple(REPLAY_TOPICS),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land every message of ``topics`` not yet landed in ``run`` and stop."""
    source = stream_table(spark, folder, "topic_messages", max_files_per_trigger)
    return drain(replay_writer(spark, source, run, list(topics)))


def replay_and_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archive topics into a landing table, then resume once more from the
    same checkpoint (which must land nothing new); returns the landed messages."""
    run = run_folder(spark, "replay")
    replay_topics(spark, folder, run)
    replay_topics(spark, folder, run)
    return spark.read.schema(TABLES["topic_messages"]).parquet(f"{run}/table").select(*MESSAGE_COLUMNS)


# What the backfill remembers of every post: the columns its rules and rows use.
REMEMBERED = [*KEPT_POST_COLUMNS, "seen_utc"]


def _follow_step(spark: SparkSession, folder: str, run: str, rules: BackfillRules):
    """The work of one micro-batch of post captures, safe to repeat after a failure.

    Three keyed tables are the state: the latest capture of every post, the posts kept
    and the rows they give. Each has one complete version per batch, and a batch starts
    from the versions before its own, so captures of earlier batches are never read again.
    """
    comments = read_comments(spark, folder)

    def step(batch: DataFrame, batch_id: int) -> None:
        def before(table: str, like: DataFrame) -> DataFrame:
            stored, _ = read_newest(spark, f"{run}/{table}", batch_id)
            return like.limit(0) if stored is None else stored.select(*like.columns)

        captures = batch if rules.post_keywords else batch.select(*REMEMBERED)
        posts = latest_posts(before("posts", captures).unionByName(captures))
        posts = write_version(spark, f"{run}/posts", posts, batch_id)
        kept = write_version(spark, f"{run}/kept", kept_posts(posts, rules), batch_id)
        kept_before = before("kept", kept)
        entered, left = kept.subtract(kept_before), kept_before.subtract(kept)
        fresh = rows_for_posts(entered, comments, rules)
        rows_before = before("rows", fresh)
        stale = left.unionByName(entered).select(F.col("id").alias("post_id"))
        rows = rows_before.join(stale, "post_id", "left_anti").select(*fresh.columns).unionByName(fresh)
        stored = write_version(spark, f"{run}/rows", rows, batch_id)
        # Published are rows that are new, changed or back.
        new_rows = stored.subtract(rows_before)
        (
            archive_messages(new_rows).select("key", "value", F.current_timestamp().alias("published_at"), "topic")
            .write.mode("overwrite").partitionBy("topic").parquet(f"{run}/topics/batch={batch_id}")
        )
        new_rows.select(archive_line(new_rows).alias("value")).write.mode("overwrite").text(
            f"{run}/text/batch={batch_id}"
        )

    return step


def backfill_writer(
    spark: SparkSession, folder: str, run: str, rules: BackfillRules = BackfillRules(),
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """The stream of post captures through the backfill rules into ``run``.

    Start it with the ``availableNow`` trigger to drain what has landed, or with a
    processing time to keep following; both continue from the same checkpoint.
    """
    posts = stream_table(spark, folder, "posts", max_files_per_trigger)
    return posts.writeStream.foreachBatch(_follow_step(spark, folder, run, rules)).option(
        "checkpointLocation", f"{run}/checkpoint"
    )


def backfill_rows(spark: SparkSession, run: str) -> DataFrame:
    """The rows that the backfill in ``run`` holds now, also if there are none."""
    rows, _ = read_newest(spark, f"{run}/rows")
    if rows is None:
        raise ValueError(f"no batch has been completed in {run}")
    return rows.select(*ARCHIVE_ROW_COLUMNS)


def follow_backfill(
    spark: SparkSession, folder: str, run: str, rules: BackfillRules = BackfillRules(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in all captures that have landed since the last call; returns the current rows."""
    drain(backfill_writer(spark, folder, run, rules, max_files_per_trigger))
    return backfill_rows(spark, run)


def backfill_then_follow(spark: SparkSession, folder: str) -> DataFrame:
    """Drain history, then follow on the same checkpoint until no capture is waiting."""
    run = run_folder(spark, "backfill-follow")
    follow_backfill(spark, folder, run)
    query = backfill_writer(spark, folder, run).trigger(processingTime="10 seconds").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return backfill_rows(spark, run)


# Reference form of the replay: the subscribed messages, each once.
REPLAY_AND_RESUME_SQL = """
SELECT topic, "partition", "offset", "timestamp", key, value FROM topic_messages
WHERE topic IN ('askthecrowd', 'marketchat', 'stockpicks', 'civicdebate')
"""
