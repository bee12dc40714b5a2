"""Replay and follow-on backfill: stopping and resuming lands every row once."""

import time

from compare import assert_same, spark_rows

from threadloom.plans import backfill
from threadloom.schemas import TABLES
from threadloom.streaming import replay


def _split_copy(spark, folder, name, target, parts):
    """The table ``name`` written as ``parts`` files under ``target/name.parquet``."""
    spark.read.parquet(f"{folder}/{name}.parquet").repartition(parts).write.parquet(f"{target}/{name}.parquet")


def test_replay_matches_subscription(spark, sf_dir):
    sql = """
    SELECT topic, "partition", "offset", "timestamp", key, value FROM topic_messages
    WHERE topic IN ('askthecrowd', 'marketchat', 'stockpicks', 'civicdebate')
    """
    assert_same(replay.replay_and_resume(spark, sf_dir), sf_dir, sql)


def test_replay_stopped_part_way_resumes_without_duplicates(spark, sf_dir, tmp_path):
    source = str(tmp_path / "source")
    _split_copy(spark, sf_dir, "topic_messages", source, 4)
    run = str(tmp_path / "run")
    stream = replay.stream_table(spark, source, "topic_messages", max_files_per_trigger=1)
    query = replay.replay_writer(spark, stream, run, replay.REPLAY_TOPICS).trigger(
        processingTime="1 second"
    ).start()
    deadline = time.time() + 120
    while time.time() < deadline and not query.recentProgress:
        time.sleep(0.2)
    query.stop()
    replay.replay_topics(spark, source, run)
    landed = spark.read.parquet(f"{run}/table")
    keys = landed.select("topic", "partition", "offset")
    assert keys.count() == keys.distinct().count()
    want = spark.read.parquet(f"{sf_dir}/topic_messages.parquet").where(
        "topic IN ('askthecrowd', 'marketchat', 'stockpicks', 'civicdebate')"
    )
    assert spark_rows(landed.select(*replay.MESSAGE_COLUMNS)) == spark_rows(want.select(*replay.MESSAGE_COLUMNS))


def test_follow_backfill_equals_batch_backfill(spark, sf_dir, tmp_path):
    source = str(tmp_path / "source")
    _split_copy(spark, sf_dir, "posts", source, 3)
    spark.read.parquet(f"{sf_dir}/comments.parquet").write.parquet(f"{source}/comments.parquet")
    run = str(tmp_path / "run")
    rows = replay.follow_backfill(spark, source, run, max_files_per_trigger=1)
    assert_same(rows, sf_dir, backfill.ARCHIVE_BACKFILL_SQL)
    published = spark.read.parquet(f"{run}/topics")
    n_published = published.count()
    n_lines = spark.read.text(f"{run}/text").count()
    # Every final row was published, as its latest message.
    final = {bytes(r[0]) for r in backfill.archive_messages(rows).select("value").collect()}
    assert final <= {bytes(r[0]) for r in published.select("value").collect()}
    # Rerun from the same checkpoint: nothing new is landed or published.
    again = replay.follow_backfill(spark, source, run, max_files_per_trigger=1)
    assert spark_rows(again) == spark_rows(rows)
    assert spark.read.parquet(f"{run}/topics").count() == n_published
    assert spark.read.text(f"{run}/text").count() == n_lines == n_published


def _capture(spark, source, seen_utc, **changed):
    """Lands one made-up capture of one post as a file of its own."""
    post = {c: None for c in TABLES["posts"].names} | {
        "id": "p1", "forum": "StockPicks", "title": "t", "num_comments": 9, "score": 1, "created_utc": 1.62e9, "seen_utc": seen_utc,
    }
    spark.createDataFrame([tuple((post | changed).values())], TABLES["posts"]).write.mode("append").parquet(f"{source}/posts.parquet")


def test_posts_leave_and_come_back(spark, tmp_path):
    source, run = str(tmp_path / "source"), str(tmp_path / "run")
    comment = ("c1", "p1", None, "comment", 0, "ann", 1_620_000_100, 1, "hello")
    spark.createDataFrame([comment], TABLES["comments"]).write.parquet(f"{source}/comments.parquet")

    def follow():
        rows = [r.title for r in replay.follow_backfill(spark, source, run).collect()]
        return rows, spark.read.parquet(f"{run}/topics").count()

    _capture(spark, source, 10)
    assert follow() == (["t"], 1)
    _capture(spark, source, 20, num_comments=1)
    assert follow() == ([], 1)
    _capture(spark, source, 15, title="older than the last")
    assert follow() == ([], 1)
    _capture(spark, source, 30)
    assert follow() == (["t"], 2)
    _capture(spark, source, 40, score=77)
    assert follow() == (["t"], 2)
    _capture(spark, source, 50, title="new")
    # Following goes on from the same checkpoint and picks up files as they land.
    query = replay.backfill_writer(spark, source, run).trigger(processingTime="1 second").start()
    query.processAllAvailable()
    _capture(spark, source, 60, title="newer")
    query.processAllAvailable()
    query.stop()
    assert [r.title for r in replay.backfill_rows(spark, run).collect()] == ["newer"]
    assert spark.read.parquet(f"{run}/topics").count() == 4
