"""Streaming jobs: their final tables equal the batch forms of the same rows."""

import pytest
from compare import duck_rows, spark_rows

from threadloom.plans import backfill
from threadloom.schemas import TABLES
from threadloom.session import checkpoint_root
from threadloom.streaming import live


def _project(df, cols):
    return spark_rows(df.select(*cols))


CASES = [
    (live.live_comments, live.LIVE_COMMENTS_SQL,
     ["forum", "created_utc", "comment_id", "comment_author", "upvotes", "comment_body", "post_created_utc"]),
    (live.expand_live_posts, live.EXPAND_LIVE_POSTS_SQL,
     ["post_id", "comment_id", "created_utc", "score", "author", "body"]),
    (live.stream_posts, live.STREAM_POSTS_SQL, ["id", "forum", "author", "title", "created_utc", "seen_utc"]),
    (live.follow_comments, live.FOLLOW_COMMENTS_SQL,
     ["comment_id", "created_utc", "comment_author", "upvotes", "comment_body", "post_created_utc"]),
    (live.hourly_comment_counts, live.HOURLY_COMMENT_COUNTS_SQL, ["window_start", "n"]),
    (live.live_comment_counts, live.LIVE_COMMENT_COUNTS_SQL, ["community", "n_rows", "n_posts"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf_dir", "odd_dir"])
def test_stream_equals_batch(spark, request, folder_fixture, job, sql, cols):
    folder = request.getfixturevalue(folder_fixture)
    assert _project(job(spark, folder), cols) == duck_rows(folder, sql)


@pytest.mark.parametrize("folder_fixture", ["sf_dir", "odd_dir"])
def test_dedup_stream_emits_each_id_once_from_a_real_row(spark, request, folder_fixture):
    from local_tables import duck

    folder = request.getfixturevalue(folder_fixture)
    got = live.dedup_stream(spark, folder).collect()
    ids = [r["id"] for r in got]
    assert len(ids) == len(set(ids))
    real = set(
        duck(folder).execute("SELECT id, forum, CAST(created_utc AS BIGINT), seen_utc FROM posts").fetchall()
    )
    assert set(ids) == {r[0] for r in real}
    assert all((r["id"], r["forum"], r["created_utc"], r["seen_utc"]) in real for r in got)


def test_live_feed_restart_adds_nothing(spark, sf_dir, tmp_path):
    run = str(tmp_path / "live")
    first = live.follow_live(spark, sf_dir, run).count()
    again = live.follow_live(spark, sf_dir, run).count()
    assert first == again > 0
    lines = spark.read.text(f"{run}/text").count()
    assert lines == first


def test_comments_behind_the_watermark_are_dropped_and_counted(spark, tmp_path):
    source, run = str(tmp_path / "source"), str(tmp_path / "run")

    def land(ids, created_utc):
        rows = [(i, "p", None, "comment", 0, "ann", created_utc, 1, "made up") for i in ids]
        spark.createDataFrame(rows, TABLES["comments"]).coalesce(1).write.mode("append").parquet(f"{source}/comments.parquet")
        return {r.window_start.hour: r.n for r in live.count_hours(spark, source, run).collect()}

    assert land("abc", 36_000) == {10: 3}
    assert land("bcd", 36_000) == {10: 4}
    assert land("efghi", 3_600) == {10: 4}
    assert land("j", 39_700) == {10: 4, 11: 1}
    assert spark.read.parquet(f"{run}/late").groupBy().sum().first()[0] == 5


def test_text_of_a_rerun_is_appended(spark, small_dir):
    first, second = (backfill.appended_text(spark, small_dir).count() for _ in range(2))
    everything = spark.read.text(f"{checkpoint_root(spark)}/threadloom/appended-text")
    assert first == second > 0 and everything.count() % first == 0 and everything.select("run").distinct().count() >= 2
