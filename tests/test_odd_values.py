"""Odd values made up for the tests: requests, edit marks, missing groups and late rows."""

import json
import os

import pytest
from pyspark.sql import functions as F

from threadloom.operators.ordinal import first_k_within
from threadloom.plans.scans import write_post_archive
from threadloom.streaming.live import dedup_stream


def test_rows_without_a_group_are_kept_at_any_limit(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, x int")
    for k in (10, 1000, 1001):
        assert sorted((r.x, r.slot) for r in first_k_within(df, ["g"], ["x"], k).collect()) == [(1, 1), (2, 2), (3, 1)]


def test_archive_rerun_replaces_a_moved_post(spark, tmp_path, small_dir):
    from threadloom.sources.tables import read_current_posts

    post = read_current_posts(spark, small_dir).limit(1)
    for forum in ("One", "Two"):
        write_post_archive(post.withColumn("forum", F.lit(forum)), str(tmp_path / "archive"))
    assert [r.community for r in spark.read.parquet(str(tmp_path / "archive")).collect()] == ["two"]


def test_late_captures_are_dropped_and_counted(spark, tmp_path, small_dir, monkeypatch):
    import threadloom.streaming.live as live

    folder, run = tmp_path / "tables", tmp_path / "run"
    schema = spark.read.parquet(os.path.join(small_dir, "posts.parquet")).schema
    # One file per batch: the second moves the stream on, the later ones hold late rows.
    for k, (post, seen) in enumerate([("a", 1_000_000), ("b", 1_100_000), ("a", 1_100_001), ("c", 1_000_500), ("d", 1_000_501)]):
        row = json.dumps({"id": post, "forum": "x", "created_utc": 1.0, "seen_utc": seen})
        df = spark.createDataFrame([(row,)], "j string").select(F.from_json("j", schema).alias("r")).select("r.*")
        df.coalesce(1).write.mode("append").parquet(str(folder / "posts.parquet"))
        for f in (folder / "posts.parquet").glob("part-*"):
            if f.stat().st_mtime > 2000:
                os.utime(f, (1000 + k, 1000 + k))
    monkeypatch.setattr(live, "run_folder", lambda *_: str(run))
    monkeypatch.setattr(live, "posts_stream", lambda s, f: live.stream_table(s, f, "posts", 1))
    assert sorted(r.id for r in dedup_stream(spark, str(folder)).collect()) == ["a", "b"]
    assert spark.read.parquet(str(run / "late")).first().dropped_late == 2
