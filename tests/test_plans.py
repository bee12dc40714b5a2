"""Physical plans: filters and column selections reach the parquet scans."""

import re
from threadloom.plans import activity, backfill, scans
from threadloom.sources.tables import read_comments, read_current_posts
from threadloom.streaming import live


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def _columns(line):
    """Names of the columns a scan outputs (its bracketed attribute list)."""
    listed = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
    return [re.sub(r"#\d+L?$", "", c) for c in listed.split(",")]


def test_current_posts_read_only_used_columns(spark, sf_dir):
    posts_scans = [s for s in _scans(activity.bot_share_job(spark, sf_dir)) if "posts.parquet" in s]
    assert posts_scans
    for line in posts_scans:
        assert set(_columns(line)) <= {"id", "forum", "seen_utc"}, line


def test_field_selection_reads_only_selected_fields(spark, sf_dir):
    (line,) = _scans(scans.select_fields_job(spark, sf_dir))
    assert set(_columns(line)) == {"id", "title", "name", "score", "seen_utc"}


def test_backfill_comment_filters_reach_the_scan(spark, sf_dir):
    rows = backfill.archive_rows(read_current_posts(spark, sf_dir), read_comments(spark, sf_dir))
    comment_scans = [s for s in _scans(rows) if "comments.parquet" in s]
    assert comment_scans
    for line in comment_scans:
        assert "(kind" in line and "= comment)" in line
        assert "parent_id" not in _columns(line) and "sibling_pos" not in _columns(line)


def test_live_joins_leave_the_comments_where_they_are(spark, sf_dir, tmp_path):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with live.by_thread(live.top_level_comments(spark, sf_dir), str(tmp_path)) as comments:
            posts = read_current_posts(spark, sf_dir).select("id", "forum", "title", "created_utc", "num_comments")
            planned = live.live_rows(posts, comments)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    scan = next(i for i, line in enumerate(planned) if "bucketed_" in line)
    join = next(i for i, line in enumerate(planned) if "SortMergeJoin" in line)
    # The comments are the join's first side: nothing between the two moves them.
    assert join < scan and not any("Exchange" in line for line in planned[join:scan])


def _above(plan, line):
    """The operators above a line of a plan, from the nearest one up."""
    depth = len(plan[line])
    for text in reversed(plan[: line + 1]):
        branch = re.match(r"[ :]*[+:]- ", text)
        if branch and branch.end() < depth:
            depth = branch.end()
            yield text
