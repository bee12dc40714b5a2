import pytest
from compare import assert_same

from threadloom.plans import rows

CASES = [
    (rows.union_communities_job, rows.UNION_COMMUNITIES_SQL),
    (rows.project_archive_fields_job, rows.PROJECT_ARCHIVE_FIELDS_SQL),
    (rows.live_comment_row_job, rows.LIVE_COMMENT_ROW_SQL),
    (rows.archive_comment_row_job, rows.ARCHIVE_COMMENT_ROW_SQL),
    (rows.sort_by_time_job, rows.SORT_BY_TIME_SQL),
    (rows.format_epoch_job, rows.FORMAT_EPOCH_SQL),
    (rows.date_to_epoch_job, rows.DATE_TO_EPOCH_SQL),
    (rows.fill_missing_author_job, rows.FILL_MISSING_AUTHOR_SQL),
    (rows.render_comment_line_job, rows.RENDER_COMMENT_LINE_SQL),
    (rows.render_row_text_job, rows.RENDER_ROW_TEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf_dir", "odd_dir"])
def test_row_jobs_match_reference(spark, request, folder_fixture, job, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same(job(spark, folder), folder, sql)


def test_sort_desc_reverses_positions(spark, sf_dir):
    from threadloom.sources.tables import read_current_posts, read_unique_comments

    posts, comments = read_current_posts(spark, sf_dir), read_unique_comments(spark, sf_dir)
    asc = {(r["side"], r["id"]): r["position"] for r in rows.sort_by_time(posts, comments, "asc").collect()}
    desc = {(r["side"], r["id"]): r["position"] for r in rows.sort_by_time(posts, comments, "desc").collect()}
    n_posts = sum(1 for s, _ in asc if s == "post")
    for (side, i), pos in asc.items():
        if side == "post":
            assert desc[(side, i)] == n_posts + 1 - pos


def test_format_epoch_example(spark):
    from pyspark.sql import functions as F

    from threadloom.functions.time import format_epoch

    df = spark.createDataFrame([(1614470640,), (None,)], "t long")
    got = [r[0] for r in df.select(format_epoch(F.col("t"))).collect()]
    assert got == ["21-02-28, 00:04:00", None]
