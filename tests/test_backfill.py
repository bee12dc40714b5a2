from compare import assert_same

from threadloom.plans import backfill


def test_archive_backfill_matches_reference(spark, sf_dir):
    n = assert_same(backfill.archive_backfill(spark, sf_dir), sf_dir, backfill.ARCHIVE_BACKFILL_SQL)
    assert n > 0


def test_first_posts_per_community(spark, sf_dir):
    assert_same(backfill.first_posts_job(spark, sf_dir), sf_dir, backfill.FIRST_POSTS_PER_COMMUNITY_SQL)


def test_first_comments_per_post(spark, sf_dir):
    assert_same(backfill.first_comments_job(spark, sf_dir), sf_dir, backfill.FIRST_COMMENTS_PER_POST_SQL)
