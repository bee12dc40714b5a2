import bisect
from collections import defaultdict

import pytest
from compare import assert_same
from local_tables import duck

from threadloom.plans import activity, quality
from threadloom.sources.versioned import merge_latest, read_newest

EXACT = [
    (activity.community_daily_activity_job, activity.COMMUNITY_DAILY_ACTIVITY_SQL),
    (activity.author_activity_job, activity.AUTHOR_ACTIVITY_SQL),
    (activity.bot_share_job, activity.BOT_SHARE_BY_COMMUNITY_SQL),
    (activity.reply_pairs_job, activity.REPLY_PAIRS_SQL),
    (activity.most_commented_posts_job, activity.MOST_COMMENTED_POSTS_SQL),
    (activity.facet_counts_job, activity.FACET_COUNTS_SQL),
    (activity.keyword_facets_job, activity.KEYWORD_FACETS_SQL),
    (activity.comment_facets_job, activity.COMMENT_FACETS_SQL),
    (activity.comment_velocity_job, activity.COMMENT_VELOCITY_SQL),
    (activity.hot_rank_movement_job, activity.HOT_RANK_MOVEMENT_SQL),
    (activity.late_comments_job, activity.LATE_COMMENTS_SQL),
    (activity.thread_depth_histogram_job, activity.THREAD_DEPTH_HISTOGRAM_SQL),
    (quality.dedup_comments_job, quality.DEDUP_COMMENTS_SQL),
    (quality.orphan_comments_job, quality.ORPHAN_COMMENTS_SQL),
    (quality.unknown_community_posts_job, quality.UNKNOWN_COMMUNITY_POSTS_SQL),
    (quality.upsert_post_state_job, quality.UPSERT_POST_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_exact_jobs(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_exact_jobs_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_distinct_commenters_within_five_percent(spark, sf_dir):
    exact = {r[0]: (r[1], r[2]) for r in duck(sf_dir).execute(activity.EXACT_DISTINCT_COMMENTERS_SQL).fetchall()}
    got = {r["community"]: r for r in activity.approx_distinct_commenters_job(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for community, (authors, n) in exact.items():
        assert got[community]["n_comments"] == n
        assert abs(got[community]["approx_authors"] - authors) <= 0.05 * authors


def _values_by_community(folder, sql):
    values = defaultdict(list)
    for community, v in duck(folder).execute(sql).fetchall():
        values[community].append(v)
    return {c: sorted(v) for c, v in values.items()}


def _rank_ok(sorted_values, value, q):
    """True when some rank of ``value`` lies within 1% of n of the exact rank of q."""
    n = len(sorted_values)
    target = q * n
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    if lo == hi:
        return False
    slack = 0.01 * n + 1
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder_fixture", ["sf_dir", "odd_dir"])
def test_lag_quantiles_rank_error(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = _values_by_community(folder, activity.EXACT_LAGS_SQL)
    got = {r["community"]: r for r in activity.comment_lag_quantiles_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for community, values in exact.items():
        assert got[community]["n"] == len(values)
        assert _rank_ok(values, got[community]["p50"], 0.5)
        assert _rank_ok(values, got[community]["p90"], 0.9)


def test_score_quartiles_rank_error(spark, sf_dir):
    exact = _values_by_community(sf_dir, activity.EXACT_SCORES_SQL)
    got = {r["community"]: r for r in activity.approx_score_quantiles_job(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for community, values in exact.items():
        row = got[community]
        assert row["n"] == len(values)
        for col, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_ok(values, row[col], q)


def test_facets_empty_list_gives_no_rows(spark, small_dir):
    from threadloom.sources.tables import read_current_posts

    assert activity.facet_counts(read_current_posts(spark, small_dir), []).count() == 0


def test_state_merge_is_idempotent(spark, small_dir, tmp_path):
    from threadloom.sources.tables import read_posts

    captures = read_posts(spark, small_dir)
    path = str(tmp_path / "state")
    first = quality.upsert_posts(spark, path, captures)
    again = quality.upsert_posts(spark, path, captures)
    assert sorted(first.collect()) == sorted(again.collect())


def test_version_that_was_never_completed_is_ignored(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1), ("b", 1)], "id string, seen int")
    merge_latest(spark, path, rows, ["id"], ["seen"])
    rows.limit(1).write.parquet(f"{path}/version-1-interrupted")
    table, version = read_newest(spark, path)
    assert (version, sorted(table.collect())) == (0, [("a", 1), ("b", 1)])
    merged = merge_latest(spark, path, spark.createDataFrame([("b", 2)], rows.schema), ["id"], ["seen"])
    assert sorted(merged.collect()) == [("a", 1), ("b", 2)]
