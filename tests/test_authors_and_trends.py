"""History, influence, trends and forecasts against reference SQL and plain solvers."""

import statistics

import numpy as np
import pytest
from compare import assert_same, spark_rows

from threadloom.plans import forecast, history, influence
from threadloom.sources.tables import read_comments, read_current_posts, read_posts


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf0.01" else odd_dir


def test_history_matches_reference(spark, folder):
    assert_same(history.post_history(spark, folder), folder, history.POST_HISTORY_SQL)


def test_history_is_the_same_in_any_order_of_arrival(spark, small_dir, tmp_path):
    posts = read_posts(spark, small_dir)
    want = spark_rows(history.post_versions(posts).select(*history.HISTORY_COLUMNS))
    for seed in (1, 2):
        table = f"{tmp_path}/{seed}"
        for part in posts.randomSplit([1.0, 1.0, 1.0], seed):
            merged = history.merge_history(spark, table, part)
        assert spark_rows(merged.select(*history.HISTORY_COLUMNS)) == want
        assert spark_rows(history.merge_history(spark, table, part).select(*history.HISTORY_COLUMNS)) == want


def test_late_capture_splits_a_version(spark, small_dir, tmp_path):
    post = read_posts(spark, small_dir).limit(1).collect()[0].asDict()
    made = lambda t, score: tuple((post | {"id": "x", "seen_utc": t, "score": score}).values())
    schema = read_posts(spark, small_dir).schema
    for batch in ([made(10, 1), made(20, 1), made(30, 1)], [made(15, 2)]):
        rows = history.merge_history(spark, str(tmp_path / "t"), spark.createDataFrame(batch, schema))
    got = sorted((r.version, r.valid_from, r.valid_to, r.score) for r in rows.collect())
    assert got == [(1, 10, 15, 1), (2, 15, 20, 2), (3, 20, None, 1)]
    assert [r.score for r in history.posts_as_of(rows, 19).collect()] == [2]


def _solved(edges):
    """Influence by solving the full linear system, dangling authors included."""
    names = sorted({x for a, b, _ in edges for x in (a, b)})
    at, size = {n: i for i, n in enumerate(names)}, len(names)
    weight = np.zeros((size, size))
    for a, b, n in edges:
        weight[at[b], at[a]] = n
    given = weight.sum(0)
    move = np.where(given > 0, weight / np.where(given > 0, given, 1), 1 / size)
    return dict(zip(names, np.linalg.solve(np.eye(size) - 0.85 * move, np.full(size, 0.15 / size))))


def test_influence_solves_the_linear_system(spark, folder):
    edges = influence.answers(read_current_posts(spark, folder), read_comments(spark, folder))
    want = _solved([tuple(r) for r in edges.collect()])
    got = {r.author: r.influence for r in influence.author_influence(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[a] / want[a] - 1) for a in want) < 1e-3 and abs(sum(got.values()) - 1) < 1e-9


def test_influence_of_hubs_and_loops(spark):
    edges = [(f"a{i}", "hub", 3) for i in range(50)] + [("x", "y", 1), ("y", "x", 9), ("hub", "x", 1), ("a1", "a2", 2)]
    want = _solved(edges)
    got = influence.influence(spark.createDataFrame(edges, "giver string, receiver string, n long")).collect()
    assert max(abs(r.influence / want[r.author] - 1) for r in got) < 1e-3
    assert influence.influence(spark.createDataFrame([], "giver string, receiver string, n long")).count() == 0


def _forecast(posts, comments):
    return forecast.forecast(forecast.thread_features(posts, comments))


def test_forecast_beats_the_median_guess(spark, sf_dir):
    rows = forecast.forecast_thread_size(spark, sf_dir).collect()
    threads = forecast.thread_features(read_posts(spark, sf_dir), read_comments(spark, sf_dir))
    guess = statistics.median(r.actual for r in threads.where(f"created_utc < {forecast.TRAIN_BEFORE}").collect())
    assert len(rows) > 100 and all(r.predicted >= 0 for r in rows)
    assert sum(abs(r.actual - r.predicted) for r in rows) <= 0.6 * sum(abs(r.actual - guess) for r in rows)


def test_later_data_changes_no_forecast(spark, small_dir):
    posts, comments = read_posts(spark, small_dir), read_comments(spark, small_dir)
    start = posts.groupBy("id").agg({"created_utc": "min"}).toDF("link_id", "start")
    test_posts = start.where(f"start >= {forecast.FORECAST_FROM}")
    later = comments.join(test_posts, "link_id").where("created_utc > start + 3600").select("id")
    full = {r.id: r.predicted for r in _forecast(posts, comments).collect()}
    early = {r.id: r.predicted for r in _forecast(posts, comments.join(later, "id", "left_anti")).collect()}
    assert full.keys() == early.keys() and all(abs(full[i] - early[i]) < 1e-9 for i in full)
