"""Returning commenters and unusual hours against reference SQL."""

import pytest
from compare import assert_same

from threadloom.plans import cohorts


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_jobs_match_reference(spark, sf_dir, odd_dir, name):
    folder = sf_dir if name == "sf0.01" else odd_dir
    assert_same(cohorts.commenter_retention_job(spark, folder), folder, cohorts.COMMENTER_RETENTION_SQL)
    assert_same(cohorts.activity_alerts_job(spark, folder), folder, cohorts.ACTIVITY_ALERTS_SQL)


def test_stalls_and_bursts(spark):
    day = 86_400
    hours = [d * day for d in range(20) for _ in range(9)] + [15 * day] * 40
    quiet = [h for h in hours if h != 17 * day]
    said = spark.createDataFrame([("a", "x", h) for h in quiet], "community string, author string, created_utc long")
    got = {(r.hour.day, r.n, r.usual, r.kind) for r in cohorts.activity_alerts(said).collect()}
    assert got == {(16, 49, 9.0, "burst"), (18, 0, 9.0, "stall")}
