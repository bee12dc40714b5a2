"""Coordinated accounts against reference SQL and a plain search for components."""

import random

from compare import assert_same, duck_rows, spark_rows
from scratch import scratch_bytes

from threadloom.operators.components import smallest_connected
from threadloom.plans import accounts
from threadloom.session import materialize

SCHEMA = "id string, link_id string, kind string, author string, created_utc long"


def test_accounts_match_reference(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same(accounts.coordinated_accounts_job(spark, folder), folder, accounts.COORDINATED_ACCOUNTS_SQL)


def test_crowded_made_up_threads_match_reference(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        # One thread holds a third of all comments; a few accounts follow each other around.
        thread = 0 if i % 3 == 0 else rng.randrange(60)
        rows.append((f"c{i}", f"t{thread}", "comment", f"u{int(rng.paretovariate(0.6)) % 90}", rng.randrange(40_000)))
    for t in range(5):
        rows += [(f"r{t}{who}", f"t{60 + t}", "comment", f"ring{who}", 1_000 + 300 * who) for who in range(6)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/made")
    made = spark.read.parquet(f"{tmp_path}/made")
    sql = accounts.COORDINATED_ACCOUNTS_SQL.replace("FROM comments", f"FROM '{tmp_path}/made/*.parquet'")
    want = duck_rows(str(tmp_path), sql)
    got = accounts.coordinated_accounts(made)
    assert spark_rows(got) == want
    # A chain of neighbours 300 seconds apart forms one ring.
    assert {r.ring for r in got.where("account_a like 'ring%' and account_b like 'ring%'").collect()} == {"ring0"}


def test_components_of_chains_and_clumps(spark):
    rng = random.Random(8)
    order = rng.sample(range(2000), 2000)
    links = list(zip(order[:700], order[1:700])) + [(rng.choice(order[700:]), rng.choice(order[700:])) for _ in range(900)]
    root = {x: x for pair in links for x in pair}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    got = smallest_connected(spark.createDataFrame(links, "a long, b long")).collect()
    joined = {x for a, b in links if a != b for x in (a, b)}
    assert sorted((r.node, r.smallest) for r in got) == sorted((x, top(x)) for x in joined)
    assert smallest_connected(spark.createDataFrame([], "a long, b long")).count() == 0


def test_scratch_files_follow_the_meetings_not_the_visits_of_every_pair(spark):
    # Made-up accounts that are all in the same threads within minutes: 11,175 pairs, 60 threads.
    rows = [(f"c{t}_{a}", f"t{t}", "comment", f"u{a:03}", 1_000 + a) for t in range(60) for a in range(150)]
    made = materialize(spark.createDataFrame(rows, SCHEMA))
    before = scratch_bytes(spark)
    # Larger tables are not broadcast either.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = accounts.coordinated_accounts(made)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert scratch_bytes(spark) - before < 8_000_000
    assert got.count() == 150 * 149 // 2 and {(r.n_together, r.n_a, r.n_b, r.ring) for r in got.collect()} == {(60, 60, 60, "u000")}
