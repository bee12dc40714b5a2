"""Coordinated accounts: who keeps turning up together within minutes, and in which rings.

Meetings grow with the square of a thread's size, so each account spares its most crowded
threads. Two accounts that meet in k threads meet in all but a few of them outside the threads
that both spare. Those meetings are counted first; the spared threads are looked at only for
the pairs that remain.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.operators.components import smallest_connected
from threadloom.operators.dedup import unique_comments
from threadloom.operators.ordinal import global_ordinal
from threadloom.plans.influence import NOBODY
from threadloom.session import materialize
from threadloom.sources.tables import read_comments

# Seconds within which two accounts meet in a thread.
TOGETHER_S = 300


def _near(visits: DataFrame, name: str) -> DataFrame:
    """``visits`` under the account number ``name``, once per slot in which others may meet it."""
    return visits.select(
        F.col("who").alias(name), "link_id", F.explode(F.array(*[F.col("slot") + i for i in (-1, 0, 1)])).alias("slot"),
        F.col("first").alias("near_first"), F.col("last").alias("near_last"),
    )


def coordinated_accounts(comments: DataFrame, min_threads: int = 3, within: int = TOGETHER_S) -> DataFrame:
    """Pairs of accounts that meet in at least ``min_threads`` threads.

    ``comments`` may hold copies. Returns account_a, account_b (in code-point order),
    n_together, n_a and n_b (threads each commented in) and ring: the first name among the
    accounts linked by pairs that spend at least half of both accounts' threads together.
    """
    said = unique_comments(
        comments.where((F.col("kind") == "comment") & F.col("created_utc").isNotNull() & ~F.col("author").isin(NOBODY))
        .select("id", "link_id", "author", "created_utc")
    )
    # An account's comments of one slot lie within reach of each other, so two times stand for all.
    visits = materialize(
        said.groupBy("link_id", "author", F.floor(F.col("created_utc") / within).alias("slot"))
        .agg(F.min("created_utc").alias("first"), F.max("created_utc").alias("last"))
    )
    threads = visits.groupBy("link_id", "author").agg(F.count("*").alias("slots"))
    active = threads.groupBy("author").agg(F.count("*").alias("n"), F.sum("slots").alias("slots")).where(F.col("n") >= min_threads)
    # Numbers take less room than names. The less active account of a pair has the lower one and leads.
    active = materialize(
        global_ordinal(active, ["slots", "author"], "who").select("author", "n", F.col("who").cast("int").alias("who"))
    )
    n_spared = max(min_threads - 2, 0)
    crowds = threads.groupBy("link_id").agg(F.count("*").alias("crowd"))
    most_crowded = Window.partitionBy("author").orderBy(F.desc("crowd"), "link_id")
    ranked = threads.join(crowds, "link_id").withColumn("spared", F.row_number().over(most_crowded) <= n_spared)
    visits = materialize(
        visits.join(ranked.where("spared").select("link_id", "author", "spared"), ["link_id", "author"], "left")
        .join(active.select("author", "who"), "author")
        .select("who", "link_id", "slot", "first", "last", F.coalesce("spared", F.lit(False)).alias("spared"))
    )
    in_reach = (F.col("first") - F.col("near_last") <= within) & (F.col("near_first") - F.col("last") <= within)
    # All that a leader meets in a slot travels as one row.
    met = (
        _near(visits.where("not spared"), "near").join(visits, ["link_id", "slot"])
        .where((F.col("spared") | (F.col("near") < F.col("who"))) & in_reach)
        .groupBy("link_id", "slot", F.least("near", "who").alias("leader"))
        .agg(F.collect_set(F.greatest("near", "who")).alias("others"))
    )
    tasks = int(comments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(
        met.repartition(tasks, "leader").select("leader", "link_id", F.explode("others").alias("other")).distinct()
        .groupBy("leader", "other").agg(F.count("*").alias("n_together"))
        .where(F.col("n_together") >= min_threads - n_spared)
    )
    spared = visits.where("spared").drop("spared")
    met_there = (
        found.select("leader", "other").join(spared.withColumnRenamed("who", "leader"), "leader")
        .join(_near(spared, "other"), ["other", "link_id", "slot"]).where(in_reach)
        .select("leader", "other", "link_id").distinct().select("leader", "other", F.lit(1).cast("long").alias("n_together"))
    )
    together = (
        found.unionByName(met_there).groupBy("leader", "other").agg(F.sum("n_together").alias("n_together"))
        .where(F.col("n_together") >= min_threads)
    )
    names = [active.select(F.col("who").alias(side), F.struct("author", "n").alias(f"{side}_account")) for side in ("leader", "other")]
    a, b = F.least("leader_account", "other_account"), F.greatest("leader_account", "other_account")
    pairs = materialize(
        together.join(names[0], "leader").join(names[1], "other").select(
            a["author"].alias("account_a"), b["author"].alias("account_b"), a["n"].alias("n_a"), b["n"].alias("n_b"), "n_together"
        )
    )
    close = (2 * F.col("n_together") >= F.col("n_a")) & (2 * F.col("n_together") >= F.col("n_b"))
    rings = smallest_connected(pairs.where(close).select(F.col("account_a").alias("a"), F.col("account_b").alias("b")))
    return pairs.join(rings.withColumnRenamed("node", "account_a"), "account_a", "left").select(
        "account_a", "account_b", "n_together", "n_a", "n_b", F.when(close, F.col("smallest")).alias("ring")
    )


def coordinated_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinated accounts over all comments."""
    return coordinated_accounts(read_comments(spark, folder))


# Reference form: every meeting by a self-join, rings by following links.
COORDINATED_ACCOUNTS_SQL = """
WITH RECURSIVE c AS (
  SELECT DISTINCT link_id, author, created_utc FROM comments
  WHERE kind = 'comment' AND created_utc IS NOT NULL AND author NOT IN ('[deleted]', 'AutoModerator')
), n AS (
  SELECT author, count(DISTINCT link_id) AS n FROM c GROUP BY author
), p AS (
  SELECT x.author AS a, y.author AS b, count(DISTINCT x.link_id) AS n_together
  FROM c x JOIN c y ON x.link_id = y.link_id AND x.author < y.author AND abs(x.created_utc - y.created_utc) <= 300
  GROUP BY ALL HAVING n_together >= 3
), q AS (
  SELECT p.*, na.n AS n_a, nb.n AS n_b, 2 * n_together >= greatest(na.n, nb.n) AS near
  FROM p JOIN n na ON na.author = a JOIN n nb ON nb.author = b
), e AS (
  SELECT a, b FROM q WHERE near UNION SELECT b, a FROM q WHERE near
), r AS (
  SELECT a AS node, a AS reached FROM e UNION SELECT r.node, e.b FROM r JOIN e ON e.a = r.reached
)
SELECT a, b, n_together, n_a, n_b, CASE WHEN near THEN (SELECT min(reached) FROM r WHERE node = a) END AS ring FROM q
"""
