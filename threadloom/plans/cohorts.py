"""Communities over time: which commenters come back, and which hours are unusual."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.operators.dedup import unique_comments
from threadloom.sources.tables import read_comments, read_current_posts

# Names that stand for no commenter of their own.
NOBODY = ["[deleted]", "AutoModerator"]
HOUR_S, DAY_S = 3600, 86_400


def community_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``community, author, created_utc`` of every timed comment whose post exists."""
    timed = comments.where((F.col("kind") == "comment") & F.col("created_utc").isNotNull())
    return unique_comments(timed.select("id", "link_id", "author", "created_utc")).join(
        posts.select(F.col("id").alias("link_id"), F.lower("forum").alias("community")), "link_id"
    ).select("community", "author", "created_utc")


def commenter_retention(said: DataFrame) -> DataFrame:
    """Per community, cohort week and weeks_later: n_authors, n_active and their share.

    ``said`` comes from :func:`community_comments`. Comments collapse to one row per
    author and week before anything else, so busy authors cost nothing.
    """
    monday = F.date_trunc("week", F.timestamp_seconds("created_utc")).cast("date")
    weeks = said.where(~F.col("author").isin(NOBODY)).select("community", "author", monday.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("community", "author"))
    active = (
        weeks.withColumn("cohort", first)
        .groupBy("community", "cohort", F.floor(F.date_diff("week", "cohort") / 7).alias("weeks_later"))
        .agg(F.count("*").alias("n_active"))
    )
    last = weeks.agg(F.max("week").alias("last"))
    # One row per cohort and week up to the last, also where nobody came back.
    grid = (
        active.where("weeks_later = 0").select("community", "cohort", F.col("n_active").alias("n_authors"))
        .join(F.broadcast(last))
        .select("community", "cohort", "n_authors", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.date_diff("last", "cohort") / 7))).alias("weeks_later"))
    )
    return grid.join(active, ["community", "cohort", "weeks_later"], "left").fillna(0, ["n_active"]).select(
        "community", "cohort", "weeks_later", "n_authors", "n_active", (F.col("n_active") / F.col("n_authors")).alias("share")
    )


def activity_alerts(said: DataFrame, days: int = 14, factor: int = 5) -> DataFrame:
    """Hours in which a community's comments are far from the same hour of the ``days`` before.

    An hour is reported if its count differs from their median by more than ``factor``
    times their median distance from it (at least 1). The window runs per community and
    hour of the day over one row per day.
    """
    counts = said.groupBy("community", (F.floor(F.col("created_utc") / HOUR_S) * HOUR_S).alias("at")).agg(F.count("*").alias("n"))
    last = counts.agg(F.max("at").alias("last"))
    hours = (
        counts.groupBy("community").agg(F.min("at").alias("first")).join(F.broadcast(last))
        .select("community", F.explode(F.sequence("first", "last", F.lit(HOUR_S).cast("long"))).alias("at"))
        .join(counts, ["community", "at"], "left").fillna(0, ["n"])
    )
    before = Window.partitionBy("community", F.col("at") % DAY_S).orderBy("at").rowsBetween(-days, -1)

    def median(values: str) -> Column:
        ordered = F.array_sort(values)
        return (F.get(ordered, (days - 1) // 2) + F.get(ordered, days // 2)) / 2

    judged = (
        hours.withColumn("history", F.collect_list("n").over(before)).where(F.size("history") == days)
        .withColumn("usual", median("history"))
        .withColumn("distances", F.transform("history", lambda n: F.abs(n - F.col("usual"))))
        .where(F.abs(F.col("n") - F.col("usual")) > factor * F.greatest(median("distances"), F.lit(1.0)))
    )
    return judged.select(
        "community", F.timestamp_seconds("at").alias("hour"), "n", "usual",
        F.when(F.col("n") > F.col("usual"), "burst").otherwise("stall").alias("kind"),
    )


def _said(spark: SparkSession, folder: str) -> DataFrame:
    return community_comments(read_current_posts(spark, folder).select("id", "forum"), read_comments(spark, folder))


def commenter_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Returning commenters of all communities."""
    return commenter_retention(_said(spark, folder))


def activity_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unusual hours of all communities."""
    return activity_alerts(_said(spark, folder))


_SAID = """
p AS (SELECT id, lower(max_by(forum, seen_utc)) AS community FROM posts GROUP BY id),
s AS (
  SELECT community, author, created_utc FROM (SELECT DISTINCT ON (id) * FROM comments) c JOIN p ON p.id = c.link_id
  WHERE kind = 'comment' AND created_utc IS NOT NULL
)"""

# Reference form of the returning commenters.
COMMENTER_RETENTION_SQL = f"""
WITH {_SAID}, w AS (
  SELECT DISTINCT community, author, CAST(date_trunc('week', make_timestamp(created_utc * 1000000)) AS DATE) AS week
  FROM s WHERE author NOT IN ('[deleted]', 'AutoModerator')
), c AS (
  SELECT *, min(week) OVER (PARTITION BY community, author) AS cohort FROM w
), k AS (
  SELECT community, cohort, count(DISTINCT author) AS n_authors FROM c GROUP BY ALL
), g AS (
  SELECT k.*, unnest(range(0, (SELECT max(week) FROM w) - cohort + 1, 7)) // 7 AS weeks_later FROM k
)
SELECT *, n_active / n_authors AS share FROM (
  SELECT g.community, g.cohort, weeks_later, n_authors, count(c.author) AS n_active
  FROM g LEFT JOIN c ON c.community = g.community AND c.cohort = g.cohort AND c.week - c.cohort = 7 * weeks_later
  GROUP BY ALL
)
"""

# Reference form of the unusual hours.
ACTIVITY_ALERTS_SQL = f"""
WITH {_SAID}, n AS (
  SELECT community, created_utc // 3600 * 3600 AS since, count(*) AS n FROM s GROUP BY ALL
), g AS (
  SELECT community, unnest(range(start, (SELECT max(since) FROM n) + 1, 3600)) AS since
  FROM (SELECT community, min(since) AS start FROM n GROUP BY community)
), h AS (
  SELECT g.community, g.since, coalesce(n.n, 0) AS n FROM g LEFT JOIN n USING (community, since)
), u AS (
  SELECT a.community, a.since, a.n, median(b.n) AS usual, list(b.n) AS history
  FROM h a JOIN h b ON b.community = a.community AND b.since < a.since AND b.since >= a.since - 14 * 86400 AND (a.since - b.since) % 86400 = 0
  GROUP BY ALL HAVING count(*) = 14
)
SELECT community, to_timestamp(since) AS hour, n, usual, CASE WHEN n > usual THEN 'burst' ELSE 'stall' END AS kind
FROM u WHERE abs(n - usual) > 5 * greatest(list_median(list_transform(history, lambda x: abs(x - usual))), 1)
"""
