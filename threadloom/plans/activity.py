"""Activity analytics over posts and comments: daily volumes, authors, bots, replies,
rankings, facets and approximate statistics.

Every job counts a post once (its latest capture) and a comment once. Comments reach
their community through one equi-join on ``link_id`` against a two-column post
projection; the join is sort-merge by default, broadcast only when adaptive execution
measures the post side small, and split by the skew-join rule when one thread holds a
large share of the comments. Aggregations are partial (map-side) before the shuffle,
distinct counts expand into a two-level aggregation, and quantiles and distinct
estimates merge fixed-size sketches, so a community or author holding a third of the
rows never gathers its rows in one task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.functions.text import mentions_any
from threadloom.functions.time import epoch_seconds, utc_day
from threadloom.operators.dedup import unique_comments
from threadloom.operators.filters import BOT_NAME
from threadloom.operators.filters import DEFAULT_AUTHOR_TERMS, author_passes
from threadloom.operators.ordinal import first_k_within
from threadloom.operators.trees import comment_depth, walk_sql
from threadloom.sources.tables import read_comments, read_current_posts, read_posts, read_unique_comments

DELETED = "[deleted]"
# Keywords of the example keyword facets.
FACET_KEYWORDS = ["café", "データ"]
DEFAULT_FACETS = ["community", "day"]
# Facets of the comment search.
COMMENT_FACETS = ["community", "author", "day"]
# Relative error of the distinct-author estimate (HyperLogLog++).
DISTINCT_RSD = 0.01
# Sketch accuracy of the quantile estimates: rank error about 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def post_communities(posts: DataFrame) -> DataFrame:
    """``link_id``, ``community`` (lower-case forum) and ``post_utc`` of current posts."""
    return posts.select(
        F.col("id").alias("link_id"),
        F.lower("forum").alias("community"),
        F.col("created_utc").alias("post_utc"),
    )


def comments_in_communities(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments of kind 'comment' whose post exists, with the post's community."""
    return comments.where(F.col("kind") == "comment").join(
        post_communities(posts), "link_id", "inner"
    )


def _named(author: Column) -> Column:
    return author.isNotNull() & (author != F.lit(DELETED))


def community_daily_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per (community, UTC day): posts created, comments written, distinct commenters."""
    daily_posts = (
        posts.select(F.lower("forum").alias("community"), utc_day(F.col("created_utc")).alias("day"))
        .groupBy("community", "day")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    daily_comments = (
        comments_in_communities(comments, posts)
        .where(F.col("created_utc").isNotNull())
        .withColumn("day", utc_day(F.col("created_utc")))
        .groupBy("community", "day")
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.count_distinct("author").alias("n_commenters"),
        )
    )
    return daily_posts.join(daily_comments, ["community", "day"], "full_outer").select(
        "community",
        "day",
        F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"),
        F.coalesce("n_comments", F.lit(0)).cast("long").alias("n_comments"),
        F.coalesce("n_commenters", F.lit(0)).cast("long").alias("n_commenters"),
    )


def author_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per named author: posts, comments, communities touched, first and last activity.

    Posts and comments become one event stream (author, kind, community, time) so a
    single aggregation on author produces every column.
    """
    post_events = posts.where(_named(F.col("author"))).select(
        "author",
        F.lit(1).alias("is_post"),
        F.lit(0).alias("is_comment"),
        F.lower("forum").alias("community"),
        epoch_seconds(F.col("created_utc")).alias("utc"),
    )
    comment_events = (
        comments.where((F.col("kind") == "comment") & _named(F.col("author")))
        .join(post_communities(posts).select("link_id", "community"), "link_id", "left")
        .select(
            "author",
            F.lit(0).alias("is_post"),
            F.lit(1).alias("is_comment"),
            "community",
            F.col("created_utc").alias("utc"),
        )
    )
    return (
        post_events.unionByName(comment_events)
        .groupBy("author")
        .agg(
            F.sum("is_post").cast("long").alias("n_posts"),
            F.sum("is_comment").cast("long").alias("n_comments"),
            F.count_distinct("community").alias("n_communities"),
            F.min("utc").alias("first_utc"),
            F.max("utc").alias("last_utc"),
        )
    )


def bot_share_by_community(posts: DataFrame, comments: DataFrame, bot: str = BOT_NAME) -> DataFrame:
    """Per community: comments, comments by the bot and the bot's share."""
    return (
        comments_in_communities(comments, posts)
        .groupBy("community")
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.count_if(F.col("author") == F.lit(bot)).alias("n_bot"),
        )
        .withColumn("share", F.col("n_bot").cast("double") / F.col("n_comments").cast("double"))
    )


def reply_pairs(comments: DataFrame) -> DataFrame:
    """Counts of direct replies between named comment authors (parent, reply)."""
    parents = comments.select(
        F.col("id").alias("parent_id"),
        F.col("link_id"),
        F.col("author").alias("parent_author"),
    )
    replies = comments.where((F.col("kind") == "comment") & F.col("parent_id").isNotNull()).select(
        "parent_id", "link_id", F.col("author").alias("reply_author")
    )
    return (
        replies.join(parents, ["parent_id", "link_id"], "inner")
        .where(_named(F.col("parent_author")) & _named(F.col("reply_author")))
        .groupBy("parent_author", "reply_author")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def comment_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Every current post with ``community`` and ``n``, its comment rows of kind 'comment'."""
    counts = (
        comments.where(F.col("kind") == "comment")
        .groupBy("link_id")
        .agg(F.count_distinct("id").alias("n"))
    )
    return post_communities(posts).join(counts, "link_id", "left").select(
        "community", F.col("link_id").alias("id"), F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def most_commented_posts(posts: DataFrame, comments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts with the most comments in each community, ranked from 1."""
    return first_k_within(
        comment_counts(posts, comments),
        ["community"],
        [F.col("n").desc(), F.col("id")],
        k,
        "rank",
    )


def facet_counts(posts: DataFrame, facets: list[str] = DEFAULT_FACETS) -> DataFrame:
    """Posts per value of each facet ('community': lower-case forum, 'day': UTC date)."""
    values = {
        "community": F.lower("forum"),
        "day": utc_day(F.col("created_utc")).cast("string"),
    }
    unknown = [f for f in facets if f not in values]
    if unknown:
        raise ValueError(f"unknown facets {unknown}; known: {sorted(values)}")
    if not facets:
        return posts.sparkSession.createDataFrame([], "facet string, value string, n long")
    # One pass: each post yields one (facet, value) pair per facet, then one aggregation.
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("facet"), values[f].alias("value")) for f in facets])
    )
    return (
        posts.select(pairs.alias("fv"))
        .groupBy(F.col("fv.facet").alias("facet"), F.col("fv.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def keyword_facets(
    posts: DataFrame, comments: DataFrame, keywords: list[str] = FACET_KEYWORDS
) -> DataFrame:
    """Per (community, UTC day): posts and comments mentioning any keyword."""
    post_hits = (
        posts.where(mentions_any([F.col("title"), F.col("body")], keywords))
        .groupBy(F.lower("forum").alias("community"), utc_day(F.col("created_utc")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    comment_hits = (
        comments.where(
            (F.col("kind") == "comment")
            & F.col("created_utc").isNotNull()
            & mentions_any([F.col("body")], keywords)
        )
        .join(post_communities(posts).select("link_id", "community"), "link_id", "inner")
        .groupBy("community", utc_day(F.col("created_utc")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_comments"))
    )
    return post_hits.join(comment_hits, ["community", "day"], "full_outer").select(
        "community",
        "day",
        F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"),
        F.coalesce("n_comments", F.lit(0)).cast("long").alias("n_comments"),
    )


def comment_facets(comments: DataFrame, posts: DataFrame, facets: list[str] = COMMENT_FACETS) -> DataFrame:
    """Matching comments per value of each facet: 'community', 'author' and UTC 'day'.

    Comments by the moderation bot do not match. One without a value for a facet (no
    post, author or time) counts in the others only.
    """
    unknown = [f for f in facets if f not in COMMENT_FACETS]
    if unknown:
        raise ValueError(f"unknown facets {unknown}; known: {COMMENT_FACETS}")
    matching = comments.where((F.col("kind") == "comment") & author_passes(F.col("author"), DEFAULT_AUTHOR_TERMS))
    if "community" in facets:
        matching = matching.join(post_communities(posts).select("link_id", "community"), "link_id", "left")
    values = {"day": utc_day(F.col("created_utc")).cast("string"), "author": F.col("author"), "community": F.col("community")}
    pairs = F.array(*[F.struct(F.lit(f).alias("facet"), values[f].alias("value")) for f in facets])
    if not facets:
        return comments.sparkSession.createDataFrame([], "facet string, value string, n long")
    return (
        matching.select(F.inline(pairs)).where(F.col("value").isNotNull())
        .groupBy("facet", "value").agg(F.count(F.lit(1)).alias("n"))
    )


def comment_velocity(posts: DataFrame, comments: DataFrame, hours: int = 24) -> DataFrame:
    """Per community and hour after posting: posts, comments in that hour, and their ratio.

    Every community with a post has all ``hours`` rows; comments before their post or
    after the last hour are left out.
    """
    communities = post_communities(posts)
    lag = F.col("created_utc") - epoch_seconds(F.col("post_utc"))
    counted = (
        comments.where((F.col("kind") == "comment") & F.col("created_utc").isNotNull())
        .join(communities, "link_id")
        .where((lag >= 0) & (lag < 3600 * hours))
        .groupBy("community", F.floor(lag / 3600).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_comments"))
    )
    every = communities.groupBy("community").agg(F.count(F.lit(1)).alias("n_posts")).withColumn(
        "hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(hours - 1).cast("long")))
    )
    n = F.coalesce("n_comments", F.lit(0))
    return every.join(counted, ["community", "hour"], "left").select(
        "community", "hour", "n_posts", n.alias("n_comments"), (n / F.col("n_posts")).alias("per_post")
    )


def comment_lag_quantiles(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community: comments with a time, and approximate median and p90 of their lag."""
    lag = F.col("created_utc") - epoch_seconds(F.col("post_utc"))
    return (
        comments_in_communities(comments, posts)
        .where(F.col("created_utc").isNotNull())
        .withColumn("lag", lag)
        .groupBy("community")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("lag", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        )
        .select("community", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_distinct_commenters(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community: estimated distinct comment authors and the exact comment count."""
    return (
        comments_in_communities(comments, posts)
        .groupBy("community")
        .agg(
            F.approx_count_distinct("author", DISTINCT_RSD).alias("approx_authors"),
            F.count(F.lit(1)).alias("n_comments"),
        )
    )


def approx_score_quantiles(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community: scored comments and approximate quartiles of their score."""
    return (
        comments_in_communities(comments, posts)
        .where(F.col("score").isNotNull())
        .groupBy("community")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("score", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"),
        )
        .select(
            "community", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
            F.col("q")[2].alias("q75"),
        )
    )


def hot_rank_movement(captures: DataFrame) -> DataFrame:
    """Per post seen in a listing: first and latest hot rank, captures and the change."""
    return (
        captures.where(F.col("hot_rank").isNotNull())
        .groupBy("id")
        .agg(
            F.min_by("hot_rank", "seen_utc").alias("first_rank"),
            F.max_by("hot_rank", "seen_utc").alias("last_rank"),
            F.count_distinct("seen_utc").alias("n_captures"),
        )
        .withColumn("change", F.col("last_rank") - F.col("first_rank"))
    )


def late_comments(posts: DataFrame, comments: DataFrame, horizon_s: int = 3600) -> DataFrame:
    """Comments written more than ``horizon_s`` after their post, or before it."""
    lag = F.col("created_utc") - epoch_seconds(F.col("post_utc"))
    return (
        comments_in_communities(comments, posts)
        .where(F.col("created_utc").isNotNull())
        .withColumn("lag", lag)
        .where((F.col("lag") > F.lit(horizon_s)) | (F.col("lag") < F.lit(0)))
        .select(
            F.col("id").alias("comment_id"), F.col("link_id").alias("post_id"), "lag",
            (F.col("lag") < F.lit(0)).alias("early"),
        )
    )


def thread_depth_histogram(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per (community, depth): reachable comments at that depth and threads reaching it.

    Sizes tree work before it runs: deep, wide levels are where walks and transcripts
    spend their rounds.
    """
    walked = comment_depth(comments.where(F.col("kind") == "comment"))
    return (
        walked.join(post_communities(posts).select("link_id", "community"), "link_id", "inner")
        .groupBy("community", "depth")
        .agg(F.count(F.lit(1)).alias("n_comments"), F.count_distinct("link_id").alias("n_threads"))
    )


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_current_posts(spark, folder), read_unique_comments(spark, folder)


def community_daily_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return community_daily_activity(*_tables(spark, folder))


def author_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return author_activity(*_tables(spark, folder))


def bot_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return bot_share_by_community(*_tables(spark, folder))


def reply_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return reply_pairs(read_unique_comments(spark, folder))


def most_commented_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    return most_commented_posts(*_tables(spark, folder)).select("community", "id", "n", "rank")


def facet_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return facet_counts(read_current_posts(spark, folder))


def keyword_facets_job(spark: SparkSession, folder: str) -> DataFrame:
    # Copies of a comment are equal, so bodies without a keyword go before copies collapse.
    hits = read_comments(spark, folder).where(mentions_any([F.col("body")], FACET_KEYWORDS))
    return keyword_facets(read_current_posts(spark, folder), unique_comments(hits))


def comment_facets_job(spark: SparkSession, folder: str) -> DataFrame:
    posts, comments = _tables(spark, folder)
    return comment_facets(comments, posts)


def comment_velocity_job(spark: SparkSession, folder: str) -> DataFrame:
    return comment_velocity(*_tables(spark, folder))


def comment_lag_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return comment_lag_quantiles(*_tables(spark, folder))


def approx_distinct_commenters_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_commenters(*_tables(spark, folder))


def approx_score_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_score_quantiles(*_tables(spark, folder))


def thread_depth_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    return thread_depth_histogram(*_tables(spark, folder))


def late_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_comments(*_tables(spark, folder))


def hot_rank_movement_job(spark: SparkSession, folder: str) -> DataFrame:
    return hot_rank_movement(read_posts(spark, folder))


_POSTS = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_utc DESC) = 1"
_COMMENTS = "SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1"
_JOINED = f"""
SELECT c.*, lower(p.forum) AS community, p.created_utc AS post_utc
FROM ({_COMMENTS}) c JOIN ({_POSTS}) p ON c.link_id = p.id WHERE c.kind = 'comment'
"""
_WORDS = "regexp_split_to_array(lower(coalesce({}, '')), '[^\\p{{L}}\\p{{N}}]+')"
_HIT = "list_has_any(" + _WORDS + ", ['café', 'データ'])"

# Reference forms of the exact jobs above.
COMMUNITY_DAILY_ACTIVITY_SQL = f"""
WITH dp AS (
  SELECT lower(forum) AS community, CAST(to_timestamp(created_utc) AS DATE) AS day, count(*) AS n_posts
  FROM ({_POSTS}) GROUP BY ALL
), dc AS (
  SELECT community, CAST(to_timestamp(created_utc) AS DATE) AS day, count(*) AS n_comments,
         count(DISTINCT author) AS n_commenters
  FROM ({_JOINED}) WHERE created_utc IS NOT NULL GROUP BY ALL
)
SELECT community, day, coalesce(n_posts, 0), coalesce(n_comments, 0), coalesce(n_commenters, 0)
FROM dp FULL OUTER JOIN dc USING (community, day)
"""

AUTHOR_ACTIVITY_SQL = f"""
WITH ev AS (
  SELECT author, 1 AS is_post, 0 AS is_comment, lower(forum) AS community,
         CAST(trunc(created_utc) AS BIGINT) AS utc
  FROM ({_POSTS}) WHERE author IS NOT NULL AND author <> '[deleted]'
  UNION ALL
  SELECT c.author, 0, 1, lower(p.forum), c.created_utc
  FROM ({_COMMENTS}) c LEFT JOIN ({_POSTS}) p ON c.link_id = p.id
  WHERE c.kind = 'comment' AND c.author IS NOT NULL AND c.author <> '[deleted]'
)
SELECT author, sum(is_post), sum(is_comment), count(DISTINCT community), min(utc), max(utc)
FROM ev GROUP BY author
"""

BOT_SHARE_BY_COMMUNITY_SQL = f"""
SELECT community, count(*) AS n_comments, count(*) FILTER (WHERE author = 'AutoModerator') AS n_bot,
       (count(*) FILTER (WHERE author = 'AutoModerator'))::DOUBLE / count(*) AS share
FROM ({_JOINED}) GROUP BY community
"""

REPLY_PAIRS_SQL = f"""
WITH c AS ({_COMMENTS})
SELECT p.author AS parent_author, r.author AS reply_author, count(*) AS n
FROM c r JOIN c p ON r.parent_id = p.id AND r.link_id = p.link_id
WHERE r.kind = 'comment'
  AND p.author IS NOT NULL AND p.author <> '[deleted]'
  AND r.author IS NOT NULL AND r.author <> '[deleted]'
GROUP BY ALL
"""

MOST_COMMENTED_POSTS_SQL = f"""
WITH n AS (
  SELECT lower(p.forum) AS community, p.id,
         (SELECT count(DISTINCT c.id) FROM comments c WHERE c.link_id = p.id AND c.kind = 'comment') AS n
  FROM ({_POSTS}) p
)
SELECT community, id, n, row_number() OVER (PARTITION BY community ORDER BY n DESC, id) AS rank
FROM n QUALIFY rank <= 10
"""

FACET_COUNTS_SQL = f"""
SELECT 'community' AS facet, lower(forum) AS value, count(*) AS n FROM ({_POSTS}) GROUP BY ALL
UNION ALL
SELECT 'day', strftime(CAST(to_timestamp(created_utc) AS DATE), '%Y-%m-%d'), count(*) FROM ({_POSTS}) GROUP BY ALL
"""

COMMENT_FACETS_SQL = f"""
WITH c AS (
  SELECT lower(p.forum) AS community, c.author, c.created_utc
  FROM (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1) c
  LEFT JOIN ({_POSTS}) p ON p.id = c.link_id
  WHERE c.kind = 'comment' AND (c.author IS NULL OR c.author <> 'AutoModerator')
), v AS (
  SELECT 'community' AS facet, community AS value FROM c
  UNION ALL SELECT 'author', author FROM c
  UNION ALL SELECT 'day', strftime(CAST(to_timestamp(created_utc) AS DATE), '%Y-%m-%d') FROM c
)
SELECT facet, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL
"""

COMMENT_VELOCITY_SQL = f"""
WITH p AS (SELECT id, lower(forum) AS community, CAST(created_utc AS BIGINT) AS t FROM ({_POSTS})),
c AS (SELECT * FROM comments WHERE kind = 'comment' QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
n AS (
  SELECT community, (c.created_utc - t) // 3600 AS hour, count(*) AS n_comments
  FROM c JOIN p ON p.id = c.link_id WHERE c.created_utc - t BETWEEN 0 AND 86399 GROUP BY ALL
), e AS (SELECT community, count(*) AS n_posts FROM p GROUP BY ALL)
SELECT e.community, h.hour, e.n_posts, coalesce(n_comments, 0) AS n_comments, coalesce(n_comments, 0) / e.n_posts AS per_post
FROM e CROSS JOIN (SELECT unnest(range(24)) AS hour) h LEFT JOIN n ON n.community = e.community AND n.hour = h.hour
"""

KEYWORD_FACETS_SQL = f"""
WITH kp AS (
  SELECT lower(forum) AS community, CAST(to_timestamp(created_utc) AS DATE) AS day, count(*) AS n_posts
  FROM ({_POSTS}) WHERE {_HIT.format('title')} OR {_HIT.format('body')} GROUP BY ALL
), kc AS (
  SELECT community, CAST(to_timestamp(created_utc) AS DATE) AS day, count(*) AS n_comments
  FROM ({_JOINED}) WHERE created_utc IS NOT NULL AND {_HIT.format('body')} GROUP BY ALL
)
SELECT community, day, coalesce(n_posts, 0), coalesce(n_comments, 0)
FROM kp FULL OUTER JOIN kc USING (community, day)
"""

HOT_RANK_MOVEMENT_SQL = """
SELECT id, arg_min(hot_rank, seen_utc) AS first_rank, arg_max(hot_rank, seen_utc) AS last_rank,
       count(DISTINCT seen_utc) AS n_captures,
       arg_max(hot_rank, seen_utc) - arg_min(hot_rank, seen_utc) AS change
FROM posts WHERE hot_rank IS NOT NULL GROUP BY id
"""

LATE_COMMENTS_SQL = f"""
SELECT id AS comment_id, link_id AS post_id, created_utc - CAST(trunc(post_utc) AS BIGINT) AS lag,
       created_utc - CAST(trunc(post_utc) AS BIGINT) < 0 AS early
FROM ({_JOINED})
WHERE created_utc IS NOT NULL
  AND (created_utc - CAST(trunc(post_utc) AS BIGINT) > 3600 OR created_utc - CAST(trunc(post_utc) AS BIGINT) < 0)
"""

THREAD_DEPTH_HISTOGRAM_SQL = walk_sql() + f"""
SELECT lower(p.forum) AS community, t.depth, count(*) AS n_comments, count(DISTINCT t.link_id) AS n_threads
FROM t JOIN ({_POSTS}) p ON t.link_id = p.id GROUP BY ALL
"""

# Exact forms of the approximate jobs, for checking their error bounds.
EXACT_DISTINCT_COMMENTERS_SQL = f"""
SELECT community, count(DISTINCT author) AS authors, count(*) AS n_comments FROM ({_JOINED}) GROUP BY community
"""

EXACT_LAGS_SQL = f"""
SELECT community, created_utc - CAST(trunc(post_utc) AS BIGINT) AS lag
FROM ({_JOINED}) WHERE created_utc IS NOT NULL
"""

EXACT_SCORES_SQL = f"SELECT community, score FROM ({_JOINED}) WHERE score IS NOT NULL"
