"""Author influence: who drives discussion, by who answers whom across all threads.

Every author passes influence on to those they answer, in proportion to their answers
(PageRank). Authors who answer nobody pass theirs to all alike; as that adds the same to
everyone, it is left out of the iteration and made up for by scaling the result to a sum
of one. Scores start low and only grow, so the last growth bounds what is still missing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.session import materialize
from threadloom.sources.tables import read_comments, read_current_posts
from threadloom.operators.dedup import unique_comments

DAMPING = 0.85
# Names that stand for no author of their own.
NOBODY = ["[deleted]", "AutoModerator"]
# Iterations planned together, between two looks at the error.
TURNS = 4


def answers(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``giver, receiver, n``: how often one author answered another.

    A comment answers the author of its parent, or of its post if it has no parent.
    ``posts`` are current captures; ``comments`` may hold copies.
    """
    known = unique_comments(comments.select("id", "link_id", "parent_id", "kind", "author"))
    real = known.where(F.col("kind") == "comment").select("link_id", "parent_id", F.col("author").alias("giver"))
    to_post = real.where("parent_id is null").join(posts.select(F.col("id").alias("link_id"), F.col("author").alias("receiver")), "link_id")
    parents = known.select("link_id", F.col("id").alias("parent_id"), F.col("author").alias("receiver"))
    to_comment = real.where("parent_id is not null").join(parents, ["link_id", "parent_id"])
    both = to_post.select("giver", "receiver").unionByName(to_comment.select("giver", "receiver"))
    return (
        both.where(~F.col("giver").isin(NOBODY) & ~F.col("receiver").isin(NOBODY) & (F.col("giver") != F.col("receiver")))
        .groupBy("giver", "receiver")
        .agg(F.count("*").alias("n"))
    )


def influence(edges: DataFrame, damping: float = DAMPING, error: float = 1e-4) -> DataFrame:
    """``author, n_given, n_received, influence`` for everyone in ``edges`` (from :func:`answers`).

    Every influence is within the share ``error`` of the exact solution, give or take as
    much again from scaling.
    """
    edges = materialize(edges)
    sides = F.inline(F.array(
        F.struct(F.col("giver").alias("author"), F.col("n").alias("given"), F.lit(0).cast("long").alias("received")),
        F.struct(F.col("receiver").alias("author"), F.lit(0).cast("long").alias("given"), F.col("n").alias("received")),
    ))
    authors = materialize(
        edges.select(sides).groupBy("author").agg(F.sum("given").alias("n_given"), F.sum("received").alias("n_received"))
    )
    shares = materialize(
        edges.join(authors.select(F.col("author").alias("giver"), "n_given"), "giver")
        .select("giver", F.col("receiver").alias("author"), (damping * F.col("n") / F.col("n_given")).alias("share"))
    )
    scores = authors.select("author", F.lit(1.0).alias("score"))
    while True:
        for _ in range(TURNS):
            before = scores
            passed = (
                shares.join(before.withColumnRenamed("author", "giver"), "giver")
                .groupBy("author").agg(F.sum(F.col("share") * F.col("score")).alias("passed"))
            )
            scores = before.join(passed, "author", "left").select(
                "author", (1 + F.coalesce("passed", F.lit(0.0))).alias("score"), (1 + F.coalesce("passed", F.lit(0.0)) - F.col("score")).alias("grown")
            )
        stored = materialize(scores)
        scores = stored.select("author", "score")
        total, grown = stored.agg(F.sum("score"), F.max("grown")).first()
        # Growth below error/(1 + error) everywhere leaves every score within the error.
        if grown is None or grown <= error / (1 + error):
            break
    return authors.join(scores, "author").select(
        "author", "n_given", "n_received", (F.col("score") / F.lit(total)).alias("influence")
    )


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Influence of all authors who answered somebody or were answered."""
    posts = read_current_posts(spark, folder).select("id", "author")
    return influence(answers(posts, read_comments(spark, folder)))
