"""Forecasting thread sizes: a post's comments in its first week, one hour after posting.

The forecast is a weighted linear regression on what is known by then: comments of the
first hour and of its second half, and what the latest capture reports. Its
coefficients come from posts whose week is over. Large threads vary more, so they weigh
less; otherwise the few largest would decide everything.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.operators.dedup import unique_comments
from threadloom.sources.tables import read_comments, read_posts

KNOWN_AFTER_S = 3600
WEEK_S = 604_800
# Training posts were created before the first moment, forecast ones from the second on;
# a week lies between them, so that no training target reaches into the forecast's time.
TRAIN_BEFORE = 1_616_630_400
FORECAST_FROM = 1_617_235_200
FEATURES = ["early", "recent", "reported", "is_reported"]


def thread_features(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post: id, created_utc, ``actual`` comments in its first week, and the features.

    ``posts`` are all captures. Comments collapse to one row per post before the join.
    """
    known = F.col("seen_utc") <= F.col("created_utc") + KNOWN_AFTER_S
    per_post = posts.groupBy("id").agg(
        F.min("created_utc").alias("created_utc"), F.max_by("num_comments", F.when(known, F.col("seen_utc"))).alias("reported")
    )
    times = unique_comments(
        comments.where((F.col("kind") == "comment") & F.col("created_utc").isNotNull()).select("id", "link_id", "created_utc")
    ).select(F.col("link_id").alias("id"), F.col("created_utc").alias("at"))
    after = F.col("at") - F.col("created_utc")
    counts = times.join(per_post, "id").groupBy("id").agg(
        F.count_if(after.between(0, WEEK_S)).alias("actual"),
        F.count_if(after <= KNOWN_AFTER_S).alias("early"),
        F.count_if(after.between(KNOWN_AFTER_S // 2, KNOWN_AFTER_S)).alias("recent"),
    )
    return (
        per_post.join(counts, "id", "left")
        .withColumn("is_reported", F.col("reported").isNotNull().cast("double"))
        .fillna(0, ["actual", "early", "recent", "reported"])
    )


def forecast(threads: DataFrame, train_before: int = TRAIN_BEFORE, forecast_from: int = FORECAST_FROM) -> DataFrame:
    """``id, actual, predicted`` for posts created from ``forecast_from`` on.

    Without a training post every prediction is 0.
    """
    ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(threads)
    train = ready.where(F.col("created_utc") < train_before).withColumn("weight", 1 / (1 + F.col("early")))
    wanted = ready.where(F.col("created_utc") >= forecast_from)
    if train.isEmpty():
        return wanted.select("id", "actual", F.lit(0.0).alias("predicted"))
    model = LinearRegression(labelCol="actual", weightCol="weight", solver="normal", regParam=1e-6).fit(train)
    return model.transform(wanted).select("id", "actual", F.greatest(F.lit(0.0), "prediction").alias("predicted"))


def forecast_thread_size(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the first week of every recent post."""
    posts = read_posts(spark, folder).select("id", "created_utc", "seen_utc", "num_comments")
    return forecast(thread_features(posts, read_comments(spark, folder)))
