"""Served predictions and recommendations compared with the ratings that users gave afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_ratings(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """``requests`` with the rating that their user gave their movie next: ``rating`` and ``rated_ts``.

    That is the first one not before the request's ts, the highest if several
    share its time; both are null without one. ``requests`` needs user_id,
    movie_id and ts.
    """
    own = requests.columns
    answers = ratings.groupBy("user_id", "movie_id", "ts").agg(F.max("rating").alias("rating")).where("movie_id IS NOT NULL")
    answers = answers.withColumn("_answer", F.struct("ts", "rating")).drop("rating")
    both = requests.withColumn("_asked", F.lit(True)).unionByName(answers, allowMissingColumns=True)
    # From the latest row back: the last answer met before a request is the first one after it in time.
    later = Window.partitionBy("user_id", "movie_id").orderBy(F.col("ts").desc(), F.col("_asked").asc_nulls_first())
    found = both.withColumn("_next", F.last("_answer", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where("_asked").select(*own, F.col("_next.rating").alias("rating"), F.col("_next.ts").alias("rated_ts"))


def backtest_recommendations(recommended: DataFrame, ratings: DataFrame) -> DataFrame:
    """How often each position's recommendations were rated afterwards, and how well.

    Of several ratings that a user gave a movie, the latest counts, and of
    those at one time the highest. Columns: position, n_recommended, n_rated,
    mean_rating and mean_prediction, both over the rated ones.
    """
    last = ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "rating"))["rating"].alias("rating"))
    found = recommended.join(last, ["user_id", "movie_id"], "left")
    return found.groupBy("position").agg(
        F.count(F.lit(1)).alias("n_recommended"),
        F.count("rating").alias("n_rated"),
        F.avg("rating").alias("mean_rating"),
        F.avg(F.when(F.col("rating").isNotNull(), F.col("prediction"))).alias("mean_prediction"),
    )
