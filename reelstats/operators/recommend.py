"""Top recommendations for every user among the movies that the user has not rated.

All users share one order of the movies, so nobody is joined with all of them.
A user's best unrated movies follow from the ranks of the rated ones alone: a
rated movie moves every later recommendation down by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import bounded_broadcast, materialize
from .penalized import fit_penalized_effects
from .ranking import with_ranks

# Keeps movies with one or two ratings from filling every list.
PENALTY = 5.0
# Movie effects are compared to this many decimals, so that noise in the last digits doesn't decide ties.
DECIMALS = 6


def recommend_unrated(ratings: DataFrame, movies: DataFrame, top: int = 10, penalty: float = PENALTY) -> DataFrame:
    """For every user in ``ratings``, the ``top`` movies with the highest predicted rating that the user has not rated.

    Candidates are the rated movies of the catalogue ``movies``. Columns:
    user_id, position (from 1), movie_id and prediction, the mean plus the
    movie's and the user's penalized effects. Ties go to the smaller movie_id.
    Users who rated nearly everything get what is left.
    """
    model = fit_penalized_effects(ratings, ["movie_id"], [penalty])
    effects = model.effects[0].select("movie_id", F.col("effect")[0].alias("effect"))
    known, _ = bounded_broadcast(movies.select("movie_id").distinct())
    candidates = effects.join(known, "movie_id", "left_semi")
    candidates = candidates.withColumn("_worst", F.round(-F.col("effect"), DECIMALS) + F.lit(0.0))  # + 0.0 turns -0.0 into 0.0
    ranks = materialize(with_ranks(candidates, ["_worst", "movie_id"]).select("movie_id", "effect", "rank"), "movie-ranks")

    scored = materialize(effects.join(ranks.select("movie_id", "rank"), "movie_id", "left"), "movie-scores")
    scored, _ = bounded_broadcast(scored)
    rest = F.col("rating") - F.lit(model.mu).cast("double") - F.col("effect")
    users = ratings.select("user_id", "movie_id", "rating").join(scored, "movie_id").groupBy("user_id").agg(
        (F.sum(rest) / (F.count(F.lit(1)) + F.lit(penalty))).alias("user_effect"),
        F.array_sort(F.collect_set("rank")).alias("rated"),  # at most one entry per candidate
    )
    # How many unrated movies precede each rated one. The j-th recommendation comes after those that at most j precede.
    unrated_before = F.filter(F.transform("rated", lambda rank, i: rank - i), lambda n: n < top)
    users = users.select("user_id", "user_effect", unrated_before.alias("unrated_before"))
    own_ranks = F.transform(F.sequence(F.lit(0), F.lit(top - 1)), lambda j: j + F.size(F.filter("unrated_before", lambda n: n <= j)))
    places = users.select("user_id", "user_effect", F.posexplode(own_ranks).alias("place", "own_rank"))
    ranks, _ = bounded_broadcast(ranks)
    return places.join(ranks, F.col("own_rank") == F.col("rank")).select(
        "user_id",
        (F.col("place") + 1).cast("int").alias("position"),
        "movie_id",
        (F.lit(model.mu).cast("double") + F.col("effect") + F.col("user_effect")).alias("prediction"),
    )
