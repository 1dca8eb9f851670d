"""What each single genre adds to a rating with the other genres held constant.

A linear regression with one column per genre, without ever building its
matrix of ratings. Ratings with the same genre list have the same prediction,
so the normal equations follow from each list's number and sum of ratings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import genre_names
from ..session import materialize

# The equations have one row and one column per genre and are solved on the driver: 4,000 genres take 128 MB a matrix.
MAX_GENRES = 4_000
EFFECTS = "genre string, effect double, n_ratings long"


def smallest_solution(carriers: np.ndarray, together: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The smallest ``x`` with ``together @ x = totals``.

    Genres that can't be told apart leave ``together`` without an inverse. Which
    ones is read from ``carriers``, the same table counted over genre lists; its
    numbers are small, so genres with few ratings don't look like rounding errors.
    """
    strengths, directions = np.linalg.eigh(carriers)
    seen = directions[:, strengths > 1e-9 * max(1.0, strengths.max(initial=0))]
    return seen @ np.linalg.solve(seen.T @ together @ seen, seen.T @ totals)


def single_genre_effects(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """The joint least-squares effect of every genre name: (genre, effect, n_ratings).

    A rating's prediction is the mean plus the effects of all names in its
    movie's list. Of several solutions, the one with the smallest squares is
    returned: genres that always occur together share their effect evenly.
    Repeated ratings and repeated catalogue rows count; a name repeated within
    one list doesn't. Ratings without a catalogue row, or with null genres, are
    left out. No such rating gives no rows; over ``MAX_GENRES`` names raise an error.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    lists = movies.where("genres IS NOT NULL").select("movie_id", F.array_sort(genre_names("genres")).alias("names"))
    per_list = per_movie.join(lists, "movie_id").groupBy("names").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    per_list = materialize(per_list, "genre-lists")
    spark = ratings.sparkSession
    whole = per_list.agg(F.sum("total") / F.sum("n")).first()[0]
    if whole is None:
        return spark.createDataFrame([], EFFECTS)
    per_name = per_list.select(F.explode("names").alias("genre"), "n", "total").groupBy("genre").agg(
        F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.lit(whole)).alias("total")
    )
    found = per_name.limit(MAX_GENRES + 1).collect()
    if len(found) > MAX_GENRES:
        raise ValueError(f"more than {MAX_GENRES} genre names")
    place = {row["genre"]: k for k, row in enumerate(found)}
    pairs = per_list.select("n", "names", F.explode("names").alias("a")).select("n", "a", F.explode("names").alias("b"))
    carriers, together = np.zeros((2, len(place), len(place)))
    for row in pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("lists"), F.sum("n").alias("n")).toLocalIterator():
        at = place[row["a"]], place[row["b"]]
        carriers[at], together[at] = row["lists"], row["n"]
    effects = smallest_solution(carriers, together, np.array([row["total"] for row in found]))
    return spark.createDataFrame([(row["genre"], float(x), row["n"]) for row, x in zip(found, effects)], EFFECTS)
