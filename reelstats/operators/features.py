"""The analysis table: valid ratings joined to the catalogue, with time and
release-year features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import epoch_to_timestamp, is_half_step, nearest_week, release_year
from ..session import DEFAULT_BROADCAST_ROWS, bounded_broadcast

FEATURED_COLUMNS = [
    "user_id",
    "movie_id",
    "rating",
    "ts",
    "title",
    "genres",
    "rating_datetime",
    "week_of_rating",
    "year_of_release",
]

# The five factors of the additive model, in fitting order.
MODEL_FACTORS = ["movie_id", "user_id", "week_of_rating", "year_of_release", "genres"]


def is_valid_rating() -> F.Column:
    """A rating row that can enter the analysis: movie and time present, and a
    half-star rating from 0.5 to 5.0."""
    return F.col("movie_id").isNotNull() & F.col("ts").isNotNull() & is_half_step("rating")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows that pass ``is_valid_rating``; repeated rows all stay."""
    return ratings.filter(is_valid_rating())


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: user_id, movie_id, rating, ts and n_ratings.

    The latest rating counts, of several at one time the highest. ``n_ratings``
    says how often the user rated the movie, exact copies of a row counting once.
    """
    last = F.max(F.struct("ts", "rating")).alias("last")
    found = valid_ratings(ratings).groupBy("user_id", "movie_id").agg(last, F.count_distinct("rating", "ts").alias("n_ratings"))
    return found.select("user_id", "movie_id", "last.rating", "last.ts", "n_ratings")


def rejection_counts(ratings: DataFrame) -> DataFrame:
    """How many rating rows are left out of the analysis, and why (one pass).

    A row counts once, under the first reason that applies.
    """
    reason = (
        F.when(F.col("movie_id").isNull(), F.lit("null_movie_id"))
        .when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~is_half_step("rating"), F.lit("rating_off_domain"))
    )
    return (
        ratings.select(reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def catalogue_side(movies: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The catalogue columns a rating join needs, broadcast when its size is proven small.

    The release year is read here, once per movie and not once per rating.
    """
    side = movies.select("movie_id", "title", "genres", release_year("title").alias("year_of_release"))
    side, _ = bounded_broadcast(side, max_rows)
    return side


def enrich_ratings(ratings: DataFrame, movies: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join of every rating row to the catalogue on ``movie_id``.

    Null matches null; a rating that matches k catalogue rows gives k rows,
    and one matching none keeps null title and genres.
    """
    return _with_catalogue(ratings, movies, max_rows).select(*ratings.columns, "title", "genres")


def _with_catalogue(ratings: DataFrame, movies: DataFrame, max_rows: int, null_ids: bool = True) -> DataFrame:
    """Rows joined to the catalogue. Without ``null_ids`` no row has a null movie_id, and the join is faster."""
    side = catalogue_side(movies, max_rows).withColumnRenamed("movie_id", "_mid")
    same = ratings["movie_id"].eqNullSafe(side["_mid"]) if null_ids else ratings["movie_id"] == side["_mid"]
    return ratings.join(side, same, "left")


def add_features(enriched: DataFrame) -> DataFrame:
    """Add ``rating_datetime``, ``week_of_rating`` and ``year_of_release``.

    Each depends on one row only, so adding them before a split leaks nothing.
    A release year that the rows already have is kept.
    """
    year = F.col("year_of_release") if "year_of_release" in enriched.columns else release_year("title")
    return enriched.select(
        "user_id",
        "movie_id",
        "rating",
        "ts",
        "title",
        "genres",
        epoch_to_timestamp("ts").alias("rating_datetime"),
        nearest_week("ts").alias("week_of_rating"),
        year.alias("year_of_release"),
    )


def featured_ratings(ratings: DataFrame, movies: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Valid ratings with title, genres, rating time, rounded week and release year.

    The catalogue is broadcast when small, so validation, the join and the
    features run in one stage with no shuffle of rating rows.
    """
    return add_features(_with_catalogue(valid_ratings(ratings), movies, max_rows, null_ids=False))


def request_features(requests: DataFrame, movies: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Score requests with the model's factor columns, built as for rating rows."""
    return _with_catalogue(requests, movies, max_rows).select(
        *requests.columns, "title", "genres", nearest_week("ts").alias("week_of_rating"), "year_of_release"
    )
