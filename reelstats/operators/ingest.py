"""Delivered text lines: parse, quarantine, deduplicate, and merge into the
rating log and the catalogue.

Parsing is a projection with built-in expressions (no Python per row), so
it runs in the scan's stage. Merges are aggregations and anti joins keyed
by movie or rating; nothing is sorted globally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import catalogue_id, movie_line_reason, parse_rating_line, split_movie_line

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
PARSED_RATING_LINE_COLUMNS = ["source", "line_no", "user_id", "movie_id", "rating", "ts", "arrived_at"]
QUARANTINE_COLUMNS = ["source", "line_no", "line", "reason"]


def parse_rating_lines(lines: DataFrame, check_arrival: bool = True) -> DataFrame:
    """Every delivered line with its parsed fields and ``reason`` (null when it passes)."""
    parsed = parse_rating_line("line", "arrived_at" if check_arrival else None)
    return lines.select("source", "line_no", "line", "arrived_at", parsed.alias("_p")).select(
        "source", "line_no", "line", "arrived_at", "_p.*"
    )


def ingest_rating_lines(lines: DataFrame, check_arrival: bool = True) -> DataFrame:
    """Typed ratings of the lines that pass the parse rule, with their delivery keys."""
    return parse_rating_lines(lines, check_arrival).filter(F.col("reason").isNull()).select(*PARSED_RATING_LINE_COLUMNS)


def quarantined_rating_lines(lines: DataFrame, check_arrival: bool = True) -> DataFrame:
    """Lines that fail, each with the first check it breaks; the text is kept unchanged."""
    return parse_rating_lines(lines, check_arrival).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def dedupe_deliveries(parsed: DataFrame) -> DataFrame:
    """One row per distinct rating event (user, movie, rating, time) with its
    first arrival and the number of passing lines that carried it.

    A grouped aggregate: a redelivered event costs one partial-aggregate
    entry per task, however often it was sent.
    """
    return parsed.groupBy(*RATING_COLUMNS).agg(
        F.min("arrived_at").alias("first_arrived_at"), F.count(F.lit(1)).alias("n_copies")
    )


def movie_line_fields(lines: DataFrame) -> DataFrame:
    """Each catalogue line cut into its three text fields (no typing, no trimming)."""
    return lines.select("source", "line_no", split_movie_line("line").alias("_f")).select("source", "line_no", "_f.*")


def cast_movie_fields(fields: DataFrame) -> DataFrame:
    """Type the id field: a sign and digits become a 64-bit integer, anything else null."""
    return fields.select("source", "line_no", catalogue_id("movie_id_text").alias("movie_id"), "title", "genres")


def ingest_movie_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines that parse: (source, line_no, movie_id, title, genres, arrived_at)."""
    f = split_movie_line("line")
    mid = catalogue_id(f.getField("movie_id_text"))
    return lines.filter(movie_line_reason("line").isNull()).select(
        "source", "line_no", mid.alias("movie_id"), f.getField("title").alias("title"), f.getField("genres").alias("genres"), "arrived_at"
    )


def quarantined_movie_lines(lines: DataFrame) -> DataFrame:
    """Catalogue lines that cannot enter the catalogue, with 'blank' or 'bad_id'."""
    return lines.select("source", "line_no", "line", movie_line_reason("line").alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def latest_movie_lines(parsed: DataFrame) -> DataFrame:
    """Per movie id, the parsed line that arrived last (ties: greater source,
    then greater line number), as one max over a struct, partly
    aggregated before the shuffle."""
    latest = parsed.groupBy("movie_id").agg(
        F.max(F.struct("arrived_at", "source", "line_no", "title", "genres")).alias("_l")
    )
    return latest.select("movie_id", "_l.title", "_l.genres", "_l.arrived_at", "_l.source", "_l.line_no")


def merge_catalogue(movies: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert: the latest line of each delivered id replaces all catalogue rows
    of that id; every other catalogue row stays as it is (repeats and nulls
    included). ``is_update`` marks rows that came from a line.

    Merging the output again with the same lines gives the same output.
    """
    latest = latest_movie_lines(parsed)
    ids = latest.select(F.col("movie_id").alias("_mid"))
    kept = movies.join(ids, movies["movie_id"] == ids["_mid"], "left_anti")
    return kept.select("movie_id", "title", "genres", F.lit(False).alias("is_update")).unionByName(
        latest.select("movie_id", "title", "genres", F.lit(True).alias("is_update"))
    )


def as_ratings(parsed: DataFrame) -> DataFrame:
    """Parsed delivery rows in the rating-log layout."""
    return parsed.select(*RATING_COLUMNS)
