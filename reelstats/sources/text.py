"""Headerless '::'-delimited text: rating files and catalogue files.

Both readers accept a path (anything ``spark.read.text`` reads) or a
DataFrame of lines, so archives and streams share the same parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import split_movie_line
from ..functions.lines import decimal_field, integer_field


def _lines(spark: SparkSession, source: str | list[str] | DataFrame, column: str) -> DataFrame:
    if isinstance(source, DataFrame):
        return source.withColumnRenamed(column, "value") if column != "value" else source
    return spark.read.text(source)


def read_ratings(spark: SparkSession, source: str | list[str] | DataFrame, column: str = "value") -> DataFrame:
    """Ratings from ``user::movie::rating::ts`` lines with the declared types
    (BIGINT, BIGINT, DOUBLE, BIGINT).

    A line with another field count or a field that is not a number fails
    the query: nothing is skipped or silently nulled.
    """
    parts = F.split(F.col("value"), "::", -1)
    fields = _lines(spark, source, column).select("value", *(F.get(parts, k).alias(f"_{k}") for k in range(4)), F.size(parts).alias("_n"))
    typed = fields.select(
        "value",
        "_n",
        *(integer_field(F.col(f"_{k}")).alias(name) for k, name in ((0, "user_id"), (1, "movie_id"), (3, "ts"))),
        decimal_field(F.col("_2")).alias("rating"),
    )
    columns = ["user_id", "movie_id", "rating", "ts"]
    good = F.col("_n") == 4
    for name in columns:
        good = good & F.col(name).isNotNull()
    # In a filter, so that the check runs whichever columns are read later.
    failure = F.raise_error(F.concat(F.lit("malformed rating line: "), F.coalesce("value", F.lit("<missing>")))).cast("boolean")
    return typed.where(F.when(good, F.lit(True)).otherwise(failure)).select(*columns)


def read_movies(spark: SparkSession, source: str | list[str] | DataFrame, column: str = "value") -> DataFrame:
    """Catalogue lines cut at their first two '::' into (movie_id_text, title,
    genres), all text, missing fields ''."""
    lines = _lines(spark, source, column)
    return lines.select(split_movie_line("value").alias("_f")).select("_f.*")


def format_rating_line(user_id: Column, movie_id: Column, rating: Column, ts: Column) -> Column:
    """``user::movie::rating::ts`` with the rating in shortest form (4, 3.5)."""
    r = F.when(rating == F.floor(rating), F.floor(rating).cast("string")).otherwise(rating.cast("string"))
    return F.concat_ws("::", user_id.cast("string"), movie_id.cast("string"), r, ts.cast("string"))
