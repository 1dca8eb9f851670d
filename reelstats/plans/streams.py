"""Streaming jobs, each a function of (session, tables folder).

Each job streams a table's files from the folder with an available-now
trigger (everything present, then stop), writes through its checkpoint, and
returns what its sink holds. Run again with the same checkpoint, a job finds
nothing new and leaves its sink as it was: stops and restarts neither lose
nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import effects as fx
from ..operators import features, ingest
from ..session import job_folder, write_table
from ..sources.tables import read_table
from ..streaming.catalogue import start_catalogue_upsert
from ..streaming.deliveries import line_stream, start_movie_running_means, start_rating_ingest, start_weekly_stats
from ..streaming.scoring import request_stream, start_request_scoring

PARSED_SCHEMA = "source string, line_no bigint, user_id bigint, movie_id bigint, rating double, ts bigint, arrived_at timestamp, batch_id bigint"
QUARANTINE_SCHEMA = "source string, line_no bigint, line string, reason string, batch_id bigint"


def stream_rating_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Stream delivered rating lines into a parsed table and a quarantine, exactly once."""
    out = job_folder(spark, "stream_rating_lines", tables)
    q = start_rating_ingest(line_stream(spark, f"{tables}/rating_lines.parquet"), f"{out}/sink", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(PARSED_SCHEMA).parquet(f"{out}/sink/parsed").select(*ingest.PARSED_RATING_LINE_COLUMNS)


def stream_weekly_rating_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per-week counts and means kept current from the delivered rating stream."""
    out = job_folder(spark, "stream_weekly_rating_stats", tables)
    q = start_weekly_stats(line_stream(spark, f"{tables}/rating_lines.parquet"), f"{out}/weekly", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.schema("week timestamp, n_ratings bigint, mean_rating double").parquet(f"{out}/weekly")


def stream_movie_running_means(spark: SparkSession, tables: str) -> DataFrame:
    """Per-movie running counts and means kept current from the delivered rating stream."""
    out = job_folder(spark, "stream_movie_running_means", tables)
    q = start_movie_running_means(line_stream(spark, f"{tables}/rating_lines.parquet"), f"{out}/means", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.schema("movie_id bigint, n_ratings bigint, mean_rating double, last_arrived_at timestamp").parquet(
        f"{out}/means"
    )


def stream_movie_catalogue_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue deliveries applied to the catalogue as they stream in."""
    out = job_folder(spark, "stream_movie_catalogue_upsert", tables)
    movies = read_table(spark, tables, "movies")
    upsert, quarantine = start_catalogue_upsert(
        line_stream(spark, f"{tables}/movie_lines.parquet"), movies, f"{out}/sink", f"{out}/checkpoint"
    )
    upsert.awaitTermination()
    quarantine.awaitTermination()
    return spark.read.schema("movie_id bigint, title string, genres string, is_update boolean").parquet(f"{out}/sink/catalogue")


def stream_score_requests(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Score requests as a stream against a movie-and-user model.

    ``model`` is the folder of a stored model; without it, one is fitted on the rating log.
    """
    out = job_folder(spark, "stream_score_requests", tables)
    if model:
        fitted = fx.load_model(spark, model)
    else:
        rows = features.featured_ratings(read_table(spark, tables, "ratings"), read_table(spark, tables, "movies"))
        fitted = fx.fit_effects(write_table(rows, f"{out}/featured"), features.MODEL_FACTORS[:2])
    q = start_request_scoring(
        request_stream(spark, f"{tables}/score_requests.parquet"), fitted, 2, f"{out}/predictions", f"{out}/checkpoint"
    )
    q.awaitTermination()
    return spark.read.schema("request_id bigint, prediction double").parquet(f"{out}/predictions")
