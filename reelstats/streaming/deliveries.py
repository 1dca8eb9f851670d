"""Streaming ingestion of delivered rating lines.

Sources are folders where delivery files land (Parquet with the delivery
line schema); each new file is read once, and the checkpoint records which
files each micro-batch held. Sinks are exactly once through restarts:

* row sinks write each micro-batch into its own ``batch_id`` partition with
  dynamic partition overwrite, so a batch replayed after a failure replaces
  what it wrote before instead of adding it again;
* running aggregates keep their state in the checkpoint and rewrite a small
  result table in complete mode, so a replay rewrites the same table.

Aggregates have no watermark on purpose: a rating that arrives 700 days
late must still update its week, and the state is one row per week or per
movie, which stays small however many ratings flow through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import nearest_week
from ..operators import ingest
from ..sources.tables import DELIVERY_LINES_SCHEMA


def file_or_folder(path: str) -> str:
    """``path`` as a pattern that matches it alone; without one, a stream takes no single file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered lines from ``path``: a table of one file, or a folder where part files land."""
    reader = spark.readStream.schema(DELIVERY_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_or_folder(path))


def _batch_writer(targets: dict[str, callable]):
    def write(batch: DataFrame, batch_id: int) -> None:
        for path, select in targets.items():
            (
                select(batch)
                .withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )

    return write


def start_rating_ingest(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse streamed rating lines into ``out/parsed`` and ``out/quarantine``, exactly once."""
    parsed = ingest.parse_rating_lines(lines)
    targets = {
        f"{out}/parsed": lambda b: b.filter(F.col("reason").isNull()).select(*ingest.PARSED_RATING_LINE_COLUMNS),
        f"{out}/quarantine": lambda b: b.filter(F.col("reason").isNotNull()).select(*ingest.QUARANTINE_COLUMNS),
    }
    w = parsed.writeStream.foreachBatch(_batch_writer(targets)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _complete_table_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _passing(lines: DataFrame) -> DataFrame:
    return ingest.ingest_rating_lines(lines)


def start_weekly_stats(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-week rating counts and means in ``out`` as lines stream in.

    The week is the Sunday 00:00 UTC nearest to the rating time; late rows
    update their week whenever they arrive.
    """
    stats = (
        _passing(lines)
        .groupBy(nearest_week("ts").alias("week"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("_sum"))
        .select("week", "n_ratings", (F.col("_sum") / F.col("n_ratings")).alias("mean_rating"))
    )
    w = stats.writeStream.outputMode("complete").foreachBatch(_complete_table_writer(out)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_movie_running_means(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each movie's running rating count, mean and latest arrival in ``out``."""
    stats = (
        _passing(lines)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("_sum"), F.max("arrived_at").alias("last_arrived_at"))
        .select("movie_id", "n_ratings", (F.col("_sum") / F.col("n_ratings")).alias("mean_rating"), "last_arrived_at")
    )
    w = stats.writeStream.outputMode("complete").foreachBatch(_complete_table_writer(out)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()

