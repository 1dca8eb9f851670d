"""Streaming upsert of catalogue deliveries onto the movie catalogue.

The state is the latest parsed line per movie id (a max over a struct of
arrival, source and line number), so an older line that arrives late never
overrides a newer one, and the result does not depend on batch boundaries.
Each micro-batch rewrites the merged catalogue from the base catalogue and
that state; unparsable lines go to a quarantine sink, each exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import ingest


def start_catalogue_upsert(
    lines: DataFrame, movies: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the upsert (result in ``out/catalogue``) and the quarantine
    (``out/quarantine``); returns both queries."""
    latest = ingest.latest_movie_lines(ingest.ingest_movie_lines(lines))

    def merge(batch: DataFrame, batch_id: int) -> None:
        ingest.merge_catalogue(movies, batch.select("movie_id", "title", "genres", "arrived_at", "source", "line_no")).write.mode(
            "overwrite"
        ).parquet(f"{out}/catalogue")

    # merge_catalogue takes the latest line per id again; over this state it
    # is the identity, so the batch holds exactly the rows to apply.
    upsert = latest.writeStream.outputMode("complete").foreachBatch(merge).option("checkpointLocation", f"{checkpoint}/upsert")
    quarantine = (
        ingest.quarantined_movie_lines(lines)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .option("path", f"{out}/quarantine")
    )
    if available_now:
        upsert, quarantine = upsert.trigger(availableNow=True), quarantine.trigger(availableNow=True)
    else:
        upsert, quarantine = upsert.trigger(processingTime="30 seconds"), quarantine.trigger(processingTime="30 seconds")
    return upsert.start(), quarantine.start()
