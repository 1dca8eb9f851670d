"""Streaming scoring of rating requests against a fixed, fitted model.

A stream-static join: each micro-batch of requests looks up the model's
effect tables (broadcast when their size is proven small) and the file sink
records committed batches in its own log, so every prediction is written
exactly once, whatever the stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.effects import EffectModel
from ..sources.tables import SCORE_REQUESTS_SCHEMA
from .deliveries import file_or_folder


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of score requests from ``path``: a table of one file, or a folder where part files land."""
    reader = spark.readStream.schema(SCORE_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_or_folder(path))


def start_request_scoring(
    requests: DataFrame, model: EffectModel, depth: int, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write (request_id, prediction) for every streamed request to ``out``."""
    scored = model.predict(requests, depth).select("request_id", "prediction")
    w = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()
