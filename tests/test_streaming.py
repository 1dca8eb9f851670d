"""Streaming jobs across restarts: each delivery file is processed once, a
rerun with nothing new changes nothing, late ratings update their old week,
and the catalogue upsert ends where the batch merge does.

The delivery lines are made up for the tests, the broken ones on purpose.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from conftest import rows_of
from reelstats.functions import day_label
from reelstats.operators import ingest
from reelstats.sources.tables import DELIVERY_LINES_SCHEMA
from reelstats.streaming.catalogue import start_catalogue_upsert
from reelstats.streaming.deliveries import line_stream, start_rating_ingest, start_weekly_stats

WEEK = 604_800
T0 = 1_230_000_000


def _drop(spark, folder, name, rows):
    """Land one delivery as a single Parquet file, as deliveries arrive."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "source": pa.array([r[0] for r in rows], pa.string()),
            "line_no": pa.array([r[1] for r in rows], pa.int64()),
            "line": pa.array([r[2] for r in rows], pa.string()),
            "arrived_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, f"{folder}/{name}.parquet")


def _lines(source, texts, arrived):
    return [(source, i + 1, t, arrived) for i, t in enumerate(texts)]


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_rating_ingest_is_exactly_once_through_restarts(spark, tmp_path):
    land, out, chk = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "chk")
    arrived = dt.datetime(2009, 2, 1)
    first = _lines("d1", [f"1::10::4::{T0}", "bad line", f"2::10::3.5::{T0 + 5}"], arrived)
    _drop(spark, land, "d1", first)
    _run(start_rating_ingest(line_stream(spark, land), out, chk))
    assert spark.read.parquet(f"{out}/parsed").count() == 2
    second = _lines("d2", [f"3::20::5::{T0 + 9}", f"1::10::4::{T0}"], arrived)
    _drop(spark, land, "d2", second)
    _run(start_rating_ingest(line_stream(spark, land), out, chk))
    _run(start_rating_ingest(line_stream(spark, land), out, chk))
    parsed = spark.read.parquet(f"{out}/parsed").select(*ingest.PARSED_RATING_LINE_COLUMNS)
    batch = ingest.ingest_rating_lines(spark.createDataFrame(first + second, DELIVERY_LINES_SCHEMA))
    assert rows_of(parsed) == rows_of(batch)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert rows_of(quarantine, "source", "line_no", "reason") == [("d1", 2, "field_count")]


def test_weekly_stats_take_late_rows_into_old_weeks(spark, tmp_path):
    land, out, chk = str(tmp_path / "land"), str(tmp_path / "weekly"), str(tmp_path / "chk")
    _drop(spark, land, "d1", _lines("d1", [f"1::10::4::{T0}", f"2::10::2::{T0 + 3 * WEEK}"], dt.datetime(2009, 2, 1)))
    _run(start_weekly_stats(line_stream(spark, land), out, chk))
    # A rating of the first week arriving two years after its time.
    _drop(spark, land, "d2", _lines("d2", [f"5::11::1::{T0 + 60}"], dt.datetime(2011, 1, 1)))
    _run(start_weekly_stats(line_stream(spark, land), out, chk))
    got = {r["w"]: (r["n_ratings"], r["mean_rating"]) for r in spark.read.parquet(out).select(day_label("week").alias("w"), "n_ratings", "mean_rating").collect()}
    assert got == {"2008-12-21": (2, 2.5), "2009-01-11": (1, 2.0)}


def test_streamed_catalogue_upsert_equals_the_batch_merge(spark, tmp_path):
    land, out, chk = str(tmp_path / "land"), str(tmp_path / "cat"), str(tmp_path / "chk")
    movies = spark.createDataFrame([(1, "Old (1990)", "A"), (2, "Keep (1991)", "B")], "movie_id long, title string, genres string")
    newer = _lines("d2", ["1::Newer (1990)::A|B", "x9::Bad::C"], dt.datetime(2009, 1, 9))
    older = _lines("d1", ["1::Older (1990)::A", "3::Fresh (2008)::C"], dt.datetime(2009, 1, 2))
    # The newer delivery is streamed first; the older one arriving later must not win.
    _drop(spark, land, "d2", newer)
    for q in start_catalogue_upsert(line_stream(spark, land), movies, out, chk):
        _run(q)
    _drop(spark, land, "d1", older)
    for q in start_catalogue_upsert(line_stream(spark, land), movies, out, chk):
        _run(q)
    streamed = spark.read.parquet(f"{out}/catalogue")
    lines = spark.createDataFrame(newer + older, DELIVERY_LINES_SCHEMA)
    batch = ingest.merge_catalogue(movies, ingest.ingest_movie_lines(lines))
    assert rows_of(streamed) == rows_of(batch)
    assert rows_of(streamed.filter(F.col("movie_id") == 1), "title") == [("Newer (1990)",)]
    assert rows_of(spark.read.parquet(f"{out}/quarantine"), "line_no", "reason") == [(2, "bad_id")]
