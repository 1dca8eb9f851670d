"""Parsing of delivered text lines, quarantine reasons, deduplication of
redelivered ratings, catalogue upserts and the strict text readers.

All lines here are made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from reelstats.operators import ingest
from reelstats.sources.text import format_rating_line, read_movies, read_ratings

LINES = "source string, line_no long, line string, arrived_at timestamp"
ARRIVED = dt.datetime(2009, 2, 1)


def _lines(spark, texts, source="d1"):
    return spark.createDataFrame([(source, i + 1, t, ARRIVED) for i, t in enumerate(texts)], LINES)


def test_rating_line_rules(spark):
    texts = [
        "1::10::4.5::1230000000",  # ok
        " 2::10::3::1230000000\r",  # surrounding space and carriage return are trimmed
        "",
        "   ",
        "1::10::4.5",
        "1::10::4.5::1230000000::9",
        "1::10::4,5::1230000000",
        "user_id::movie_id::rating::timestamp",
        "NULL",
        "﻿3::10::4::1230000000",  # a byte-order mark is not a digit
        "1::10::5.5::1230000000",
        "1::10::0::1230000000",
        "1::1a0::4::1230000000",
        "1::10::4::1233446400000",  # milliseconds: after the arrival time
        "1::10::3.3::1230000000",
        "-4::10::2::1230000000",
    ]
    parsed = {r["line_no"]: r for r in ingest.parse_rating_lines(_lines(spark, texts)).collect()}
    reasons = {n: r["reason"] for n, r in parsed.items()}
    assert reasons == {
        1: None,
        2: None,
        3: "blank",
        4: "blank",
        5: "field_count",
        6: "field_count",
        7: "bad_number",
        8: "bad_number",
        9: "field_count",
        10: "bad_number",
        11: "rating_domain",
        12: "rating_domain",
        13: "bad_number",
        14: "future_ts",
        15: "rating_domain",
        16: None,
    }
    assert (parsed[2]["user_id"], parsed[2]["rating"], parsed[2]["ts"]) == (2, 3.0, 1230000000)
    assert parsed[16]["user_id"] == -4
    assert parsed[11]["rating"] is None  # failing lines carry no typed values
    q = ingest.quarantined_rating_lines(_lines(spark, texts))
    assert q.columns == ingest.QUARANTINE_COLUMNS
    assert q.filter("line_no = 2").count() == 0 and q.count() == 13
    assert q.filter("line_no = 10").first()["line"] == texts[9]


def test_dedupe_keeps_first_arrival_and_counts_copies(spark):
    rows = [
        ("d1", 1, "1::10::4::100", dt.datetime(2009, 1, 5)),
        ("redo", 1, "1::10::4::100", dt.datetime(2009, 1, 9)),
        ("d1", 2, "1::10::4.5::100", dt.datetime(2009, 1, 6)),
        ("d2", 1, "2::10::4::100", dt.datetime(2009, 1, 1)),
    ]
    parsed = ingest.ingest_rating_lines(spark.createDataFrame(rows, LINES))
    got = rows_of(ingest.dedupe_deliveries(parsed), "user_id", "rating", "first_arrived_at", "n_copies")
    assert got == [
        (1, 4.0, dt.datetime(2009, 1, 5), 2),
        (1, 4.5, dt.datetime(2009, 1, 6), 1),
        (2, 4.0, dt.datetime(2009, 1, 1), 1),
    ]


def test_movie_lines_split_at_the_first_two_delimiters(spark):
    texts = ["2::A::B::C", "3::Only", '1::"Quoted" Title (1990)::X', "", "x7::T::G", "+8::T::(no genres listed)", " 9::T::G"]
    fields = rows_of(ingest.movie_line_fields(_lines(spark, texts)), "line_no", "movie_id_text", "title", "genres")
    assert fields == [
        (1, "2", "A", "B::C"),
        (2, "3", "Only", ""),
        (3, "1", '"Quoted" Title (1990)', "X"),
        (4, "", "", ""),
        (5, "x7", "T", "G"),
        (6, "+8", "T", "(no genres listed)"),
        (7, " 9", "T", "G"),
    ]
    typed = {r["line_no"]: r["movie_id"] for r in ingest.cast_movie_fields(ingest.movie_line_fields(_lines(spark, texts))).collect()}
    assert typed == {1: 2, 2: 3, 3: 1, 4: None, 5: None, 6: 8, 7: None}
    reasons = {r["line_no"]: r["reason"] for r in ingest.quarantined_movie_lines(_lines(spark, texts)).collect()}
    assert reasons == {4: "blank", 5: "bad_id", 7: "bad_id"}


def test_catalogue_upsert_replaces_every_row_of_a_delivered_id(spark):
    movies = spark.createDataFrame(
        [(1, "Old (1990)", "A"), (1, "Old copy (1990)", "A"), (2, "Keep (1991)", None), (2, "Keep (1991)", None)],
        "movie_id long, title string, genres string",
    )
    lines = spark.createDataFrame(
        [
            ("d1", 1, "1::New (1990)::A|B", dt.datetime(2009, 1, 2)),
            ("d2", 1, "1::Newer (1990)::B", dt.datetime(2009, 1, 3)),
            ("d2", 2, "5::Fresh (2008)::C", dt.datetime(2009, 1, 3)),
        ],
        LINES,
    )
    parsed = ingest.ingest_movie_lines(lines)
    merged = ingest.merge_catalogue(movies, parsed)
    want = [
        (1, "Newer (1990)", "B", True),
        (2, "Keep (1991)", None, False),
        (2, "Keep (1991)", None, False),
        (5, "Fresh (2008)", "C", True),
    ]
    assert rows_of(merged) == want
    again = ingest.merge_catalogue(merged.select("movie_id", "title", "genres"), parsed)
    assert rows_of(again) == want


def test_read_ratings_is_strict(spark):
    ok = spark.createDataFrame([("1::10::4::100",), ("2::20::3.5::200",)], "value string")
    assert rows_of(read_ratings(spark, ok)) == [(1, 10, 4.0, 100), (2, 20, 3.5, 200)]
    for bad in ["1::10::4", "1::x::4::100"]:
        with pytest.raises(Exception):
            read_ratings(spark, spark.createDataFrame([(bad,)], "value string")).collect()


def test_text_round_trip(spark, tmp_path):
    rows = [(1, 10, 4.0, 100), (2, 20, 3.5, -200), (3, 30, 0.5, 0)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    path = str(tmp_path / "ratings_txt")
    df.select(format_rating_line(F.col("user_id"), F.col("movie_id"), F.col("rating"), F.col("ts")).alias("v")).write.text(path)
    assert rows_of(read_ratings(spark, path)) == rows
    mpath = str(tmp_path / "movies_txt")
    spark.createDataFrame([("7::A::B::C",), ("8::Only",)], "v string").write.text(mpath)
    assert rows_of(read_movies(spark, mpath)) == [("7", "A", "B::C"), ("8", "Only", "")]
