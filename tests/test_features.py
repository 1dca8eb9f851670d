"""Row features: rating instants, rounded weeks, release years, validity and
the featured table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelstats.functions import day_label, epoch_to_timestamp, nearest_week, nearest_week_seconds, release_year
from reelstats.operators.features import FEATURED_COLUMNS, catalogue_side, featured_ratings, rejection_counts, valid_ratings


def _weeks(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "ts long")
    rows = df.select("ts", day_label(nearest_week("ts")).alias("d"), nearest_week_seconds("ts").alias("w")).collect()
    return {r["ts"]: (r["d"], r["w"]) for r in rows}


def test_nearest_week_rounds_to_sunday_and_midpoint_rounds_up(spark):
    got = _weeks(spark, [1231027200, 1231329599, 1231329600, 0, -43201, -43200])
    assert got[1231027200][0] == "2009-01-04"  # Sunday 00:00:00 stays
    assert got[1231329599][0] == "2009-01-04"  # Wednesday 11:59:59 rounds down
    assert got[1231329600][0] == "2009-01-11"  # Wednesday 12:00:00 rounds up
    assert got[0][0] == "1970-01-04"
    assert got[-43201][0] == "1969-12-28"
    assert got[-43200][0] == "1970-01-04"


def test_nearest_week_matches_brute_force_over_many_seconds(spark):
    secs = list(range(-2_000_000, 2_000_000, 7_777)) + [1231329600 + d for d in (-1, 0, 1)]
    got = _weeks(spark, secs)
    for s in secs:
        t = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
        days_since_sunday = (t.weekday() + 1) % 7
        start = dt.datetime(t.year, t.month, t.day) - dt.timedelta(days=days_since_sunday)
        end = start + dt.timedelta(days=7)
        nearest = end if (t - start) >= (end - t) else start
        assert got[s][0] == nearest.strftime("%Y-%m-%d"), s
        assert got[s][1] == int((nearest - dt.datetime(1970, 1, 1)).total_seconds())


def test_weeks_do_not_depend_on_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = _weeks(spark, [1231329600, 1231027200])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert la[1231329600][0] == "2009-01-11"
    assert la[1231027200][0] == "2009-01-04"


def test_epoch_to_timestamp(spark):
    df = spark.createDataFrame([(0,), (1231027200,), (None,)], "ts long")
    got = {r["ts"]: r["t"] for r in df.select("ts", F.unix_seconds(epoch_to_timestamp("ts")).alias("t")).collect()}
    assert got == {0: 0, 1231027200: 1231027200, None: None}


def test_release_year_is_positional_and_never_raises(spark):
    titles = [
        "2001 (Cut) (1968)",
        "Été (2001)",
        "Room 12345",
        "No Year",
        "abc",
        "",
        None,
        "Trailing (1999) ",
        "Half (19.5)",
        "(1999)",
    ]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = {r["title"]: r["y"] for r in df.select("title", release_year("title").alias("y")).collect()}
    assert got["2001 (Cut) (1968)"] == 1968
    assert got["Été (2001)"] == 2001
    assert got["Room 12345"] == 1234
    for t in ["No Year", "abc", "", None, "Trailing (1999) ", "Half (19.5)"]:
        assert got[t] is None, t
    assert got["(1999)"] == 1999


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")


def _movies(spark, rows):
    return spark.createDataFrame(rows, "movie_id long, title string, genres string")


def test_valid_ratings_and_rejection_reasons(spark):
    ratings = _ratings(
        spark,
        [
            (1, 10, 4.0, 100),
            (1, 10, 4.0, 100),  # an exact copy stays
            (2, None, 3.0, 100),
            (3, 10, None, 100),
            (4, 10, 3.3, 100),
            (5, 10, float("nan"), 100),
            (6, 10, 5.5, 100),
            (7, 10, 0.0, 100),
            (8, 10, 0.5, None),
            (9, 10, 0.5, 5),
        ],
    )
    assert valid_ratings(ratings).count() == 3
    got = {r["reason"]: r["n_rows"] for r in rejection_counts(ratings).collect()}
    assert got == {"null_movie_id": 1, "null_rating": 1, "rating_off_domain": 4, "null_ts": 1}


def test_featured_keeps_unknown_movies_and_repeats_catalogue_matches(spark):
    ratings = _ratings(spark, [(1, 10, 4.0, 1231027200), (2, 99, 3.0, 1231027200), (3, 20, 2.0, 1231329600)])
    movies = _movies(
        spark,
        [(10, "Amber Road (1990)", "Action|Comedy"), (20, "Blue (2001)", "Comedy"), (20, "Blue Again (2002)", "Drama")],
    )
    got = featured_ratings(ratings, movies)
    assert got.columns == FEATURED_COLUMNS
    rows = got.select("user_id", "title", "year_of_release", day_label("week_of_rating").alias("w")).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["user_id"], []).append((r["title"], r["year_of_release"], r["w"]))
    assert by_user[1] == [("Amber Road (1990)", 1990, "2009-01-04")]
    assert by_user[2] == [(None, None, "2009-01-04")]
    assert sorted(by_user[3]) == [("Blue (2001)", 2001, "2009-01-11"), ("Blue Again (2002)", 2002, "2009-01-11")]


def test_featured_plan_broadcasts_the_catalogue_and_pushes_the_rating_filter(spark, tmp_path):
    path = str(tmp_path / "ratings")
    _ratings(spark, [(1, 10, 4.0, 1), (2, 11, 3.5, 2)]).write.parquet(path)
    movies = _movies(spark, [(10, "A (1990)", "X"), (11, "B (1991)", "Y")])
    plan = featured_ratings(spark.read.parquet(path), movies)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(ts)" in plan


def test_release_years_are_read_once_per_movie(spark):
    movies = spark.createDataFrame([(1, "A (1999)", "Drama"), (None, "B (2001)", "Drama")], "movie_id long, title string, genres string")
    assert {r["year_of_release"] for r in catalogue_side(movies).collect()} == {1999, 2001}
    ratings = spark.createDataFrame(
        [(1, 1, 4.0, 0), (1, 2, 4.0, 0), (1, None, 4.0, 0)], "user_id long, movie_id long, rating double, ts long"
    )
    found = {(r["movie_id"], r["title"], r["year_of_release"]) for r in featured_ratings(ratings, movies).collect()}
    assert found == {(1, "A (1999)", 1999), (2, None, None)}
