"""Audits, group summaries and row-set operators, with the missing values,
repeats and edge bins they must handle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from reelstats.operators import profile, relational

RATINGS = "user_id long, movie_id long, rating double, ts long"
MOVIES = "movie_id long, title string, genres string"


def test_missing_value_audit_counts_nan_and_handles_empty_tables(spark):
    r = spark.createDataFrame([(1, 10, float("nan"), 5), (2, None, 3.0, 6)], RATINGS)
    m = spark.createDataFrame([(1, "", "X"), (2, None, "Y")], MOVIES)
    empty = spark.createDataFrame([], RATINGS)
    got = {
        (x["table_name"], x["column_name"]): (x["has_missing"], x["n_missing"])
        for x in profile.missing_value_audit({"ratings": r, "movies": m, "empty": empty}).collect()
    }
    assert got[("ratings", "rating")] == (True, 1)
    assert got[("ratings", "movie_id")] == (True, 1)
    assert got[("ratings", "user_id")] == (False, 0)
    assert got[("movies", "title")] == (True, 1)  # '' is not missing, null is
    assert all(got[("empty", c)] == (False, 0) for c in ["user_id", "movie_id", "rating", "ts"])


def test_distinct_counts_count_null_as_a_value(spark):
    r = spark.createDataFrame([(1, 10, 3.0, 1), (1, None, 3.0, 1), (2, 10, 4.0, 1), (2, 10, 4.0, 1)], RATINGS)
    got = profile.distinct_counts(r).first()
    assert (got["n_movies"], got["n_users"], got["n_rows"]) == (2, 2, 4)


def test_key_dependency_reports_ids_with_two_titles(spark):
    m = spark.createDataFrame([(1, "x", "G"), (1, None, "G"), (None, "y", "G"), (2, "z", "G"), (2, "z", "H")], MOVIES)
    violations, summary = profile.key_dependency(m)
    s = summary.first()
    assert (s["n_ids"], s["n_pairs"]) == (3, 4)
    assert rows_of(violations, "movie_id", "n_titles") == [(1, 2)]


def test_histogram_bins_are_centred_and_closed_on_the_right(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 2.5, 3.5, 5.0, 5.1, -0.1, 1.5, 4.5]], "x double")
    got = {r["x"]: r["b"] for r in df.select("x", profile.histogram_bin(F.col("x")).alias("b")).collect()}
    assert got[0.0] == 0 and got[2.5] == 14 and got[3.5] == 20 and got[5.0] == 29
    assert got[5.1] is None and got[-0.1] is None
    assert got[1.5] == 9 and got[4.5] == 26


def test_group_mean_histogram_has_every_bin_of_every_factor(spark):
    rows = spark.createDataFrame(
        [(10, 1, 1.5), (20, 1, 2.5), (30, 2, 4.5), (30, 2, 4.5)], "movie_id long, user_id long, rating double"
    )
    hist = profile.group_mean_histogram(rows, ["movie_id", "user_id"])
    got = {(r["factor"], r["bin"]): r["n_groups"] for r in hist.collect()}
    assert len(got) == 60
    movie = {b: n for (f, b), n in got.items() if f == "movie_id" and n}
    assert movie == {9: 1, 14: 1, 26: 1}
    user = {b: n for (f, b), n in got.items() if f == "user_id" and n}
    assert user == {profile_bin(2.0): 1, 26: 1}
    width = 5 / 29
    r0 = hist.filter("factor = 'movie_id' and bin = 0").first()
    assert r0["lower"] == pytest.approx(-width / 2) and r0["upper"] == pytest.approx(width / 2)


def profile_bin(x: float) -> int:
    import math

    return math.ceil(x * 29 / 5 - 0.5 - 1e-8)


def test_group_means_are_strict_about_missing_labels(spark):
    rows = spark.createDataFrame([(1, 3.0), (1, None), (2, 4.0), (None, 2.0)], "genres long, rating double")
    got = {r["genres"]: (r["mean_rating"], r["n_ratings"]) for r in profile.group_means(rows, "genres").collect()}
    assert got == {1: (None, 2), 2: (4.0, 1), None: (2.0, 1)}


def test_rating_counts_keep_odd_values(spark):
    r = spark.createDataFrame([(1, 1, 3.0, 1), (1, 1, 3.0, 1), (1, 1, None, 1), (1, 1, 10.0, 1)], RATINGS)
    got = {x["rating"]: x["n"] for x in profile.rating_counts(r).collect()}
    assert got == {3.0: 2, None: 1, 10.0: 1}


def test_empty_string_rows_match_exactly(spark):
    m = spark.createDataFrame([(1, "", "X"), (2, " ", "X"), (3, "T", ""), (4, None, None), (5, "T", "X")], MOVIES)
    assert rows_of(profile.empty_string_rows(m), "movie_id", "empty_title", "empty_genres") == [
        (1, True, False),
        (3, False, True),
    ]


def test_table_profile_lists_columns_with_counts(spark):
    r = spark.createDataFrame([(1, 1, 3.0, 1), (2, 2, 4.0, 2)], RATINGS)
    got = rows_of(profile.table_profile({"ratings": r}), "position", "column_name", "data_type", "n_rows", "n_columns")
    assert got == [
        (1, "user_id", "bigint", 2, 4),
        (2, "movie_id", "bigint", 2, 4),
        (3, "rating", "double", 2, 4),
        (4, "ts", "bigint", 2, 4),
    ]


def test_keep_covered_rows_tests_each_key_alone_and_matches_nulls(spark):
    ref = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "user_id long, movie_id long")
    rows = spark.createDataFrame([(1, 20), (1, 99), (3, 10), (None, 30), (2, 10), (2, 10)], "user_id long, movie_id long")
    got = rows_of(relational.keep_covered_rows(rows, ref, ["user_id", "movie_id"]))
    assert got == [(None, 30), (1, 20), (2, 10), (2, 10)]


def test_removed_rows_keeps_repeats_and_treats_nulls_as_equal(spark):
    x = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b"), (3, "b")], "k long, v string")
    y = spark.createDataFrame([(1, None), (3, "b"), (4, "c")], "k long, v string")
    assert rows_of(relational.removed_rows(x, y)) == [(2, "a")]
    assert relational.removed_rows(x, x).count() == 0
    z = spark.createDataFrame([(2, "a")], "k long, v string")
    assert rows_of(relational.removed_rows(x, z)) == [(1, None), (1, None), (3, "b"), (3, "b")]


def test_append_rows_keeps_duplicates_and_matches_by_name(spark):
    x = spark.createDataFrame([(1, "a"), (1, "a")], "k long, v string")
    y = spark.createDataFrame([("a", 1)], "v string, k long")
    assert rows_of(relational.append_rows(x, y)) == [(1, "a"), (1, "a"), (1, "a")]
    short = spark.createDataFrame([(5,)], "k long")
    assert rows_of(relational.append_rows(x, short)) == [(1, "a"), (1, "a"), (5, None)]


def test_preview_rows_follow_the_named_order(spark):
    r = spark.createDataFrame([(i % 4, 10 - i, 3.0, i) for i in range(10)] + [(None, 1, 1.0, 1)], RATINGS)
    got = [(x["user_id"], x["movie_id"]) for x in relational.preview_rows(r, ["user_id", "movie_id"]).collect()]
    assert got == [(None, 1), (0, 2), (0, 6), (0, 10), (1, 1), (1, 5)]


def test_single_genre_split_uses_the_bar_literally(spark):
    rows = spark.createDataFrame(
        [("A|B", 4.0), ("B|A", 2.0), ("(no genres listed)", 3.0), ("", 1.0), ("A|A", 5.0)], "genres string, rating double"
    )
    got = {r["genre"]: (r["mean_rating"], r["n_ratings"]) for r in profile.single_genre_means(rows).collect()}
    assert got == {"A": (11 / 3, 3), "B": (3.0, 2), "(no genres listed)": (3.0, 1), "": (1.0, 1)}


def test_approx_quantiles_ends_are_exact(spark):
    r = spark.range(1000).select((F.col("id") % 10 / 2 + 0.5).alias("rating"))
    got = {x["p"]: x["quantile"] for x in profile.approx_quantiles(r).collect()}
    assert got[0.0] == 0.5 and got[1.0] == 5.0
    assert abs(got[0.5] - 2.5) <= 0.5
