"""Additive effect models on a small case worked out by hand: eight training
rows, four test rows and a non-zero effect at every depth."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelstats.functions import day_label
from reelstats.operators.effects import depth_leaderboard, fit_effects
from reelstats.operators.features import MODEL_FACTORS, featured_ratings
from reelstats.operators.profile import single_genre_means

MOVIES = [
    (10, "Amber Road (1990)", "Action|Comedy"),
    (20, "Blue Harbor (2001)", "Action|Comedy"),
    (30, "Cold Orchard (2001)", "Comedy"),
]
TRAIN = [
    (1, 10, 5.0, 1231027200),
    (1, 20, 4.0, 1231329599),
    (2, 10, 4.0, 1231329600),
    (2, 30, 2.0, 1231631999),
    (3, 20, 3.0, 1231027200),
    (3, 30, 1.0, 1231329600),
    (4, 10, 4.5, 1231027200),
    (4, 20, 0.5, 1231631999),
]
TEST = [
    (1, 30, 3.0, 1231027200),
    (2, 20, 2.5, 1231329600),
    (3, 10, 4.0, 1231329599),
    (4, 30, 0.5, 1231631999),
]
RATINGS = "user_id long, movie_id long, rating double, ts long"
EXPECTED_RMSE = [1.369306, 0.935414, 0.353553, 0.515388, 0.431567, 0.401559]


@pytest.fixture(scope="module")
def frames(spark):
    movies = spark.createDataFrame(MOVIES, "movie_id long, title string, genres string")
    train = featured_ratings(spark.createDataFrame(TRAIN, RATINGS), movies)
    test = featured_ratings(spark.createDataFrame(TEST, RATINGS), movies)
    return train, test


@pytest.fixture(scope="module")
def model(frames):
    return fit_effects(frames[0], MODEL_FACTORS)


def _effects(model, factor):
    eff = model.effect(factor)
    key = day_label(factor) if factor == "week_of_rating" else F.col(factor)
    return {r["k"]: r["effect"] for r in eff.select(key.alias("k"), "effect").collect()}


def _close(got, want):
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9), k


def test_every_fitted_effect(model):
    assert model.mu == pytest.approx(3.0)
    _close(_effects(model, "movie_id"), {10: 1.5, 20: -0.5, 30: -1.5})
    _close(_effects(model, "user_id"), {1: 1.0, 2: 0.0, 3: 0.0, 4: -1.0})
    _close(_effects(model, "week_of_rating"), {"2009-01-04": 0.375, "2009-01-11": -0.375})
    _close(_effects(model, "year_of_release"), {1990: -0.125, 2001: 0.075})
    _close(_effects(model, "genres"), {"Action|Comedy": -0.1, "Comedy": 0.3})


def test_leaderboard_scores_every_depth(model, frames):
    board = {r["depth"]: r for r in depth_leaderboard(model, frames[1]).collect()}
    assert sorted(board) == [0, 1, 2, 3, 4, 5]
    for d, want in enumerate(EXPECTED_RMSE):
        assert board[d]["rmse"] == pytest.approx(want, abs=1e-6)
        assert board[d]["n_rows"] == 4 and board[d]["n_unscored"] == 0
    assert [board[d]["method"] for d in range(6)] == [
        "mean",
        "+ movie",
        "+ user",
        "+ week",
        "+ release year",
        "+ genres",
    ]


def test_predictions_at_full_depth(model, frames):
    got = {(r["user_id"], r["movie_id"]): r["prediction"] for r in model.predict(frames[1]).collect()}
    want = {(1, 30): 3.25, (2, 20): 2.1, (3, 10): 4.65, (4, 30): 0.5}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_predictions_are_not_clamped(model, frames):
    one = frames[1].limit(1).withColumn("movie_id", F.lit(10).cast("long")).withColumn("user_id", F.lit(1).cast("long"))
    assert model.predict(one, depth=2).first()["prediction"] == pytest.approx(5.5)


def test_factor_order_changes_the_effects(frames):
    reverse = fit_effects(frames[0], ["user_id", "movie_id"])
    _close(_effects(reverse, "user_id"), {1: 1.5, 2: 0.0, 3: -1.0, 4: -0.5})


def test_training_residuals_average_zero_within_each_level(model, frames):
    train = frames[0]
    scored = model.with_effects(train)
    for i, f in enumerate(MODEL_FACTORS):
        resid = F.col("rating") - model.prediction(i + 1)
        worst = scored.groupBy(f).agg(F.abs(F.avg(resid)).alias("m")).agg(F.max("m")).first()[0]
        assert worst == pytest.approx(0.0, abs=1e-9), f


def test_training_error_never_rises_with_depth(model, frames):
    board = sorted(depth_leaderboard(model, frames[0]).collect(), key=lambda r: r["depth"])
    errs = [r["rmse"] for r in board]
    assert all(b <= a + 1e-12 for a, b in zip(errs, errs[1:]))


def test_null_level_is_a_level_of_its_own(spark):
    movies = spark.createDataFrame([(1, "No year", "X"), (2, "Dated (2000)", "X")], "movie_id long, title string, genres string")
    train = featured_ratings(spark.createDataFrame([(1, 1, 4.0, 0), (2, 2, 2.0, 0)], RATINGS), movies)
    model = fit_effects(train, ["year_of_release"])
    got = _effects(model, "year_of_release")
    assert got == {None: pytest.approx(1.0), 2000: pytest.approx(-1.0)}
    scored = model.predict(train).collect()
    assert all(r["prediction"] is not None for r in scored)


def test_empty_training_gives_null_mean(spark):
    empty = spark.createDataFrame([], "movie_id long, rating double")
    assert fit_effects(empty, ["movie_id"]).mu is None


def test_single_genre_means_count_a_rating_in_each_genre(frames):
    got = {r["genre"]: (r["mean_rating"], r["n_ratings"]) for r in single_genre_means(frames[0]).collect()}
    assert got["Action"][0] == pytest.approx(3.5) and got["Action"][1] == 6
    assert got["Comedy"][0] == pytest.approx(3.0) and got["Comedy"][1] == 8
    assert set(got) == {"Action", "Comedy"}


def test_large_effect_tables_are_joined_without_broadcast(frames):
    small = fit_effects(frames[0], MODEL_FACTORS, max_broadcast_rows=2)
    assert small.small == [False, False, True, True, True]
    board = {r["depth"]: r["rmse"] for r in depth_leaderboard(small, frames[1]).collect()}
    for d, want in enumerate(EXPECTED_RMSE):
        assert board[d] == pytest.approx(want, abs=1e-6)
