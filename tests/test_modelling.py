"""Penalized, joint and factorized models, recommendations and later checks, against plain Python or numpy."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from reelstats.operators import answers, effects
from reelstats.operators.effects import depth_leaderboard, fit_effects, load_model, save_model, typed_levels
from reelstats.operators.features import latest_ratings
from reelstats.operators.genre_effects import single_genre_effects
from reelstats.operators.ranking import with_ranks
from reelstats.operators.recommend import recommend_unrated

RATINGS = "user_id long, movie_id long, rating double, ts long"
MOVIES = "movie_id long, title string, genres string"
STARS = [k / 2 for k in range(1, 11)]


def test_ranks_within_groups_of_any_size(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, "a", "b", "b", "b"]), rng.randrange(10_000), i) for i in range(3000)]
    found = with_ranks(spark.createDataFrame(rows, "g string, x int, i int").repartition(7), ["x", "i"], ["g"]).collect()
    for group in (None, "a", "b"):
        inside = sorted((r for r in found if r["g"] == group), key=lambda r: r["rank"])
        assert [(r["x"], r["i"]) for r in inside] == sorted((x, i) for g, x, i in rows if g == group)
        assert [r["rank"] for r in inside] == list(range(len(inside))) and {r["size"] for r in inside} == {len(inside)}
    alone = with_ranks(spark.createDataFrame([(5,), (3,)], "x int"), ["x"])
    assert rows_of(alone) == [(3, 0, 2), (5, 1, 2)]


def test_recommendations_match_a_search_of_all_pairs(spark):
    rng = random.Random(2)
    rows = [(u, m, rng.choice(STARS), 0) for u in range(40) for m in rng.sample(range(60), rng.randrange(1, 30))]
    rows += [(99, m, 3.0, 0) for m in range(57)] + [(98, m, 4.0, 0) for m in range(60)] + [(97, 500, 5.0, 0)] + rows[:20]
    movies = [(m, "t", "g") for m in [*range(60), 3, 3, 700]]  # 700 was never rated, 500 is not in the catalogue
    found = recommend_unrated(spark.createDataFrame(rows, RATINGS).repartition(4), spark.createDataFrame(movies, MOVIES))

    mu = sum(r[2] for r in rows) / len(rows)
    effect = lambda residuals: sum(residuals) / (len(residuals) + 5)
    by_movie = {m: effect([r[2] - mu for r in rows if r[1] == m]) for m in {r[1] for r in rows}}
    want = []
    for user in {r[0] for r in rows}:
        own = effect([r[2] - mu - by_movie[r[1]] for r in rows if r[0] == user])
        rated = {r[1] for r in rows if r[0] == user}
        best = sorted((m for m in by_movie if m < 60 and m not in rated), key=lambda m: (-round(by_movie[m], 6), m))[:10]
        want += [(user, k + 1, m, mu + by_movie[m] + own) for k, m in enumerate(best)]
    got = rows_of(found)
    assert [r[:3] for r in got] == [r[:3] for r in sorted(want)]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in sorted(want)])
    assert sum(r[0] == 99 for r in got) == 3 and not any(r[0] == 98 for r in got)


def test_genre_effects_are_the_smallest_least_squares_solution(spark):
    rng = random.Random(3)
    lists = ["A|B", "B|A|A", "A", "C|D", "D|C|A", "", "(no genres listed)", None, "E|F|A", "F|E"]
    movies = [(m, "t", rng.choice(lists)) for m in range(60)] + [(5, "again", "A|C|D")]
    rows = [(u, rng.randrange(70), rng.choice(STARS), 0) for u in range(900)] + [(1, 5, 4.0, 0)] * 3
    joined = [(r[2], set(g.split("|"))) for r in rows for m, _, g in movies if m == r[1] and g is not None]
    names = sorted(set().union(*(names for _, names in joined)))
    design = np.array([[name in names_ for name in names] for _, names_ in joined], float)
    rating = np.array([r for r, _ in joined])
    want = np.linalg.lstsq(design, rating - rating.mean(), rcond=None)[0]

    found = {r["genre"]: r for r in single_genre_effects(spark.createDataFrame(rows, RATINGS), spark.createDataFrame(movies, MOVIES)).collect()}
    assert sorted(found) == names
    effects = np.array([found[name]["effect"] for name in names])
    assert effects == pytest.approx(want, abs=1e-9)
    assert found["C"]["effect"] == pytest.approx(found["D"]["effect"])  # always together
    assert [found[name]["n_ratings"] for name in names] == design.sum(0).tolist()
    residuals = rating - rating.mean() - design @ effects
    assert design.T @ residuals == pytest.approx(np.zeros(len(names)), abs=1e-8)
    assert single_genre_effects(spark.createDataFrame([], RATINGS), spark.createDataFrame(movies, MOVIES)).count() == 0


def test_latest_ratings_ignore_copies_and_order(spark):
    rows = [(1, 1, 3.0, 5), (1, 1, 4.0, 9), (1, 1, 2.0, 9), (1, 1, 4.0, 9), (1, 1, 5.5, 99), (2, 1, 1.0, 1), (1, None, 1.0, 1), (2, 1, 1.0, 2)]
    found = latest_ratings(spark.createDataFrame(rows, RATINGS))
    assert rows_of(found) == [(1, 1, 4.0, 9, 3), (2, 1, 1.0, 2, 2)]
    assert rows_of(latest_ratings(found.drop("n_ratings"))) == [(1, 1, 4.0, 9, 1), (2, 1, 1.0, 2, 1)]


def test_requests_get_the_first_rating_not_before_them(spark):
    requests = [(1, 1, 1, 10), (2, 1, 1, 11), (3, 1, 1, 21), (4, 1, None, 1), (5, 2, 1, 1), (6, 1, 1, 10)]
    ratings = [(1, 1, 2.0, 10), (1, 1, 3.0, 20), (1, 1, 4.0, 20), (1, 1, 4.0, 20), (1, 1, 5.0, 9), (1, None, 1.0, 5)]
    found = answers.next_ratings(spark.createDataFrame(requests, "request_id long, user_id long, movie_id long, ts long"), spark.createDataFrame(ratings, RATINGS))
    want = [(1, 2.0, 10), (2, 4.0, 20), (3, None, None), (4, None, None), (5, None, None), (6, 2.0, 10)]
    assert rows_of(found, "request_id", "rating", "rated_ts") == want


def test_backtest_counts_each_recommendation_once(spark):
    made = spark.createDataFrame([(1, 1, 7, 4.0), (2, 1, 8, 3.0), (1, 2, 9, 2.0)], "user_id long, position int, movie_id long, prediction double")
    later = spark.createDataFrame([(1, 7, 2.0, 1), (1, 7, 5.0, 2), (1, 7, 3.0, 2), (2, 7, 1.0, 1)], RATINGS)
    assert rows_of(answers.backtest_recommendations(made, later)) == [(1, 2, 1, 5.0, 4.0), (2, 1, 0, None, None)]


def test_stored_levels_get_their_types_back(spark):
    rows = [(0, "mu", None, 3.0), (1, "movie_id", "7", 0.5), (2, "user_id", None, 0.1), (3, "week_of_rating", "2009-01-04", 0.2), (4, "year_of_release", "1999", 0.3), (5, "genres", "", 0.4)]
    found = typed_levels(spark.createDataFrame(rows, "depth int, factor string, level string, effect double"))
    found = found.withColumn("week_level", F.unix_seconds("week_level")).collect()
    assert [tuple(r)[2:6] for r in found] == [(None,) * 4, (7, None, None, None), (None,) * 4, (None, 1231027200, None, None), (None, None, 1999, None), (None, None, None, "")]
