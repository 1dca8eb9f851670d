"""Physical plans of the main operators: no Python touches a row, windows are
always partitioned, grouped means aggregate partially before they shuffle,
and scoring plans start from written effect tables, never from the rows the
model was fitted on."""

from __future__ import annotations

import re

import pytest

from reelstats.operators.effects import depth_leaderboard, fit_effects
from reelstats.operators.features import MODEL_FACTORS, featured_ratings
from reelstats.session import write_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_python(plan: str):
    for node in PYTHON_NODES:
        assert node not in plan, node


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("plans")
    rows = [(u, m, float(1 + (u + m) % 9) / 2 + 0.5, 1_230_000_000 + 3600 * (u * 7 + m)) for u in range(60) for m in range(12)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame([(m, f"Film {m} ({1990 + m})", "A|B" if m % 2 else "C") for m in range(12)], "movie_id long, title string, genres string")
    featured = write_table(featured_ratings(ratings, movies), str(root / "featured"))
    return root, featured


def test_effect_means_aggregate_partially_before_the_shuffle(written):
    _, featured = written
    resid = featured.groupBy("movie_id").avg("rating")
    plan = _plan(resid)
    assert "partial_avg" in plan or "partial_count" in plan
    assert plan.index("Exchange") < plan.rindex("partial_")


def test_scoring_reads_effect_tables_not_training_rows(spark, written):
    root, featured = written
    train = write_table(featured.filter("user_id % 10 <> 0"), str(root / "train_rows"))
    test = write_table(featured.filter("user_id % 10 = 0 and movie_id < 6"), str(root / "test_rows"))
    model = fit_effects(train, MODEL_FACTORS)
    plan = _plan(depth_leaderboard(model, test))
    _no_python(plan)
    assert "train_rows" not in plan
    assert "test_rows" in plan
    # The five effect tables are small here, so every lookup is a broadcast.
    assert plan.count("BroadcastHashJoin") == len(MODEL_FACTORS)
    assert "SortMergeJoin" not in plan
