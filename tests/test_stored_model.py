"""Scoring with a stored model: known, unseen and null levels, without the rating log."""

import pytest

from conftest import rows_of
from reelstats.operators.effects import fit_effects, load_model, save_model
from reelstats.plans import jobs, streams

WEEK = 1231027200  # Sunday, 4 January 2009
MOVIES = [(10, "Amber Road (1990)", "Drama"), (20, "Blue Harbor (1990)", "Drama")]
# Mean 3, movies +1 and -1, users +1 and -1; nothing is left for the other factors.
RATINGS = [(1, 10, 5.0, WEEK), (1, 20, 3.0, WEEK), (2, 10, 3.0, WEEK), (2, 20, 1.0, WEEK)]
REQUESTS = [
    (1, 1, 10, WEEK),
    (2, 9, 10, WEEK),  # unseen user
    (3, 1, 99, WEEK),  # unseen movie, so its year and genres are unknown, too
    (4, None, 20, WEEK),
    (5, 2, 20, WEEK + 70 * 86400),  # unseen week
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """(folder with requests and movies only, folder of the stored model)"""
    root = tmp_path_factory.mktemp("stored-model")
    for folder in ("train", "serve"):
        spark.createDataFrame(MOVIES, "movie_id long, title string, genres string").write.parquet(f"{root}/{folder}/movies.parquet")
    spark.createDataFrame(RATINGS, "user_id long, movie_id long, rating double, ts long").write.parquet(f"{root}/train/ratings.parquet")
    requests = spark.createDataFrame(REQUESTS, "request_id long, user_id long, movie_id long, ts long")
    requests.write.parquet(f"{root}/serve/score_requests.parquet")
    jobs.fit_effect_model(spark, f"{root}/train", store=f"{root}/model")
    return f"{root}/serve", f"{root}/model"


def test_full_scores_count_unseen_levels(spark, stored):
    scores = rows_of(jobs.score_requests_full(spark, *stored), "request_id", "prediction", "n_unseen")
    assert scores == [(1, 5.0, 0), (2, 4.0, 1), (3, 4.0, 3), (4, 2.0, 1), (5, 1.0, 1)]


def test_batch_and_stream_leave_unseen_levels_unscored(spark, stored):
    expected = [(1, 5.0), (2, None), (3, None), (4, None), (5, 1.0)]
    assert rows_of(jobs.predict_ratings(spark, *stored)) == expected
    assert rows_of(streams.stream_score_requests(spark, *stored)) == expected


def test_a_null_level_survives_storing_and_models_are_not_overwritten(spark, tmp_path):
    rows = spark.createDataFrame([(None, 1.0), (None, 3.0), (7, 5.0)], "user_id long, rating double")
    model = fit_effects(rows, ["user_id"])
    save_model(model, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    assert (loaded.mu, loaded.n_rows, loaded.factors) == (3.0, 3, ["user_id"])
    wanted = spark.createDataFrame([(None,), (7,), (8,)], "user_id long")
    assert rows_of(loaded.predict(wanted)) == [(None, 2.0), (7, 5.0), (8, None)]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        save_model(model, str(tmp_path / "model"))
