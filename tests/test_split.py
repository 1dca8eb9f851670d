"""Stratified splits: exact per-stratum sizes, independence from partitioning,
copies of one row, the bucketed search against a plain rank, and one-pass
coverage repair."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from reelstats.functions.columns import row_hash, stored_order
from reelstats.operators.features import FEATURED_COLUMNS
from reelstats.plans import study

SCHEMA = "user_id long, movie_id long, rating double, ts long"


def _rows(n, mod_user=37, mod_movie=11):
    return [(i % mod_user, i % mod_movie, float(1 + i % 9) / 2 + 0.5, 1_000_000 + i * 13) for i in range(n)]


def _brute_force(rows, p, seed, salt, breaks):
    """The sample computed in plain Python: per stratum, the first ceil(p*n)
    rows in the order of the md5 of 'seed:salt:values'."""
    interior = breaks[1:-1] if len(breaks) > 2 else []
    strata = {}
    for r in rows:
        s = sum(1 for b in interior if r[2] > b)
        key = ":".join([str(seed), salt] + ["\\N" if v is None else str(v) for v in r])
        strata.setdefault(s, []).append((hashlib.md5(key.encode()).hexdigest(), r))
    picked = []
    for items in strata.values():
        items.sort(key=lambda t: t[0])
        picked += [r for _, r in items[: math.ceil(p * len(items))]]
    return sorted(picked)


def _sampled(df):
    return sorted(tuple(r) for r in df.filter("sampled").drop("sampled").collect())


def test_split_sizes_add_up(spark, small_tables):
    from reelstats.plans import jobs

    got = {(r["split_name"], r["part"]): r for r in jobs.split_sizes(spark, small_tables).collect()}
    assert set(got) == {("outer", "development"), ("outer", "validation"), ("inner", "train"), ("inner", "test")}
    n = jobs.build_featured_ratings(spark, small_tables).count()
    assert got[("outer", "development")]["n_rows"] + got[("outer", "validation")]["n_rows"] == n
    assert got[("inner", "train")]["n_rows"] + got[("inner", "test")]["n_rows"] == got[("outer", "development")]["n_rows"]
    assert 0 < got[("outer", "validation")]["n_rows"] <= got[("outer", "validation")]["n_drawn"]
    assert 0 < got[("inner", "test")]["n_rows"] <= got[("inner", "test")]["n_drawn"]
    again = {(r["split_name"], r["part"]): r["n_rows"] for r in jobs.split_sizes(spark, small_tables).collect()}
    assert again == {k: v["n_rows"] for k, v in got.items()}


def _counted(df):
    return sorted(Counter(tuple(r) for r in df.collect()).items(), key=str)


def test_featured_rows_store_the_order_of_their_row_hash(spark, tmp_path):
    ratings = spark.createDataFrame(_rows(200), SCHEMA)
    movies = spark.createDataFrame([(i, f"Film {i} (1999)", None if i == 3 else "Drama") for i in range(6)], "movie_id long, title string, genres string")
    featured = study.build_featured(ratings, movies, str(tmp_path), seed=5)
    assert "_row" not in featured.columns and featured.count() == 200
    for salt in (study.OUTER_SALT, study.INNER_SALT):
        expected = stored_order(row_hash(5, salt, study.ROW_ID_COLUMNS))
        assert featured.where(F.col(study.order_column(salt, 5)) != expected).count() == 0


def test_rows_are_hashed_only_for_draws_that_follow(spark, tmp_path):
    ratings = spark.createDataFrame([(1, 2, 3.5, 1_230_000_000)], "user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame([(2, "Film (1999)", "A")], "movie_id long, title string, genres string")
    both = study.build_featured(ratings, movies, str(tmp_path / "both"))
    for salts in ((), (study.OUTER_SALT,)):
        found = study.build_featured(ratings, movies, str(tmp_path / f"n{len(salts)}"), salts=salts)
        assert found.columns == [*FEATURED_COLUMNS, *[study.order_column(salt, 1) for salt in salts]]
        assert found.collect() == both.select(found.columns).collect()
