"""Validation reports: unseen levels of held-out rows, and the refit scored on
validation at every depth, checked against each other and a brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from reelstats.operators.relational import unseen_levels
from reelstats.plans import jobs, study
from reelstats.session import job_folder


def test_unseen_levels_counts_rows_per_level_missing_from_reference(spark):
    rows = spark.createDataFrame(
        [(1, 3.0), (1, 4.0), (2, 5.0), (2, 5.0), (2, 5.0), (None, 1.0), (None, 2.0), (3, 1.0)], "week long, r double"
    )
    reference = spark.createDataFrame([(3, 0.0), (3, 0.0), (4, 1.0)], "week long, r double")
    assert rows_of(unseen_levels(rows, reference, "week"), "week", "n_rows") == [(None, 2), (1, 2), (2, 3)]
    with_null = reference.unionByName(spark.createDataFrame([(None, 0.0)], "week long, r double"))
    assert rows_of(unseen_levels(rows, with_null, "week"), "week", "n_rows") == [(1, 2), (2, 3)]


def test_unseen_levels_of_empty_rows_is_empty(spark):
    empty = spark.createDataFrame([], "week long, r double")
    reference = spark.createDataFrame([(3, 0.0)], "week long, r double")
    assert unseen_levels(empty, reference, "week").count() == 0


@pytest.fixture(scope="module")
def by_depth(spark, small_tables):
    return {r["depth"]: r for r in jobs.final_validation_by_depth(spark, small_tables).collect()}


@pytest.fixture(scope="module")
def unseen_weeks(spark, small_tables):
    return jobs.unseen_week_report(spark, small_tables).collect()


def test_by_depth_has_one_row_per_depth_and_the_final_row(spark, small_tables, by_depth):
    assert sorted(by_depth) == [0, 1, 2, 3, 4, 5]
    seven = jobs.final_validation(spark, small_tables).filter(F.col("method").contains("validation")).first()
    last = by_depth[5]
    assert (last["n_rows"], last["n_unscored"]) == (seven["n_rows"], seven["n_unscored"])
    if seven["rmse"] is None:
        assert last["rmse"] is None
    else:
        assert math.isclose(last["rmse"], seven["rmse"], rel_tol=1e-12)
    assert len({r["n_rows"] for r in by_depth.values()}) == 1
    assert by_depth[0]["n_unscored"] == by_depth[1]["n_unscored"] == by_depth[2]["n_unscored"] == 0


def test_unseen_validation_weeks_are_the_unscored_rows_at_week_depth(by_depth, unseen_weeks):
    outer = [r for r in unseen_weeks if r["split_name"] == "outer"]
    assert all(r["part"] == "validation" for r in outer)
    assert sum(r["n_rows"] for r in outer) == by_depth[3]["n_unscored"]


def test_unseen_weeks_equal_a_brute_force_over_the_written_splits(spark, small_tables, unseen_weeks):
    out = job_folder(spark, "unseen_week_report", small_tables)
    outer_split = spark.read.parquet(f"{out}/outer_split")
    inner_split = study.inner_split(study.part(outer_split, "development"), out)
    outer, inner = (rows.select("split", "week_of_rating").collect() for rows in (outer_split, inner_split))

    def brute(rows, held, kept):
        seen = {r["week_of_rating"] for r in rows if r["split"] == kept}
        counts: dict = {}
        for r in rows:
            if r["split"] == held and r["week_of_rating"] not in seen:
                counts[r["week_of_rating"]] = counts.get(r["week_of_rating"], 0) + 1
        return sorted(counts.items())

    assert sorted((r["week_of_rating"], r["n_rows"]) for r in unseen_weeks) == brute(outer, "validation", "development")
    # The inner split repairs coverage of every factor, weeks included, so the report leaves it out.
    assert brute(inner, "test", "train") == []
