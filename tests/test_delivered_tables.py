"""Deliveries stored as folders of part files, strict reading, and times no timestamp can hold."""

import datetime as dt
import shutil

import pytest

from conftest import rows_of
from reelstats.functions import nearest_week
from reelstats.functions.lines import catalogue_id, parse_rating_line
from reelstats.plans import jobs, streams
from reelstats.sources.tables import read_table
from reelstats.sources.text import read_ratings

LINE = "source string, line_no bigint, line string, arrived_at timestamp"
ARRIVED = dt.datetime(2009, 2, 1)


@pytest.fixture
def part_tables(spark, small_tables, tmp_path):
    """The sample tables, each as a folder of several part files."""
    for name in ("ratings", "movies", "rating_lines", "movie_lines", "score_requests"):
        read_table(spark, small_tables, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_streams_read_tables_of_several_files(spark, part_tables):
    for _ in range(2):  # the second run finds nothing new
        assert rows_of(streams.stream_rating_lines(spark, part_tables)) == rows_of(jobs.ingest_rating_lines(spark, part_tables))
    lines = jobs.ingest_rating_lines(spark, part_tables)
    assert sum(r["n_ratings"] for r in streams.stream_weekly_rating_stats(spark, part_tables).collect()) == lines.count()
    assert sum(r["n_ratings"] for r in streams.stream_movie_running_means(spark, part_tables).collect()) == lines.count()
    assert streams.stream_movie_catalogue_upsert(spark, part_tables).count() == jobs.merge_movie_catalogue(spark, part_tables).count()
    assert streams.stream_score_requests(spark, part_tables).count() == read_table(spark, part_tables, "score_requests").count()


def test_streams_read_tables_of_one_file(spark, small_tables):
    assert rows_of(streams.stream_rating_lines(spark, small_tables)) == rows_of(jobs.ingest_rating_lines(spark, small_tables))
    assert streams.stream_score_requests(spark, small_tables).count() == read_table(spark, small_tables, "score_requests").count()


def test_appended_deliveries_outlast_later_runs(spark, small_tables, tmp_path):
    shutil.copy(f"{small_tables}/ratings.parquet", tmp_path)
    stored = read_table(spark, str(tmp_path), "ratings").count()
    for numbers, total in (([1, 2], 2), ([2, 3], 3), ([3], 3)):
        rows = [("a.dat", n, f"{n}::10::4::1230000000", ARRIVED) for n in numbers]
        spark.createDataFrame(rows, LINE).write.mode("overwrite").parquet(str(tmp_path / "rating_lines.parquet"))
        assert jobs.append_rating_deliveries(spark, str(tmp_path)).count() == stored + total


@pytest.mark.parametrize("line", ["4d::1::3::5", " 1::1::3::5", "1::1::3", "1\n::1::3::5", "1::1::x::5"])
def test_a_malformed_line_fails_even_a_count(spark, line):
    lines = spark.createDataFrame([("1::2::3.5::4",), (line,)], "value string")
    assert read_ratings(spark, lines.limit(1)).count() == 1
    with pytest.raises(Exception, match="malformed rating line"):
        read_ratings(spark, lines).count()


def test_ids_with_line_breaks_are_no_numbers(spark):
    df = spark.createDataFrame([("1\n::10::4::100", "12\r"), ("1::10::4::100", "12")], "line string, id string")
    got = df.select(parse_rating_line("line")["reason"].alias("reason"), catalogue_id("id").alias("id")).collect()
    assert [tuple(r) for r in got] == [("bad_number", None), (None, 12)]


def test_times_beyond_the_range_have_no_week(spark):
    df = spark.createDataFrame([(-9999999999999999,), (1230000000000000,), (1230000000,)], "ts bigint")
    weeks = [r[0] for r in df.select(nearest_week("ts").isNull()).collect()]
    assert weeks == [True, True, False]
