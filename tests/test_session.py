"""Size-checked broadcasts: a table is broadcast only within both its row and its byte bound."""

from __future__ import annotations

from reelstats.session import bounded_broadcast, provably_small, table_size


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_table_size_counts_string_bytes_and_fixed_width_values(spark):
    df = spark.createDataFrame([(1, "ab"), (2, None), (3, "é")], "id long, title string")
    assert table_size(df) == (3, 3 * 8 + 2 + 0 + 2)
    assert table_size(spark.createDataFrame([], "id long, title string")) == (0, 0)


def test_long_strings_stop_a_broadcast_that_the_row_count_allows(spark):
    # Made-up catalogue rows with very long titles.
    df = spark.createDataFrame([(i, "word " * 2000) for i in range(5)], "movie_id long, title string")
    assert provably_small(df, max_rows=10, max_bytes=1_000_000)
    assert not provably_small(df, max_rows=10, max_bytes=10_000)
    assert not provably_small(df, max_rows=4, max_bytes=1_000_000)
    side, small = bounded_broadcast(df, max_rows=10, max_bytes=10_000)
    assert not small and not _hinted(side)
    side, small = bounded_broadcast(df, max_rows=10, max_bytes=1_000_000)
    assert small and _hinted(side)


def test_measured_materialize_counts_while_writing(spark):
    from reelstats.session import materialize_measured

    df = spark.createDataFrame([(1, "ab"), (2, None), (3, "é")], "id long, title string")
    written, n, b = materialize_measured(df.repartition(3), "measured")
    assert (n, b) == table_size(df) == (3, 28)
    assert sorted(r["id"] for r in written.collect()) == [1, 2, 3]
    _, n, b = materialize_measured(df.filter("id > 9"), "measured-empty")
    assert (n, b) == (0, 0)


def test_build_session_keeps_adaptive_execution_and_the_utc_zone(spark):
    from reelstats.session import build_session

    # The test session already exists, so this returns it with the settings applied.
    session = build_session("local[2]", shuffle_partitions=4)
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"
    assert session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert session.conf.get("spark.sql.shuffle.partitions") == "4"
