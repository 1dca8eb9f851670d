"""Tables whose files have other columns than declared."""

from __future__ import annotations

from conftest import rows_of
from reelstats.plans import jobs
from reelstats.sources.tables import SCHEMAS, schema_differences, table_path


def _write(spark, folder, changed):
    for name, schema in SCHEMAS.items():
        rows = spark.createDataFrame([], schema)
        changed.get(name, lambda df: df)(rows).write.parquet(table_path(folder, name))


def test_extra_missing_and_retyped_columns_are_reported(spark, tmp_path):
    folder = str(tmp_path)
    _write(
        spark,
        folder,
        {
            "ratings": lambda df: df.selectExpr("user_id", "movie_id", "CAST(rating AS float) AS rating", "ts", "'web' AS `sent.by`"),
            "movies": lambda df: df.drop("genres"),
        },
    )
    assert sorted(schema_differences(spark, folder), key=str) == [
        ("movies", "genres", "string", None),
        ("ratings", "rating", "double", "float"),
        ("ratings", "sent.by", None, "string"),
    ]
    got = rows_of(jobs.table_profile(spark, folder).where("table_name IN ('ratings', 'movies')"), "table_name", "position", "column_name", "data_type", "n_rows", "n_columns")
    assert got == [
        ("movies", 1, "movie_id", "bigint", 0, 2),
        ("movies", 2, "title", "string", 0, 2),
        ("ratings", 1, "user_id", "bigint", 0, 5),
        ("ratings", 2, "movie_id", "bigint", 0, 5),
        ("ratings", 3, "rating", "float", 0, 5),
        ("ratings", 4, "ts", "bigint", 0, 5),
        ("ratings", 5, "sent.by", "string", 0, 5),
    ]


def test_the_sample_tables_are_as_declared(spark, small_tables):
    assert schema_differences(spark, small_tables) == []
