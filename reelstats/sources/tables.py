"""The service's tables with declared schemas, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

RATINGS_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("rating", DoubleType()),
        StructField("ts", LongType()),
    ]
)

MOVIES_SCHEMA = StructType(
    [
        StructField("movie_id", LongType()),
        StructField("title", StringType()),
        StructField("genres", StringType()),
    ]
)

DELIVERY_LINES_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)

SCORE_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", LongType()),
        StructField("movie_id", LongType()),
        StructField("ts", LongType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": DELIVERY_LINES_SCHEMA,
    "movie_lines": DELIVERY_LINES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}

TABLE_NAMES = list(SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Declaring the schema skips inference. A declared column that the files
    lack reads as null.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_as_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` with the schema of its own files, whatever was declared."""
    return spark.read.parquet(table_path(folder, name))


def schema_differences(spark: SparkSession, folder: str) -> list[tuple[str, str, str | None, str | None]]:
    """Where the files' schemas depart from the declared ones.

    One (table, column, declared type, stored type) per column that is
    missing (no stored type), extra (no declared type) or of another type.
    Only file footers are read.
    """
    found = []
    for name, schema in SCHEMAS.items():
        declared = {f.name: f.dataType.simpleString() for f in schema}
        stored = {f.name: f.dataType.simpleString() for f in read_as_stored(spark, folder, name).schema}
        found += [(name, c, declared.get(c), stored.get(c)) for c in declared | stored if declared.get(c) != stored.get(c)]
    return found
