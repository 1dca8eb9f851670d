"""Zip archives of rating and catalogue files.

Spark cannot split a zip file, so each archive is one task: the archive's
bytes arrive through the ``binaryFile`` source (at most 2 GB per archive),
and the member is decompressed as a stream and handed back in bounded
batches of lines. Many archives read in parallel, one task each.
"""

from __future__ import annotations

import io
import os
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import read_movies, read_ratings

# Executors need no installed copy of this module: its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_LINES_SCHEMA = "archive string, line_no long, line string"
# Lines handed back to Spark per batch.
_BATCH_LINES = 50_000


def _member_name(names: list[str], member: str) -> str | None:
    for n in names:
        if n == member or n.endswith("/" + member):
            return n
    return None


def _archive_lines(member: str):
    def lines_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                archive = os.path.basename(path)
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    name = _member_name(zf.namelist(), member)
                    if name is None:
                        continue
                    with zf.open(name) as raw:
                        text = io.TextIOWrapper(raw, encoding="utf-8", newline="\n")
                        numbers: list[int] = []
                        lines: list[str] = []
                        for i, line in enumerate(text, start=1):
                            numbers.append(i)
                            lines.append(line[:-1] if line.endswith("\n") else line)
                            if len(lines) >= _BATCH_LINES:
                                yield pd.DataFrame({"archive": archive, "line_no": numbers, "line": lines})
                                numbers, lines = [], []
                        if lines:
                            yield pd.DataFrame({"archive": archive, "line_no": numbers, "line": lines})

    return lines_of


def read_archive_lines(spark: SparkSession, folder: str, member: str, glob: str = "*.zip") -> DataFrame:
    """One row per line of ``member`` in every zip archive under ``folder``:
    (archive file name, 1-based line number, line without its '\\n').

    Text is decoded as UTF-8 and kept as it is; empty lines are rows.
    Archives without the member contribute nothing.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInPandas(_archive_lines(member), ARCHIVE_LINES_SCHEMA)


def load_rating_archives(
    spark: SparkSession, folder: str, ratings_member: str = "ratings.dat", movies_member: str = "movies.dat"
) -> tuple[DataFrame, DataFrame]:
    """Ratings and catalogue from every archive in ``folder``.

    Ratings are parsed with the declared schema and a malformed line fails
    the job; catalogue lines are cut at their first two '::' and the id
    typed as a 64-bit integer (null when it is not one).
    """
    rating_lines = read_archive_lines(spark, folder, ratings_member).select(F.col("line").alias("value"))
    movie_lines = read_archive_lines(spark, folder, movies_member).select(F.col("line").alias("value"))
    ratings = read_ratings(spark, rating_lines)
    fields = read_movies(spark, movie_lines)
    movies = fields.select(
        F.when(F.col("movie_id_text").rlike("^[+-]?[0-9]+$"), F.col("movie_id_text").try_cast("long")).alias("movie_id"),
        "title",
        "genres",
    )
    return ratings, movies
