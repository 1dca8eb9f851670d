"""Profiling and audit operators over the rating log and the catalogue.

Every operator is an aggregation that Spark runs with partial (map-side)
aggregation; results are small tables, never the rows themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import genre_names, is_half_step, is_missing, strict_avg
from ..functions.columns import is_floating

# Histogram of per-level mean ratings: 30 bins over [0, 5], centred on
# 0, 5/29, ..., 5 and closed on the right.
HIST_BINS = 30
HIST_LOW = 0.0
HIST_HIGH = 5.0
# Keeps a mean lying exactly on a bin edge in the lower bin despite rounding.
HIST_EDGE_TOLERANCE = 1e-8


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: (table_name, position, column_name,
    data_type, n_rows, n_columns). All tables are counted in one job."""
    spark = next(iter(tables.values())).sparkSession
    counts = _union_all(
        [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    )
    layout = spark.createDataFrame(
        [
            (name, i + 1, f.name, f.dataType.simpleString(), len(df.columns))
            for name, df in tables.items()
            for i, f in enumerate(df.schema.fields)
        ],
        "table_name string, position int, column_name string, data_type string, n_columns int",
    )
    return F.broadcast(layout).join(counts, "table_name").select(
        "table_name", "position", "column_name", "data_type", "n_rows", "n_columns"
    )


def missing_value_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: whether any value is missing (null, or NaN in a floating
    column) and how many. Empty strings are not missing; an empty table
    gives false, never null. One aggregation per table."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(
            *[F.count_if(is_missing(f.name, is_floating(f.dataType))).alias(f"m{i}") for i, f in enumerate(df.schema.fields)]
        )
        entries = [
            F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("n_missing"))
            for i, f in enumerate(df.schema.fields)
        ]
        frames.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries))))
    out = _union_all(frames)
    return out.select("table_name", "column_name", (F.col("n_missing") > 0).alias("has_missing"), "n_missing")


def distinct_counts(ratings: DataFrame) -> DataFrame:
    """Exact distinct movies and users (null counts as one value) and the row count."""
    return ratings.agg(
        F.count_distinct(F.struct("movie_id")).alias("n_movies"),
        F.count_distinct(F.struct("user_id")).alias("n_users"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null movies and users.

    Memory per task is fixed by ``rsd`` (1% relative standard deviation by
    default), whatever the number of rows; repeated rows change nothing.
    """
    return ratings.agg(
        F.approx_count_distinct("movie_id", rsd).cast("long").alias("n_movies_est"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("n_users_est"),
    )


def approx_quantiles(rows: DataFrame, label: str = "rating", probs: list[float] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of ``label`` from a bounded-memory sketch: (p, quantile).

    The rank error is at most ``1/accuracy`` of the row count; the 0 and 100%
    quantiles are the exact minimum and maximum.
    """
    probs = probs or [0.0, 0.25, 0.5, 0.75, 1.0]
    one = rows.agg(
        F.percentile_approx(label, probs, accuracy).alias("q"), F.min(label).alias("lo"), F.max(label).alias("hi")
    )
    entries = []
    for i, p in enumerate(probs):
        value = F.col("lo") if p == 0.0 else F.col("hi") if p == 1.0 else F.col("q")[i]
        entries.append(F.struct(F.lit(float(p)).alias("p"), value.cast("double").alias("quantile")))
    return one.select(F.inline(F.array(*entries)))


def key_dependency(movies: DataFrame, key: str = "movie_id", value: str = "title") -> tuple[DataFrame, DataFrame]:
    """Does ``key`` determine ``value``? Returns (violations, summary).

    ``violations`` holds each key with more than one distinct value (null is
    a value) and ``n_titles``; ``summary`` is one row of ``n_ids`` (distinct
    keys) and ``n_pairs`` (distinct pairs). Values compare exactly.
    """
    pairs = movies.select(key, value).distinct()
    per_key = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n_titles"))
    summary = per_key.agg(F.count(F.lit(1)).alias("n_ids"), F.sum("n_titles").cast("long").alias("n_pairs"))
    return per_key.filter(F.col("n_titles") > 1), summary


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rows per rating value, out-of-domain values, null and NaN included."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def group_means(rows: DataFrame, key: str, label: str = "rating") -> DataFrame:
    """Raw mean and row count of ``label`` per level of ``key`` (null is a level)."""
    return rows.groupBy(key).agg(strict_avg(label).alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings"))


def histogram_bin(x: Column, bins: int = HIST_BINS, lo: float = HIST_LOW, hi: float = HIST_HIGH) -> Column:
    """Bin of ``x`` among ``bins`` bins centred on lo .. hi, closed on the right;
    null outside [lo, hi]."""
    idx = F.ceil((x - F.lit(lo)) * F.lit(float(bins - 1)) / F.lit(hi - lo) - F.lit(0.5) - F.lit(HIST_EDGE_TOLERANCE))
    return F.when((x >= lo) & (x <= hi), idx.cast("int"))


def group_mean_histogram(rows: DataFrame, factors: list[str], label: str = "rating") -> DataFrame:
    """Per factor, how many levels have their mean rating in each bin.

    All factors are grouped in one scan with grouping sets; every bin of
    every factor appears, empty ones with 0. Returns (factor, bin, lower,
    upper, n_groups).
    """
    spark = rows.sparkSession
    tagged = rows.select(*factors, label)
    means = tagged.groupingSets([[f] for f in factors], *factors).agg(
        strict_avg(label).alias("_mean"), F.grouping_id().alias("_gid")
    )
    n = len(factors)
    # grouping_id has a bit set (most significant first) for every column left out of the set.
    factor_of_gid = F.lit(None).cast("string")
    for i, f in enumerate(factors):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        factor_of_gid = F.when(F.col("_gid") == gid, F.lit(f)).otherwise(factor_of_gid)
    binned = means.select(factor_of_gid.alias("factor"), histogram_bin(F.col("_mean")).alias("bin"))
    counts = binned.filter(F.col("bin").isNotNull()).groupBy("factor", "bin").agg(F.count(F.lit(1)).alias("n_groups"))
    width = (HIST_HIGH - HIST_LOW) / (HIST_BINS - 1)
    grid = spark.range(HIST_BINS).select(
        F.col("id").cast("int").alias("bin"), F.explode(F.array(*[F.lit(f) for f in factors])).alias("factor")
    )
    return (
        F.broadcast(grid)
        .join(counts, ["factor", "bin"], "left")
        .select(
            "factor",
            "bin",
            (F.lit(HIST_LOW) + (F.col("bin") - F.lit(0.5)) * F.lit(width)).alias("lower"),
            (F.lit(HIST_LOW) + (F.col("bin") + F.lit(0.5)) * F.lit(width)).alias("upper"),
            F.coalesce(F.col("n_groups"), F.lit(0)).cast("long").alias("n_groups"),
        )
    )


def single_genre_means(rows: DataFrame, label: str = "rating") -> DataFrame:
    """Mean rating per individual genre; a rating counts once toward each
    distinct name in its '|'-separated list.

    Sums and counts are taken per whole genre string first, so the split
    expands one row per combination rather than one per rating.
    """
    per_combo = rows.groupBy("genres").agg(
        F.sum(label).alias("_sum"), F.count(F.lit(1)).alias("_n"), F.count(label).alias("_nn")
    )
    names = per_combo.select(F.explode(genre_names("genres")).alias("genre"), "_sum", "_n", "_nn")
    return names.groupBy("genre").agg(
        F.when(F.sum("_n") == F.sum("_nn"), F.sum("_sum") / F.sum("_n")).alias("mean_rating"),
        F.sum("_n").cast("long").alias("n_ratings"),
    )


def empty_string_rows(movies: DataFrame) -> DataFrame:
    """Catalogue rows whose title or genres is exactly '' (no trimming; nulls do not match)."""
    et = F.coalesce(F.col("title") == "", F.lit(False))
    eg = F.coalesce(F.col("genres") == "", F.lit(False))
    return movies.filter(et | eg).select("movie_id", "title", "genres", et.alias("empty_title"), eg.alias("empty_genres"))


def _metric(df: DataFrame, name: str, value: Column) -> DataFrame:
    return df.agg(value.cast("long").alias("value")).select(F.lit(name).alias("metric"), "value")


def data_audit(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One (metric, value) row per audit measure of the rating log and catalogue."""
    any_missing_rating = reduce(
        lambda a, b: a | b, [is_missing(f.name, is_floating(f.dataType)) for f in ratings.schema.fields]
    )
    any_missing_movie = reduce(lambda a, b: a | b, [is_missing(f.name, is_floating(f.dataType)) for f in movies.schema.fields])
    off_domain = F.col("rating").isNotNull() & ~is_half_step("rating")
    ids_several, dep_summary = key_dependency(movies)
    catalogue_ids = movies.select(F.col("movie_id").alias("_mid")).distinct()
    known = ratings.filter(F.col("movie_id").isNotNull())
    unknown = known.join(catalogue_ids, known["movie_id"] == catalogue_ids["_mid"], "left_anti")
    r = ratings.agg(
        F.count(F.lit(1)).alias("ratings_rows"),
        F.count_if(any_missing_rating).alias("ratings_missing"),
        F.count_if(off_domain).alias("ratings_off_domain"),
    )
    m = movies.agg(
        F.count(F.lit(1)).alias("movies_rows"),
        F.count_if(any_missing_movie).alias("movies_missing"),
        F.count_if(F.coalesce(F.col("title") == "", F.lit(False))).alias("empty_titles"),
        F.count_if(F.coalesce(F.col("genres") == "", F.lit(False))).alias("empty_genres"),
    )
    dc = distinct_counts(ratings)

    def unpivot(df: DataFrame, names: list[str]) -> DataFrame:
        entries = [F.struct(F.lit(n).alias("metric"), F.col(n).cast("long").alias("value")) for n in names]
        return df.select(F.inline(F.array(*entries)))

    frames = [
        unpivot(r, ["ratings_rows", "ratings_missing", "ratings_off_domain"]),
        unpivot(m, ["movies_rows", "movies_missing", "empty_titles", "empty_genres"]),
        unpivot(dc.withColumnRenamed("n_movies", "distinct_movies").withColumnRenamed("n_users", "distinct_users"), ["distinct_movies", "distinct_users"]),
        unpivot(
            dep_summary.withColumnRenamed("n_ids", "distinct_catalogue_ids").withColumnRenamed("n_pairs", "distinct_id_title_pairs"),
            ["distinct_catalogue_ids", "distinct_id_title_pairs"],
        ),
        _metric(ids_several, "ids_with_several_titles", F.count(F.lit(1))),
        # Rows minus distinct rows: each group of equal rows adds its copies beyond the first.
        _metric(
            ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("_c")),
            "repeated_rating_rows",
            F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)),
        ),
        _metric(unknown, "unknown_movie_rows", F.count(F.lit(1))),
    ]
    return _union_all(frames)
