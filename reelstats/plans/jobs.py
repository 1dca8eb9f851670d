"""One job per analysis, each a function of (session, tables folder).

Every job reads the service's tables from the folder it is given, runs on
Spark, and returns its result as a DataFrame. Jobs that must leave tables
behind (featured rows, splits, models, leaderboards, audits, ingested
deliveries) write them below ``job_folder(spark, job, tables)`` in the shared
checkpoint folder and return the written result, so a rerun replaces the
same files with the same content.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import epoch_to_timestamp, nearest_week, release_year
from ..operators import effects as fx
from ..operators import evaluate, features, ingest, profile, relational, split
from ..sources.tables import TABLE_NAMES, read_as_stored, read_table
from ..session import job_folder, materialize, spread_over_tasks, write_table
from . import study

MODEL_FACTORS = features.MODEL_FACTORS
SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL, over the service's tables as views, stating what job ``name``
    returns; kept in ``sql/<name>.sql`` beside this module."""
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """The jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def _rating_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Delivered rating lines, spread over the task slots when stored in fewer
    partitions, so the line parsing runs in every slot."""
    return spread_over_tasks(_t(spark, tables, "rating_lines"))


def _featured(spark: SparkSession, tables: str) -> DataFrame:
    """Featured rows, with single-file rating input spread before the catalogue join."""
    return features.featured_ratings(spread_over_tasks(_t(spark, tables, "ratings")), _t(spark, tables, "movies"))


def _featured_written(spark: SparkSession, tables: str, job: str) -> DataFrame:
    """The written featured rows, for jobs that draw no split from them."""
    return study.build_featured(_t(spark, tables, "ratings"), _t(spark, tables, "movies"), job_folder(spark, job, tables), salts=())


def _delivered_ratings(spark: SparkSession, tables: str, check_arrival: bool = False) -> DataFrame:
    """Passing delivered rating lines in the rating-log layout."""
    return ingest.as_ratings(ingest.ingest_rating_lines(_rating_lines(spark, tables), check_arrival))


# ---------------------------------------------------------------- sources and parsing


def read_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue lines cut into three text fields (id text, title, genres)."""
    return ingest.movie_line_fields(_t(spark, tables, "movie_lines"))


def cast_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue line fields with the id typed as a 64-bit integer or null."""
    return ingest.cast_movie_fields(ingest.movie_line_fields(_t(spark, tables, "movie_lines")))


def ingest_rating_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Parse delivered rating lines; write the parsed table and the quarantine."""
    out = job_folder(spark, "ingest_rating_lines", tables)
    lines = _rating_lines(spark, tables)
    parsed = ingest.parse_rating_lines(lines)
    flagged = materialize(parsed, "parsed-rating-lines")
    write_table(flagged.filter(F.col("reason").isNotNull()).select(*ingest.QUARANTINE_COLUMNS), f"{out}/quarantine")
    return write_table(
        flagged.filter(F.col("reason").isNull()).select(*ingest.PARSED_RATING_LINE_COLUMNS), f"{out}/parsed"
    )


def quarantined_rating_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Delivered rating lines that fail parsing, with the first failing check."""
    return ingest.quarantined_rating_lines(_rating_lines(spark, tables))


def dedupe_redelivered_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct delivered rating events with first arrival and copy count."""
    return ingest.dedupe_deliveries(ingest.ingest_rating_lines(_rating_lines(spark, tables)))


def ingest_movie_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Parse delivered catalogue lines; write the parsed lines and the quarantine."""
    out = job_folder(spark, "ingest_movie_lines", tables)
    lines = _t(spark, tables, "movie_lines")
    write_table(ingest.quarantined_movie_lines(lines), f"{out}/quarantine")
    return write_table(ingest.ingest_movie_lines(lines), f"{out}/parsed")


def quarantined_movie_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Delivered catalogue lines that cannot enter the catalogue, with the reason."""
    return ingest.quarantined_movie_lines(_t(spark, tables, "movie_lines"))


def merge_movie_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert delivered catalogue lines into the catalogue and write the result."""
    out = job_folder(spark, "merge_movie_catalogue", tables)
    merged = ingest.merge_catalogue(_t(spark, tables, "movies"), ingest.ingest_movie_lines(_t(spark, tables, "movie_lines")))
    return write_table(merged, f"{out}/catalogue")


def append_rating_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """The rating log with every passing delivered line appended.

    Delivered lines are kept in a table of their own. A run adds those whose
    (source, line_no) is not stored yet, so that no line is appended twice and
    none is lost when a later delivery repeats or leaves out earlier ones.
    """
    log = f"{job_folder(spark, 'append_rating_deliveries', tables)}/delivered_lines"
    parsed = ingest.ingest_rating_lines(_rating_lines(spark, tables))
    parsed.limit(0).write.mode("append").parquet(log)  # the table exists from here on
    stored = spark.read.schema(parsed.schema).parquet(log)
    parsed.join(stored.select("source", "line_no"), ["source", "line_no"], "left_anti").write.mode("append").parquet(log)
    delivered = spark.read.schema(parsed.schema).parquet(log).select(*ingest.RATING_COLUMNS)
    return relational.append_rows(_t(spark, tables, "ratings"), delivered)


# ---------------------------------------------------------------- row features and joins


def epoch_to_timestamp_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rating rows with their time as a timestamp."""
    r = _t(spark, tables, "ratings")
    return r.select(*r.columns, epoch_to_timestamp("ts").alias("rating_datetime"))


def nearest_week_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rating rows with the nearest Sunday 00:00 UTC."""
    r = _t(spark, tables, "ratings")
    return r.select(*r.columns, nearest_week("ts").alias("week_of_rating"))


def release_year_job(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue rows with the release year read from the title."""
    m = _t(spark, tables, "movies")
    return m.select(*m.columns, release_year("title").alias("year_of_release"))


def enrich_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Every rating row with title and genres (left join, null-safe)."""
    return features.enrich_ratings(_t(spark, tables, "ratings"), _t(spark, tables, "movies"))


def build_featured_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Write the featured table and the counts of rating rows left out."""
    out = job_folder(spark, "build_featured_ratings", tables)
    ratings = _t(spark, tables, "ratings")
    write_table(features.rejection_counts(ratings), f"{out}/rejections")
    return write_table(features.featured_ratings(ratings, _t(spark, tables, "movies")), f"{out}/featured")


def keep_covered_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Score requests whose user and movie each occur in the rating log."""
    return relational.keep_covered_rows(_t(spark, tables, "score_requests"), _t(spark, tables, "ratings"), ["user_id", "movie_id"])


def removed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Rating rows with no equal row among the passing delivered lines."""
    return relational.removed_rows(_t(spark, tables, "ratings"), _delivered_ratings(spark, tables))


def append_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The rating log followed by the score requests as unrated rows."""
    return relational.append_rows(_t(spark, tables, "ratings"), _t(spark, tables, "score_requests"))


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The first six rating rows by user, movie, time and rating."""
    return relational.preview_rows(_t(spark, tables, "ratings"), ["user_id", "movie_id", "ts", "rating"])


# ---------------------------------------------------------------- profiling


def table_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Row count, column count and every column's name and type, per table, as its files have them."""
    return profile.table_profile({name: read_as_stored(spark, tables, name) for name in TABLE_NAMES})


def missing_value_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per column of ratings and movies: any missing value, and how many."""
    return profile.missing_value_audit({n: _t(spark, tables, n) for n in ("ratings", "movies")})


def distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct movies and users in the rating log."""
    return profile.distinct_counts(_t(spark, tables, "ratings"))


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bounded-memory estimates of distinct movies and users."""
    return profile.approx_distinct_counts(_t(spark, tables, "ratings"))


def key_dependency_check(spark: SparkSession, tables: str) -> DataFrame:
    """Movie ids with more than one title; writes the id and pair counts."""
    out = job_folder(spark, "key_dependency_check", tables)
    violations, summary = profile.key_dependency(_t(spark, tables, "movies"))
    s = write_table(summary, f"{out}/summary").first()
    return violations.select(
        "movie_id", "n_titles", F.lit(s["n_ids"]).cast("long").alias("n_ids"), F.lit(s["n_pairs"]).cast("long").alias("n_pairs")
    )


def rating_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per rating value, the data of the rating distribution chart."""
    return profile.rating_counts(_t(spark, tables, "ratings"))


def empty_string_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue rows with an empty title or genre list."""
    return profile.empty_string_rows(_t(spark, tables, "movies"))


def data_audit_report(spark: SparkSession, tables: str) -> DataFrame:
    """The audit table of the rating log and catalogue, written."""
    out = job_folder(spark, "data_audit_report", tables)
    return write_table(profile.data_audit(_t(spark, tables, "ratings"), _t(spark, tables, "movies")), f"{out}/audit")


def _means(key: str):
    def job(spark: SparkSession, tables: str) -> DataFrame:
        return profile.group_means(_featured(spark, tables), key)

    job.__name__ = f"{key}_means"
    job.__doc__ = f"Raw mean rating and count per {key} over featured ratings."
    return job


movie_means = _means("movie_id")
user_means = _means("user_id")
week_means = _means("week_of_rating")
release_year_means = _means("year_of_release")
genre_means = _means("genres")


def group_mean_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Levels per bin of their mean rating, for each of the five factors."""
    return profile.group_mean_histogram(_featured(spark, tables), MODEL_FACTORS)


def single_genre_means(spark: SparkSession, tables: str) -> DataFrame:
    """Mean rating per individual genre name."""
    return profile.single_genre_means(_featured(spark, tables))


def approx_rating_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based rating quartiles over valid ratings."""
    return profile.approx_quantiles(features.valid_ratings(_t(spark, tables, "ratings")))


# ---------------------------------------------------------------- splits


def rating_strata_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """The rating quantile break points that cut sampling strata."""
    return split.strata_breaks_table(features.valid_ratings(_t(spark, tables, "ratings")))


def stratified_split(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ratings labelled 'sample' (10% per rating stratum) or 'rest'."""
    out = job_folder(spark, "stratified_split", tables)
    rows = write_table(features.valid_ratings(spread_over_tasks(_t(spark, tables, "ratings"))), f"{out}/valid")
    return split.stratified_split(rows, "rating", 0.1, 1, study.OUTER_SALT)


def covered_holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """Featured rows labelled 'development' or 'validation', users and movies covered."""
    out = job_folder(spark, "covered_holdout_split", tables)
    featured = study.build_featured(_t(spark, tables, "ratings"), _t(spark, tables, "movies"), out)
    return study.outer_split(featured, out).select(*study.SPLIT_COLUMNS, "split")


def nested_split(spark: SparkSession, tables: str) -> DataFrame:
    """Development rows labelled 'train' or 'test', all five factors covered."""
    out = job_folder(spark, "nested_split", tables)
    featured = study.build_featured(_t(spark, tables, "ratings"), _t(spark, tables, "movies"), out)
    outer = study.outer_split(featured, out)
    return study.inner_split(study.part(outer, "development"), out).select(*study.SPLIT_COLUMNS, "split")


def prepare_development_and_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Featured, audited and split tables, plus a split summary."""
    out = job_folder(spark, "prepare_development_and_validation", tables)
    ratings, movies = _t(spark, tables, "ratings"), _t(spark, tables, "movies")
    write_table(features.rejection_counts(ratings), f"{out}/rejections")
    write_table(profile.data_audit(ratings, movies), f"{out}/audit")
    featured = study.build_featured(ratings, movies, out, salts=(study.OUTER_SALT,))
    rows = study.split_rows(featured)
    flagged = study.split_flags(rows, study.OUTER_SALT)
    outer = split.covered_split(rows.select(study.SPLIT_COLUMNS), study.OUTER_KEYS, flagged=flagged)
    outer = write_table(outer, f"{out}/outer_split", partition_by=["split"])
    counts = outer.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    moved = split.coverage_report(flagged, study.OUTER_KEYS).select(
        F.lit("moved_back").alias("split"), F.col("n_moved_back").alias("n_rows")
    ).limit(1)
    write_table(counts.unionByName(moved), f"{out}/split_summary")
    return outer.select(*study.SPLIT_COLUMNS, "split")


def holdout_coverage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per split and factor: held-out rows, rows with an unseen level, rows moved back."""
    out = job_folder(spark, "holdout_coverage_report", tables)
    featured = study.build_featured(_t(spark, tables, "ratings"), _t(spark, tables, "movies"), out)
    rows = study.split_rows(featured)
    outer_flags = study.split_flags(rows, study.OUTER_SALT)
    outer = write_table(split.covered_split(rows, study.OUTER_KEYS, flagged=outer_flags), f"{out}/outer_split", partition_by=["split"])
    dev = study.part(outer, "development")
    inner_flags = study.split_flags(dev, study.INNER_SALT)
    a = split.coverage_report(outer_flags, study.OUTER_KEYS).withColumn("split_name", F.lit("outer"))
    b = split.coverage_report(inner_flags, study.INNER_KEYS).withColumn("split_name", F.lit("inner"))
    return write_table(a.unionByName(b), f"{out}/coverage").select(
        "split_name", "position", "factor", "n_held_out", "n_unseen_level", "n_moved_back"
    )


def split_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Rows in each part of the outer and inner splits, with the hold-out draw
    before coverage repair: (split_name, part, n_rows, n_drawn).

    ``n_drawn`` is the number of rows the stratified draw held out before
    repair moved unseen levels back; it repeats on both parts of a split.
    """
    out = job_folder(spark, "split_sizes", tables)
    featured = study.build_featured(_t(spark, tables, "ratings"), _t(spark, tables, "movies"), out)
    rows = study.split_rows(featured)
    outer_flags = study.split_flags(rows, study.OUTER_SALT)
    outer = write_table(
        split.covered_split(rows, study.OUTER_KEYS, flagged=outer_flags), f"{out}/outer_split", partition_by=["split"]
    )
    dev = study.part(outer, "development")
    inner_flags = study.split_flags(dev, study.INNER_SALT)
    inner = write_table(
        split.covered_split(dev, study.INNER_KEYS, names=("train", "test"), flagged=inner_flags),
        f"{out}/inner_split",
        partition_by=["split"],
    )

    def sizes(name: str, parts: DataFrame, flags: DataFrame) -> DataFrame:
        drawn = flags.agg(F.count_if(F.col("sampled")).alias("n_drawn")).first()["n_drawn"]
        counts = parts.groupBy(F.col("split").alias("part")).agg(F.count(F.lit(1)).alias("n_rows"))
        return counts.select(F.lit(name).alias("split_name"), "part", "n_rows", F.lit(drawn).cast("long").alias("n_drawn"))

    table = sizes("outer", outer, outer_flags).unionByName(sizes("inner", inner, inner_flags))
    return write_table(table, f"{out}/sizes")


# ---------------------------------------------------------------- models


def global_mean(spark: SparkSession, tables: str) -> DataFrame:
    """The mean rating over featured rows (the naive model) and the row count."""
    from ..functions import strict_avg

    return _featured(spark, tables).agg(strict_avg("rating").alias("mu"), F.count(F.lit(1)).alias("n_rows"))


def _fit_on_featured(spark: SparkSession, tables: str, job: str, factors: list[str]) -> fx.EffectModel:
    return fx.fit_effects(_featured_written(spark, tables, job), factors)


def _effect(depth: int):
    factor = MODEL_FACTORS[depth - 1]

    def job(spark: SparkSession, tables: str) -> DataFrame:
        model = _fit_on_featured(spark, tables, f"effect_{factor}", MODEL_FACTORS[:depth])
        return model.effect(factor).select(factor, "effect", "n_ratings")

    job.__name__ = f"{factor}_effect"
    job.__doc__ = f"The {factor} effect fitted after the mean and the earlier factors on all featured rows."
    return job


movie_effect = _effect(1)
user_effect = _effect(2)
week_effect = _effect(3)
release_year_effect = _effect(4)
genre_effect = _effect(5)


def _fitted_or_stored(spark: SparkSession, tables: str, job: str, factors: list[str], stored: str | None) -> fx.EffectModel:
    return fx.load_model(spark, stored) if stored else _fit_on_featured(spark, tables, job, factors)


def fit_effect_model(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Fit the five-factor model on featured rows and write it as one table.

    ``store`` names a new folder to keep the model in, for the scoring jobs.
    """
    out = job_folder(spark, "fit_effect_model", tables)
    model = fx.fit_effects(_featured_written(spark, tables, "fit_effect_model"), MODEL_FACTORS)
    if store:
        fx.save_model(model, store)
    return write_table(model.model_table(), f"{out}/model")


def user_first_effects(spark: SparkSession, tables: str) -> DataFrame:
    """User then movie effects (the reverse order), as (factor, level, effect, n_ratings)."""
    model = _fit_on_featured(spark, tables, "user_first_effects", ["user_id", "movie_id"])
    parts = [
        model.effect(f).select(F.lit(f).alias("factor"), F.col(f).alias("level"), "effect", "n_ratings")
        for f in ("user_id", "movie_id")
    ]
    return parts[0].unionByName(parts[1])


def training_rmse_by_depth(spark: SparkSession, tables: str) -> DataFrame:
    """In-sample error of the six nested models on the rows they were fitted on."""
    featured = _featured_written(spark, tables, "training_rmse_by_depth")
    model = fx.fit_effects(featured, MODEL_FACTORS)
    return fx.depth_leaderboard(model, featured).select("depth", "rmse", "n_rows")


def predict_ratings(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """mu + movie effect + user effect for every score request (null when unseen).

    ``model`` is the folder of a stored model; without it, one is fitted on the rating log.
    """
    model = _fitted_or_stored(spark, tables, "predict_ratings", MODEL_FACTORS[:2], model)
    return model.predict(_t(spark, tables, "score_requests"), 2).select("request_id", "prediction")


def score_requests_full(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Five-factor predictions for score requests; an unseen level adds 0 and is counted.

    ``model`` is the folder of a stored model; without it, one is fitted on the rating log.
    """
    out = job_folder(spark, "score_requests_full", tables)
    model = _fitted_or_stored(spark, tables, "score_requests_full", MODEL_FACTORS, model)
    reqs = features.request_features(_t(spark, tables, "score_requests"), _t(spark, tables, "movies"))
    scored = model.with_effects(reqs)
    k = len(MODEL_FACTORS)
    pred = F.lit(model.mu).cast("double")
    unseen = F.lit(0)
    for i in range(k):
        pred = pred + F.coalesce(F.col(f"_e{i}"), F.lit(0.0))
        unseen = unseen + F.col(f"_e{i}").isNull().cast("int")
    result = scored.select("request_id", pred.alias("prediction"), unseen.cast("int").alias("n_unseen"))
    return write_table(result, f"{out}/predictions")


def rmse(spark: SparkSession, tables: str) -> DataFrame:
    """Error of the naive mean on newly delivered ratings."""
    from ..functions import strict_avg

    mu = _featured(spark, tables).agg(strict_avg("rating").alias("mu")).first()["mu"]
    labels = _delivered_ratings(spark, tables)
    return evaluate.rmse(labels, "rating", F.lit(mu).cast("double"))


def refit_with_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Movie and user effects refreshed on the rating log plus delivered ratings."""
    out = job_folder(spark, "refit_with_deliveries", tables)
    log = relational.append_rows(features.valid_ratings(spread_over_tasks(_t(spark, tables, "ratings"))), _delivered_ratings(spark, tables))
    log = write_table(log, f"{out}/rating_log")
    model = fx.fit_effects(log, ["movie_id", "user_id"])
    spark_ = log.sparkSession
    mu = spark_.createDataFrame([("mu", None, model.mu)], "factor string, level bigint, effect double")
    parts = [model.effect(f).select(F.lit(f).alias("factor"), F.col(f).alias("level"), "effect") for f in ("movie_id", "user_id")]
    return write_table(mu.unionByName(parts[0]).unionByName(parts[1]), f"{out}/model")


def delivery_holdout_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Six nested models fitted on the whole log, scored on delivered ratings."""
    out = job_folder(spark, "delivery_holdout_leaderboard", tables)
    model = fx.fit_effects(_featured_written(spark, tables, "delivery_holdout_leaderboard"), MODEL_FACTORS)
    test = features.add_features(features.enrich_ratings(_delivered_ratings(spark, tables), _t(spark, tables, "movies")))
    return write_table(fx.depth_leaderboard(model, test), f"{out}/leaderboard")


def model_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Six nested models fitted on train and scored on test."""
    out = job_folder(spark, "model_leaderboard", tables)
    featured = study.build_featured(_t(spark, tables, "ratings"), _t(spark, tables, "movies"), out)
    outer = study.outer_split(featured, out)
    inner = study.inner_split(study.part(outer, "development"), out)
    _, board = study.model_leaderboard(inner, out)
    return board


def select_best_model(spark: SparkSession, tables: str) -> DataFrame:
    """The leaderboard row with the lowest test error."""
    return evaluate.select_best(model_leaderboard(spark, tables))


def final_validation(spark: SparkSession, tables: str) -> DataFrame:
    """The six test rows plus the final refit scored on validation."""
    out = job_folder(spark, "final_validation", tables)
    featured = study.build_featured(_t(spark, tables, "ratings"), _t(spark, tables, "movies"), out)
    outer = study.outer_split(featured, out)
    inner = study.inner_split(study.part(outer, "development"), out)
    _, board = study.model_leaderboard(inner, out)
    _, seven = study.final_validation(outer, board, out)
    return seven


def final_validation_by_depth(spark: SparkSession, tables: str) -> DataFrame:
    """The refit on development scored on validation at every depth 0..5.

    Shows whether the depth chosen on the inner test rows also wins on the
    validation rows. Same columns as the leaderboard; the depth 5 row is the
    final validation row. The inner split is not needed.
    """
    out = job_folder(spark, "final_validation_by_depth", tables)
    featured = study.build_featured(_t(spark, tables, "ratings"), _t(spark, tables, "movies"), out)
    outer = study.outer_split(featured, out)
    final = fx.fit_effects(study.part(outer, "development"), MODEL_FACTORS)
    return write_table(fx.depth_leaderboard(final, study.part(outer, "validation")), f"{out}/leaderboard")


def unseen_week_report(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out rows per rounded week that the model they are scored with never saw.

    The outer split covers only users and movies, so a validation week absent
    from development leaves a null prediction. The inner split covers weeks
    too, so its test rows have no such week. Rows: (split_name, part,
    week_of_rating, n_rows).
    """
    out = job_folder(spark, "unseen_week_report", tables)
    featured = study.build_featured(_t(spark, tables, "ratings"), _t(spark, tables, "movies"), out)
    outer = study.outer_split(featured, out)
    key = "week_of_rating"
    weeks = relational.unseen_levels(study.part(outer, "validation"), study.part(outer, "development"), key)
    report = weeks.select(F.lit("outer").alias("split_name"), F.lit("validation").alias("part"), key, "n_rows")
    return write_table(report, f"{out}/unseen_weeks")


def run_rating_study(spark: SparkSession, tables: str) -> DataFrame:
    """The whole study: audit, features, two splits, six models, validation."""
    out = job_folder(spark, "run_rating_study", tables)
    ratings, movies = _t(spark, tables, "ratings"), _t(spark, tables, "movies")
    write_table(profile.data_audit(ratings, movies), f"{out}/audit")
    return study.run_study(ratings, movies, out).leaderboard
