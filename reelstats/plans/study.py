"""The rating study: featured table, outer and inner covered splits, six nested
models on the inner test rows, and the final refit scored on validation.

Every stage writes its table below one output folder, so a rerun with the
same inputs replaces the same files with identical content, and each later
stage starts from written files rather than from the whole lineage.

The full log is written twice: as the featured table and as the outer split.
Both carry the start of each row's split hashes, so a draw is a comparison,
and the inner split writes only the rows that it draws.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import row_hash, row_text, stored_order
from ..operators.effects import EffectModel, depth_leaderboard, fit_effects
from ..operators.evaluate import validation_row
from ..operators.features import MODEL_FACTORS, featured_ratings
from ..operators.split import covered_split, sample_flags
from ..session import materialize, spread_over_tasks, write_table

# Columns of a split table (the featured columns without the rating instant).
SPLIT_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres", "week_of_rating", "year_of_release"]
# The columns that identify a rating row for the split hash. They are plain
# values, so the hash does not depend on how timestamps print.
ROW_ID_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres"]
# Keys checked by coverage repair: the outer split covers users and movies,
# the inner split every factor of the model.
OUTER_KEYS = ["movie_id", "user_id"]
INNER_KEYS = MODEL_FACTORS
OUTER_SALT = "outer"
INNER_SALT = "inner"


def order_column(salt: str, seed: int) -> str:
    """The column that holds a row's place in the order of one draw."""
    return f"{salt}_order_{seed}"


def split_rows(rows: DataFrame) -> DataFrame:
    """The columns of a split table, and the stored draw orders as far as ``rows`` has them."""
    starts = tuple(f"{salt}_order_" for salt in (OUTER_SALT, INNER_SALT))
    return rows.select(*SPLIT_COLUMNS, *[c for c in rows.columns if c.startswith(starts)])


def build_featured(
    ratings: DataFrame, movies: DataFrame, out: str, seed: int = 1, salts: tuple[str, ...] = (OUTER_SALT, INNER_SALT)
) -> DataFrame:
    """Write and return the featured table with its draw orders, spread over at least one file per task slot.

    ``salts`` names the draws that will follow; a job that only fits a model
    on the table needs none, and no row is hashed for it.

    The rating rows are spread before the catalogue join, so that the join
    and the feature expressions run in every task slot rather than in the
    one task that scans a single-file table. Large inputs, already split
    into many partitions, are not reshuffled.
    """
    rows = featured_ratings(spread_over_tasks(ratings), movies)
    if not salts:
        return write_table(rows, f"{out}/featured")
    # All hashes are of the same text, built once per row.
    rows = rows.withColumn("_row", row_text(ROW_ID_COLUMNS))
    orders = {order_column(salt, seed): stored_order(row_hash(seed, salt, ["_row"])) for salt in salts}
    return write_table(rows.withColumns(orders).drop("_row"), f"{out}/featured")


def split_flags(rows: DataFrame, salt: str, seed: int = 1, p: float = 0.1) -> DataFrame:
    """The stratified draw over split rows. It is read several times, so without a stored order it is written."""
    rows = split_rows(rows)
    order = order_column(salt, seed)
    if order in rows.columns:
        return sample_flags(rows, "rating", p, seed, salt, id_cols=ROW_ID_COLUMNS, order=order)
    return materialize(sample_flags(rows, "rating", p, seed, salt, id_cols=ROW_ID_COLUMNS), f"flags-{salt}")


def outer_split(featured: DataFrame, out: str, seed: int = 1, p: float = 0.1) -> DataFrame:
    """Featured rows labelled 'development' or 'validation', written partitioned by split."""
    rows = split_rows(featured)
    flagged = split_flags(rows, OUTER_SALT, seed, p)
    split = covered_split(rows.drop(order_column(OUTER_SALT, seed)), OUTER_KEYS, names=("development", "validation"), flagged=flagged)
    return write_table(split, f"{out}/outer_split", partition_by=["split"])


def inner_split(development: DataFrame, out: str, seed: int = 1, p: float = 0.1) -> DataFrame:
    """Development rows labelled 'train' or 'test', every test level of all five factors covered.

    Only the drawn rows are written; the others are read from ``development``.
    """
    rows = split_rows(development)
    flagged = split_flags(rows, INNER_SALT, seed, p)
    return covered_split(rows, INNER_KEYS, names=("train", "test"), flagged=flagged, drawn_path=f"{out}/inner_drawn")


def part(split: DataFrame, name: str) -> DataFrame:
    """One side of a written split (a partition read)."""
    return split_rows(split.filter(F.col("split") == name))


@dataclass
class StudyResult:
    featured: DataFrame
    outer: DataFrame
    inner: DataFrame
    model: EffectModel
    final_model: EffectModel
    leaderboard: DataFrame


def write_model(model: EffectModel, path: str) -> DataFrame:
    return write_table(model.model_table(), path)


def model_leaderboard(inner: DataFrame, out: str, factors: list[str] = MODEL_FACTORS) -> tuple[EffectModel, DataFrame]:
    """Fit on the train rows and score every depth on the test rows."""
    model = fit_effects(part(inner, "train"), factors)
    write_model(model, f"{out}/model_train")
    board = write_table(depth_leaderboard(model, part(inner, "test")), f"{out}/leaderboard_test")
    return model, board


def final_validation(
    outer: DataFrame, board: DataFrame, out: str, factors: list[str] = MODEL_FACTORS
) -> tuple[EffectModel, DataFrame]:
    """Refit on development, score validation with every factor, append the row."""
    final = fit_effects(part(outer, "development"), factors)
    write_model(final, f"{out}/model_final")
    row = validation_row(final, part(outer, "validation"))
    seven = write_table(board.unionByName(row), f"{out}/leaderboard")
    return final, seven


def run_study(ratings: DataFrame, movies: DataFrame, out: str, seed: int = 1, p: float = 0.1) -> StudyResult:
    """The whole study, each stage written below ``out``."""
    featured = build_featured(ratings, movies, out, seed)
    outer = outer_split(featured, out, seed, p)
    inner = inner_split(part(outer, "development"), out, seed, p)
    model, board = model_leaderboard(inner, out)
    final, seven = final_validation(outer, board, out)
    return StudyResult(featured, outer, inner, model, final, seven)
