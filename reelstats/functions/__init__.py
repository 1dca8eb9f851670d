"""Column expressions: parse rules, time and title features, strict aggregates."""

from .calendar import day_label, epoch_to_timestamp, nearest_week, nearest_week_seconds
from .columns import HALF_STEP_RATINGS, is_half_step, is_missing, row_hash, strict_avg
from .lines import catalogue_id, movie_line_reason, parse_rating_line, split_movie_line
from .titles import genre_names, release_year

__all__ = [
    "HALF_STEP_RATINGS",
    "catalogue_id",
    "day_label",
    "epoch_to_timestamp",
    "genre_names",
    "is_half_step",
    "is_missing",
    "movie_line_reason",
    "nearest_week",
    "nearest_week_seconds",
    "parse_rating_line",
    "release_year",
    "row_hash",
    "split_movie_line",
    "strict_avg",
]
