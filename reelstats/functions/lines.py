"""Parse rules for delivered text lines, as column expressions.

Rating lines have the layout ``user::movie::rating::ts``; catalogue lines
``id::title::genres``. Both rules run inside generated code: no Python
touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import HALF_STEP_RATINGS, col_of

# Characters removed from both ends of a rating line before it is split.
RATING_LINE_TRIM = " \t\r\n"
# Plain decimal integers (ids and times) and decimal numbers with a point (ratings).
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+([.][0-9]+)?\z"
# A catalogue id: an optional sign followed by digits only.
CATALOGUE_ID_PATTERN = r"^[+-]?[0-9]+\z"

# Quarantine reasons for rating lines, in the order the checks run.
RATING_LINE_REASONS = ["blank", "field_count", "bad_number", "rating_domain", "future_ts"]
# Quarantine reasons for catalogue lines.
MOVIE_LINE_REASONS = ["blank", "bad_id"]


def integer_field(text: Column) -> Column:
    """A plain decimal integer as a 64-bit number, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def decimal_field(text: Column) -> Column:
    """A plain decimal number with a point or none, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_rating_line(line: str | Column, arrived_at: str | Column | None = None) -> Column:
    """A struct with the typed fields of a rating line and its first failing check.

    Fields: ``user_id``, ``movie_id``, ``rating``, ``ts`` (null unless the
    line passes) and ``reason`` (null when it passes, else one of
    ``RATING_LINE_REASONS``). With ``arrived_at`` given, a time after the
    arrival second fails as 'future_ts'.
    """
    trimmed = F.btrim(col_of(line), F.lit(RATING_LINE_TRIM))
    parts = F.split(trimmed, "::", -1)
    u_txt, m_txt, r_txt, t_txt = (F.get(parts, i) for i in range(4))
    user_id = integer_field(u_txt)
    movie_id = integer_field(m_txt)
    ts = integer_field(t_txt)
    rating = decimal_field(r_txt)
    numbers_ok = user_id.isNotNull() & movie_id.isNotNull() & ts.isNotNull() & rating.isNotNull()
    in_domain = rating.isin(HALF_STEP_RATINGS)
    reason = (
        F.when(trimmed == "", F.lit("blank"))
        .when(F.size(parts) != 4, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(~in_domain, F.lit("rating_domain"))
    )
    if arrived_at is not None:
        reason = reason.when(ts > F.unix_seconds(col_of(arrived_at)), F.lit("future_ts"))
    ok = reason.isNull()
    return F.struct(
        F.when(ok, user_id).alias("user_id"),
        F.when(ok, movie_id).alias("movie_id"),
        F.when(ok, rating).alias("rating"),
        F.when(ok, ts).alias("ts"),
        reason.alias("reason"),
    )


def split_movie_line(line: str | Column) -> Column:
    """A struct of the three text fields of a catalogue line.

    The line is cut at its first two '::' only, so the genres keep any
    further '::'. Missing fields are '' (never null); nothing is trimmed and
    quotes have no meaning.
    """
    parts = F.split(col_of(line), "::", 3)
    return F.struct(
        F.coalesce(F.get(parts, 0), F.lit("")).alias("movie_id_text"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("title"),
        F.coalesce(F.get(parts, 2), F.lit("")).alias("genres"),
    )


def catalogue_id(text: str | Column) -> Column:
    """A catalogue id text as a 64-bit integer, or null unless it is an optional
    sign followed by digits that fit."""
    t = col_of(text)
    return F.when(t.rlike(CATALOGUE_ID_PATTERN), t.try_cast("long"))


def movie_line_reason(line: str | Column) -> Column:
    """Null for a catalogue line that parses, else 'blank' or 'bad_id'."""
    ln = col_of(line)
    id_text = split_movie_line(ln).getField("movie_id_text")
    return F.when(ln == "", F.lit("blank")).when(catalogue_id(id_text).isNull(), F.lit("bad_id"))
