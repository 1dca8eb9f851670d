"""Time columns: rating instants, weeks rounded to the nearest Sunday, and
calendar labels. All of them are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col_of

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 604_800
# 1970-01-01 was a Thursday: shifting by 43,200 s puts the week's midpoint
# (Wednesday 12:00) on a multiple of a week, and 302,400 s is half a week.
HALF_WEEK = 302_400
WEEK_PHASE = 43_200
# Unix seconds beyond this distance from 1970, less a week, have no timestamp.
FURTHEST_SECONDS = 9_223_372_036_854 - SECONDS_PER_WEEK


def epoch_to_timestamp(ts: str | Column) -> Column:
    """Unix seconds to a timestamp instant (null stays null, and times beyond a timestamp's range become null)."""
    t = col_of(ts)
    return F.when(t.between(-FURTHEST_SECONDS, FURTHEST_SECONDS), F.timestamp_seconds(t))


def nearest_week_seconds(ts: str | Column) -> Column:
    """Unix seconds of the Sunday 00:00 UTC nearest to ``ts``.

    Wednesday 12:00:00, the midpoint, rounds up to the next Sunday. This is
    rounding, not ``date_trunc('week')`` (which floors to Monday), and it
    holds before 1970 because ``pmod`` is never negative.
    """
    t = col_of(ts)
    return t + F.lit(HALF_WEEK) - F.pmod(t + F.lit(WEEK_PHASE), F.lit(SECONDS_PER_WEEK))


def nearest_week(ts: str | Column) -> Column:
    """The nearest Sunday 00:00 UTC to ``ts`` as a timestamp.

    Null for a time beyond a timestamp's range, so that one such row forms a
    null week of its own instead of stopping the job.
    """
    t = col_of(ts)
    return F.when(t.between(-FURTHEST_SECONDS, FURTHEST_SECONDS), F.timestamp_seconds(nearest_week_seconds(t)))


def day_label(ts_value: str | Column) -> Column:
    """'YYYY-MM-DD' of a timestamp's UTC day, whatever the session time zone."""
    secs = F.unix_seconds(col_of(ts_value))
    return F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int")).cast("string")
