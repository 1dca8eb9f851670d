"""Catalogue columns derived from titles and genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col_of


def release_year(title: str | Column) -> Column:
    """The release year read at a fixed place: the four characters (code
    points) just before the title's last one, as an integer.

    Titles end in ' (YYYY)'. Parentheses are not checked, so 'Room 12345'
    gives 1234; a trailing space, a missing year, a title under five
    characters, '' and null give null. It never raises.
    """
    t = col_of(title)
    four = F.substring(t, -5, 4)
    ok = (F.char_length(t) >= 5) & four.rlike("^[0-9]{4}$")
    return F.when(ok, four.cast("int"))


def genre_names(genres: str | Column) -> Column:
    """The distinct names in a '|'-separated genre list ('' gives [''], null gives null)."""
    return F.array_distinct(F.split(col_of(genres), "[|]", -1))
