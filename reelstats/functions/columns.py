"""Column expressions shared by the operators: strict means, missing values,
rating validity and the split hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# The rating scale: half stars from 0.5 to 5.0.
HALF_STEP_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_avg(c: str | Column) -> Column:
    """Mean that is null as soon as one input is null (or the input is empty).

    Spark's ``avg`` skips nulls, which would quietly drop unscored rows from
    an error measure; here one missing value makes the whole mean missing.
    """
    x = col_of(c)
    return F.when(F.count(F.lit(1)) == F.count(x), F.avg(x))


def is_missing(c: str | Column, floating: bool) -> Column:
    """True for null, and also for NaN in a floating-point column."""
    x = col_of(c)
    if floating:
        return x.isNull() | F.isnan(x)
    return x.isNull()


def is_floating(data_type) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def is_half_step(c: str | Column) -> Column:
    """True when the value is one of the ten half-star ratings (NaN and null are not)."""
    x = col_of(c)
    return F.coalesce(x.isin(HALF_STEP_RATINGS) & ~F.isnan(x), F.lit(False))


def row_text(cols: list[str]) -> Column:
    """The row's values as one text, nulls marked.

    ``row_hash`` of a column with this text equals that of ``cols``.
    """
    return F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in cols])


def row_hash(seed, salt: str, cols: list[str]) -> Column:
    """Hex md5 of the seed, the salt and the row's values, nulls marked.

    The value depends only on the row's content, so an order by it is the
    same under any partitioning and on any rerun.
    """
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), row_text(cols)))


# Hex characters of a row hash that a stored order keeps: 32 bits.
STORED_HASH_CHARS = 8
_HALF_RANGE = 1 << 31


def stored_order(full_hash: Column) -> Column:
    """The first 32 bits of a hex hash as an integer that sorts as the hash does."""
    start = F.conv(F.substring(full_hash, 1, STORED_HASH_CHARS), 16, 10).cast("long")
    return (start - _HALF_RANGE).cast("int")


def stored_hash_start(order: str) -> Column:
    """The hex characters that ``stored_order`` kept in column ``order``."""
    return F.lower(F.lpad(F.hex(F.col(order).cast("long") + _HALF_RANGE), STORED_HASH_CHARS, "0"))


def stored_range(prefix: str) -> tuple[int, int]:
    """The lowest and the highest stored order of hashes that start with ``prefix``."""
    low, high = (int(prefix.ljust(STORED_HASH_CHARS, fill), 16) - _HALF_RANGE for fill in "0f")
    return low, high
