"""Row-set operators: coverage filters, null-safe differences, appends and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_covered_rows(rows: DataFrame, reference: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``rows`` whose value of every key occurs in ``reference``.

    Each key is tested on its own, not as a tuple, and null matches null.
    Each test is a left-semi join against the key's distinct values, so a
    repeated key in ``reference`` never duplicates a row; adaptive
    execution broadcasts the distinct set when it measures it as small.
    """
    out = rows
    for k in keys:
        present = reference.select(F.col(k).alias("_key")).distinct()
        out = out.join(present, out[k].eqNullSafe(present["_key"]), "left_semi")
    return out


def unseen_levels(rows: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` in ``rows`` that never occurs in ``reference``:
    (``key``, ``n_rows``), the number of ``rows`` holding it. Null matches null.

    ``rows`` is counted per level before the anti join, so only one row per
    level (not per rating) meets the distinct reference levels, and a level
    holding a large share of the rows is summed by partial aggregation.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    present = reference.select(F.col(key).alias("_key")).distinct()
    return counts.join(present, counts[key].eqNullSafe(present["_key"]), "left_anti")


def removed_rows(x: DataFrame, y: DataFrame) -> DataFrame:
    """Rows of ``x`` with no equal row in ``y`` on all shared columns.

    Null equals null (and NaN equals NaN, as in every Spark comparison).
    Repeated ``x`` rows are all returned. One left-anti join.
    """
    shared = [c for c in x.columns if c in y.columns]
    ys = y.select(*[F.col(c).alias(f"_y_{c}") for c in shared])
    cond = None
    for c in shared:
        e = x[c].eqNullSafe(ys[f"_y_{c}"])
        cond = e if cond is None else cond & e
    return x.join(ys, cond, "left_anti")


def append_rows(x: DataFrame, y: DataFrame) -> DataFrame:
    """``x`` followed by ``y`` matched by column name, duplicates kept.

    Columns of ``x`` missing from ``y`` are null in ``y``'s rows.
    """
    fill = [F.col(c) if c in y.columns else F.lit(None).cast(x.schema[c].dataType).alias(c) for c in x.columns]
    return x.unionByName(y.select(*fill))


def preview_rows(rows: DataFrame, order: list[str], n: int = 6) -> DataFrame:
    """The first ``n`` rows in the caller's order (ascending, nulls first).

    A top-n: each task keeps its own first ``n`` and only those are merged.
    """
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
