"""Exact ranks of the rows of tables that are too large for one task to sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast, materialize


def with_ranks(rows: DataFrame, order: list[str], within: list[str] | None = None) -> DataFrame:
    """``rows`` with ``rank`` (from 0, in ascending ``order``, nulls first) and ``size``, both within groups of equal ``within``.

    The rows are range partitioned, so that many tasks sort even one single
    group. A row's place in its partition, and the counts of the partitions
    before it, give its rank. ``rows`` is read twice, to find the ranges and to
    deal out the rows: pass a written table if it is costly. Rows that are
    equal in ``order`` get different ranks, in no particular order.
    """
    within = within or []
    keys = [*within, *order]
    placed = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = materialize(placed.withColumn("_place", F.monotonically_increasing_id()), "placed-rows")
    task = F.shiftright("_place", 33)  # the id's upper bits number the partitions
    parts = placed.groupBy(*within, task.alias("_task")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*within)
    before = F.coalesce(F.sum("_n").over(group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(
        *[F.col(c).alias(f"_in_{c}") for c in within], "_task", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("size")
    )
    parts, _ = bounded_broadcast(materialize(parts, "rows-before"))
    here = task == parts["_task"]
    for c in within:
        here &= placed[c].eqNullSafe(parts[f"_in_{c}"])
    return placed.join(parts, here).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "size")
