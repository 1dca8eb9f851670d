"""Helpers for operators that read whole texts in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts are handed on in groups of about this many bytes, so that a task's
# working arrays stay small however many rows an Arrow batch holds.
GROUP_BYTES = 2 << 20

_remembered: dict[str, Callable[[], None]] = {}


def forget_after_use(module: str, forget: Callable[[], None]) -> None:
    """Call ``forget`` in a worker process once it runs ``map_texts`` for another module.

    Workers outlive their tasks, so what one operator remembers there would
    take memory from the next.
    """
    _remembered[module] = forget


def forget_others(module: str) -> None:
    for other, forget in _remembered.items():
        if other != module:
            forget()


def texts_of(docs: DataFrame, key: str = "doc_id", text: str = "text", *others: str) -> DataFrame:
    """``key`` and ``text`` (null: empty) of ``docs``, whatever other columns it has."""
    return docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text), *others)


def grouped_rows(batches: Iterator[pa.RecordBatch], size_by: int = 1, group_bytes: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``group_bytes`` bytes in column ``size_by`` (one row at least).

    The column holds texts or lists of 32-bit numbers.
    """
    for batch in batches:
        column = batch.column(size_by)
        lengths = pc.multiply(pc.list_value_length(column), 4) if pa.types.is_list(column.type) else pc.binary_length(column)
        sizes = [n or 0 for n in lengths.to_pylist()]
        start = total = 0
        for i, n in enumerate(sizes):
            if total + n > group_bytes and i > start:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < len(sizes):
            yield batch.slice(start)


def map_texts(
    df: DataFrame, function: Callable[[pa.RecordBatch], dict | pa.RecordBatch], schema: str | StructType, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Apply ``function`` to slices of ``df`` of at most ``group_bytes`` bytes in its second column.

    ``function`` returns columns by name, or a record batch, laid out as ``schema``.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(function.__module__)
        for part in grouped_rows(batches, group_bytes=group_bytes):
            out = function(part)
            if isinstance(out, dict):
                out = pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)
            yield out

    return df.mapInArrow(run, schema)


def map_rows(docs: DataFrame, function: Callable[[pa.RecordBatch, pa.Array], pa.RecordBatch]) -> DataFrame:
    """Apply ``function`` to slices of whole rows of ``docs`` and their texts (null: empty); it returns rows of the same columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(function.__module__)
        for part in grouped_rows((pa.RecordBatch.from_struct_array(batch.column(0)) for batch in batches), size_by=at):
            yield function(part, pc.fill_null(part.column(at), ""))

    # One struct, because Spark takes a dot in a column's name for a field.
    return docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("row")).mapInArrow(run, docs.schema)


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.binary()).to_pylist()
