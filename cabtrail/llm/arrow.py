"""Helpers that run Python functions over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Rows handed on at once; long texts make batches of fewer rows.
_BATCH_ROWS = 512


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = _BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in slices, so that a task never holds a Python copy of a whole Arrow batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def add_column(
    df: DataFrame, source: str, into: str, kind: T.DataType, make: Callable[[], Callable], empty: object
) -> DataFrame:
    """Adds ``into`` with a function of the column ``source``.

    ``make`` builds the function once in each task.  Nulls are read as ``empty``.
    """
    kept = [c for c in df.columns if c.lower() != into.lower()]
    schema = T.StructType([*df.select(*map(quoted, kept)).schema.fields, T.StructField(into, kind)])
    arrow_kind = to_arrow_type(kind)

    def run(batches):
        apply = make()
        for batch in small_batches(batches):
            values = [apply(empty if v is None else v) for v in batch.column(source).to_pylist()]
            columns = [batch.column(c) for c in kept] + [pa.array(values, arrow_kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, into])

    return df.mapInArrow(run, schema)


def quoted(name: str) -> str:
    """A column name as SQL takes it, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"
