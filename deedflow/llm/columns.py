"""Adding columns that Python computes on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def each_text(column: pa.Array | pa.ChunkedArray) -> Iterator[str | None]:
    """The texts of a column one by one, so that only one is held as a Python string."""
    return (value.as_py() for value in column)


def add_columns(
    df: DataFrame, added: StructType, compute: Callable[[pa.RecordBatch], list[pa.Array]],
    finish: Callable[[], None] = lambda: None,
) -> DataFrame:
    """``df`` with the columns of ``added``, one array each from ``compute`` per Arrow batch.

    Columns of ``df`` with the same names, in any case, are replaced. ``finish`` runs after a
    task's last batch.
    """
    taken = {name.lower() for name in added.names}
    kept = [name for name in df.columns if name.lower() not in taken]
    schema = StructType([df.schema[name] for name in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = columns = None
        for batch in batches:
            columns = [batch.column(name) for name in kept] + compute(batch)
            yield pa.RecordBatch.from_arrays(columns, names=kept + added.names)
        del batch, columns
        finish()
        pa.default_memory_pool().release_unused()  # the worker stays, its memory is free for later stages

    return df.mapInArrow(run, schema)
