"""Row-wise helpers for Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


# Rows that are held as Python values at once; a batch of long texts would take several times its size.
HELD_ROWS = 512


def map_rows(df: DataFrame, schema: StructType,
             start: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """One output row per input row, computed in Arrow batches.

    ``start`` runs once per task and returns the function of one row's values
    (in column order) that returns the output values. Spark bounds a batch by
    rows and bytes, so long texts do not pile up in a worker.
    """
    target = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = start()
        for batch in batches:
            for at in range(0, batch.num_rows, HELD_ROWS):
                part = batch.slice(at, HELD_ROWS)
                yield as_batch(map(row, *(c.to_pylist() for c in part.columns)), target)

    return df.mapInArrow(run, schema)


def as_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one record batch of ``schema``."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(columns, schema)],
        schema=schema)
