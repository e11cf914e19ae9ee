"""Helpers to run a function over the texts of a table in small Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows handled at once in a Python worker: bounds what is held as Python
# objects, whatever size Spark gives its Arrow batches.
SLICE_ROWS = 512

# What this worker process keeps for later tasks, and which of it the current task uses.
_KEPT: dict[tuple[str, bytes], object] = {}
_USED: set[tuple[str, bytes]] = set()


def kept(name: str, content: bytes, build: Callable[[], object]) -> object:
    """What ``build`` returns, such as a vocabulary with its caches, kept while tasks ask for it."""
    key = name, content
    if key not in _KEPT:
        _KEPT[key] = build()
    _USED.add(key)
    return _KEPT[key]


def _started(make: Callable[[], Callable]) -> Callable:
    """The function that ``make`` returns, once all that only earlier operators used is let go."""
    _USED.clear()
    apply = make()
    for key in _KEPT.keys() - _USED:
        del _KEPT[key]
    return apply


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_rows(df: DataFrame, make: Callable[[], Callable[..., Iterable]], schema: str,
             rows: int = SLICE_ROWS) -> DataFrame:
    """Apply a columnar function to slices of ``df``.

    ``make`` runs once per task and returns the function, so that it can hold
    loaded vocabularies and caches.  The function takes one Python list per
    column of ``df`` and returns one list or array per column of ``schema``.
    """
    struct = _parse_datatype_string(schema)
    assert isinstance(struct, StructType)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = _started(make)
        for part in slices(batches, rows):
            columns = apply(*(column.to_pylist() for column in part.columns))
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                 for c, f in zip(columns, arrow, strict=True)],
                schema=arrow)

    return df.mapInArrow(run, schema)


def text_column(text: Column, make: Callable[[], Callable[[str | None], object]], returns: str) -> Column:
    """A column computed from each text; ``make`` runs once per task, as in ``map_rows``."""
    @F.pandas_udf(returns)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        apply = _started(make)
        for values in batches:
            yield pd.Series([apply(v) for v in values])

    return run(text)
