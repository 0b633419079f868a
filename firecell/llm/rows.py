"""Sorted partitions as streams of rows, for operators that walk them in order."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Iterable, Iterator

import pyarrow as pa

# Text held before a batch of results is passed on.
BATCH_BYTES = 4 << 20
BATCH_ROWS = 1 << 16
ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}


def read_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, one after another, with their columns as attributes."""
    for batch in batches:
        row = namedtuple("Row", batch.schema.names)
        yield from map(row._make, zip(*(column.to_pylist() for column in batch.columns)))


def write_rows(rows: Iterable[tuple], columns: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size; ``columns`` is ``name type, ...``."""
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in columns.split(","))])
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if size > BATCH_BYTES or len(held) >= BATCH_ROWS:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
