"""Small helpers for the NumPy and Arrow work inside tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")

# Rows are turned into Python objects this many at a time.
_CONVERSION_CHUNK_ROWS = 256


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, without converting a whole batch at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, _CONVERSION_CHUNK_ROWS):
            columns = batch.slice(start, _CONVERSION_CHUNK_ROWS).columns
            yield from zip(*[column.to_pylist() for column in columns])


def iter_values(column: pa.Array) -> Iterator:
    """The values of one Arrow column, converted a few at a time."""
    for start in range(0, len(column), _CONVERSION_CHUNK_ROWS):
        yield from column.slice(start, _CONVERSION_CHUNK_ROWS).to_pylist()


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """At least one row as an Arrow batch."""
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), schema)
    ]
    return pa.record_batch(columns, schema=schema)


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Consecutive items in lists, each closed as soon as its sizes add up to `limit`."""
    bundle, total = [], 0
    for item in items:
        bundle.append(item)
        total += size(item)
        if total >= limit:
            yield bundle
            bundle, total = [], 0
    if bundle:
        yield bundle


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """`start, start + 1, ...` up to each length, for all starts one after the other."""
    found = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    found += np.arange(len(found))
    return found


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and then where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
