"""Helpers for functions that ``mapInArrow`` runs over batches of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text, one row at least.

    Arrays with an entry for each byte then stay small, however long the
    texts of a batch are.
    """
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0).cast(pa.int64()))
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from rows sorted by ``keys`` (integers), with each row's group number.

    Groups that follow each other share a table until it has ``rows`` rows, so
    the cost of a call is spread over many small groups.
    """
    held: list[pa.RecordBatch] = []

    def numbered(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows, dtype=bool)
        for key in keys:
            values = table.column(key).to_numpy()
            change[1:] |= values[1:] != values[:-1]
        return np.cumsum(change)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        groups = numbered(table)
        cut = int(np.searchsorted(groups, groups[-1]))
        if cut:
            yield table.slice(0, cut), groups[:cut]
            held = table.slice(cut).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, numbered(table)


def binary_rows(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """A matrix of ``dtype`` from a column of equally long binary values."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, dtype=dtype).reshape(len(column), -1)


def ragged(column: pa.ChunkedArray, dtype: str) -> list[np.ndarray]:
    """An array of ``dtype`` for each binary value."""
    return [np.frombuffer(value, dtype=dtype) for value in column.to_pylist()]
