"""Groups of rows that span Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """One table for each run of equal keys in a stream of sorted batches."""
    held: list[pa.RecordBatch] = []

    def key_at(batch, row):
        return tuple(batch.column(k)[row].as_py() for k in keys)

    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, dtype=bool)
        for k in keys:
            column = batch.column(k)
            changes |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        bounds = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        if held and key_at(held[-1], held[-1].num_rows - 1) != key_at(batch, 0):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(bounds, bounds[1:]):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
