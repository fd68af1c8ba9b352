"""Groups of sorted rows that reach a task in batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def group_numbers(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Each row's group, counted from 0; rows with equal integer ``keys`` lie together."""
    return np.cumsum(np.append(False, np.any([np.diff(rows[name].to_numpy()) != 0 for name in keys], axis=0)))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str], limit: int) -> Iterator[pa.Table]:
    """Tables of whole groups, each with at most ``limit`` rows beside one group that began earlier."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for first in range(0, len(batch), limit):
            part = batch.slice(first, limit)
            if held and any(held[-1][name][-1] != part[name][0] for name in keys):
                yield pa.Table.from_batches(held)
                held = []
            numbers = group_numbers(part, keys)
            last = int(np.searchsorted(numbers, numbers[-1]))  # the last group may go on
            if last:
                yield pa.Table.from_batches([*held, part.slice(0, last)])
                held = []
            held.append(part.slice(last))
    if held:
        yield pa.Table.from_batches(held)
