"""Groups of a sorted partition, streamed: a group may be larger than memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


class Leaders:
    """For each row of consecutive sorted batches, values of the first row with the same key."""

    def __init__(self) -> None:
        self._key, self._values = None, ()

    def __call__(self, keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        first[0] = keys[0] != self._key
        at = np.maximum.accumulate(np.where(first, np.arange(len(keys)), -1))
        before = self._values or tuple(0 for _ in columns)
        found = [np.where(at < 0, old, column[at]) for column, old in zip(columns, before)]
        self._key, self._values = keys[-1], tuple(c[-1] for c in found)
        return found


def shared_by_several(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Rows whose key (first column) occurs with at least two owners (second column).

    Only the rows of the last group wait for the next batch, and only while
    they have a single owner.
    """
    held, known = None, None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        keys, owners = columns[:2]
        if not len(keys):
            continue
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        several = np.logical_or.reduceat(owners != np.repeat(owners[starts], sizes), starts)
        several[0] |= known is not None and keys[0] == known
        known = keys[-1] if several[-1] else None
        held = None if several[-1] else [c[starts[-1]:] for c in columns]
        rows = np.repeat(several, sizes)
        yield [c[rows] for c in columns]
