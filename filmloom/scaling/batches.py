"""Executor-side helpers for processing Arrow batches in bounded memory."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables, splitting at the first ``key`` change after ``min_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows > min_rows:
            table, offset = pa.Table.from_batches(buffer), 0
            starts = run_starts(table[key].to_numpy())
            while (split_idx := np.searchsorted(starts, offset + min_rows)) < len(
                starts
            ):
                yield table.slice(offset, starts[split_idx] - offset)
                offset = starts[split_idx]
            buffer = table.slice(offset).to_batches()
            buffered_rows = buffered_rows - offset
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to ``limit``; oversized items get their own."""
    cumulative_weights, start = np.cumsum(weights), 0
    while start < len(cumulative_weights):
        stop_within_limit = np.searchsorted(
            cumulative_weights,
            cumulative_weights[start] - weights[start] + limit,
            "right",
        )
        stop = max(int(stop_within_limit), start + 1)
        yield slice(start, stop)
        start = stop
