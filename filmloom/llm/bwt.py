"""External-memory suffix sorting for a collection of strings, one symbol column at a time.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (WABI 2012). Working backwards from the
end of each string, every pass extends the suffixes by one symbol and inserts them into the
collection's Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array. Both are stored
in a file that each pass reads and rewrites sequentially, so only one chunk is held in memory.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs

CHUNK_ROWS = 1 << 19
_ALPHABET = np.arange(256, dtype=np.uint8)


@contextmanager
def _temp_directory(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory, unique to this sort attempt, and delete it on exit."""
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", parent))
    path = f"{path.rstrip('/')}/suffixes-{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, filesystem)
    finally:
        filesystem.delete_dir(path)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Ranges must be non-empty and exclude the last element."""
    # reduceat also reduces the gap between one range's stop and the next range's start. Sorting by
    # descending start avoids that extra work.
    order = np.argsort(starts)[::-1]
    bounds = np.column_stack([starts, stops])[order]
    minima = np.empty(len(starts), np.int64)
    minima[order] = np.minimum.reduceat(values, bounds.ravel())[::2]
    return minima


class _SuffixExtension:
    """Computes the next pass's insert positions and LCP updates from the current pass's chunks.

    By LF mapping, the position of suffix ``cS`` is the number of suffixes that start with a smaller
    symbol plus the number of occurrences of ``c`` in the BWT before ``S``. Its LCP with its
    predecessor is one plus the minimum LCP since the previous ``c``.
    """

    def __init__(self, max_lcp: int) -> None:
        self.max_prefix = max_lcp
        self.seen = np.zeros(len(_ALPHABET), np.int64)
        self.least_since = np.full(len(_ALPHABET), -1)
        self.found = []

    def scan(self, chunk: np.ndarray, first_row: int, is_new: np.ndarray) -> None:
        """Process the next chunk. ``is_new`` marks the rows inserted in the current pass."""
        symbols = np.ascontiguousarray(chunk["symbol"])
        lcps = np.append(chunk["lcp"], np.full(2, self.max_prefix, chunk["lcp"].dtype))
        order = np.argsort(symbols, kind="stable")
        bucket_starts = np.searchsorted(symbols, _ALPHABET, sorter=order)
        counts = np.diff(bucket_starts, append=len(chunk))
        is_present = counts > 0

        # The LCP changes for each new suffix and its successor, which may be in a later chunk.
        needs_update = is_new.take(order)
        needs_update[1:] |= needs_update[:-1]
        needs_update[bucket_starts[is_present]] = True
        update_idx = np.flatnonzero(needs_update)
        rows = order[update_idx]
        symbol = symbols[rows]
        rank = update_idx - bucket_starts[symbol]
        min_lcp = _range_minima(
            lcps, np.where(rank, order[update_idx - 1] + 1, 0), rows + 1
        )
        min_lcp = np.where(rank, min_lcp, np.minimum(min_lcp, self.least_since[symbol]))
        self.found.append(
            (first_row + rows, is_new[rows], symbol, self.seen[symbol] + rank, min_lcp)
        )

        tail_starts = order[(bucket_starts + counts - 1)[is_present]] + 1
        self.least_since = np.minimum(self.least_since, lcps.min())
        chunk_ends = np.full_like(tail_starts, len(chunk) + 1)
        self.least_since[is_present] = _range_minima(lcps, tail_starts, chunk_ends)
        self.seen += counts

    def finish(
        self, num_empty_suffixes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the next pass's insert positions, the rows whose LCP changes, and their new LCPs.

        Insert positions are ordered by the row of the suffix being extended.
        """
        source, is_new, symbol, rank, min_lcp = map(np.concatenate, zip(*self.found))
        target = num_empty_suffixes + (np.cumsum(self.seen) - self.seen)[symbol] + rank
        target_order = np.argsort(symbol, kind="stable")
        new_lcps = np.minimum(min_lcp + 1, self.max_prefix)
        return (
            target[is_new][np.argsort(source[is_new])],
            target[target_order],
            new_lcps[target_order],
        )


def _merge_insertions(
    input_stream: pa.NativeFile,
    total_rows: int,
    insertions: tuple[np.ndarray, np.ndarray],
    lcp_updates: tuple[np.ndarray, np.ndarray],
    chunk_rows: int,
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Stream the existing records, applying insertions and LCP updates (both sorted by row)."""
    (new_rows, records), (updated_rows, updated_lcps) = insertions, lcp_updates
    raw_dtype = np.dtype(f"V{records.itemsize}")
    for start in range(0, total_rows, chunk_rows):
        stop = min(start + chunk_rows, total_rows)
        insert_slice = slice(*np.searchsorted(new_rows, (start, stop)))
        update_slice = slice(*np.searchsorted(updated_rows, (start, stop)))
        positions = new_rows[insert_slice] - start
        chunk = np.empty(stop - start, records.dtype)
        is_new = np.zeros(stop - start, bool)
        is_new[positions] = True
        existing_bytes = input_stream.read(
            (len(chunk) - len(positions)) * raw_dtype.itemsize
        )
        chunk.view(raw_dtype)[~is_new] = np.frombuffer(existing_bytes, raw_dtype)
        chunk.view(raw_dtype)[positions] = records[insert_slice].view(raw_dtype)
        chunk["lcp"][updated_rows[update_slice] - start] = updated_lcps[update_slice]
        yield chunk, start, is_new


def sorted_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    max_lcp: int,
    work_dir: str,
    chunk_rows: int = CHUNK_ROWS,
) -> Iterator[np.ndarray]:
    """Yield sorted chunks of records, one per suffix of the strings delimited by ``offsets``.

    Each record holds ``suffix``, the suffix's byte offset in ``data``; ``symbol``, the preceding
    byte (0 for a whole string); and ``lcp``, the length of its common prefix with the previous
    record, capped at ``max_lcp``. Each string also has an empty suffix, and these sort first.
    ``work_dir`` is any absolute path or URI that Arrow can write to.
    """
    lcp_dtype = np.min_scalar_type(max_lcp)
    record_dtype = np.dtype(
        [("suffix", np.uint32), ("lcp", lcp_dtype), ("symbol", np.uint8)]
    )
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    # A string becomes active in the pass for its last column, so all strings finish together.
    active_counts = np.cumsum(np.bincount(lengths)[::-1])[::-1]
    insert_rows = updated_rows = updated_lcps = np.arange(0)
    total_rows = 0

    with _temp_directory(work_dir) as temp_dir:
        temp_dir.open_output_stream(str(len(active_counts))).close()
        for column in reversed(range(len(active_counts))):
            insert_rows = np.append(
                insert_rows, np.arange(len(insert_rows), active_counts[column])
            )
            row_order = np.argsort(insert_rows)
            records = np.zeros(len(insert_rows), record_dtype)
            records["suffix"] = starts[row_order] + column
            total_rows += len(insert_rows)
            with temp_dir.open_input_stream(str(column + 1)) as input_stream:
                changes = (insert_rows[row_order], records), (
                    updated_rows,
                    updated_lcps,
                )
                if not column:
                    yield from (
                        chunk
                        for chunk, _, _ in _merge_insertions(
                            input_stream, total_rows, *changes, chunk_rows
                        )
                    )
                    return
                records["symbol"] = data[records["suffix"] - 1]
                extension = _SuffixExtension(max_lcp)
                with temp_dir.open_output_stream(str(column)) as output_stream:
                    for chunk, first_row, is_new in _merge_insertions(
                        input_stream, total_rows, *changes, chunk_rows
                    ):
                        output_stream.write(chunk.view(np.uint8))
                        extension.scan(chunk, first_row, is_new)
            temp_dir.delete_file(str(column + 1))
            insert_rows[row_order], updated_rows, updated_lcps = extension.finish(
                active_counts[column - 1]
            )
