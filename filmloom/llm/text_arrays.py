"""Utilities for splitting and hashing Arrow text arrays within a task, in size-bounded batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from filmloom.scaling.batches import bounded_slices

SLICE_BYTES = 2 << 20
# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length in bytes of each text. Texts must be non-null."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def slice_texts_by_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of at most ``max_bytes`` bytes. An oversized text gets its own slice, unsplit."""
    return (
        texts[row_slice] for row_slice in bounded_slices(byte_lengths(texts), max_bytes)
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    text_col: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of ``text_col``, as in :func:`slice_texts_by_bytes`."""
    for batch in batches:
        for row_slice in bounded_slices(byte_lengths(batch[text_col]), max_bytes):
            yield batch[row_slice]


def coalesce_arrays(
    chunks: Iterable[tuple], min_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate tuples of equal-length arrays to at least ``min_rows`` rows, except the last."""
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk[0])
        if num_rows >= min_rows:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, num_rows = [], 0
    if num_rows:
        yield tuple(map(np.concatenate, zip(*buffer)))


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and each start offset plus the final end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and the offsets that delimit each text."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the dictionary, and each word's code and row index."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_indices = word_lists.value_parent_indices().to_numpy()
    non_empty = codes != encoded.dictionary.index("").as_py()
    return encoded.dictionary, codes[non_empty].astype(np.int64), row_indices[non_empty]


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= _GOLDEN_RATIO_64
    return values
