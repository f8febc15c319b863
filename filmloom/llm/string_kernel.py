"""The gap-weighted subsequence kernel on words (Lodhi et al., JMLR 2002), with Nyström landmarks.

Word similarity is based on shared four-character subsequences, with both word boundaries treated
as characters. Each skipped character multiplies an occurrence's weight by ``DECAY``, so inserting
a letter only slightly reduces similarity. Occurrences that skip more than ``MAX_SKIPS`` characters
are pruned to keep the cost linear. Word vectors are L2-normalized.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from filmloom.llm.text_arrays import byte_lengths, mix_bits
from filmloom.scaling.batches import bounded_slices, concat_ranges, run_starts

SUBSEQUENCE_LENGTH = 4
MAX_SKIPS = 2
DECAY = 0.7
# Subsequences are hashed to this many bits.
FEATURE_BITS = 22
_SKIP_BITS = MAX_SKIPS.bit_length()
_BYTES_PER_STEP = 1 << 14


class Subsequences(NamedTuple):
    """Sparse word vectors in coordinate (COO) format, sorted by word index."""

    word: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Subsequences":
        """Vectorize words, which must not contain spaces. Words under two characters are skipped."""
        padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        char_to_word = (np.cumsum(code_points == ord(" ")) - 1) // 2
        entries = []
        for offsets in combinations(
            range(1, SUBSEQUENCE_LENGTH + MAX_SKIPS), SUBSEQUENCE_LENGTH - 1
        ):
            starts = np.flatnonzero(
                char_to_word[: -offsets[-1]] == char_to_word[offsets[-1] :]
            )
            hashes = mix_bits(code_points[starts])
            for offset in offsets:
                hashes = mix_bits(hashes + code_points[starts + offset])
            feature = (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
            skips = offsets[-1] + 1 - SUBSEQUENCE_LENGTH
            entries.append(
                (char_to_word[starts] << FEATURE_BITS | feature) << _SKIP_BITS | skips
            )
        entries = np.sort(np.concatenate(entries))
        group_starts = run_starts(entries >> _SKIP_BITS)
        decays = DECAY ** np.arange(MAX_SKIPS + 1)
        value = np.add.reduceat(decays[entries & (2**_SKIP_BITS - 1)], group_starts)
        keys = entries[group_starts] >> _SKIP_BITS
        word = keys >> FEATURE_BITS
        norms = np.sqrt(np.bincount(word, value**2))
        return cls(word, keys & (2**FEATURE_BITS - 1), value / norms[word])

    @classmethod
    def in_steps(cls, words: pa.Array) -> Iterator[tuple[slice, "Subsequences"]]:
        """Vectorize words in size-bounded batches, yielding each slice and its vectors."""
        for word_slice in bounded_slices(byte_lengths(words), _BYTES_PER_STEP):
            yield word_slice, cls.of(words[word_slice])


def combine_word_vectors(words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
    """Return a dense weighted sum of the word vectors for each row of coefficients."""
    dense_vectors = np.zeros((len(coefficients), 2**FEATURE_BITS), np.float32)
    for word_slice, vectors in Subsequences.in_steps(words):
        for dense_vector, weights in zip(dense_vectors, coefficients[:, word_slice]):
            terms = vectors.value * weights[vectors.word]
            np.add.at(dense_vector, vectors.feature, terms.astype(np.float32))
    return dense_vectors


def project_word_vectors(words: pa.Array, dense_vectors: np.ndarray) -> np.ndarray:
    """Return the dot product of each dense vector with each word vector."""
    products = np.zeros((len(dense_vectors), len(words)))
    for word_slice, vectors in Subsequences.in_steps(words):
        for row, dense_vector in zip(products[:, word_slice], dense_vectors):
            row[:] = np.bincount(
                vectors.word, vectors.value * dense_vector[vectors.feature], len(row)
            )
    return products


class NystromLandmarks:
    """Landmark words for the Nyström kernel approximation (Williams and Seeger, 2001)."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words
        vectors = Subsequences.of(words)
        order = np.argsort(vectors.feature, kind="stable")
        self._lists = Subsequences(*(column[order] for column in vectors))

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        postings = self._lists
        result = np.zeros((len(words), len(self.words)), np.float32)
        for word_slice, vectors in Subsequences.in_steps(words):
            starts = np.searchsorted(postings.feature, vectors.feature)
            counts = (
                np.searchsorted(postings.feature, vectors.feature, "right") - starts
            )
            matches = concat_ranges(starts, counts)
            flat_indices = (
                np.repeat(vectors.word, counts) * len(self.words)
                + postings.word[matches]
            )
            products = np.repeat(vectors.value, counts) * postings.value[matches]
            rows = result[word_slice]
            rows[:] = np.bincount(flat_indices, products, rows.size).reshape(rows.shape)
        return result

    def whitening(self) -> np.ndarray:
        """Return the map from kernel rows to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-4
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
