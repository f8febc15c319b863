"""Compression-based text quality classifier.

Separate Zstandard dictionaries are trained on good and bad texts. Each text is compressed with
both, in short blocks so that the dictionary has the same influence throughout the text. The size
difference, normalised by the raw and compressed sizes, is calibrated to a probability. Scoring
takes a single pass with no shuffle, and the model has a fixed size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from filmloom.llm.text_arrays import byte_lengths
from filmloom.llm.training import (
    Calibration,
    Sample,
    SampleLimits,
    Scorer,
    score_column,
)

DICTIONARY_BYTES = 110 << 10
BLOCK_BYTES = 256
COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3
_NUM_METRICS = 3


def _split_into_blocks(text: bytes) -> Iterator[bytes]:
    num_blocks = -(-len(text) // BLOCK_BYTES)
    return (
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    )


def _iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() for text in texts.cast(pa.large_binary()))


def _build_dictionary(texts: pa.Array, max_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw texts if there are too few samples."""
    blocks = [
        block for text in _iter_text_bytes(texts) for block in _split_into_blocks(text)
    ]
    try:
        return zstandard.train_dictionary(
            max_bytes, blocks, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:max_bytes]


def _compressed_sizes(texts: pa.Array, dictionary: bytes = b"") -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )
    sizes = (
        sum(map(len, map(compressor.compress, _split_into_blocks(text))))
        for text in _iter_text_bytes(texts)
    )
    return np.fromiter(sizes, np.int64)


def compute_compression_savings(
    texts: pa.Array, dictionary_pairs: Sequence[tuple[bytes, bytes]]
) -> np.ndarray:
    """Compute the good dictionary's savings on each text, averaged over ``(bad, good)`` pairs.

    Returns three features per text: the saving over the bad dictionary per raw byte, the same per
    compressed byte, and the saving over no dictionary per raw byte. The last identifies purely
    repetitive text, which neither dictionary helps to compress.
    """
    bad_sizes, good_sizes = np.mean(
        [[_compressed_sizes(texts, d) for d in pair] for pair in dictionary_pairs], 0
    )
    savings = [
        bad_sizes - good_sizes,
        bad_sizes - good_sizes,
        _compressed_sizes(texts) - good_sizes,
    ]
    denominators = [byte_lengths(texts), good_sizes, byte_lengths(texts)]
    return np.transpose(savings / np.maximum(denominators, 1))


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality classifier made of ``(bad, good)`` dictionary pairs and a probability calibration."""

    dictionaries: list[tuple[bytes, bytes]]
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        dictionary_bytes: int = DICTIONARY_BYTES,
    ) -> "CompressionClassifier":
        """Fit the classifier on a sample of the labelled documents, capped by ``limits``.

        ``labels`` has the columns ``doc_id`` and ``label`` (1 is good). Rows and texts are
        deduplicated, and a text with both labels is used once per class. If either class has no
        texts, as with empty input, every score is the smoothed base rate.
        """
        return cls.from_sample(Sample.draw(docs, labels, limits), dictionary_bytes)

    @classmethod
    def from_sample(
        cls, sample: Sample, dictionary_bytes: int = DICTIONARY_BYTES
    ) -> "CompressionClassifier":
        """Train one dictionary pair for each of three folds and calibrate on the held-out texts."""
        dictionary_pairs = []
        features = np.zeros((len(sample.texts), _NUM_METRICS))
        for is_held_out in sample.folds(_NUM_FOLDS) == np.arange(_NUM_FOLDS)[:, None]:
            texts_by_label = (
                sample.texts.filter(~is_held_out & (sample.labels == label))
                for label in (0, 1)
            )
            dictionary_pairs.append(
                tuple(
                    _build_dictionary(texts, dictionary_bytes)
                    for texts in texts_by_label
                )
            )
            features[is_held_out] = compute_compression_savings(
                sample.texts.filter(is_held_out), dictionary_pairs[-1:]
            )
        return cls(
            dictionary_pairs, Calibration.fit(features, sample.labels, sample.base_rate)
        )

    def scorer(self) -> Scorer:
        """Return a function that maps a batch of texts to the probability that each is good."""
        dictionaries = self.dictionaries
        calibration = self.calibration
        return lambda texts: calibration.probabilities(
            compute_compression_savings(texts, dictionaries)
        )

    def score(self) -> Column:
        """Return a column with the probability that each row's full ``text`` is good.

        No other column affects the score. Null and empty texts are scored as having zero savings.
        """
        return score_column(self.scorer())
