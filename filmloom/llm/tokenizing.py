"""Count the tokens in texts using a tokenizer's vocabulary file."""

import base64
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from filmloom.functions.text import WHITE_SPACE
from filmloom.llm.corpus import valid_utf8_text
from filmloom.llm.text_arrays import (
    to_flat_bytes,
    from_flat_bytes,
    slice_texts_by_bytes,
)
from filmloom.sources import files

# Pre-tokenization pattern that GPT-2-style byte-level BPE tokenizers apply before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex engine overflows on a million spaces, so long runs are split off first by the same rule.
_LONG_WHITESPACE_LENGTH = 10_000
_LONG_WHITESPACE_RUN = re.compile(
    f"(?<![{WHITE_SPACE}])([{WHITE_SPACE}]{{{_LONG_WHITESPACE_LENGTH},}})(?![^{WHITE_SPACE}])"
)
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_BYTES_PER_STEP = 8 << 20

TokenCounter = Callable[[pa.Array], np.ndarray]


def _count_per_text(count_fn: Callable[[str], int], texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(count_fn, texts.to_numpy(zero_copy_only=False)), np.int64, len(texts)
    )


def _rank_file_counter(content: bytes) -> TokenCounter:
    """Build a token counter from a tiktoken BPE rank file.

    Each distinct word is encoded only once, which is safe because the pattern always splits before
    a word's leading space.
    """
    pairs = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding.encode_ordinary

    encode = get_encoder(SPLIT_PATTERN)

    def count_word_tokens(word: str) -> int:
        if len(word) < _LONG_WHITESPACE_LENGTH:
            return len(encode(word))
        parts = enumerate(_LONG_WHITESPACE_RUN.split(word))
        return sum(
            len(get_encoder(r"\s+")(part) if i % 2 else encode(part))
            for i, part in parts
        )

    def count_text_tokens(texts: pa.Array) -> np.ndarray:
        data, offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_WHITESPACE_LEAD_BYTE_MASK[
            data[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_flat_bytes(data, word_offsets).dictionary_encode()
        tokens_per_word = _count_per_text(count_word_tokens, words.dictionary)
        cumulative_counts = np.append(
            0, np.cumsum(tokens_per_word[words.indices.to_numpy()])
        )
        return np.diff(cumulative_counts[np.searchsorted(word_offsets, offsets)])

    return count_text_tokens


def _json_counter(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda texts: _count_per_text(
        lambda t: len(tokenizer.encode(t, add_special_tokens=False)), texts
    )


def _sentencepiece_counter(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: _count_per_text(
        lambda text: len(processor.encode(text)), texts
    )


_COUNTER_FACTORIES = {
    ".tiktoken": _rank_file_counter,
    ".json": _json_counter,
    ".model": _sentencepiece_counter,
}


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary file, serialized with the job so executors do not need access to its path."""

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Tokenizer":
        """Read a ``.tiktoken`` (BPE ranks), ``.json`` (tokenizers) or SentencePiece ``.model`` file."""
        if PurePosixPath(path).suffix not in _COUNTER_FACTORIES:
            raise ValueError(
                f"A vocabulary file must end in one of {', '.join(_COUNTER_FACTORIES)}: {path}"
            )
        return cls(PurePosixPath(path).name, files.read_bytes(spark, path))

    @property
    def version(self) -> str:
        """The file name and content hash, so counts from different vocabularies are never summed."""
        return f"{self.file_name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def loader(self) -> Callable[[], TokenCounter]:
        """Return a factory that tasks call to build this tokenizer's token counter."""
        return partial(
            _COUNTER_FACTORIES[PurePosixPath(self.file_name).suffix], self.content
        )


def token_counts(vocabularies: Sequence[Tokenizer]) -> Column:
    """Return a map column from tokenizer version to the token count of each row's full ``text``.

    Null text has zero tokens. No special tokens are added, and any special-token strings in the
    input are tokenized as ordinary text.
    """
    loaders = [vocabulary.loader() for vocabulary in vocabularies]

    @F.arrow_udf("array<bigint>")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counters = [loader() for loader in loaders]
        for texts in batches:
            counts = []
            for text_slice in slice_texts_by_bytes(texts, _BYTES_PER_STEP):
                counts += np.column_stack(
                    [counter(text_slice) for counter in counters]
                ).tolist()
            yield pa.array(counts, pa.list_(pa.int64()))

    versions = F.lit([vocabulary.version for vocabulary in vocabularies])
    return F.map_from_arrays(versions, count_tokens(valid_utf8_text()))
