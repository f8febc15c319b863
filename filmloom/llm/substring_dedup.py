"""Exact substring deduplication: remove long repeated passages from a corpus by suffix sorting.

A suffix array of the whole corpus is too large for one task, so the work is partitioned by content.
Every window of ``min_length`` bytes has an anchor (minimizer): the lowest hash among its shorter
substrings. Identical windows have the same anchor. Texts are split into overlapping pieces whose
windows share an anchor, and all pieces with the same anchor are suffix-sorted in one collection by
:mod:`filmloom.llm.bwt`, which makes identical windows adjacent. Their shared substring is first
replaced by its hash to reduce the number of sort rounds.

A piece whose anchor is unique cannot contain duplicates. Every other distinct piece is sorted once,
along with its occurrence count, and all spans are derived from the sorted suffixes. Pieces of a hot
anchor (too frequent for one collection) are split again with longer anchors, up to the full window.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.base import bind_once
from filmloom.llm.bwt import sorted_suffixes
from filmloom.llm.corpus import ROW_KEY, row_key, small_arrow_batches, text_or_empty
from filmloom.llm.text_arrays import to_flat_bytes, mix_bits
from filmloom.scaling.batches import concat_ranges, rebatch_by_key
from filmloom.scaling.joins import lookup, salted_join
from filmloom.session import get_shuffle_partitions
from filmloom.sources.files import get_qualified_uri
from filmloom.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_result,
    get_checkpoint_dir,
)

MIN_LENGTH = 200
COLLECTION_PIECES = 10_000
_WORD_BYTES = 8
_WINDOWS_PER_STEP = 1 << 16
_PIECE = ["anchor", "digest"]
_PLACE = [*ROW_KEY, "offset"]


def _find_minimizers(
    data: bytes, anchor_length: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's substring hashes and the window indices where the minimizer changes.

    Between two changes, the minimizer has a different offset in each window, so those windows are
    all distinct. Both the hashes and their sliding minima are computed by doubling.
    """
    hashes = mix_bits(
        np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=(1,))
    )
    covered = _WORD_BYTES
    while step := min(covered, anchor_length - covered):
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
        covered = covered + step
    minima = hashes
    while step := min(covered - anchor_length + 1, window - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    min_leaves_window = hashes[: len(minima) - 1] == minima[:-1]
    change_points = np.flatnonzero(
        np.r_[True, min_leaves_window | (minima[1:] != minima[:-1])]
    )
    return sliding_window_view(hashes, window - anchor_length + 1), change_points


def _split_into_pieces(
    anchor_length: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield metadata, without the bytes, for each run of windows in a text that share an anchor."""
    for batch in batches:
        data, offsets = to_flat_bytes(batch["text"])
        boundaries = np.union1d(offsets, offsets - window + 1)
        for base in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
            block = data[base : base + _WINDOWS_PER_STEP + window - 1].tobytes()
            hashes, change_points = _find_minimizers(block, anchor_length, window)
            block_boundaries = boundaries[
                slice(*np.searchsorted(boundaries, (base, base + len(hashes))))
            ]
            starts = np.union1d(change_points, block_boundaries - base)
            stops = np.append(starts[1:], len(hashes)) + window - 1
            row_indices = np.searchsorted(offsets, base + starts, "right") - 1
            in_bounds = base + stops <= offsets[row_indices + 1]
            starts, stops, row_indices = (
                starts[in_bounds],
                stops[in_bounds],
                row_indices[in_bounds],
            )
            pieces = (
                block[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist())
            )
            digests = np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64)
            anchor_offsets = hashes[starts].argmin(axis=1)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_indices)
                        for name in (*ROW_KEY, "copies")
                    },
                    "anchor": hashes[starts, anchor_offsets].view(np.int64),
                    "digest": digests.view(np.int64),
                    "offset": (base + starts - offsets[row_indices]).astype(np.int32),
                    "lead": anchor_offsets.astype(np.int32),
                    "length": (stops - starts).astype(np.int32),
                }
            )


def _find_duplicate_windows(
    window: int,
    shortened: int,
    size: int,
    work_dir: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows, given distinct pieces and their number of ``copies``.

    Anchor substrings are already replaced by hashes, so an input window is ``shortened`` bytes long.
    """
    for pieces in rebatch_by_key(batches, "anchor", size):
        data, offsets = to_flat_bytes(pieces["text"].combine_chunks())
        copies = pieces["copies"].to_numpy()
        lengths = np.diff(offsets)
        # If a piece has several copies, each suffix matches its deduplicated copies in full.
        copy_lcp = (lengths.repeat(lengths) - concat_ranges(0, lengths)) * (
            copies > 1
        ).repeat(lengths)
        duplicate_mask = np.zeros(len(data) + 1, bool)
        prev_suffix = 0
        for chunk in sorted_suffixes(data, offsets, shortened, work_dir):
            suffixes = np.append(prev_suffix, chunk["suffix"])
            matches_prev = chunk["lcp"] >= shortened
            is_duplicate = matches_prev | (
                copy_lcp.take(chunk["suffix"], mode="clip") >= shortened
            )
            duplicate_mask[suffixes[1:][is_duplicate]] = duplicate_mask[
                suffixes[:-1][matches_prev]
            ] = True
            prev_suffix = suffixes[-1]
        starts, stops = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False)).reshape(-1, 2).T
        )
        piece_indices = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                **{name: pieces[name].to_numpy()[piece_indices] for name in _PIECE},
                "start": (starts - offsets[piece_indices]).astype(np.int32),
                "end": (stops - offsets[piece_indices] + window - 1).astype(np.int32),
                "total": copies[piece_indices],
            }
        )


def _fetch_chunk_texts(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the bytes of each distinct piece as ``text``, read from one of its occurrences."""
    request = F.struct(*_PIECE, "copies", "offset", "lead", "length")
    requests = materialize(
        pieces.groupBy(ROW_KEY).agg(F.collect_list(request).alias("requests"))
    )

    def extract_pieces(text: Column) -> Column:
        return F.transform(
            "requests",
            lambda r: r.withField("text", text.substr(r["offset"] + 1, r["length"])),
        )

    # Requests grow with the corpus, so never broadcast them. Only requested texts are shuffled.
    requested_texts = lookup(texts, requests.select(ROW_KEY), ROW_KEY, "left_semi")
    requested_texts = requested_texts.join(requests.hint("merge"), ROW_KEY)
    piece_texts = requested_texts.select(
        F.inline(bind_once(F.col("text"), extract_pieces))
    )
    return piece_texts.select(*_PIECE, "copies", "text", "lead")


@dataclass(frozen=True)
class _RepeatedSpanFinder:
    window: int
    collection_pieces: int
    work_dir: str

    def _shared_pieces(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return every occurrence of a piece whose anchor occurs more than once."""
        schema = (
            "doc_key long, text_key long, copies long, anchor long, digest long, "
            "offset int, lead int, length int"
        )
        split_fn = partial(_split_into_pieces, anchor_length, self.window)
        with small_arrow_batches(texts.sparkSession):
            pieces = materialize(texts.mapInArrow(split_fn, schema))
        anchor_counts = pieces.groupBy("anchor").agg(F.sum("copies").alias("total"))
        shared_anchors = materialize(anchor_counts.filter("total > 1"))
        return salted_join(
            pieces, shared_anchors, ["anchor"], _PLACE, "left_semi", row_count="total"
        )

    def _sort(self, pieces: DataFrame, count: int, anchor_length: int) -> DataFrame:
        anchor_bytes = F.unhex(F.lpad(F.hex("anchor"), 2 * _WORD_BYTES, "0"))
        shortened_text = F.overlay(
            "text", anchor_bytes, F.col("lead") + 1, anchor_length
        )
        window_lengths = self.window, self.window - anchor_length + _WORD_BYTES
        find_duplicates = partial(
            _find_duplicate_windows,
            *window_lengths,
            self.collection_pieces,
            self.work_dir,
        )
        # Sort rounds dominate the cost, not shuffle size, so partitions must not be coalesced.
        max_partitions = get_shuffle_partitions(pieces.sparkSession)
        num_partitions = min(
            max(math.ceil(16 * count / self.collection_pieces), 1), max_partitions
        )
        return (
            pieces.withColumn("text", shortened_text)
            .repartition(num_partitions, "anchor")
            .dropDuplicates(_PIECE)
            .sortWithinPartitions("anchor")
            .mapInArrow(
                find_duplicates,
                "anchor long, digest long, start int, end int, total long",
            )
        )

    def _repeats(
        self, texts: DataFrame, pieces: DataFrame, anchor_lengths: Sequence[int]
    ) -> DataFrame:
        """Return the ``start``, ``end`` and ``total`` copies of duplicates in distinct pieces."""
        is_hot = F.col("rivals").isNotNull() & (len(anchor_lengths) > 1)
        anchor_counts = pieces.groupBy("anchor").agg(F.count("*").alias("rivals"))
        hot_anchors = materialize(
            anchor_counts.filter(F.col("rivals") > self.collection_pieces)
        )
        flagged_pieces = lookup(
            pieces, hot_anchors, ["anchor"], "left", ["digest"], row_count="rivals"
        )
        flagged_pieces, count, hot_count = materialize_and_count(flagged_pieces, is_hot)
        cold_pieces = _fetch_chunk_texts(texts, flagged_pieces.filter(~is_hot))
        cold_spans = self._sort(cold_pieces, count - hot_count, anchor_lengths[0])
        if not hot_count:
            return cold_spans
        hot_pieces = _fetch_chunk_texts(texts, flagged_pieces.filter(is_hot)).toDF(
            *ROW_KEY, "copies", "text", "lead"
        )
        hot_spans = self.spans(materialize(hot_pieces), anchor_lengths[1:]).toDF(
            *_PIECE, "start", "end"
        )
        return cold_spans.union(
            hot_spans.join(
                flagged_pieces.filter(is_hot).select(*_PIECE, "copies"), _PIECE
            )
        )

    def spans(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        """Return the ``start`` and ``end`` byte offsets of each duplicate window run in a piece.

        ``texts`` has a row key, the number of ``copies`` each row represents, and binary ``text``.
        """
        occurrences = materialize_result(
            lambda: self._shared_pieces(texts, anchor_lengths[0])
        )
        pieces = materialize(
            occurrences.groupBy(*_PIECE, "lead", "length").agg(
                F.sum("copies").alias("copies"),
                *(F.first(name).alias(name) for name in _PLACE),
            )
        )
        piece_spans = materialize(self._repeats(texts, pieces, anchor_lengths))
        occurrence_spans = salted_join(
            occurrences, piece_spans, _PIECE, _PLACE, row_count="total"
        )
        absolute_bounds = (
            (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
        )
        return occurrence_spans.select(*ROW_KEY, *absolute_bounds)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per row key into ``spans``. Inputs must not be nested."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
        "ordered"
    )

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(
        "ordered", lambda span, i: has_gap(F.get("ordered", i - 1), span)
    )
    last_spans = F.filter(
        "ordered", lambda span, i: has_gap(span, F.get("ordered", i + 1))
    )
    merged = F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )
    return (
        spans.groupBy(ROW_KEY).agg(sorted_spans).select(*ROW_KEY, merged.alias("spans"))
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    work_dir: str | None = None,
    collection_pieces: int = COLLECTION_PIECES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every row.

    A byte of the UTF-8 text is removed if it is part of a ``min_length``-byte substring that also
    occurs at another position, in the same text or another. All occurrences are removed, and matches
    never cross text boundaries. Spans are maximal, zero-based and exclusive of ``end``. They may
    split a multi-byte character, so ``kept`` is binary. Null text is treated as empty, duplicate rows
    count as copies of each other, ids may be null or non-unique, and empty input returns no rows.

    Tasks write each sort round's files to ``work_dir`` (default: the shared checkpoint directory).
    """
    if min_length < _WORD_BYTES:
        raise ValueError(f"A passage must be at least {_WORD_BYTES} bytes long")
    work_dir = get_qualified_uri(
        docs.sparkSession, work_dir or get_checkpoint_dir(docs.sparkSession)
    )
    finder = _RepeatedSpanFinder(min_length, collection_pieces, work_dir)
    anchor_lengths = sorted(
        {max(min_length * sixths // 6, _WORD_BYTES) for sixths in (3, 5, 6)}
    )
    keyed_docs = docs.select(
        "doc_id", *row_key(), text_or_empty().cast("binary").alias("text")
    )
    texts = keyed_docs.select(*ROW_KEY, F.lit(1).cast("bigint").alias("copies"), "text")
    duplicate_spans = materialize_result(
        lambda: _merge_spans(finder.spans(texts, anchor_lengths))
    )

    def remove_spans(text: Column) -> Column:
        starts = F.array_prepend(F.col("spans.end"), 0)
        stops = F.array_append(F.col("spans.start"), F.length(text))
        segments = F.zip_with(
            starts, stops, lambda a, b: text.substr(a + 1, b - a).cast("string")
        )
        return F.array_join(segments, "").cast("binary")

    text, spans = F.col("text"), F.col("spans")
    return lookup(keyed_docs, duplicate_spans, ROW_KEY, "left").select(
        "doc_id",
        F.length(text).cast("bigint").alias("n_bytes"),
        F.coalesce(spans, F.array()).alias("spans"),
        F.when(spans.isNull(), text)
        .otherwise(bind_once(text, remove_spans))
        .alias("kept"),
    )
