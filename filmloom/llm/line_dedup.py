"""Exact and near-duplicate line removal across a corpus.

Each line is normalised to a sequence of words: lowercase runs of letters and digits, with each
Chinese or Japanese character treated as one word. Two lines match if their normalised forms are
equal or their word-level edit similarity reaches a threshold. In each connected component of
matches, the first occurrence by ``doc_id`` and line number is kept.

Exact duplicates are collapsed before the similarity search. Candidate pairs are lines with close
SimHash signatures, which misses a few pairs near the threshold; an :class:`EditJoin` finds every
pair at more than twice the cost. Each candidate cluster is first verified along a spanning tree.
All-pairs comparison is only needed between components that the tree failed to connect.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.functions.base import bind_once
from filmloom.llm.corpus import (
    ROW_KEY,
    deduplicate_rows,
    pack_rows,
    row_key,
    eager_shuffle_cleanup,
    small_arrow_batches,
    unpack_rows,
    valid_utf8_text,
)
from filmloom.llm.edit_distance import pairs_within_edit_distance
from filmloom.llm.edit_join import (
    MASKS_SCHEMA,
    PACKED_POSTINGS_SCHEMA,
    WORD_SLOTS,
    EditJoin,
    quantize_frequencies,
    passes_mask_filter,
    build_postings,
    build_word_masks,
    word_slots,
)
from filmloom.llm.simhash import HammingJoin, compute_signatures
from filmloom.llm.text_arrays import (
    byte_lengths,
    to_flat_bytes,
    from_flat_bytes,
    hash_texts,
    mix_bits,
    split_batches_by_bytes,
    split_words,
)
from filmloom.scaling.batches import bounded_slices, concat_ranges, run_starts
from filmloom.scaling.graphs import connected_components
from filmloom.scaling.joins import lookup, salted_join
from filmloom.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_result,
)

MIN_SIMILARITY = 0.8
_WORD_SAMPLE_SIZE = 5_000_000
_VERIFY_BATCH_BYTES = 256 << 10
_VERIFY_BATCH_WORDS = 50_000
# A distinct line is keyed by a hash of its signature and an order-sensitive hash of its words.
_LINE_KEY = ["mark", "digest"]
_OCCURRENCE_KEY = [*ROW_KEY, "line_no"]
_IDEOGRAPH_OR_WIDE_PUNCTUATION = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"
)
_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def normalize_lines(lines: pa.Array) -> pa.Array:
    """Lowercase the lines and separate their words with spaces only."""
    spaced = pc.replace_substring_regex(lines, _IDEOGRAPH_OR_WIDE_PUNCTUATION, r" \1 ")
    data, offsets = to_flat_bytes(pc.utf8_lower(spaced))
    return from_flat_bytes(_ASCII_PUNCTUATION_TO_SPACE[data], offsets)


def _compute_digests(hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    positional_hashes = mix_bits(hashes + concat_ranges(0, word_counts).view(np.uint64))
    return np.add.reduceat(
        positional_hashes, np.cumsum(word_counts) - word_counts
    ).view(np.int64)


def compute_fingerprints(lines: pa.Array) -> dict[str, np.ndarray | pa.Array]:
    """Return ``index``, ``n_words``, ``signature`` and ``digest`` for each line that has words.

    The signature uses distinct words as features, weighted by length so that short, common words
    contribute little. The digest also depends on word order and repetition.
    """
    vocabulary, word_ids, line_indices = split_words(normalize_lines(lines))
    hashes = hash_texts(vocabulary)
    starts = run_starts(line_indices)
    word_counts = np.diff(starts, append=len(line_indices))
    features = np.sort(line_indices << 32 | word_ids)
    features = features[run_starts(features)]
    feature_ids = features & (2**32 - 1)
    feature_counts = np.diff(run_starts(features >> 32), append=len(features))
    return {
        "index": line_indices[starts],
        "n_words": word_counts,
        "signature": compute_signatures(
            hashes[feature_ids], byte_lengths(vocabulary)[feature_ids], feature_counts
        ),
        "digest": _compute_digests(hashes[word_ids], word_counts),
    }


def _explode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        fingerprints = compute_fingerprints(lines.flatten())
        line_indices = fingerprints.pop("index")
        doc_indices = lines.value_parent_indices().to_numpy()[line_indices]
        key_columns = {name: batch[name].take(doc_indices) for name in ROW_KEY}
        line_no = (line_indices - lines.offsets.to_numpy()[doc_indices]).astype(
            np.int32
        )
        yield pa.record_batch({**key_columns, "line_no": line_no, **fingerprints})


def _hash_line_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word hashes and per-line word counts of each batch that contains words."""
    for batch in split_batches_by_bytes(batches):
        lines = pc.split_pattern(batch["text"], "\n").flatten()
        vocabulary, word_ids, line_indices = split_words(normalize_lines(lines))
        if len(word_ids):
            yield hash_texts(vocabulary)[word_ids], np.diff(
                run_starts(line_indices), append=len(line_indices)
            )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(WORD_SLOTS, np.int64)
    for hashes, _ in _hash_line_words(batches):
        counts += np.bincount(word_slots(hashes), minlength=WORD_SLOTS)
    yield pa.record_batch({"slot": np.flatnonzero(counts), "count": counts[counts > 0]})


def _emit_line_postings(
    pack: Callable,
    levels: np.ndarray,
    tolerance: Fraction,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_batch_postings(
        hashes: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        digests, first_indices = np.unique(
            _compute_digests(hashes, word_counts), return_index=True
        )
        word_indices = concat_ranges(
            (np.cumsum(word_counts) - word_counts)[first_indices],
            word_counts[first_indices],
        )
        return build_postings(
            hashes[word_indices], word_counts[first_indices], digests, levels, tolerance
        )

    return pack(
        build_batch_postings(*hashed_lines)
        for hashed_lines in _hash_line_words(batches)
    )


def _compute_line_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "line"):
        vocabulary, word_ids, line_indices = split_words(normalize_lines(batch["line"]))
        masks = build_word_masks(
            hash_texts(vocabulary)[word_ids], line_indices, len(batch)
        )
        yield pa.record_batch({"node": batch["node"], **masks})


def _max_allowed_edits(word_counts: np.ndarray, tolerance: Fraction) -> np.ndarray:
    """Return the maximum edit distance for each line pair, given one row of word counts per side."""
    unique_counts, inverse = np.unique(word_counts.max(axis=0), return_inverse=True)
    return np.array(
        [int(tolerance * n_words) for n_words in unique_counts.tolist()], np.int64
    )[inverse]


def _make_edit_verifier(
    tolerance: Fraction, lines: pa.Array
) -> Callable[..., np.ndarray]:
    """Build a similarity predicate for pairs of these lines. Word masks prune most pairs cheaply."""
    vocabulary, word_ids, line_indices = split_words(normalize_lines(lines))
    word_counts, bits = build_word_masks(
        hash_texts(vocabulary)[word_ids], line_indices, len(lines)
    ).values()
    starts, bits = word_counts.cumsum() - word_counts, bits.flatten().to_numpy().view(
        np.uint64
    )

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        endpoints = np.stack([left, right])
        result = np.zeros(len(left), bool)
        lengths = word_counts[endpoints]
        masks = bits.reshape(len(lines), -1)[endpoints]
        max_edits = _max_allowed_edits(lengths, tolerance)
        max_lengths = lengths.max(axis=0)
        missing_bits = np.bitwise_count(masks & ~masks[::-1]).sum(
            axis=2, dtype=np.int64
        )
        candidates = np.flatnonzero(
            (missing_bits + max_lengths - lengths).max(axis=0) <= max_edits
        )
        for pairs in (
            candidates[chunk]
            for chunk in bounded_slices(max_lengths[candidates], _VERIFY_BATCH_WORDS)
        ):
            pair_words = word_ids[
                concat_ranges(
                    starts[endpoints[:, pairs]].ravel(), lengths[:, pairs].ravel()
                )
            ]
            result[pairs] = pairs_within_edit_distance(
                pair_words, lengths[:, pairs], max_edits[pairs]
            )
        return result

    return are_similar


def _check_edit_distances(
    tolerance: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Flag pairs whose word edit distance is at most ``tolerance`` times the longer line's length."""
    for batch in split_batches_by_bytes(batches, "at_low", _VERIFY_BATCH_BYTES):
        lines = pa.concat_arrays([batch["at_low"], batch["at_high"]])
        _, word_ids, line_indices = split_words(normalize_lines(lines))
        word_counts = np.bincount(line_indices).reshape(2, -1)
        is_similar = pairs_within_edit_distance(
            word_ids, word_counts, _max_allowed_edits(word_counts, tolerance)
        )
        yield batch.select(["low", "high"]).append_column(
            "similar", pa.array(is_similar)
        )


def _join_both_endpoints(
    pairs: DataFrame, node_values: DataFrame, join: Callable[..., DataFrame]
) -> DataFrame:
    """Join a (node, value) table to both endpoints of each pair, as ``at_low`` and ``at_high``."""
    for endpoint, opposite in (("low", "high"), ("high", "low")):
        pairs = join(
            pairs,
            node_values.toDF(endpoint, f"at_{endpoint}"),
            [endpoint],
            how="left",
            spread_by=[opposite],
        )
    return pairs


def _fetch_lines(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``line`` text of each given ``node``, read from its first occurrence."""
    requests_agg = F.collect_list(F.struct("node", "line_no")).alias("requests")
    requests = materialize(
        nodes.select("node", "first.*").groupBy(ROW_KEY).agg(requests_agg)
    )

    def extract_requested_lines(lines: Column) -> Column:
        return F.transform(
            "requests", lambda r: r.withField("line", lines[r["line_no"]])
        )

    fetched = lookup(texts, requests, ROW_KEY).select(
        F.inline(bind_once(F.split("text", "\n"), extract_requested_lines))
    )
    return materialize(fetched.select("node", "line"))


def _verify_pairs(
    pairs: DataFrame, line_texts: DataFrame, tolerance: Fraction
) -> DataFrame:
    """Materialize the node pairs with a ``similar`` flag computed from their line texts."""
    with_lines = _join_both_endpoints(pairs, line_texts, salted_join)
    check_batches = partial(_check_edit_distances, tolerance)
    return materialize(
        with_lines.mapInArrow(check_batches, "low long, high long, similar boolean")
    )


def _link_by_signatures(
    texts: DataFrame, lines: DataFrame, tolerance: Fraction, join: HammingJoin
) -> DataFrame:
    """Return the component ``root`` of each distinct line (``node``) linked to a lower node id."""
    # Lines too short to allow a single edit, even a word insertion, can only be exact duplicates.
    nodes = lines.filter(F.col("n_words") + 1 >= math.ceil(1 / tolerance))
    tree_pairs, dense_nodes = join.spanning_pairs(nodes)
    candidate_ids = tree_pairs.select(
        F.explode(F.array("low", "high")).alias("node")
    ).union(dense_nodes)
    candidates = materialize(
        lookup(nodes, materialize(candidate_ids.distinct()), ["node"], "left_semi")
    )
    line_texts = _fetch_lines(texts, candidates)
    tree_pairs = _verify_pairs(tree_pairs, line_texts, tolerance)
    roots = connected_components(tree_pairs.filter("similar"))

    labels = roots.select("node", "root")
    low_label, high_label = (
        F.coalesce(f"at_{endpoint}", endpoint) for endpoint in ("low", "high")
    )
    cut_edges = _join_both_endpoints(
        tree_pairs.filter("not similar"), labels, lookup
    ).filter(low_label != high_label)
    cut_labels = materialize(
        cut_edges.select(
            F.explode(F.array(low_label, high_label)).alias("label")
        ).distinct()
    )
    labelled = candidates.join(labels, "node", "left")
    labelled = labelled.select(
        "node", "signature", F.coalesce("root", "node").alias("label")
    )
    unresolved = lookup(
        labelled, cut_labels, ["label"], "left_semi", spread_by=["node"]
    )
    unresolved = unresolved.unionByName(
        labelled.join(dense_nodes, "node", "left_semi")
    ).distinct()
    with_texts = unresolved.join(
        line_texts.toDF("node", "text").dropDuplicates(["node"]), "node"
    )
    unresolved, unresolved_count = materialize_and_count(with_texts)
    if not unresolved_count:
        return roots
    bridges = join.bridges(unresolved, partial(_make_edit_verifier, tolerance))
    return connected_components(bridges.union(roots))


def _estimate_word_frequency_levels(texts: DataFrame, total_words: int) -> np.ndarray:
    """Estimate word frequency levels from a sample. They affect search cost, not the result."""
    sample = texts.filter(
        F.pmod("text_key", F.lit(total_words // _WORD_SAMPLE_SIZE + 1)) == 0
    )
    partial_counts = sample.select("text").mapInArrow(
        _count_words, "slot long, count long"
    )
    slots, counts = partial_counts.groupBy("slot").sum("count").toArrow().columns
    return quantize_frequencies(
        np.bincount(slots.to_numpy(), counts.to_numpy(), WORD_SLOTS)
    )


def _link_exactly(
    texts: DataFrame, lines: DataFrame, tolerance: Fraction, join: EditJoin
) -> DataFrame:
    """Like :func:`_link_by_signatures`, but the candidates include every similar pair."""
    total_words = lines.agg(F.sum(F.col("n_words") * F.col("copies"))).first()[0] or 0
    levels = _estimate_word_frequency_levels(texts, total_words)
    emit_postings = partial(
        _emit_line_postings, join.packer(total_words), levels, tolerance
    )
    packed_postings = texts.select("text").mapInArrow(
        emit_postings, PACKED_POSTINGS_SCHEMA
    )
    # A retried task may batch its output differently, so materialize before a shuffle mixes attempts.
    shared_postings = materialize(join.shared(packed_postings, total_words, tolerance))
    nodes = lines.select("digest", "n_words", "node")
    postings = materialize(
        shared_postings.join(nodes, ["digest", "n_words"]).drop("digest").distinct()
    )
    candidates = lookup(
        lines, materialize(postings.select("node").distinct()), ["node"], "left_semi"
    )
    line_texts = _fetch_lines(texts, candidates)
    masks = line_texts.mapInArrow(_compute_line_masks, MASKS_SCHEMA)
    masks = materialize(masks.select("node", F.struct("n_words", "bits").alias("mask")))

    def filter_and_verify(pairs: DataFrame) -> DataFrame:
        # Use the masks to prune pairs that only share a passage, before any text is shuffled.
        with_masks = _join_both_endpoints(materialize(pairs), masks, lookup)
        filtered_pairs = with_masks.filter(
            passes_mask_filter(F.col("at_low"), F.col("at_high"), tolerance)
        )
        return _verify_pairs(
            materialize(filtered_pairs.select("low", "high")), line_texts, tolerance
        )

    tree_pairs = filter_and_verify(join.spanning_pairs(postings, tolerance))
    roots = connected_components(tree_pairs.filter("similar"))
    labelled = lookup(postings, roots, ["node"], "left")
    labelled = materialize(
        labelled.withColumn("label", F.coalesce("root", "node")).drop("root")
    )
    unverified_pairs = join.pairs_across(labelled, tolerance).join(
        tree_pairs, ["low", "high"], "left_anti"
    )
    bridges = (
        filter_and_verify(unverified_pairs).filter("similar").select("low", "high")
    )
    return connected_components(bridges.union(roots))


def _find_duplicate_lines(
    docs: DataFrame, tolerance: Fraction, join: HammingJoin | EditJoin
) -> DataFrame:
    """Return the zero-based line numbers to remove, as ``surplus``, for each affected row key."""
    texts = docs.select(*row_key(), valid_utf8_text().alias("text"))
    schema = "doc_key long, text_key long, line_no int, n_words long, signature binary, digest long"
    occurrences = materialize(texts.mapInArrow(_explode_lines, schema))
    occurrences = occurrences.withColumn("mark", F.xxhash64("signature"))
    lines = materialize(
        occurrences.groupBy(*_LINE_KEY, "n_words", "signature")
        .agg(
            F.min(F.struct(*_OCCURRENCE_KEY)).alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    link_lines = _link_exactly if isinstance(join, EditJoin) else _link_by_signatures
    roots = link_lines(texts, lines, tolerance, join)
    members = roots.union(roots.select("root", "root").distinct())
    duplicates = materialize(
        lookup(lines, members, ["node"], "left")
        .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
        .select(*_LINE_KEY, "first", "copies", F.coalesce("root", "node").alias("root"))
    )
    canonical = materialize(
        duplicates.groupBy("root").agg(F.min("first").alias("keeper"))
    )
    with_canonical = lookup(
        duplicates, canonical, ["root"], spread_by=_LINE_KEY
    ).select(*_LINE_KEY, "copies", "keeper")
    return (
        lookup(
            occurrences,
            materialize(with_canonical),
            _LINE_KEY,
            spread_by=_OCCURRENCE_KEY,
            row_count="copies",
        )
        .filter(F.struct(*_OCCURRENCE_KEY) != F.col("keeper"))
        .groupBy(ROW_KEY)
        .agg(F.collect_list("line_no").alias("surplus"))
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    join: HammingJoin | EditJoin = HammingJoin(),
    count_as: str | None = None,
    keep_emptied: bool = True,
) -> DataFrame:
    """Remove duplicate lines from ``text``, preserving all other columns.

    Lines are split on line feeds. Lines without words are always kept, as are null and empty texts.
    Rows with the same id and text are deduplicated first; remaining ties on id are broken by a hash
    of the text, and null ids sort last. Empty input gives empty output. ``count_as`` names an output
    column for the number of lines removed, replacing any existing column of that name. If
    ``keep_emptied`` is false, rows left with only whitespace by the removal are dropped.
    """
    if not 0 < min_similarity < 1:
        raise ValueError("The edit similarity must lie between 0 and 1, both excluded")
    docs, tolerance = deduplicate_rows(docs), 1 - Fraction(str(min_similarity))
    with small_arrow_batches(docs.sparkSession), eager_shuffle_cleanup(
        docs.sparkSession
    ):
        duplicate_lines = materialize_result(
            lambda: _find_duplicate_lines(docs, tolerance, join)
        )
    text = F.col("row.text").cast("string")
    is_unchanged = F.col("surplus").isNull()

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "surplus"
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    cleaned_text = F.when(is_unchanged, text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )
    rows = lookup(pack_rows(docs, *row_key()), duplicate_lines, ROW_KEY, "left")
    if not keep_emptied:
        rows = rows.filter(is_unchanged | cleaned_text.rlike(r"\S"))
    removed_count = F.coalesce(F.array_size("surplus"), F.lit(0)).cast("bigint")
    return unpack_rows(
        rows, {"text": cleaned_text} | ({count_as: removed_count} if count_as else {})
    )
