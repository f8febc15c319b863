"""Near-duplicate detection by Jaccard similarity of word n-grams, with no false negatives.

Text is split on ASCII whitespace, and A to Z are lowercased. Each document is represented by its
set of distinct shingles of ``shingle_words`` words, each as a 64-bit hash. A shorter text becomes a
single shingle. A null or blank text has an empty set and matches nothing.

Documents with identical sets form an equivalence class, and only classes are joined. Classes with
too many unique shingles to reach the threshold are pruned first; counting within a fixed hash range
is enough to rule out most of them. The full sets of the remaining classes are passed to
:class:`~filmloom.llm.heavy_light.HeavyLightJoin`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmloom.llm.corpus import (
    ROW_KEY,
    id_from_key,
    select_keyed_texts,
    deduplicate_rows,
    small_arrow_batches,
    exclude_rows,
)
from filmloom.llm.heavy_light import HeavyLightJoin
from filmloom.llm.text_arrays import (
    hash_texts,
    mix_bits,
    split_batches_by_bytes,
    split_words,
)
from filmloom.scaling.batches import run_starts
from filmloom.scaling.graphs import connected_components, to_undirected_edges
from filmloom.scaling.joins import lookup
from filmloom.sources.scratch import materialize, materialize_result

SHINGLE_WORDS = 5
# The sampled hash range covers this multiple of the shingles that a match may be missing, so it
# prunes documents in which 40% or more of the shingles occur nowhere else.
_RANGE_FACTOR = 2.5
_DIGEST_COLUMNS = ["digest_a", "digest_b"]


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    vocabulary, codes, text_indices = split_words(pc.ascii_lower(texts))
    # Zero-pad each text, which also completes the single shingle of a short text.
    word_hashes = np.zeros(len(codes) + width * len(texts), np.uint64)
    word_hashes[np.arange(len(codes)) + width * text_indices] = hash_texts(vocabulary)[
        codes
    ]
    shingles = word_hashes
    for offset in range(1, width):
        shingles = mix_bits(shingles[:-1]) + word_hashes[offset:]
    word_counts = np.bincount(text_indices, minlength=len(texts))
    starts = np.cumsum(word_counts + width) - word_counts - width
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    )
    return [hashes[run_starts(hashes)] for hashes in sorted_hashes]


def _summarize_shingle_sets(
    width: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each set's 128-bit digest, size, and elements in the lowest ``share`` of the hash range."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for batch in split_batches_by_bytes(batches):
        shingle_sets = _hash_shingles(batch["text"], width)
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
        )
        elements = [
            hashes[hashes <= max_hash].view(np.int64) for hashes in shingle_sets
        ]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ROW_KEY},
                **dict(zip(_DIGEST_COLUMNS, digests.reshape(-1, 2).T)),
                "size": np.array([len(hashes) for hashes in shingle_sets], np.int64),
                "elements": pa.array(elements, pa.list_(pa.int64())),
            }
        )


def _build_shingle_sets(texts_df: DataFrame, width: int, share: float) -> DataFrame:
    long_fields = ", ".join(
        f"{name} long" for name in (*ROW_KEY, *_DIGEST_COLUMNS, "size")
    )
    return texts_df.mapInArrow(
        partial(_summarize_shingle_sets, width, share),
        f"{long_fields}, elements array<long>",
    )


def _assign_equivalence_classes(
    texts_df: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return each row's class, set size, and a lower bound on the shingles unique to its class."""
    with small_arrow_batches(texts_df.sparkSession):
        sets_df = materialize(
            _build_shingle_sets(texts_df, width, _RANGE_FACTOR * (1 - threshold))
        )
    shingles_df = (
        sets_df.select(*_DIGEST_COLUMNS, F.explode("elements").alias("element"))
        .groupBy("element")
        .agg(
            *(F.min(name).alias(name) for name in _DIGEST_COLUMNS),
            F.max("digest_a").alias("last_owner"),
        )
    )
    unique_counts_df = (
        shingles_df.filter("digest_a = last_owner")
        .groupBy(_DIGEST_COLUMNS)
        .agg(F.count("*").alias("own"))
    )
    return lookup(
        sets_df.drop("elements"),
        materialize(unique_counts_df),
        _DIGEST_COLUMNS,
        "left",
        spread_by=ROW_KEY,
    )


@dataclass(frozen=True)
class ShingleClasses:
    """A corpus grouped into classes of equal shingle sets, each represented by its lowest ``doc_id``.

    Every row is a member, including duplicate rows and rows that share an id. Null ids sort last.
    Empty input gives empty results.
    """

    members: DataFrame
    classes: DataFrame
    joinable: DataFrame
    join: HeavyLightJoin

    @classmethod
    def of(
        cls,
        docs_df: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        join: HeavyLightJoin = HeavyLightJoin(),
    ) -> "ShingleClasses":
        """Shingle each document's full text and materialize the sets of classes that may have links."""
        if shingle_words < 1:
            raise ValueError("A shingle needs at least one word")
        texts_df = select_keyed_texts(docs_df)
        members_df = materialize_result(
            lambda: _assign_equivalence_classes(texts_df, shingle_words, join.threshold)
        )
        classes_df = materialize(
            members_df.filter("size > 0")
            .groupBy(*_DIGEST_COLUMNS, "size", "own")
            .agg(F.min(F.struct(*ROW_KEY)).alias("first"), F.count("*").alias("copies"))
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        is_candidate = (
            F.col("size") - F.coalesce("own", F.lit(0)) >= join.least_overlap()
        )
        candidates_df = classes_df.filter(is_candidate).select(
            "first.*", "set_id", "copies"
        )
        full_sets_df = _build_shingle_sets(
            lookup(texts_df, candidates_df, ROW_KEY, "left_semi"), shingle_words, 1
        )
        joinable_df = full_sets_df.dropDuplicates(ROW_KEY).join(candidates_df, ROW_KEY)
        with small_arrow_batches(docs_df.sparkSession):
            joinable_df = materialize(
                joinable_df.select("set_id", "size", "copies", "elements")
            )
        return cls(members_df, classes_df, joinable_df, join)

    def _for_members(self, per_class_df: DataFrame) -> DataFrame:
        return lookup(
            self.members,
            per_class_df,
            _DIGEST_COLUMNS,
            "left",
            ROW_KEY,
            row_count="copies",
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``representative`` (null for an empty set)."""
        return self._for_members(
            self.classes.select(*_DIGEST_COLUMNS, "copies", "first")
        ).select(
            id_from_key().alias("doc_id"),
            F.col("size").alias("n_shingles"),
            id_from_key("first.doc_key").alias("representative"),
        )

    def pairs(self) -> DataFrame:
        """Return each linked pair of representatives once, as ``doc_a``, ``doc_b`` and ``similarity``."""
        exploded_matches = F.inline(F.arrays_zip("partners", "similarities")).alias(
            "b", "similarity"
        )
        links_df = self.join.links(self.joinable, every_link=True)
        links_df = materialize(
            links_df.select(F.col("set_id").alias("a"), exploded_matches)
        )
        for side, other_side in ("ab", "ba"):
            keys_df = self.classes.select("set_id", "first.doc_key").toDF(
                side, f"key_{side}"
            )
            links_df = lookup(links_df, keys_df, [side], spread_by=[other_side])
        return links_df.select(
            id_from_key(F.least("key_a", "key_b")).alias("doc_a"),
            id_from_key(F.greatest("key_a", "key_b")).alias("doc_b"),
            "similarity",
        )

    def _grouped(self) -> DataFrame:
        """Return the members with ``n_links`` and ``leader``, the lowest row key in their component."""
        links_df = materialize(self.join.links(self.joinable, every_link=False))
        edges_df = links_df.select("set_id", F.explode("partners").alias("partner"))
        roots_df = connected_components(
            to_undirected_edges(edges_df, "set_id", "partner")
        ).toDF("root", "set_id")
        degrees_df = links_df.groupBy("set_id").agg(
            F.sum("linked_copies").alias("linked")
        )
        n_links = F.col("copies") - 1 + F.coalesce("linked", F.lit(0))
        components_df = materialize(
            self.classes.join(
                degrees_df.join(roots_df, "set_id", "left"), "set_id", "left"
            ).withColumns({"root": F.coalesce("root", "set_id"), "n_links": n_links})
        )
        leaders_df = (
            components_df.filter("linked > 0")
            .groupBy("root")
            .agg(F.min("first").alias("leader"))
        )
        linked_df = components_df.filter("n_links > 0")
        with_leader_df = lookup(
            linked_df, materialize(leaders_df), ["root"], "left", spread_by=["set_id"]
        )
        leader = F.coalesce("leader", "first").alias("leader")
        members_df = self._for_members(
            materialize(
                with_leader_df.select(*_DIGEST_COLUMNS, "copies", "n_links", leader)
            )
        )
        singleton_defaults = {"n_links": F.lit(0), "leader": F.struct(*ROW_KEY)}
        return members_df.withColumns(
            {
                name: F.coalesce(name, value)
                for name, value in singleton_defaults.items()
            }
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

        ``component_id`` is the lowest ``doc_id`` in the connected component. ``n_links`` counts the
        other rows directly linked to this one, including exact duplicates.
        """
        return self._grouped().select(
            id_from_key().alias("doc_id"),
            F.col("size").alias("n_shingles"),
            id_from_key("leader.doc_key").alias("component_id"),
            "n_links",
        )

    def followers(self) -> DataFrame:
        """Return all row keys except the lowest in each connected component."""
        return (
            self._grouped()
            .filter(F.col("leader") != F.struct(*ROW_KEY))
            .select(ROW_KEY)
        )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    join: HeavyLightJoin = HeavyLightJoin(),
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each connected component, with all its columns.

    Rows with the same id and text are deduplicated. Apart from that, all rows without words are
    kept. Empty input gives an empty result.
    """
    duplicate_keys_df = materialize_result(
        lambda: ShingleClasses.of(docs_df, shingle_words, join).followers()
    )
    return exclude_rows(deduplicate_rows(docs_df), duplicate_keys_df)
