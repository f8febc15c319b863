import os
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from filmloom.llm import simhash
from filmloom.llm.corpus import load
from filmloom.llm.edit_distance import (
    pairs_within_edit_distance,
    is_within_edit_distance,
)
from filmloom.llm.edit_join import EditJoin
from filmloom.llm.line_dedup import compute_fingerprints, remove_repeated_lines
from filmloom.llm.simhash import HammingJoin, rehash_with_seed
from tests.comparing import collect_rows, collect_values
from tests.llm.brute_force import edit_distance, connected_components
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    make_documents,
    apply_random_edits,
    random_text,
)
from tests.shuffles import shuffle_files

JOINS = [HammingJoin(), HammingJoin(strip_rows=8), EditJoin(), EditJoin(bucket_rows=8)]


def words_of(line):
    return re.findall("[a-z0-9]+", line.lower())


def compute_signature(words):
    weights = {
        xxhash.xxh3_64_intdigest(word.encode()): min(len(word), 4) for word in words
    }
    signature = []
    for seed in range(4):
        weighted_hashes = [
            *zip(
                rehash_with_seed(np.array([*weights], np.uint64), seed).tolist(),
                weights.values(),
            )
        ]
        bits = [
            sum(w if h >> bit & 1 else -w for h, w in weighted_hashes) > 0
            for bit in range(64)
        ]
        signature += [np.packbits(bits[block::8])[0] for block in range(8)]
    return bytes(signature)


def are_near_duplicates(a, b):
    distances_by_seed = [
        [(x ^ y).bit_count() for x, y in zip(a[n:][:8], b[n:][:8])]
        for n in range(0, 32, 8)
    ]
    return sum(map(sum, distances_by_seed)) <= 56 and all(
        0 in dists and sum(dists) <= 18 for dists in distances_by_seed
    )


def brute_force(texts, tolerance=Fraction(1, 5), by_signature=False):
    lines = {
        (d, n): line
        for d, t in enumerate(texts)
        for n, line in enumerate(t.split("\n"))
    }
    words = {
        position: words_of(line) for position, line in lines.items() if words_of(line)
    }
    signatures = {
        position: compute_signature(words[position])
        for position in words
        if by_signature
    }
    edges = [
        (a, b)
        for a, b in combinations(words, 2)
        if not by_signature or are_near_duplicates(signatures[a], signatures[b])
        if edit_distance(words[a], words[b])
        <= tolerance * max(len(words[a]), len(words[b]))
    ]
    duplicates = set(words) - set(map(min, connected_components(words, edges)))
    retained = [
        (position[0], line)
        for position, line in lines.items()
        if position not in duplicates
    ]
    return [
        "\n".join(line for doc, line in retained if doc == d) for d in range(len(texts))
    ]


@pytest.mark.parametrize("block_rows", [1, 3, 64])
def test_bounded_edit_distance_matches_reference(block_rows):
    rng = random.Random(block_rows)
    for _ in range(500):
        a, b = (rng.choices("abc", k=rng.randrange(25)) for _ in range(2))
        distance = edit_distance(a, b)
        assert is_within_edit_distance(a, b, distance, block_rows)
        assert not is_within_edit_distance(a, b, distance - 1, block_rows)


def test_batched_edit_distance_matches_reference():
    rng = random.Random(0)
    pairs = [
        [rng.choices(range(4), k=rng.randint(1, 12)) for _ in "ab"] for _ in range(500)
    ]
    limits = np.array(rng.choices(range(9), k=len(pairs)))
    sides = list(zip(*pairs))
    sizes = np.array([list(map(len, side)) for side in sides])
    actual = pairs_within_edit_distance(
        np.concatenate([*sides[0], *sides[1]]), sizes, limits
    )
    assert list(actual) == [
        edit_distance(*pair) <= limit for pair, limit in zip(pairs, limits)
    ]


def test_signatures_match_reference_weighted_simhash():
    lines = [random_text(size, size) + " again again" for size in (1, 2, 62, 63, 500)]
    fingerprints = compute_fingerprints(pa.array(["...", *lines]))
    assert list(fingerprints["index"]) == [1, 2, 3, 4, 5]
    assert fingerprints["signature"].to_pylist() == [
        compute_signature(words_of(line)) for line in lines
    ]


def flip_random_bits(rng, signature, n_bits):
    return (
        signature ^ sum(1 << bit for bit in rng.sample(range(256), n_bits))
    ).to_bytes(32)


def test_dense_cluster_is_spanned_without_enumerating_all_pairs(table):
    rng = random.Random(0)
    rows = [(n, flip_random_bits(rng, 0, 6)) for n in range(20_000)]
    pairs, oversized_df = HammingJoin().spanning_pairs(
        table(rows, "node long, signature binary")
    )
    assert len(rows) - 1 <= pairs.count() < 7 * len(rows) and oversized_df.isEmpty()


@pytest.mark.parametrize("join", [HammingJoin(), HammingJoin(strip_rows=40)])
def test_components_are_independent_of_bucket_splitting(table, join):
    def make_equality_check(texts):
        return lambda a, b: np.array(texts)[a] == np.array(texts)[b]

    rng = random.Random(3)
    centroids = [rng.getrandbits(256) for _ in range(100)]
    rows = [
        (n, flip_random_bits(rng, centroids[n // 2], 18 + n % 17), n, str(n // 2))
        for n in range(200)
    ]
    rows += [
        (n, flip_random_bits(rng, centroids[0], 3), max(n, 460), str(n % 260))
        for n in range(200, 500)
    ]
    nodes = table(rows, "node long, signature binary, label long, text string")
    actual = [
        (rows[a][2], rows[b][2])
        for a, b in join.bridges(nodes, make_equality_check).collect()
    ]
    expected = [
        (a[2], b[2])
        for a, b in combinations(rows, 2)
        if a[3] == b[3] and are_near_duplicates(a[1], b[1])
    ]
    assert (
        connected_components(range(500), actual)
        == connected_components(range(500), expected)
        and len(actual) < 8 * 500
    )


def largest_shuffle(file_sizes):
    bytes_by_shuffle = Counter()
    for path, size in file_sizes.items():
        bytes_by_shuffle[os.path.basename(path).split("_")[1]] += size
    return max(bytes_by_shuffle.values())


def test_resplit_buckets_are_shuffled_in_batches(spark, table):
    rng = random.Random(5)
    centroids = [rng.getrandbits(256) for _ in range(300)]
    rows = [
        (n, flip_random_bits(rng, centroids[n // 2], 10 + n % 17)) for n in range(600)
    ]
    nodes = table(rows, "node long, signature binary").coalesce(1)
    with shuffle_files(spark) as file_sizes:
        pairs, _ = HammingJoin(strip_rows=4).spanning_pairs(nodes)
    expected = [
        (n, n + 1)
        for n in range(0, 600, 2)
        if are_near_duplicates(rows[n][1], rows[n + 1][1])
    ]
    assert collect_rows(pairs) == expected
    assert largest_shuffle(file_sizes) < 8 * 80 * len(rows)


def test_candidate_texts_are_verified_in_batches(spark, table, monkeypatch):
    monkeypatch.setattr(simhash, "_ROWS_PER_JOB", 1, raising=False)
    signature_rows = [(n, random.Random(n // 2).randbytes(32)) for n in range(200)]
    rows = [
        (*row, row[0], random.Random(row[0]).randbytes(2_000).hex())
        for row in signature_rows
    ]
    nodes = table(rows, "node long, signature binary, label long, text string")
    with shuffle_files(spark) as file_sizes:
        pairs = HammingJoin().bridges(nodes, lambda texts: lambda a, b: a != b)
    assert collect_rows(pairs.distinct()) == [(n, n + 1) for n in range(0, 200, 2)]
    assert largest_shuffle(file_sizes) < 3 * 4_000 * len(rows)


def test_intermediate_shuffle_files_are_cleaned_up(spark, corpus):
    docs = corpus(
        [
            "\n".join(random_text(40 * n + line, 12) for line in range(40))
            for n in range(50)
        ]
    )
    with shuffle_files(spark) as file_sizes:
        assert remove_repeated_lines(docs).count() == 50
    remaining_bytes = sum(
        size for path, size in file_sizes.items() if os.path.exists(path)
    )
    assert remaining_bytes < 0.1 * sum(file_sizes.values())


def test_simhash_recall_is_at_least_90_percent_on_sample_data(spark, sample_dir):
    docs = load(spark, sample_dir, "documents")
    lines = pa.array([line for row in docs.collect() for line in row.text.split("\n")])
    digests = compute_fingerprints(lines)["digest"]
    n_exact_duplicates = len(digests) - len(set(digests))
    n_detected, n_expected = (
        sum(
            collect_values(
                remove_repeated_lines(docs, join=join, count_as="n"), "n", "doc_id"
            )
        )
        - n_exact_duplicates
        for join in (HammingJoin(), EditJoin())
    )
    assert 0 < 0.9 * n_expected <= n_detected <= n_expected


@pytest.mark.parametrize("join", JOINS)
def test_near_duplicate_line_clusters_match_brute_force(corpus, no_broadcasts, join):
    rng, lines = random.Random(1), ["", "---", "Yes.", "yes", "No"] * 3
    for size in (4, 5, 9, 20, 60):
        base = random_text(size, size)
        lines += [apply_random_edits(base, rng.random(), n % 4) for n in range(30)]
        # Reordering the words keeps the signature but fails the edit distance check.
        reversed_line = " ".join(reversed(base.split()))
        lines += [
            apply_random_edits(reversed_line, rng.random(), n % 2) for n in range(6)
        ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[n : n + 3]) for n in range(0, len(lines), 3)]
    result = remove_repeated_lines(corpus(texts), join=join)
    by_signature = join in JOINS[:2]
    assert collect_values(result, "text", "doc_id") == brute_force(
        texts, by_signature=by_signature
    )


def test_edit_join_removes_similar_line_regardless_of_signature_distance(corpus):
    words = random_text("far", 40).split()
    edited_words = [
        random_text(n, 1) if n % 5 == 2 else word for n, word in enumerate(words)
    ]
    assert not are_near_duplicates(
        compute_signature(words), compute_signature(edited_words)
    )
    result = remove_repeated_lines(
        corpus(map(" ".join, (words, edited_words))), join=EditJoin()
    )
    assert collect_values(result, "text", "doc_id") == [" ".join(words), ""]


@pytest.mark.parametrize("similarity", ["0.8", "0.6"])
def test_isolated_pairs_near_threshold_match_brute_force(corpus, similarity):
    rng = random.Random(2)
    tolerance = 1 - Fraction(similarity)
    texts = []
    for n in range(100):
        size = rng.randint(1, 22)
        base = " ".join(rng.choices(random_text(n, size).split(), k=size))
        texts += [base, apply_random_edits(base, n, int(tolerance * size) + n % 2)]
    result = remove_repeated_lines(corpus(texts), float(similarity), EditJoin())
    assert collect_values(result, "text", "doc_id") == brute_force(texts, tolerance)


def test_deduplicates_lines_and_preserves_columns_on_edge_cases(spark):
    extra_rows = [
        (950, "été ünï — 日本語のテキスト, a b!\nnew"),
        (951, apply_random_edits(LONG_TEXT, 0, 30)),
    ]
    docs = make_documents(spark, EDGE_CASE_DOCUMENTS + extra_rows)
    result = remove_repeated_lines(docs, count_as="removed")
    assert result.columns == [*docs.columns, "removed"]
    expected = [(*row, 0) for row in set(EDGE_CASE_DOCUMENTS)] + [
        (950, "new", 1),
        (951, "", 1),
    ]
    rows = (
        result.filter("surplus = 'mine'").select("doc_id", "text", "removed").collect()
    )
    assert Counter(map(tuple, rows)) == Counter(expected)


@pytest.mark.parametrize("texts", [[], ["", None, "..."]])
def test_input_without_words_is_unchanged(corpus, texts):
    assert (
        collect_values(remove_repeated_lines(corpus(texts)), "text", "doc_id") == texts
    )


def test_count_overwrites_existing_column_and_session_conf_is_restored(spark):
    result = remove_repeated_lines(
        make_documents(spark, [(1, "yes\nYes!")]), count_as="count"
    )
    assert collect_rows(result, "text", "count") == [("yes", 1)]
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
