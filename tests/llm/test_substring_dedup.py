import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from filmloom.llm import queries, substring_dedup
from filmloom.llm.bwt import sorted_suffixes
from filmloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    apply_random_edits,
    random_text,
)


def brute_force(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[n : n + min_length] for t in texts for n in range(len(t) - min_length + 1)
    )
    result = Counter()
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - min_length + 1):
            if window_counts[text[n : n + min_length]] > 1:
                duplicate_mask[n : n + min_length] = b"x" * min_length
        spans = tuple(run.span() for run in re.finditer(b"x+", duplicate_mask))
        result[
            doc_id,
            len(text),
            spans,
            bytes(
                b for b, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
            ),
        ] += 1
    return result


def collect_result_counts(result):
    return Counter(
        (*row[:2], tuple(row.spans), bytes(row.kept)) for row in result.collect()
    )


@pytest.mark.parametrize(
    "seed, chunk_rows, max_prefix", [(0, 1, 3), (1, 7, 300), (2, 10**6, 5)]
)
def test_column_wise_construction_sorts_all_suffixes(
    tmp_path, seed, chunk_rows, max_prefix
):
    rng = random.Random(seed)
    strings = [
        bytes(rng.choices(b"\x00aab\xff", k=rng.randrange(15))) for _ in range(20)
    ] * 2
    data = b"".join(strings)
    offsets = np.cumsum([0, *map(len, strings)])
    symbols = np.frombuffer(data, np.uint8)
    chunks = sorted_suffixes(symbols, offsets, max_prefix, str(tmp_path), chunk_rows)
    records = np.concatenate(list(chunks))[len(strings) :]

    ends = offsets[np.searchsorted(offsets, records["suffix"], "right")]
    suffixes = [data[start:end] for start, end in zip(records["suffix"], ends)]
    assert sorted(records["suffix"]) == list(range(len(data)))
    assert suffixes == sorted(suffixes)
    lcp_lengths = (
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    )
    assert list(records["lcp"]) == [min(length, max_prefix) for length in lcp_lengths]
    expected_bwt = [
        0 if start in offsets else data[start - 1] for start in records["suffix"]
    ]
    assert list(records["symbol"]) == expected_bwt
    assert not list(tmp_path.iterdir())


def test_duplicates_passages_overlaps_and_edge_cases_match_brute_force(spark):
    base = random_text(1, 400)
    passage = random_text(2, 60)
    texts = [
        base,
        base,
        *(apply_random_edits(base, seed, 6) for seed in range(4)),
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"({passage[:199]})",
        random_text(3, 50) + "!" + random_text(3, 50),
        "a" * 200,
        "b" * 201,
        "é" * 100_000,
        # The next two texts duplicate the third only when concatenated, not individually.
        random_text(4, 50)[:150],
        random_text(4, 50)[150:],
        random_text(4, 50),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    assert collect_result_counts(
        remove_repeated_passages(make_documents(spark, rows))
    ) == brute_force(rows, 200)


def test_skewed_anchors_exceeding_collection_size_lose_no_matches(
    corpus, no_broadcasts
):
    rng = random.Random(5)

    def random_padding():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    rows = [
        (n, random_padding() + "a passage in every text" + random_padding())
        for n in range(150)
    ]
    result = remove_repeated_passages(corpus(rows), min_length=30, collection_pieces=4)
    assert collect_result_counts(result) == brute_force(rows, 30)


def test_empty_input_returns_no_rows(corpus):
    assert remove_repeated_passages(corpus([])).collect() == []


def test_exact_duplicates_are_detected_only_via_suffix_array(corpus, monkeypatch):
    monkeypatch.setattr(substring_dedup, "sorted_suffixes", lambda *_: [])
    result = remove_repeated_passages(corpus([random_text(0, 100)] * 2))
    assert [row.spans for row in result.collect()] == [[], []]


def test_repeated_passages_query_counts_and_digests_match_brute_force(spark, tmp_path):
    passage = random_text(7, 60)
    rows = [
        (1, f"é {passage} und {random_text(8, 9)} {passage}!"),
        (2, f"è {passage}"),
        *EDGE_CASE_DOCUMENTS[4:],
    ]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(rows, 200).elements()
    )
    assert (
        Counter(queries.repeated_passages(spark, str(tmp_path)).collect()) == expected
    )
