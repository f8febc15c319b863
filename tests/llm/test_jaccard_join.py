import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from filmloom.llm.heavy_light import HeavyLightJoin
from filmloom.llm.jaccard_join import ShingleClasses
from tests.llm.brute_force import connected_components
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    make_documents,
    apply_random_edits,
    random_text,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[n : n + width]) for n in starts)


def find_similar_pairs(sets, threshold):
    similarities = {}
    for a, b in combinations(
        [n for n, shingle_set in enumerate(sets) if shingle_set], 2
    ):
        overlap = len(sets[a] & sets[b])
        jaccard = Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
        if jaccard >= Fraction(str(threshold)):
            similarities[a, b] = float(jaccard)
    return similarities


def make_near_duplicate_texts():
    bases = [random_text(size, size) for size in (1, 2, 3, 5, 12, 22, 40, 90, 300)]
    texts = [
        apply_random_edits(base, f"{base}{n}", n % 4)
        for base in bases
        for n in range(12)
    ]
    rng = random.Random(0)
    return texts + [
        " ".join(rng.choices("abcA", k=rng.randrange(14))) for _ in range(60)
    ]


def test_components_and_degrees_match_brute_force_on_edge_cases(spark):
    words = random_text("chain", 160).split()
    chain = [" ".join(words[n : n + 100]) for n in range(0, 60, 4)]
    # A Jaccard similarity of 9/10 is exactly at the threshold; 8/9 is below it.
    borderline = [random_text("edge", size) for size in (10, 11, 12)]
    rows = [
        *enumerate(
            [
                *make_near_duplicate_texts(),
                *chain,
                *borderline,
                apply_random_edits(LONG_TEXT, 0, 200),
            ]
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    sets = [shingles(text, 3) for _, text in rows]
    edges = find_similar_pairs(sets, 0.9)
    degrees = Counter(node for pair in edges for node in pair)
    expected = Counter()
    for component in connected_components(range(len(rows)), edges):
        min_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        expected.update(
            (rows[n][0], len(sets[n]), min_id, degrees[n]) for n in component
        )

    join = HeavyLightJoin(0.9, strip_elements=500)
    result = ShingleClasses.of(make_documents(spark, rows), 3, join).components()
    assert Counter(map(tuple, result.collect())) == expected


@pytest.mark.parametrize(
    "width, join",
    [
        (5, HeavyLightJoin(0.8, boundary=0)),
        (2, HeavyLightJoin(0.7, boundary=21, strip_elements=60)),
        (1, HeavyLightJoin(0.5, subset_size=3, boundary=45)),
    ],
)
def test_returns_each_pair_once_for_any_size_boundary(
    corpus, no_broadcasts, width, join
):
    texts = make_near_duplicate_texts()
    sets = [shingles(text, width) for text in texts]
    representatives = [
        sets.index(shingle_set) if shingle_set else None for shingle_set in sets
    ]
    similarities = find_similar_pairs(sets, join.threshold)
    expected = [
        (*pair, score)
        for pair, score in similarities.items()
        if set(pair) <= set(representatives)
    ]

    classes = ShingleClasses.of(corpus(texts), width, join)
    assert sorted(map(tuple, classes.pairs().collect())) == expected
    assert [
        row.representative for row in sorted(classes.membership().collect())
    ] == representatives


def test_size_boundary_minimizes_estimated_cost(table):
    def compute_boundary(*rows):
        sets = table(rows, "size long, slack int, entries double")
        return HeavyLightJoin().cheapest_boundary(sets)

    assert (
        compute_boundary((10, 2, 9000.0), (20, 4, 9000.0), (5000, 1000, 9000.0)) == 5000
    )
    assert compute_boundary((100, 20, 42.0), (5000, 1000, 9000.0)) == 100
    assert compute_boundary((10, 2, 9000.0)) == compute_boundary() == math.inf


def test_empty_input_returns_no_rows(corpus):
    assert ShingleClasses.of(corpus([])).components().collect() == []
