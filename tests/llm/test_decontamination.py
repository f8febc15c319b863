import random
import re
from collections import Counter

from filmloom.llm.decontamination import (
    PositionalIndex,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    make_documents,
    random_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(text, items, window):
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (key, words_of(item)) for key, item in items if words_of(item)
    ):
        size = min(window, len(item_words))
        ngrams = {item_words[n : n + size] for n in range(len(item_words) - size + 1)}
        for start in (n for n in range(len(words)) if words[n : n + size] in ngrams):
            matched_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(matched_ids - {None})),
        bool(matched_positions),
    )


def test_exact_matches_agree_with_brute_force_on_edge_cases(
    spark, table, no_broadcasts
):
    rng = random.Random(0)

    def random_phrase(word_limit):
        return " ".join(
            rng.choices(["a", "A,", "b", "c_", "É", "é"], k=rng.randrange(word_limit))
        )

    items = [(n, random_phrase(12)) for n in range(3, 25)]
    items += [
        (1, LONG_TEXT[-300:]),
        (2, None),
        (None, random_text("no id", 9)),
        (30, "never seen"),
    ]
    items += [
        (31, random_text("twice", 20)),
        (31, random_text("twice", 20)),
        (32, random_text("one id", 3).upper()),
    ]
    rows = [
        *enumerate(random_phrase(80) for _ in range(40)),
        (50, "a " * 5_000),
        *EDGE_CASE_DOCUMENTS,
    ]

    result = find_contamination(
        make_documents(spark, rows), table(items, ITEMS_SCHEMA), window=5
    ).collect()
    actual = Counter(
        (*row[:3], tuple(row["items"]), row.contaminated) for row in result
    )
    assert actual == Counter(
        (doc_id, *brute_force(text, items, 5)) for doc_id, text in rows
    )


def test_persisted_index_returns_phrase_and_proximity_matches(corpus, table, output):
    texts = [
        "So: one, TWO three four.",
        "one two and three four",
        "one three two four",
        "one two a b c d e three four",
        "one two three",
    ]
    PositionalIndex.build(corpus(texts), output)
    matches = PositionalIndex.read(output).search(
        table([(7, "one two three four")], ITEMS_SCHEMA), slop=2
    )
    assert collect_rows(matches, "doc_id", "item_id", "start", "end", "exact") == [
        (0, 7, 1, 5, True),
        (1, 7, 0, 5, False),
        (2, 7, 0, 4, False),
    ]


def test_empty_benchmark_flags_no_documents(corpus, table):
    result = find_contamination(corpus(["some words"]), table([], ITEMS_SCHEMA))
    assert collect_rows(result) == [(0, 2, 0, [], [], False)]


def test_empty_corpus_returns_no_rows(corpus, table):
    empty_df = corpus([])
    items_df = table([(1, "some words")], ITEMS_SCHEMA)
    assert find_contamination(empty_df, items_df).isEmpty()
    assert drop_contaminated(empty_df, items_df).isEmpty()
