from random import Random

import pyarrow.compute as pc
import pytest
import regex
from pyspark.sql import functions as F

from filmloom.functions.patterns import (
    FLAGS,
    has_pattern,
    is_pattern,
    is_regular,
    respelt,
)
from tests.comparing import collect_values

SINGLE_CHAR_ATOMS = r"""a b k É 🎬 . \. \w \W \d \s \h \n \x61 \u00e9 \x{1F3AC} \0141 \cJ \Q.]\E \p{Lu} \PL
    \p{Punct} \p{IsGreek} [ab] [^a] []a] [a-z&&[^b]] [[:alpha:]] [\w&&\D] [^\s\S] [\Q^]\E]
    \R""".split()
ANCHORS_AND_FLAGS = r"^ $ \A \Z \z \b \B (?i) (?m) (?s) (?x) (?-i)".split() + [" "]
GROUP_OPENERS = "( (?: (?: (?i: (?s: (?-U: (?= (?! (?>".split()
QUANTIFIERS = ["", "", "", "*", "+", "?", "{2}", "{1,2}?", "*+"]


@pytest.fixture
def search(table):
    def match_texts(pattern, *texts):
        df = table(enumerate(texts), "line_no long, text string")
        return collect_values(
            df.withColumn("found", has_pattern(F.col("text"), pattern)), "found"
        )

    return match_texts


@pytest.mark.parametrize(
    "pattern, text, other",
    [
        (r"\Qa.b\E", "a.b", "axb"),
        (r"[[:alpha:]] y", "h y", "x y"),
        (r"(?i)\p{InGreek}[a-z&&[^aeiou]]$", "ΩK\n", "Ωa"),
        (r"(?<twice>\w)\k<twice>\b", "éé!", "éée"),
        (r"(?x) a \  b # a comment" + "\n", "a b", "ab"),
        (r"^\X$", "e\u0301", "ee"),
    ],
)
def test_quantified_group_preserves_regex_dialect(search, pattern, text, other):
    assert search(pattern, text, other, None) == [True, False, None]
    assert search(f"(?:{pattern})+", text, other, None) == [True, False, None]


def test_long_texts_avoid_stack_overflow_and_catastrophic_backtracking(search):
    long_text = "a line\n" * 6_000
    assert search(r"^(.|\n)*ransom", long_text + "ransom", long_text) == [True, False]
    assert search(r"^(?:(?!curse).|\n)*\bransom", long_text + "ransom", long_text) == [
        True,
        False,
    ]
    assert search(r"^(a|aa|(a+))+$", "a" * 40_000, "a" * 40_000 + "b") == [True, False]


def random_pattern(rng, depth=2):
    def random_atom():
        if depth and rng.random() < 0.35:
            return f"{rng.choice(GROUP_OPENERS)}{random_pattern(rng, depth - 1)})"
        return rng.choice(SINGLE_CHAR_ATOMS)

    def random_term():
        if rng.random() < 0.2:
            return rng.choice(ANCHORS_AND_FLAGS)
        return random_atom() + rng.choice(QUANTIFIERS)

    branch_sizes = rng.choices((1, 2, 3), k=rng.choice((1, 1, 2)))
    return "|".join(
        "".join(random_term() for _ in range(size)) for size in branch_sizes
    )


def test_translated_patterns_match_java_regex_results(spark, table):
    rng = Random(0)
    alphabet = "aabbkKKéÉΩ🎬1٣ .]:\n\xa0"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(150)]
    patterns = list(filter(is_pattern, (random_pattern(rng) for _ in range(250))))
    df = table([(p, texts) for p in patterns], "pattern string, texts array<string>")
    # Without the anchored prefix, Java would also try to match inside an emoji's surrogate pair.
    java_pattern = F.format_string(rf"(?{FLAGS})\A[\s\S]*?(?:%s)", "pattern")
    java_matches = F.transform("texts", lambda text: F.rlike(text, java_pattern))
    regular_count = 0
    for pattern, expected in df.select("pattern", java_matches).collect():
        translated = respelt(pattern)
        if translated is None:
            assert "(?-U:" in pattern
            continue
        assert [
            bool(regex.search(translated, text)) for text in texts
        ] == expected, pattern
        if is_regular(translated):
            assert (
                pc.match_substring_regex(texts, translated).to_pylist() == expected
            ), pattern
            regular_count += 1
    assert regular_count > 60
