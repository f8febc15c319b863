"""Whitespace trimming, tokenization and term counting."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmloom.functions.base import bind_once, is_in_list

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A token is a sequence of two or more letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def tokenize(text: Column, stop_words: Collection[str]) -> Column:
    """Return lowercase tokens in order, excluding stop words. Null text gives an empty array."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )
    stop_list = [word for word in stop_words if "\n" not in word]
    return (
        F.filter(tokens, lambda token: ~is_in_list(token, stop_list))
        if stop_list
        else tokens
    )


def text_terms(
    text: Column, stop_words: Collection[str], bigrams: bool = True
) -> Column:
    """Return the text's unigrams, followed by its space-joined bigrams if ``bigrams`` is set."""

    def append_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        bigram_terms = F.transform(
            next_tokens, lambda token, i: F.concat_ws(" ", tokens[i], token)
        )
        return F.concat(tokens, bigram_terms)

    tokens = tokenize(text, stop_words)
    return bind_once(tokens, append_bigrams) if bigrams else tokens


def term_counts(terms: Column) -> Column:
    """Count an array's distinct terms as ``(term, term_count)`` structs, in no particular order.

    Counting within the row avoids a shuffle. Only arrays that contain duplicates are sorted.
    """

    def build_entry(term: Column, count: Column) -> Column:
        return F.struct(term.alias("term"), count.alias("term_count"))

    def run_length_encode(sorted_terms: Column) -> Column:
        def encode_run(ends: Column, end: Column, run_index: Column) -> Column:
            start = F.coalesce(F.get(ends, run_index - 1), F.lit(0))
            return build_entry(sorted_terms[start], end - start)

        run_boundaries = F.transform(
            sorted_terms,
            lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i + 1),
        )
        return bind_once(
            F.filter(run_boundaries, lambda end: end.isNotNull()),
            lambda ends: F.transform(ends, lambda end, i: encode_run(ends, end, i)),
        )

    def count_terms(term_array: Column) -> Column:
        unit_counts = F.transform(term_array, lambda term: build_entry(term, F.lit(1)))
        has_duplicates = F.size(F.array_distinct(term_array)) < F.size(term_array)
        return F.when(
            has_duplicates, bind_once(F.sort_array(term_array), run_length_encode)
        ).otherwise(unit_counts)

    return bind_once(terms, count_terms)
