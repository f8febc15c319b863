"""Dense, single-machine TF-IDF reference implementation for testing the distributed operators."""

import re
from collections import Counter

import numpy as np


def extract_terms(text, stop_words, bigrams=True):
    words = [
        word for word in re.findall(r"\w{2,}", text.lower()) if word not in stop_words
    ]
    return words + [" ".join(pair) for pair in zip(words, words[1:]) if bigrams]


def unit_vectors(
    films, stop_words, columns=("title", "director", "genres"), bigrams=True
):
    """Return the sorted line numbers of cleaned films and an L2-normalized TF-IDF row for each."""
    rows = sorted(films.select("line_no", *columns).collect())
    docs = [
        Counter(extract_terms(" ".join(row[1:]), stop_words, bigrams)) for row in rows
    ]
    corpus_counts = Counter(term for doc in docs for term in doc.elements())
    vocabulary = sorted(corpus_counts, key=lambda term: (-corpus_counts[term], term))[
        :1000
    ]
    counts = np.array([[doc[term] for term in vocabulary] for doc in docs])
    weights = counts * (np.log((1 + len(docs)) / (1 + (counts > 0).sum(axis=0))) + 1)
    norms = np.linalg.norm(weights, axis=1, keepdims=True)
    return [row.line_no for row in rows], weights / np.where(norms > 0, norms, 1)


def cosine_matrix(films, stop_words, **options):
    """Return the sorted line numbers of cleaned films and their pairwise cosine similarities."""
    line_numbers, vectors = unit_vectors(films, stop_words, **options)
    return line_numbers, (vectors @ vectors.T).round(9)


def leader_groups(films, stop_words, threshold=0.3):
    """Run leader clustering in line order; return (group, member, leader, size, similarity) rows."""
    columns = ("title", "genres", "director", "country")
    line_numbers, cosines = cosine_matrix(
        films, stop_words, columns=columns, bigrams=False
    )
    assigned, group_id, rows = set(), 0, []
    for film_idx, similarities in enumerate(cosines):
        members = np.flatnonzero(similarities > threshold)
        if film_idx not in assigned and len(members) > 1:
            rows += [
                (
                    group_id,
                    line_numbers[m],
                    line_numbers[film_idx],
                    len(members),
                    similarities[m],
                )
                for m in members
            ]
            assigned.update(members)
            group_id += 1
    return rows
