"""Tests for the toxicity and quality classifiers. All insults and corrupted texts are synthetic."""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from filmloom.llm import queries, string_kernel
from filmloom.llm.compression_quality import CompressionClassifier
from filmloom.llm.corpus import load
from filmloom.llm.toxicity import SentenceSampleLimits, ToxicityModel
from filmloom.llm.training import Sample, SampleLimits
from tests.comparing import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    make_documents,
    random_text,
)

LABELS_SCHEMA = "doc_id long, label int"


def subsequences(word):
    weights, padded = Counter(), f" {word} "
    for indices in combinations(range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH):
        if (
            skips := indices[-1] - indices[0] + 1 - len(indices)
        ) <= string_kernel.MAX_SKIPS:
            weights["".join(padded[n] for n in indices)] += string_kernel.DECAY**skips
    norm = np.linalg.norm(list(weights.values()))
    return {subseq: weight / norm for subseq, weight in weights.items()}


def test_kernel_and_nystrom_features_match_brute_force_subsequences():
    words = ["idiot", "idxiot", "idiots", "banana", "bandana", "été", "ab", "a", ""]
    vectors = [subsequences(word) for word in words]
    expected = np.array(
        [[sum(a[s] * b.get(s, 0) for s in a) for a in vectors] for b in vectors]
    )
    landmarks = string_kernel.NystromLandmarks(pa.array(words))
    features = landmarks.kernel(landmarks.words) @ landmarks.whitening()
    tables = string_kernel.combine_word_vectors(landmarks.words, np.eye(len(words))[:2])
    assert features @ features.T == pytest.approx(expected, abs=1e-5)
    assert string_kernel.project_word_vectors(landmarks.words, tables) == pytest.approx(
        expected[:2], abs=1e-5
    )


def test_toxicity_model_detects_obfuscated_insults():
    rng = random.Random(0)
    insults = ["nincompoop", "blockhead", "scoundrel"]
    clean = [f"{random_text(n, 9)}." for n in range(900)]
    toxic = [
        f"{random_text(-n, 4)} {rng.choice(insults)} {random_text(n / 7, 4)}."
        for n in range(1, 301)
    ]
    labels = np.arange(1_200) >= 900
    model = ToxicityModel.from_sample(
        Sample(pa.array(clean + toxic), labels, (900, 300))
    )
    obfuscated = [
        "BLOCKHEAD!!",
        "you s.c.o.u.n.d.r.e.l",
        "you b l o c k h e a d",
        "ninxcompoop",
    ]
    obfuscated += ["blockheead", "you block head", f"{LONG_TEXT} scoundrel"]
    assert model.scorer()(pa.array(obfuscated)).min() >= 0.7
    benign = ["", "a block of flats", LONG_TEXT, "x" * 10**5]
    assert model.scorer()(pa.array(benign)).max() < 0.3


def logistic(calibration, measures):
    return 1 / (1 + np.exp(-calibration.weights @ measures - calibration.intercept))


def test_toxicity_score_matches_reference_from_sentence_kernels():
    texts = [f"{random_text(n, 6)}{' dunce' * (n >= 60)}." for n in range(90)]
    sample = Sample(pa.array(texts), np.arange(90) >= 60, (60, 30))
    model = ToxicityModel.from_sample(sample, 20, SentenceSampleLimits(10, 5, 15))
    landmarks = [subsequences(word) for word in model.landmarks]

    def compute_margins(sentence):
        sentence_vector = sum(
            map(Counter, map(subsequences, sentence.split())), Counter()
        )
        kernel = [
            sum(sentence_vector[subseq] * weight for subseq, weight in landmark.items())
            for landmark in landmarks
        ]
        return model.coefficients @ kernel + model.biases

    for sentences in (["you dunxce", "fine words"], ["fine words", "more of them"]):
        base_margins, robust_margins = np.array(
            [compute_margins(sentence) for sentence in sentences]
        ).T
        clipped_margins = np.sort((base_margins + 1).clip(0, 2))[::-1]
        density = np.sqrt(
            clipped_margins @ clipped_margins / (len(" ".join(sentences).split()) + 16)
        )
        feature_sets = (
            [clipped_margins[0]],
            [*clipped_margins, density],
            [(robust_margins.max() + 1).clip(0, 2)],
        )
        (score,) = model.scorer()(pa.array([". ".join(sentences)]))
        assert score == pytest.approx(
            max(map(logistic, model.calibrations, feature_sets)), abs=1e-4
        )


def test_quality_score_matches_reference_from_compressed_sizes():
    texts = [
        random_text(n % 5, 30 + n) if n % 2 else f"buy {n} now $$$ " * 9
        for n in range(60)
    ]
    sample = Sample(pa.array(texts), np.arange(60) % 2 == 1, (30, 30))
    model = CompressionClassifier.from_sample(sample)

    def compressed_size(text, dictionary=b""):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            3, zstd_dict, write_content_size=False, write_dict_id=False
        )
        return len(compressor.compress(text.encode()))

    for text in (random_text(1, 25), "buy now $$$ and again"):
        bad_size, good_size = np.mean(
            [
                [compressed_size(text, dictionary) for dictionary in pair]
                for pair in model.dictionaries
            ],
            0,
        )
        features = [
            (bad_size - good_size) / len(text),
            (bad_size - good_size) / good_size,
            (compressed_size(text) - good_size) / len(text),
        ]
        (score,) = model.scorer()(pa.array([text]))
        assert score == pytest.approx(logistic(model.calibration, features))


def test_detects_short_insults_with_an_inserted_letter():
    rng = random.Random(0)
    insults = ["dunce", "twerp", "dolts"]
    clean = [f"{random_text(n, 9)}." for n in range(900)]
    toxic = [
        f"{random_text(-n, 4)} {rng.choice(insults)} {random_text(n / 7, 4)}."
        for n in range(1, 301)
    ]
    sample = Sample(pa.array(clean + toxic), np.arange(1_200) >= 900, (900, 300))
    scorer = ToxicityModel.from_sample(sample).scorer()
    misspellings = [
        f"{word[:i]}q{word[i:]}" for word in insults for i in range(1, len(word))
    ]
    assert (
        scorer(
            pa.array([f"{random_text(word, 5)} {word}." for word in misspellings])
        ).min()
        >= 0.7
    )
    unseen = pa.array([f"{random_text(n, 9)}." for n in range(1_000, 2_000)])
    assert (scorer(unseen) >= 0.7).mean() < 0.01


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_scores, "quality", 0.95),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(spark, query, label, least):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labelled = query(spark, data_dir).join(load(spark, data_dir, "labels"), "doc_id")
    is_correct = (F.col("predicted") == F.col(label)).cast("int")
    class_recalls = (
        labelled.filter("held_out").groupBy(label).agg(F.avg(is_correct)).collect()
    )
    assert (
        len(class_recalls) == 2 and min(recall for _, recall in class_recalls) >= least
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_affect_any_score(spark, tmp_path, query):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    scores = query(spark, data_dir)
    labels = load(spark, data_dir, "labels").join(
        scores.select("doc_id", "held_out"), "doc_id"
    )
    flipped = {name: F.expr(f"{name} ^ int(held_out)") for name in ("toxic", "quality")}
    labels.withColumns(flipped).write.parquet(f"{tmp_path}/labels.parquet")
    load(spark, data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_rows(query(spark, str(tmp_path))) == collect_rows(scores)


@pytest.mark.parametrize("kind", [ToxicityModel, CompressionClassifier])
@pytest.mark.parametrize(
    "labels, constant",
    [
        ([], 1 / 2),
        ([(905, 1), (900, 1), (None, 0), (904, None)], 3 / 4),
        ([(900, 0), (901, 1)], None),
        ([(doc_id, doc_id % 2) for doc_id in range(899, 907)] + [(905, 0)], None),
    ],
)
def test_edge_case_rows_and_few_labels_yield_valid_probabilities(
    spark, table, kind, labels, constant
):
    docs = make_documents(spark, EDGE_CASE_DOCUMENTS)
    model = kind.fit(docs, table(labels, LABELS_SCHEMA))
    scores = [row[0] for row in docs.select(model.score()).collect()]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and scores[5] == scores[6]
    assert constant is None or scores == pytest.approx([constant] * len(scores))
    assert docs.limit(0).select(model.score()).collect() == []


def test_sample_respects_limits_without_truncating_texts(corpus, table):
    texts = [random_text(n, 5 if n % 2 else 60) for n in range(200)]
    labels = table([(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    sample = Sample.draw(
        corpus(texts), labels, SampleLimits(texts=30, text_bytes=4_000)
    )
    assert set(sample.texts.to_pylist()) < set(texts) and sample.label_counts == (
        100,
        100,
    )
    assert sample.labels.sum() == 30
    assert (
        3_500 < len("".join(sample.texts.filter(~sample.labels).to_pylist())) <= 4_000
    )
