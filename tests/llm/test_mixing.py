from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmloom.llm import queries
from filmloom.llm.corpus import load
from filmloom.llm.mixing import (
    TRAINING_ORDER,
    MixtureConfig,
    mix_sources,
    compute_source_weights,
)
from tests.comparing import collect_rows
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, make_documents

SOURCE_SIZES = {"web": 1_600, "books": 300, None: 100}


@pytest.fixture
def sized(table):
    rows = [
        (n, source, 1 + n % 20)
        for n, source in enumerate(Counter(SOURCE_SIZES).elements())
    ]
    return table(rows, "doc_id long, source string, n int")


def compute_mixing_stats(docs, **config_kwargs):
    rows = compute_source_weights(
        docs, MixtureConfig(**config_kwargs), F.col("n")
    ).collect()
    tokens, weights, quotas = np.array(
        [(r.source_tokens, r.weight, r.quota) for r in rows]
    ).T
    assert weights == pytest.approx(
        tokens ** rows[0].exponent / (tokens ** rows[0].exponent).sum()
    )
    return (
        rows[0].exponent,
        -weights @ np.log(weights) / np.log(3),
        max(quotas / tokens),
    )


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs(sized):
    assert compute_mixing_stats(sized, target_entropy=0.8)[1] == pytest.approx(
        0.8, abs=1e-8
    )
    _, entropy, epochs = compute_mixing_stats(sized, target_entropy=0.99, max_epochs=2)
    assert entropy < 0.99 and epochs == pytest.approx(2, abs=1e-3)
    assert compute_mixing_stats(sized, target_entropy=0.1)[::2] == (1.0, 1.0)


def test_sampling_fills_each_quota_with_full_epochs_of_permuted_blocks(
    sized, no_broadcasts
):
    config = MixtureConfig(target_entropy=0.9, budget_tokens=15_000, block_tokens=100)
    quotas = dict(
        compute_source_weights(sized, config, F.col("n"))
        .select("source", "quota")
        .collect()
    )
    sampled = mix_sources(sized, config, F.col("n")).orderBy(TRAINING_ORDER).collect()
    assert sum(quotas.values()) == pytest.approx(15_000, abs=2)
    for source, quota in quotas.items():
        source_rows = [row for row in sampled if row.source == source]
        end_offsets = np.cumsum([row.n_tokens for row in source_rows])
        assert [row.source_offset for row in source_rows] == [
            0,
            *end_offsets[:-1],
        ] and 0 <= quota - end_offsets[-1] < 20
        epochs = [
            [row.doc_id for row in rows]
            for _, rows in groupby(source_rows, lambda row: row.epoch)
        ]
        assert all(len(set(ids)) == len(ids) for ids in epochs)
        assert all(len(ids) == SOURCE_SIZES[source] for ids in epochs[:-1])
        assert len({tuple(ids[:30]) for ids in epochs}) == len(epochs)
        first_half_tokens = sum(
            row.n_tokens for row in sampled[: len(sampled) // 2] if row.source == source
        )
        assert first_half_tokens == pytest.approx(quota / 2, rel=0.15)
    repartitioned_result = mix_sources(sized.repartition(7), config, F.col("n"))
    assert repartitioned_result.orderBy(TRAINING_ORDER).collect() == sampled


def test_proportional_mix_samples_each_non_blank_edge_case_row_once(spark):
    sampled_df = mix_sources(
        make_documents(spark, EDGE_CASE_DOCUMENTS), MixtureConfig(target_entropy=0)
    )
    expected = Counter(row for row in EDGE_CASE_DOCUMENTS if (row[1] or "").strip())
    assert (
        Counter(
            collect_rows(sampled_df.filter("source_key = 'mine'"), "doc_id", "text")
        )
        == expected
    )


def test_rejects_out_of_range_target_entropy():
    with pytest.raises(ValueError):
        MixtureConfig(target_entropy=1.5)


def test_ties_on_id_and_length_are_broken_independently_of_input_order(spark):
    rows = [(3, f"text number {n}") for n in range(12)]
    forward, backward = (
        mix_sources(make_documents(spark, input_rows))
        for input_rows in (rows, rows[::-1])
    )
    assert collect_rows(forward, "source_offset", "text") == collect_rows(
        backward, "source_offset", "text"
    )


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_documents(spark, [])).isEmpty()


def test_temperature_mix_weights_match_reference_bisection(spark, sample_dir):
    tokens = Counter()
    for row in load(spark, sample_dir, "documents").collect():
        tokens[row.source] += len(row.text.encode().split())
    sizes = np.array(list(tokens.values()))
    low = 0.0
    high = 1.0
    for _ in range(40):
        weights = sizes ** (middle := (low + high) / 2) / (sizes**middle).sum()
        entropy = -weights @ np.log(weights) / np.log(len(sizes))
        too_uniform = entropy > 0.9999 or max(weights * sizes.sum() / sizes) > 2
        low, high = (middle, high) if too_uniform else (low, middle)
    sampled = queries.temperature_mix(spark, sample_dir).collect()
    assert sampled[0].exponent == pytest.approx(high) and high < 1
    assert {row.source: row.weight for row in sampled} == pytest.approx(
        dict(zip(tokens, weights))
    )
    assert max(row.epoch for row in sampled) == 1
