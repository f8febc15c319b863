import numpy as np
import pytest
from pyspark.sql import functions as F

from filmloom.llm.host_rules import extract_domain, fit_beta_prior, evaluate_documents
from tests.comparing import collect_rows, collect_values
from tests.llm.made_up import EDGE_CASE_DOCUMENTS, make_documents, random_text

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def test_counts_match_hand_computed_values(spark):
    texts = [
        None,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "🎬\xa0é\t<b>\x0b#",
        "l\n \nl\nl\r\n \nl",
    ]
    assert collect_rows(
        evaluate_documents(make_documents(spark, enumerate(texts))), *COUNT_COLUMNS
    ) == [
        (0, 0, 0, 0, 0, 0),
        (1, 3, 3, 0, 0, 0),
        (2, 4, 4, 0, 0, 4),
        (3, 7, 7, 0, 0, 6),
        (4, 3, 7, 3, 0, 0),
        (5, 4, 4, 0, 2, 4),
    ]


def test_reports_each_failed_rule_by_name(spark):
    repeated_lines = random_text(0, 60) + "\nok" * 9
    texts = [
        random_text(0, 50),
        random_text(0, 49),
        f"{random_text(0, 30)} " * 2,
        random_text(0, 50) + "#" * 6,
        repeated_lines,
    ]
    result = evaluate_documents(
        make_documents(spark, enumerate([*texts, random_text(0, 50).upper()]))
    )
    rules = ["too_short", "repeated_words", "symbols", "repeated_lines", "capitals"]
    assert collect_values(result, "failed_rules", "doc_id") == [
        [],
        *([rule] for rule in rules),
    ]


def test_host_filter_drops_large_failing_host_but_keeps_small_one(table):
    hosts = {"spam": (10, 90), "unlucky": (1, 2), None: (1, 9)}
    hosts |= {f"fine{n}": (19, 1) for n in range(30)}
    rows = [
        (0, text, host and f"https://www.{host.upper()}.example/page")
        for host, (n_passing, n_failing) in hosts.items()
        for text in [random_text(0, 50)] * n_passing + ["short"] * n_failing
    ]
    docs = table(rows, "doc_id long, text string, url string")
    passing_df = evaluate_documents(docs, extract_domain(F.col("url"))).filter(
        "size(failed_rules) = 0"
    )
    kept_by_host = dict(passing_df.select("host", "kept").distinct().collect())
    assert [host for host, is_kept in kept_by_host.items() if not is_kept] == [
        "spam.example"
    ]
    assert kept_by_host["unlucky.example"] and kept_by_host[None]


def test_host_rates_match_reference_shrinkage_estimate(table):
    sizes, failures = np.array([(20, 1), (8, 2), (3, 3), (40, 30), (1, 0), (12, 1)]).T
    rows = [
        (0, "short" if n < failures[host] else random_text(n, 50), str(host))
        for host, size in enumerate(sizes)
        for n in range(size)
    ]
    rates = failures / sizes
    sampling_noise = np.mean(1 / sizes)
    dispersion = rates.var(ddof=1) / (rates.mean() * (1 - rates.mean()))
    prior_strength = max((1 - sampling_noise) / (dispersion - sampling_noise) - 1, 2)
    result = evaluate_documents(table(rows, "doc_id long, text string, source string"))
    actual = collect_values(
        result.select("host", "host_rate").distinct(), "host_rate", "host"
    )
    assert actual == pytest.approx(
        (failures + prior_strength * rates.mean()) / (sizes + prior_strength)
    )


def test_fit_beta_prior_recovers_true_parameters(table):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 40, 5_000)
    hosts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    prior = fit_beta_prior(table(hosts, "host_docs long, host_failures long"))
    assert prior == pytest.approx((2, 8), rel=0.15)


def test_evaluates_every_edge_case_row(spark, no_broadcasts):
    result = collect_rows(
        evaluate_documents(make_documents(spark, EDGE_CASE_DOCUMENTS)),
        "n_words",
        "kept",
    )
    word_counts = sorted(
        len((text or "").encode().split()) for _, text in EDGE_CASE_DOCUMENTS
    )
    assert [n_words for n_words, _ in result] == word_counts
    assert (
        all(is_kept is False for n_words, is_kept in result if n_words < 50)
        and result[-1][1]
    )
    assert evaluate_documents(make_documents(spark, [])).collect() == []
