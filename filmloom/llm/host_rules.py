"""Document-level and host-level quality filters.

If most of a host's pages fail, the ones that pass are likely to be low quality too. Raw failure
rates are noisy for hosts with few pages, so they are shrunk towards a beta prior fitted to all
hosts. Only built-in Spark expressions are used, and document text is never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.llm.corpus import ROW_KEY, row_key, text_or_empty, exclude_rows, words
from filmloom.scaling.joins import lookup
from filmloom.sources.scratch import materialize, materialize_result

# Minimum and maximum strength of the prior, as an equivalent number of documents.
PRIOR_STRENGTHS = (2.0, 1000.0)
_WINDOW_WORDS = ("first", "second", "third")


@dataclass(frozen=True)
class QualityThresholds:
    """Quality thresholds for documents and their hosts. Percentages are upper limits."""

    min_words: int = 50
    repeated_words_percent: int = 50
    symbols_per_100_words: int = 10
    repeated_lines_percent: int = 70
    capitals_percent: int = 40
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over :func:`compute_quality_metrics` output."""

        def exceeds(count_col: str, percent: int, total_col: str) -> Column:
            return 100 * F.col(count_col) > percent * F.col(total_col)

        return {
            "too_short": F.col("n_words") < self.min_words,
            "repeated_words": exceeds(
                "n_repeat_words", self.repeated_words_percent, "n_words"
            ),
            "symbols": exceeds("n_symbols", self.symbols_per_100_words, "n_words"),
            "repeated_lines": exceeds(
                "n_dup_lines", self.repeated_lines_percent, "n_lines"
            ),
            "capitals": exceeds("n_capitals", self.capitals_percent, "word_chars"),
        }


def extract_domain(url: Column) -> Column:
    """Return the lowercase host of a URL without ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _sorted_windows(tokens: Column) -> Column:
    """Return all word trigrams with their ``start`` position, sorted so duplicates are adjacent.

    The last two run past the end of the text and are padded with nulls, so they never match.
    """
    size = F.size(tokens)
    shifted = (
        F.slice(tokens, n, size).alias(name) for n, name in enumerate(_WINDOW_WORDS, 1)
    )
    return F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), size).alias("start"))
    )


def _repeated_word_count(windows: Column) -> Column:
    """Count the words covered by a duplicate trigram, given the trigrams in sorted order."""

    def equals_previous(index: Column) -> Column:
        current = F.get(windows, index)
        previous = F.get(windows, index - 1)
        first, second, third = (
            current[name] == previous[name] for name in _WINDOW_WORDS
        )
        return third & second & first

    def get_covered_positions(index: Column) -> Column:
        starts = (F.get(windows, index - lag)["start"] for lag in (0, 1))
        return F.array(
            *(
                start + offset
                for start in starts
                for offset in range(len(_WINDOW_WORDS))
            )
        )

    duplicate_indices = F.filter(F.sequence(F.lit(1), F.size(windows)), equals_previous)
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(duplicate_indices, get_covered_positions))
        )
    )


def compute_quality_metrics(docs_df: DataFrame, host: Column) -> DataFrame:
    """Compute the counts used by the rules for each row, with its ``doc_id``, row key and ``host``.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. Symbols are the
    characters ``#*$%&|<>``, and capitals are A to Z. Null text is treated as empty.
    """
    texts_df = docs_df.select(
        "doc_id",
        *row_key(),
        host.cast("string").alias("host"),
        text_or_empty().alias("text")
    )
    tokenized_df = texts_df.withColumns(
        {
            "words": words(F.col("text")),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")),
        }
    ).withColumn("windows", _sorted_windows(F.col("words")))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count("text", F.lit("[A-Z]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_word_count(F.col("windows")),
    }
    metric_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return tokenized_df.select("doc_id", *ROW_KEY, "host", *metric_cols)


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate ``alpha`` and ``beta`` from the mean and variance of the hosts' failure rates.

    Hosts are weighted equally, so a very large one cannot dominate the prior. The sampling variance
    of small hosts is subtracted first; if no variance remains, the prior gets the maximum strength.
    """
    rate = F.col("host_failures") / F.col("host_docs")
    moments = hosts_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("host_docs"))
    ).first()
    mean, variance, sampling_noise = (moment or 0.0 for moment in moments)
    min_strength, strength = PRIOR_STRENGTHS
    if 0 < mean < 1 and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return mean * strength, (1 - mean) * strength


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the document count, total and per-rule failures, and ``host_kept`` per non-null host.

    ``host_rate`` is the posterior mean of the host's failure rate, rounded to twelve decimals.
    """
    failures = rules.failures()
    failure_counts = (
        F.count_if(failed).alias(rule) for rule, failed in failures.items()
    )
    hosts_df = materialize(
        metrics_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_docs"),
            F.count_if(F.greatest(*failures.values())).alias("host_failures"),
            F.struct(*failure_counts).alias("failures_by_rule"),
        )
    )
    alpha, beta = fit_beta_prior(hosts_df)
    rate = F.round(
        (F.col("host_failures") + alpha) / (F.col("host_docs") + alpha + beta), 12
    )
    return hosts_df.withColumns(
        {"host_rate": rate, "host_kept": rate <= rules.max_host_failure_rate}
    )


def evaluate_documents(
    docs_df: DataFrame,
    host: Column | None = None,
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's metrics, ``failed_rules``, ``host_rate``, ``host_kept`` and ``kept``.

    A document is kept if it passes every rule and its host (``source`` by default) is kept. Without
    a host, only the document-level rules apply. Null and empty texts fail as too short. Duplicate
    rows each get a result and each count towards their host. Empty input gives an empty result.
    """
    metrics_df = materialize(
        compute_quality_metrics(docs_df, F.col("source") if host is None else host)
    )
    hosts_df = evaluate_hosts(metrics_df, rules).select(
        "host", "host_rate", "host_kept"
    )
    failed_rules = (F.when(failed, rule) for rule, failed in rules.failures().items())
    return (
        lookup(metrics_df, hosts_df, ["host"], "left", spread_by=ROW_KEY)
        .withColumn("host_kept", F.coalesce("host_kept", F.lit(True)))
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", F.col("host_kept") & (F.size("failed_rules") == 0))
    )


def drop_rejected(
    docs_df: DataFrame,
    host: Column | None = None,
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` keeps, with all their columns."""
    rejected_df = materialize_result(
        lambda: evaluate_documents(docs_df, host, rules)
        .filter(~F.col("kept"))
        .select(ROW_KEY)
    )
    return exclude_rows(docs_df, rejected_df)
