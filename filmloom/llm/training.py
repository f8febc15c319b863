"""Shared classifier utilities: size-limited training samples and probability calibration."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmloom.llm.corpus import valid_utf8_text
from filmloom.sources.scratch import materialize
from filmloom.sources.tables import literal_table

_L2_PENALTY = 0.01
_NEWTON_STEPS = 50

Scorer = Callable[[pa.Array], np.ndarray]


def score_column(scorer: Scorer) -> Column:
    """Return a column that applies ``scorer`` to each row's full ``text`` using an Arrow UDF."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scorer(texts))

    return score(valid_utf8_text())


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of training texts, and of total text bytes, for each of the two labels.

    Texts are never truncated. Any text larger than an eighth of the byte limit is excluded.
    """

    texts: int = 3000
    text_bytes: int = 4 << 20


def _sample_per_label(df: DataFrame, hash_col: str, max_rows: int) -> DataFrame:
    df = df.distinct().withColumn("ticket", F.xxhash64(hash_col))
    negatives, positives = (
        df.filter(F.col("label") == n).orderBy("ticket").limit(max_rows) for n in (0, 1)
    )
    return negatives.union(positives)


@dataclass(frozen=True)
class Sample:
    """Distinct texts in pseudo-random order, their labels, and the input row count per label."""

    texts: pa.Array
    labels: np.ndarray
    label_counts: tuple[int, int]

    @classmethod
    def draw(cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits) -> "Sample":
        """Draw a deterministic pseudo-random sample from ``labels`` (``doc_id``, ``label``).

        Labels other than 0 and 1, or without a matching document, are ignored. Null texts are
        treated as empty.
        """
        label = F.col("label")
        labels = labels.select("doc_id", label.try_cast("int").alias("label"))
        labels = labels.filter(label.isin(0, 1) & F.col("doc_id").isNotNull())
        label_counts = labels.agg(
            F.count_if(label == 0), F.count_if(label == 1)
        ).first()

        sampled_labels = F.broadcast(_sample_per_label(labels, "doc_id", limits.texts))
        texts = materialize(
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .select("label", valid_utf8_text().alias("text"))
            .withColumns(
                {"size": F.octet_length("text"), "key": F.xxhash64("text", "label")}
            )
        ).filter(F.col("size") <= limits.text_bytes // 8)

        candidates = _sample_per_label(
            texts.drop("text"), "key", limits.texts
        ).collect()
        remaining_bytes = [limits.text_bytes] * 2
        keys = []
        for row in sorted(candidates, key=lambda row: row.ticket):
            if row.size <= remaining_bytes[row.label]:
                remaining_bytes[row.label] -= row.size
                keys.append([row.key])
        selected_keys = F.broadcast(literal_table(docs.sparkSession, keys, "key long"))
        sample_table = (
            texts.join(selected_keys, "key").distinct().toArrow().sort_by("key")
        )
        label_values = sample_table["label"].to_numpy().astype(bool)
        return cls(
            sample_table["text"].combine_chunks(), label_values, tuple(label_counts)
        )

    def folds(self, num_folds: int) -> np.ndarray:
        """Assign each text to a fold, stratified by label."""
        return (
            np.where(self.labels, np.cumsum(self.labels), np.cumsum(~self.labels))
            % num_folds
        )

    @property
    def base_rate(self) -> float:
        """The Laplace-smoothed fraction of all labeled rows that have label 1."""
        return (self.label_counts[1] + 1) / (sum(self.label_counts) + 2)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a classifier's raw score features to the probability of label 1."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def constant(cls, rate: float, num_features: int) -> "Calibration":
        """Return a calibration that predicts ``rate`` for every input."""
        return cls(np.zeros(num_features), float(np.log(rate / (1 - rate))))

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, base_rate: float
    ) -> "Calibration":
        """Fit Platt scaling on held-out examples, reweighted to match ``base_rate``."""
        num_positive = labels.sum()
        num_negative = (~labels).sum()
        if not num_positive or not num_negative:
            return cls.constant(base_rate, features.shape[1])
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        sample_weights = np.where(
            labels, base_rate / num_positive, (1 - base_rate) / num_negative
        ) * len(labels)
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 1e-6)
        inputs = np.column_stack([(features - mean) / scale, np.ones(len(labels))])

        def loss(weights: np.ndarray) -> float:
            logits = inputs @ weights
            penalty = _L2_PENALTY * weights @ weights / 2
            return (
                sample_weights @ (np.logaddexp(0, logits) - targets * logits) + penalty
            )

        weights = np.zeros(inputs.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(inputs @ weights)
            gradient = (
                inputs.T @ (sample_weights * (probs - targets)) + _L2_PENALTY * weights
            )
            hessian = (inputs.T * sample_weights * probs * (1 - probs)) @ inputs
            step = np.linalg.solve(
                hessian + _L2_PENALTY * np.eye(len(weights)), gradient
            )
            weights = min((weights - step / 4**n for n in range(5)), key=loss)
        coefficients = weights[:-1] / scale
        return cls(coefficients, float(weights[-1] - coefficients @ mean))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        return _sigmoid((features * self.weights).sum(axis=1) + self.intercept)
