"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The SVM classifies sentences. The kernel of two sentences is the sum of
:mod:`filmloom.llm.string_kernel` over their distinct words, approximated with Nystrom landmark
words, so an insult with an inserted letter stays similar to its original form. Preprocessing strips
punctuation inside words and joins words that are spelled out letter by letter.

Labels apply to whole texts of one or more sentences, so training uses multiple-instance learning.
All sentences of a clean text are negatives, and the top-scoring sentences of a toxic text are
positives. Training alternates between selecting positives and refitting, as in Andrews,
Tsochantaridis and Hofmann (NIPS 2002). Alongside this base model, a robust model is also trained on
insults with inserted characters, so that it detects them from a partial match (virtual examples;
Schoelkopf, Burges and Vapnik, ICANN 1996). A document's score comes from its top-scoring sentences.

Each fitted model collapses into one table of subsequence weights, so scoring cost is independent of
the number of landmarks. Scoring is a single pass without a shuffle.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from filmloom.llm.string_kernel import (
    NystromLandmarks,
    combine_word_vectors,
    project_word_vectors,
)
from filmloom.llm.text_arrays import split_words, slice_texts_by_bytes
from filmloom.llm.training import (
    Calibration,
    Sample,
    SampleLimits,
    Scorer,
    score_column,
)
from filmloom.scaling.batches import bounded_slices, concat_ranges, run_starts

NUM_LANDMARKS = 600
# Longer sentences and words are split rather than truncated, so no content is skipped.
MAX_SENTENCE_WORDS = 16
MAX_WORD_LENGTH = 64
_NUM_SCORE_FEATURES = 4
# Features used by each calibration: top sentence, all base model features, robust model feature.
_FEATURE_SLICES = (slice(0, 1), slice(0, 3), slice(3, 4))
_NUM_FOLDS = 3
_NUM_PASSES = 3
_NUM_OBFUSCATIONS = 4
# Minimum fraction of toxic sentences a word must appear in to be obfuscated for augmentation.
_COMMON_WORD_THRESHOLD = 0.02
_PENALTY = 0.3
# Smoothing pseudo-count: roughly the weight of one subsequence in a single word vector.
_SIGHTING = 0.3
_SPACED_OUT_WORD = re.compile(r"(?<!\S)(?:\w ){3,}\w(?!\w)")
_OVERLONG_WORD = re.compile(rf"\S{{{MAX_WORD_LENGTH}}}", re.ASCII)
_NEEDS_RESPACING = (
    rf"(?:^|\s)(?:[\pL\pN] ){{3}}[\pL\pN](?:[^\pL\pN]|$)|\S{{{MAX_WORD_LENGTH}}}"
)


@dataclass(frozen=True)
class SentenceSampleLimits:
    """Limits on the number of sentences used for training. Scoring always uses every sentence.

    The positives are the top-scoring sentence of each toxic text plus up to ``striking``
    high-scoring outliers. Up to ``disguised`` positives are also used for data augmentation. Each
    pass adds ``clean_per_pass`` hard negatives.
    """

    striking: int = 3000
    disguised: int = 500
    clean_per_pass: int = 1500


def _normalize_spacing(texts: pa.Array) -> pa.Array:
    """Join words spelled out with spaces, and split words longer than ``MAX_WORD_LENGTH``."""
    needs_respacing = pc.match_substring_regex(texts, _NEEDS_RESPACING)
    respaced = [
        _OVERLONG_WORD.sub(
            r"\g<0> ",
            _SPACED_OUT_WORD.sub(lambda match: match[0].replace(" ", ""), text),
        )
        for text in texts.filter(needs_respacing).to_pylist()
    ]
    return (
        pc.replace_with_mask(texts, needs_respacing, pa.array(respaced, texts.type))
        if respaced
        else texts
    )


@dataclass(frozen=True)
class _Sentences:
    """A batch of texts split into dictionary-encoded sentences.

    Each sentence is a slice of ``codes``, which index into ``words``. ``text`` holds the index of
    each sentence's source text.
    """

    words: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    text: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        tokens, codes, text_ids = split_words(pc.utf8_lower(_normalize_spacing(texts)))
        is_end = pc.match_substring_regex(tokens, "[.!?]$").to_numpy(
            zero_copy_only=False
        )
        words = pc.replace_substring_regex(
            tokens, r"[^\pL\pN]+", ""
        ).dictionary_encode()
        is_start = np.roll(is_end[codes], 1)
        is_start[run_starts(text_ids)] = True
        is_start = (
            concat_ranges(0, np.diff(np.flatnonzero(is_start), append=len(is_start)))
            % MAX_SENTENCE_WORDS
            == 0
        )
        pairs = np.sort(np.cumsum(is_start) << 32 | words.indices.to_numpy()[codes])
        pairs = pairs[run_starts(pairs)]
        starts = run_starts(pairs >> 32)
        sizes = np.diff(starts, append=len(pairs))
        return cls(
            words.dictionary,
            pairs % 2**32,
            starts,
            sizes,
            text_ids[is_start],
            len(texts),
        )

    def totals(self, word_scores: np.ndarray) -> np.ndarray:
        # Round to fixed point so that sums do not depend on summation order or batching.
        return (
            np.add.reduceat(np.rint(word_scores * 2**32)[self.codes], self.starts)
            / 2**32
        )

    def words_of(self, sentence_ids: np.ndarray) -> np.ndarray:
        return self.codes[
            concat_ranges(self.starts[sentence_ids], self.sizes[sentence_ids])
        ]

    def worst(self, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of the ``k`` highest-scoring sentences in each text."""
        rank = concat_ranges(0, np.bincount(self.text))
        return np.lexsort((-scores, self.text))[rank < k], rank[rank < k]

    def measures(self, word_scores: np.ndarray, biases: np.ndarray) -> np.ndarray:
        """Compute the four calibration features for each text.

        The first three come from the base model: how far the top two sentences exceed the clean
        margin, and the density of such sentences. The last is the robust model's top sentence score.
        """
        margins, robust_margins = (
            self.totals(scores) + bias for scores, bias in zip(word_scores, biases)
        )
        excess = np.clip(margins + 1, 0, 2)
        features = np.zeros((self.text_count, _NUM_SCORE_FEATURES))
        top_ids, rank = self.worst(margins, 2)
        features[self.text[top_ids], rank] = excess[top_ids]
        sum_squares, word_counts = (
            np.bincount(self.text, x, self.text_count) for x in (excess**2, self.sizes)
        )
        features[:, 2] = np.sqrt(sum_squares / (word_counts + MAX_SENTENCE_WORDS))
        np.maximum.at(features[:, 3], self.text, np.minimum(robust_margins + 1, 2))
        return features

    def respelt(
        self, word_mask: np.ndarray, transform: Callable[[str], str]
    ) -> "_Sentences":
        """Return a copy with ``transform`` applied to the words selected by ``word_mask``."""
        replacements = pa.array(
            map(transform, self.words.filter(word_mask).to_pylist()), self.words.type
        )
        return replace(
            self, words=pc.replace_with_mask(self.words, word_mask, replacements)
        )

    def kernel(
        self, sentence_ids: np.ndarray, landmarks: NystromLandmarks
    ) -> np.ndarray:
        rows = []
        for batch in bounded_slices(self.sizes[sentence_ids], 5000):
            word_ids, inverse = np.unique(
                self.words_of(sentence_ids[batch]), return_inverse=True
            )
            word_kernel, sizes = (
                landmarks.kernel(self.words.take(word_ids)),
                self.sizes[sentence_ids[batch]],
            )
            rows += [
                word_kernel[indices].sum(axis=0)
                for indices in np.split(inverse, np.cumsum(sizes)[:-1])
            ]
        return np.array(rows)


def fit_svm(features: np.ndarray, is_toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Minimize the squared hinge loss with Newton's method and return the weights and bias."""
    signed_features = (
        np.column_stack([features, np.ones(len(features))])
        * np.where(is_toxic, 1, -1)[:, None]
    )

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / _PENALTY
            + (np.maximum(1 - signed_features @ weights, 0) ** 2).sum()
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        support_vectors = signed_features[signed_features @ weights < 1]
        hessian = support_vectors.T @ support_vectors + np.eye(len(weights)) / _PENALTY
        step = np.linalg.solve(hessian, support_vectors.sum(axis=0)) - weights
        new_weights = min((weights + step / 2**n for n in range(6)), key=loss)
        if loss(new_weights) > loss(weights) * (1 - 1e-4):
            return new_weights[:-1], new_weights[-1]
        weights = new_weights


def _initial_word_scores(
    sentences: _Sentences, is_toxic: np.ndarray, train_masks: np.ndarray
) -> np.ndarray:
    """Score words per fold by how overrepresented their subsequences are in toxic texts."""
    pairs = np.sort(np.repeat(sentences.text, sentences.sizes) << 32 | sentences.codes)
    text_ids, word_ids = np.divmod(pairs[run_starts(pairs)], 2**32)
    counts = np.array(
        [
            np.bincount(word_ids, text_mask[text_ids], len(sentences.words))
            for text_mask in (*(train_masks & is_toxic), *(train_masks & ~is_toxic))
        ]
    )
    class_totals = np.maximum(counts.sum(axis=1), 1).reshape(2, -1)
    tables = combine_word_vectors(sentences.words, counts).reshape(
        2, len(train_masks), -1
    )
    for toxic_counts, clean_counts, ratio in zip(
        *tables, class_totals[0] / class_totals[1]
    ):
        # Only subsequences over twice as frequent as expected score; smoothing discounts one-offs.
        expected = (clean_counts + _SIGHTING / 3) * np.float32(ratio)
        toxic_counts[:] = (
            np.maximum(
                np.log((toxic_counts + _SIGHTING) / (2 * (expected + _SIGHTING))), 0
            )
            ** 2
        )
    return project_word_vectors(sentences.words, tables[0])


def _top_k(indices: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _select_toxic_sentences(
    sentences: _Sentences,
    margins: np.ndarray,
    in_toxic_text: np.ndarray,
    in_clean_text: np.ndarray,
    limits: SentenceSampleLimits,
) -> np.ndarray:
    """Select the positives: each toxic text's top-scoring sentence, plus high-scoring outliers."""
    top_ids, _ = sentences.worst(margins, 1)
    outlier_ids = np.flatnonzero(
        in_toxic_text & (margins > np.quantile(margins[in_clean_text], 0.999))
    )
    return np.union1d(top_ids[in_toxic_text[top_ids]], outlier_ids[: limits.striking])


def _augment_examples(
    sentences: _Sentences,
    negative_ids: np.ndarray,
    positive_ids: np.ndarray,
    landmarks: NystromLandmarks,
    limits: SentenceSampleLimits,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return kernel rows for synthetic negatives and positives, from sentences with common insults.

    Negatives replace the insult with either half of it, including any middle letter. Positives keep
    the whole insult and insert a ``*`` into it.
    """
    clean_counts, toxic_counts = (
        np.bincount(sentences.words_of(ids), minlength=len(sentences.words))
        for ids in (negative_ids, positive_ids)
    )
    is_insult = (toxic_counts >= _COMMON_WORD_THRESHOLD * len(positive_ids)) & (
        toxic_counts > 2 * (clean_counts + 1)
    )
    source_ids = positive_ids[sentences.totals(1.0 * is_insult)[positive_ids] > 0][
        : limits.disguised
    ]
    if not len(source_ids):
        return [], []
    rng = np.random.default_rng(0)

    def obfuscate(word: str) -> str:
        position = rng.integers(1, max(len(word), 2))
        return f"{word[:position]}*{word[position:]}"

    def build_rows(*transforms: Callable[[str], str]) -> list[np.ndarray]:
        return [
            sentences.respelt(is_insult, transform).kernel(source_ids, landmarks)
            for transform in transforms
        ]

    truncated_rows = build_rows(
        lambda word: word[: (len(word) + 1) // 2], lambda word: word[len(word) // 2 :]
    )
    return truncated_rows, build_rows(*[obfuscate] * _NUM_OBFUSCATIONS)


def _fit_svm_models(
    sentences: _Sentences,
    is_toxic: np.ndarray,
    train_masks: np.ndarray,
    num_landmarks: int,
    limits: SentenceSampleLimits,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a base and a robust SVM per fold and return their coefficients, biases and word scores.

    Each row of ``train_masks`` selects the training texts of one fold. Each pass adds the
    highest-scoring clean sentences as hard negatives. The landmarks are the highest-scoring words
    of each class, since those are the words that the model has to distinguish.
    """
    initial_scores = scores = _initial_word_scores(sentences, is_toxic, train_masks)
    biases = np.zeros((len(train_masks), 2))
    coefficients = np.zeros((*biases.shape, len(sentences.words)))
    in_toxic_text, in_clean_text = (
        (train_masks & mask)[:, sentences.text] for mask in (is_toxic, ~is_toxic)
    )
    is_hard_negative = np.zeros(in_clean_text.shape, bool)

    def select_top_words(
        sentence_ids: np.ndarray, word_scores: np.ndarray
    ) -> np.ndarray:
        return _top_k(
            np.unique(sentences.words_of(sentence_ids)), word_scores, num_landmarks // 2
        )

    def score_words(model_index: int) -> np.ndarray:
        used_ids = np.flatnonzero(coefficients[:, model_index].any(axis=0))
        tables = combine_word_vectors(
            sentences.words.take(used_ids), coefficients[:, model_index][:, used_ids]
        )
        return project_word_vectors(sentences.words, tables)

    for passes_left in reversed(range(_NUM_PASSES)):
        coefficients[:] = 0
        for fold in np.flatnonzero(
            in_toxic_text.any(axis=1) & in_clean_text.any(axis=1)
        ):
            margins = sentences.totals(scores[fold])
            positive_ids = _select_toxic_sentences(
                sentences, margins, in_toxic_text[fold], in_clean_text[fold], limits
            )
            candidate_ids = np.flatnonzero(
                in_clean_text[fold] & ~is_hard_negative[fold]
            )
            is_hard_negative[
                fold, _top_k(candidate_ids, margins, limits.clean_per_pass)
            ] = True
            negative_ids = np.flatnonzero(is_hard_negative[fold])
            landmark_ids = np.union1d(
                select_top_words(positive_ids, initial_scores[fold]),
                select_top_words(negative_ids, scores[fold]),
            )
            landmarks = NystromLandmarks(sentences.words.take(landmark_ids))
            negative_rows, positive_rows = (
                [sentences.kernel(ids, landmarks)]
                for ids in (negative_ids, positive_ids)
            )
            training_sets = [(negative_rows, positive_rows)]
            whitening = landmarks.whitening()
            if not passes_left:
                truncated, obfuscated = _augment_examples(
                    sentences, negative_ids, positive_ids, landmarks, limits
                )
                training_sets.append(
                    (negative_rows + truncated, positive_rows + obfuscated)
                )
            for model_index, (negative_rows, positive_rows) in enumerate(training_sets):
                features = np.concatenate(negative_rows + positive_rows) @ whitening
                is_positive = np.arange(len(features)) >= sum(map(len, negative_rows))
                weights, biases[fold, model_index] = fit_svm(features, is_positive)
                coefficients[fold, model_index, landmark_ids] = whitening @ weights
        scores = score_words(0)
    return coefficients, biases, np.stack([scores, score_words(1)], axis=1)


def _predict_probabilities(
    landmarks: list[str],
    coefficients: np.ndarray,
    biases: np.ndarray,
    calibrations: list[Calibration],
    texts: pa.Array,
) -> np.ndarray:
    tables = combine_word_vectors(pa.array(landmarks, pa.string()), coefficients)
    feature_batches = [np.zeros((0, _NUM_SCORE_FEATURES))]
    for sentences in map(_Sentences.of, slice_texts_by_bytes(texts)):
        feature_batches.append(
            sentences.measures(project_word_vectors(sentences.words, tables), biases)
        )
    features = np.concatenate(feature_batches)
    probs = [
        calibration.probabilities(features[:, cols])
        for calibration, cols in zip(calibrations, _FEATURE_SLICES)
    ]
    return np.max(probs, axis=0)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    A sentence's margin is a bias plus the coefficient-weighted sum of its kernel with each landmark.
    A text's score is the maximum of three calibrated probabilities: one from its top sentence alone,
    so that clean text cannot dilute an insult; one from all base model features, which accumulates
    weaker signals; and one from the robust model.
    """

    landmarks: list[str]
    coefficients: np.ndarray
    biases: np.ndarray
    calibrations: list[Calibration]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(),
        landmarks: int = NUM_LANDMARKS,
        sentence_limits: SentenceSampleLimits = SentenceSampleLimits(),
    ) -> "ToxicityModel":
        """Fit the model on a sample of the labeled documents, capped by ``limits``.

        ``labels`` has the columns ``doc_id`` and ``label`` (1 is toxic). Rows and texts are
        deduplicated, and a text with both labels is used once per label. If either class has no
        texts, as with empty input, every score is the smoothed base rate.
        """
        return cls.from_sample(
            Sample.draw(docs, labels, limits), landmarks, sentence_limits
        )

    @classmethod
    def from_sample(
        cls,
        sample: Sample,
        landmarks: int = NUM_LANDMARKS,
        limits: SentenceSampleLimits = SentenceSampleLimits(),
    ) -> "ToxicityModel":
        """Average the models of three cross-validation folds and calibrate on out-of-fold scores."""
        sentences = _Sentences.of(sample.texts)
        train_masks = sample.folds(_NUM_FOLDS) != np.arange(_NUM_FOLDS)[:, None]
        fold_models = _fit_svm_models(
            sentences, sample.labels, train_masks, landmarks, limits
        )
        coefficients, biases, scores = fold_models
        features = np.zeros((len(sample.texts), _NUM_SCORE_FEATURES))
        for train_mask, bias, word_scores in zip(train_masks, biases, scores):
            features[~train_mask] = sentences.measures(word_scores, bias)[~train_mask]
        landmark_ids = np.flatnonzero(coefficients.any(axis=(0, 1)))
        calibrate = partial(
            Calibration.fit, labels=sample.labels, base_rate=sample.base_rate
        )
        return cls(
            sentences.words.take(landmark_ids).to_pylist(),
            coefficients[:, :, landmark_ids].mean(axis=0),
            biases.mean(axis=0),
            [calibrate(features[:, cols]) for cols in _FEATURE_SLICES],
        )

    def scorer(self) -> Scorer:
        """Return a function that maps an array of texts to their toxicity probabilities."""
        svm_params = self.landmarks, self.coefficients, self.biases
        return partial(_predict_probabilities, *svm_params, self.calibrations)

    def score(self) -> Column:
        """Return a column with the probability that each row's full ``text`` is toxic.

        The score depends on no other column. Null and empty texts are scored as clearly clean.
        """
        return score_column(self.scorer())
