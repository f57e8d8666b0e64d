"""A document quality classifier trained with positive-unlabelled (PU) learning.

The corpus is a mixture of high-quality (positive) and low-quality (negative) documents. Given the
positive class prior, the loss on negatives can be estimated without negative labels: it is the loss
on the corpus minus the prior times the loss on trusted documents. Training keeps this estimate
non-negative (Kiryo et al.). The prior is estimated from the scores of the full corpus (Garg et al.).
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    stddev_pop,
    xxhash64,
    zip_with,
)

from hourmill.llm.arrays import to_list_array
from hourmill.llm.descent import minimise_with_adam
from hourmill.llm.frames import bounded_sample, apply_text_udf, settle
from hourmill.llm.quality_rules import count_duplicate_lines, count_repeated_words
from hourmill.llm.words import Words

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"#*$%&^~",
    b"|<>{}[]\\",
    b"\"'()-/@=+_`",
)
_REPEAT_WIDTHS = (1, 3, 8)
_N_FEATURES = len(_BYTE_CLASSES) + len(_REPEAT_WIDTHS) + 6

_N_STEPS = 400
_N_CORRECTIONS = 2
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-3
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``text_features``, with the estimated positive class prior."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1, where higher means more likely to be high quality."""
        products = zip_with(
            features, lit(list(self.weights)), lambda x, weight: x * weight
        )
        margin = aggregate(products, lit(self.bias), lambda acc, x: acc + x)
        return 1 / (1 + exp(-margin))


def text_features() -> Column:
    """Extract byte class ratios, length and repetition features from the full ``text``."""
    return apply_text_udf(_features, "features: array<float>").features


def classify_quality(
    docs: DataFrame, trusted: DataFrame, sample_size: int = 20_000
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, using ``doc_id`` values in ``trusted`` as positives.

    Features come from the text only, and null text is scored as an empty string. Rows with a null
    id are unlabelled, and duplicate rows are counted individually. See ``fit_quality_model``.
    """
    featurised = docs.select("doc_id", text_features().alias("features"))
    labels = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    training_data = settle(
        featurised.join(labels, "doc_id", "left").fillna({"trusted": False})
    )
    model = fit_quality_model(training_data, sample_size)
    return training_data.select("doc_id", model.score(col("features")).alias("score"))


def fit_quality_model(
    training_data: DataFrame, sample_size: int = 20_000
) -> QualityModel:
    """Fit a model on a DataFrame with ``doc_id``, ``features`` and boolean ``trusted`` columns.

    The positive risk uses a hash-based sample of at most ``sample_size`` trusted rows. Gradient
    descent runs on an unlabelled sample with the same limit, corrected to the risk and gradient of
    the full dataset. An initial model separates half of the trusted rows from the corpus; the prior
    is estimated from its scores on the held-out half and on all rows. If there are no trusted
    rows, all scores are 0.5.
    """
    is_train = xxhash64("doc_id", lit("half")) % 2 == 0
    positives, train_mask = _sample(
        training_data.filter("trusted"), is_train, sample_size
    )
    if not len(positives):
        return QualityModel((0.0,) * _N_FEATURES, 0.0, 0.5)
    corpus = _TrainingCorpus(
        training_data, _sample(training_data, is_train, sample_size)[0]
    )
    ranker = corpus.fit(
        positives[train_mask] if train_mask.any() else positives, prior=0.5
    )
    bins = training_data.groupBy(floor(ranker.score(col("features")) * _SCORE_BINS))
    counts = bins.agg(count("*"), count_if(col("trusted") & ~is_train)).collect()
    return corpus.fit(positives, estimate_prior(np.array(sorted(counts))[:, 1:]))


def estimate_prior(counts: np.ndarray) -> float:
    """Estimate the class prior from (total, known positive) counts in ascending score order.

    Above a high enough score all rows are positive, and the ratio of the two tails is the prior.
    The threshold with the lowest upper confidence bound on that ratio is used.
    """
    totals = counts.sum(axis=0)
    if not totals.all():
        return 0.5
    corpus_tail, positive_tail = (np.cumsum(counts[::-1], axis=0) / totals).T
    confidence_margin = np.sqrt(math.log(40) / (2 * totals)).sum()
    best = np.argmax(positive_tail / (corpus_tail + confidence_margin))
    return float(min(corpus_tail[best] / positive_tail[best], 0.99))


def _sample(df: DataFrame, flag: Column, size: int) -> tuple[np.ndarray, np.ndarray]:
    sampled = bounded_sample(df, size, "doc_id", "features").select("features", flag)
    features, flags = (column.combine_chunks() for column in sampled.toArrow().columns)
    return np.float64(features.flatten()).reshape(-1, _N_FEATURES), np.array(
        flags, bool
    )


class _TrainingCorpus:
    """The full dataset, a sample of its features, and the statistics used to standardise them."""

    def __init__(self, df: DataFrame, sample: np.ndarray) -> None:
        self._rows = df
        self._features = [col("features")[index] for index in range(_N_FEATURES)]
        moments = _collect_aggregates(
            df, *map(avg, self._features), *map(stddev_pop, self._features)
        )
        self._centre = moments[:_N_FEATURES]
        self._scale = moments[_N_FEATURES:] + 0.01
        self._sample = self._standardised(sample)

    def fit(self, positives: np.ndarray, prior: float) -> QualityModel:
        """Minimise the non-negative PU risk under the sigmoid loss."""
        scaled_positives, correction = self._standardised(positives), 0

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            positive_term = prior * _mean_score_and_gradient(scaled_positives, weights)
            negative_term = (
                _mean_score_and_gradient(self._sample, weights)
                + correction
                - positive_term
            )
            gradient = (
                -negative_term[1:]
                if negative_term[0] < 0
                else negative_term[1:] - positive_term[1:]
            )
            return gradient + _WEIGHT_DECAY * np.append(weights[:-1], 0)

        weights = minimise_with_adam(
            compute_gradient, _N_FEATURES + 1, _N_STEPS, _LEARNING_RATE
        )
        for _ in range(_N_CORRECTIONS):
            exact = self._exact_mean_score(self._model(weights, prior))
            correction = exact - _mean_score_and_gradient(self._sample, weights)
            weights = minimise_with_adam(
                compute_gradient, _N_FEATURES + 1, _N_STEPS, _LEARNING_RATE
            )
        return self._model(weights, prior)

    def _exact_mean_score(self, model: QualityModel) -> np.ndarray:
        scored = self._rows.select(
            "features", model.score(col("features")).alias("score")
        )
        derivative = col("score") * (1 - col("score"))
        terms = [
            col("score"),
            derivative,
            *(derivative * feature for feature in self._features),
        ]
        mean, bias_grad, *weight_grads = _collect_aggregates(scored, *map(avg, terms))
        return np.array(
            [mean, *(weight_grads - bias_grad * self._centre) / self._scale, bias_grad]
        )

    def _standardised(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [(features - self._centre) / self._scale, np.ones(len(features))]
        )

    def _model(self, weights: np.ndarray, prior: float) -> QualityModel:
        raw_weights = weights[:-1] / self._scale
        return QualityModel(
            tuple(raw_weights.tolist()),
            float(weights[-1] - raw_weights @ self._centre),
            prior,
        )


def _mean_score_and_gradient(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return an array of the mean score followed by its gradient."""
    scores = (1 + np.tanh(features @ weights / 2)) / 2
    return np.append(scores.sum(), scores * (1 - scores) @ features) / len(features)


def _collect_aggregates(df: DataFrame, *aggregates: Column) -> np.ndarray:
    # Round off floating-point noise from task summation order so that the model is reproducible.
    return np.round(list(df.agg(*aggregates).first()), 8)


def _features(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    texts = batch["text"].to_pylist()
    words = Words(texts)
    doc_indices = words.owners()
    lengths = words.ends - words.starts
    hashes = words.hashes()
    class_masks = np.array(
        [np.isin(np.arange(256), list(byte_class)) for byte_class in _BYTE_CLASSES],
        np.float64,
    )
    n_words = np.maximum(words.counts, 1)

    def byte_class_ratios(text: bytes) -> np.ndarray:
        return (
            class_masks
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / max(len(text), 1)
        )

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts)) / n_words

    adjacent_repeats = (hashes == np.roll(hashes, 1)) & (
        np.diff(doc_indices, prepend=-1) == 0
    )
    features = np.column_stack(
        [
            list(map(byte_class_ratios, texts)),
            *(count_repeated_words(words, width) / n_words for width in _REPEAT_WIDTHS),
            mean_per_word(adjacent_repeats),
            mean_per_word(lengths <= 3),
            np.log1p(mean_per_word(lengths)),
            np.log(n_words),
            n_words**-0.5,
            [count_duplicate_lines(text) / (text.count(b"\n") + 1) for text in texts],
        ]
    )
    return {
        "features": to_list_array(
            features.astype(np.float32).ravel(), [_N_FEATURES] * len(texts)
        )
    }
