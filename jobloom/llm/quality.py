"""Text quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives; no negative examples are needed. The class prior (the fraction
of good text among the unlabelled documents) comes from best bin estimation (Garg et al., NeurIPS
2021). Given the prior, the risk on negatives equals the risk on all text minus the risk on
positives. The classifier minimises this unbiased risk estimate, with the negative-class term
clamped at zero (non-negative PU risk; Kiryo et al., NeurIPS 2017).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count

from jobloom.llm.arrays import (
    GOLDEN,
    WordSpans,
    alphanumeric,
    between,
    segment_unique,
    not_blank,
    pack_binary_array,
    segment_sum,
    slice_texts,
    unpack_binary_array,
)
from jobloom.llm.corpus import sample_documents, select_document_texts, text_or_empty
from jobloom.llm.descent import minimize, sigmoid
from jobloom.sources.scratch import materialize, release

FEATURES = 14
_RANKING_BINS = 64
# Features within this many standard deviations of the trusted mean do not affect the score.
_USUAL_DEVIATION = 3
# Design matrices with up to this many distinct rows are summed on the driver, larger ones in Spark.
_LOCAL_ROWS = 250_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    Attributes:
        max_examples: maximum number of trusted documents to use. Every step uses all unlabelled
            documents.
        steps: number of steps per gradient descent run.
        tolerance, max_descents: runs are repeated until one reduces the risk by less than
            `tolerance`. A warning is logged if the fit has not converged after `max_descents`.
        decay: L2 penalty, divided by the number of trusted examples so it weakens with more data.
    """

    max_examples: int = 50_000
    steps: int = 400
    tolerance: float = 1e-4
    max_descents: int = 20
    decay: float = 0.25


@dataclass(frozen=True)
class QualityModel:
    """Linear model over each feature's deviation above and below the trusted documents' mean."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix, with the intercept as its last column."""
        z_scores = (features - self.centre) / self.spread
        excess = np.maximum(np.hstack([z_scores, -z_scores]) - _USUAL_DEVIATION, 0)
        return np.hstack([np.log1p(excess), np.ones((len(features), 1))])

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the decision margins: positive for good texts, negative for bad ones."""
        return (self.design(features) * self.weights).sum(axis=1)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute surface features of each text that apply to any space-delimited language."""
    words = WordSpans(texts)
    data = words.data
    offsets = words.bounds
    hashes = words.hashes()
    byte_counts = np.diff(words.byte_bounds)
    word_counts = np.diff(offsets)
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_exclamation_or_question = (data == ord("!")) | (data == ord("?"))
    is_symbol = not_blank(data) & ~(
        alphanumeric(data) | is_period_or_comma | is_exclamation_or_question
    )
    is_upper = between(data, "A", "Z")
    is_inner_upper = is_upper.copy()
    is_inner_upper[words.starts] = False
    byte_masks = (
        is_inner_upper,
        between(data, "0", "9"),
        is_period_or_comma,
        is_exclamation_or_question,
        is_symbol,
        data == 10,
    )

    word_lengths = words.ends - words.starts
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[offsets[:-1][word_counts > 0]] = 0
    word_masks = (
        is_upper[words.starts],
        is_symbol[words.ends - 1],
        word_lengths <= 3,
        hashes == prev_hashes,
    )
    _, word_freqs, unigram_offsets = segment_unique(hashes, offsets)
    bigram_offsets = segment_unique(prev_hashes * GOLDEN + hashes, offsets)[2]

    # Smooth each denominator with pseudo-counts so very short texts do not get extreme ratios.
    ratios = [
        *(
            segment_sum(mask, words.byte_bounds, np.int32) / (byte_counts + 24)
            for mask in byte_masks
        ),
        *(
            segment_sum(mask, offsets, np.int32) / (word_counts + 4)
            for mask in word_masks
        ),
        segment_sum(word_freqs * (word_freqs - 1), unigram_offsets)
        / (word_counts + 4) ** 2,
        (word_counts - np.diff(bigram_offsets)) / (word_counts + 4),
    ]
    mean_word_length = (segment_sum(word_lengths, offsets) + 20) / (word_counts + 4)
    return np.column_stack(
        [*np.sqrt(ratios), np.log(mean_word_length), np.log1p(word_counts)]
    )


def fit_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit the classifier on all documents, using those with a `doc_id` in `trusted` as positives.

    The trusted documents should be a representative sample of the good ones. Unknown, null and
    duplicate ids in `trusted` are ignored. With fewer than two positives, the returned model
    accepts every text. See `corpus` for other edge cases.
    """

    def featurize(texts):
        rows = np.vstack(
            [extract_text_features(chunk) for chunk in slice_texts(texts)]
        ).astype(np.float32)
        return pack_binary_array(rows.ravel(), np.arange(len(rows) + 1) * FEATURES)

    features = arrow_udf(featurize, "binary")("text").alias("features")
    features_df = materialize(
        select_document_texts(documents).select("doc_id", features), "features"
    )
    positives_df = features_df.join(trusted.select("doc_id"), "doc_id", "left_semi")
    positives = _unpack_feature_matrix(
        sample_documents(positives_df, settings.max_examples).toArrow()["features"]
    )
    accept_all_weights = np.append(np.zeros(2 * FEATURES), 5.0)
    if len(positives) < 2:
        release(features_df)
        return QualityModel(
            np.zeros(FEATURES), np.ones(FEATURES), accept_all_weights, prior=1.0
        )

    model = QualityModel(
        positives.mean(axis=0), positives.std(axis=0) + 0.02, accept_all_weights, 1.0
    )
    positive_design = model.design(positives)
    unlabelled = _UnlabelledDesignMatrix(features_df, model)
    ranker = replace(
        model, weights=_fit_ranking_weights(positive_design[::2], unlabelled, settings)
    )
    prior = _estimate_class_prior(ranker, positives[1::2], features_df)
    weights = _minimize_risk(
        positive_design, unlabelled, ranker.weights, prior, settings
    )
    unlabelled.release()
    release(features_df)
    return replace(model, weights=weights, prior=prior)


def quality_score(model: QualityModel) -> Column:
    """Score each row's full `text` from 0 (bad) to 1 (good), treating null as empty."""

    def score(texts):
        margins = [
            model.margins(extract_text_features(chunk)) for chunk in slice_texts(texts)
        ]
        return pa.array(sigmoid(np.concatenate(margins)))

    return arrow_udf(score, "double")(text_or_empty())


def mean_score(
    design_matrix: np.ndarray,
    weights: np.ndarray,
    sample_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return the (optionally weighted) mean score of the rows, followed by its gradient."""
    scores = sigmoid(design_matrix @ weights)
    weighted_scores = (
        scores / len(design_matrix)
        if sample_weights is None
        else scores * sample_weights
    )
    return np.append(
        weighted_scores.sum(), weighted_scores * (1 - scores) @ design_matrix
    )


def risk_gradient(
    positive_mean: np.ndarray, unlabelled_mean: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the non-negative PU risk gradient under sigmoid loss from two `mean_score` results.

    With g and u the mean scores of the positive and unlabelled texts, the risk is
    prior * (1 - g) + max(0, u - prior * g).
    """
    negative_risk = unlabelled_mean - prior * positive_mean
    return negative_risk[1:] * (negative_risk[0] >= 0) - prior * positive_mean[1:]


class _UnlabelledDesignMatrix:
    """Design matrix of all documents, deduplicated into rows weighted by relative frequency."""

    def __init__(self, measured: DataFrame, model: QualityModel):
        def build_design_rows(features):
            rows = model.design(_unpack_feature_matrix(features))
            return pack_binary_array(
                rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
            )

        rows = measured.select(
            arrow_udf(build_design_rows, "binary")("features").alias("row")
        )
        weighted_rows = rows.groupBy("row").agg(
            (count("*") / measured.count()).alias("share")
        )
        self._table = materialize(weighted_rows, "design")
        self._local = None
        if self._table.count() <= _LOCAL_ROWS:
            self._local = _unpack_design_matrix(self._table.toArrow().sort_by("row"))

    def total(
        self, partial_sum: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum `partial_sum(rows, sample_weights)` over the whole design matrix."""
        if self._local:
            return partial_sum(*self._local)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_sums := [
                partial_sum(*_unpack_design_matrix(batch)) for batch in batches
            ]:
                yield pa.record_batch({"sums": [np.sum(batch_sums, axis=0)]})

        partition_sums = self._table.mapInArrow(
            sum_partition, "sums array<double>"
        ).collect()
        return np.sum([row.sums for row in partition_sums], axis=0)

    def release(self) -> None:
        release(self._table)


def _minimize_risk(
    good: np.ndarray,
    unlabelled: _UnlabelledDesignMatrix,
    weights: np.ndarray,
    prior: float,
    settings: QualitySettings,
) -> np.ndarray:
    """Run gradient descent from `weights` until the regularised risk on all documents converges."""
    decay = settings.decay / len(good)

    def mean_scores(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unlabelled_mean = unlabelled.total(
            lambda rows, sample_weights: mean_score(rows, weights, sample_weights)
        )
        return mean_score(good, weights), unlabelled_mean

    def gradient(weights: np.ndarray) -> np.ndarray:
        return risk_gradient(*mean_scores(weights), prior) + decay * np.append(
            weights[:-1], 0
        )

    def risk(weights: np.ndarray) -> float:
        positive_mean, unlabelled_mean = (mean[0] for mean in mean_scores(weights))
        penalty = decay / 2 * weights[:-1] @ weights[:-1]
        return (
            prior * (1 - positive_mean)
            + max(0, unlabelled_mean - prior * positive_mean)
            + penalty
        )

    for _ in range(settings.max_descents):
        prev_weights, weights = weights, minimize(
            gradient, weights, settings.steps, rate=0.1
        )
        if (improvement := risk(prev_weights) - risk(weights)) < settings.tolerance:
            return weights if improvement > 0 else prev_weights
    _log.warning(
        "the quality risk was still falling after %d descents", settings.max_descents
    )
    return weights


def _unpack_design_matrix(
    table: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    rows = unpack_binary_array(table["row"], np.float64)[0].reshape(
        -1, 2 * FEATURES + 1
    )
    return rows, table["share"].to_numpy()


def _unpack_feature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        unpack_binary_array(column, np.float32)[0]
        .reshape(-1, FEATURES)
        .astype(np.float64)
    )


def _fit_ranking_weights(
    good: np.ndarray, unlabelled: _UnlabelledDesignMatrix, settings: QualitySettings
) -> np.ndarray:
    """Fit a positive-vs-unlabelled logistic regression, usable for ranking but not calibrated."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_term = sigmoid(-good @ weights) @ good / len(good)
        unlabelled_term = unlabelled.total(
            lambda rows, sample_weights: sample_weights * sigmoid(rows @ weights) @ rows
        )
        return unlabelled_term - positive_term + np.append(weights[:-1], 0) / len(good)

    return minimize(gradient, np.zeros(good.shape[1]), settings.steps, rate=0.1)


def _estimate_class_prior(
    ranker: QualityModel, held_out_positives: np.ndarray, measured: DataFrame
) -> float:
    """Estimate the fraction of good documents using best bin estimation.

    At a margin threshold that only good documents reach, the prior is the ratio of the unlabelled
    pass rate to the positive pass rate. Overestimating it makes the classifier accept bad text,
    while underestimating it costs little, so the estimate is reduced by its standard error.
    """
    margins = ranker.margins(held_out_positives)
    thresholds = np.unique(
        np.quantile(margins, np.arange(_RANKING_BINS) / _RANKING_BINS, method="lower")
    )

    def assign_bins(features):
        return pa.array(
            np.searchsorted(
                thresholds, ranker.margins(_unpack_feature_matrix(features)), "right"
            )
        )

    histogram = np.zeros(len(thresholds) + 1)
    binned_df = measured.select(
        arrow_udf(assign_bins, "long")("features").alias("passed")
    )
    for bin_idx, num_docs in binned_df.groupBy("passed").count().collect():
        histogram[bin_idx] = num_docs
    total = histogram.sum()
    unlabelled_rate = 1 - np.cumsum(histogram)[:-1] / total
    positive_rate = (margins[:, None] >= thresholds).mean(axis=0)
    sampling_error = len(margins) ** -0.5 + total**-0.5
    best_bin = np.argmin((unlabelled_rate + sampling_error) / positive_rate)
    variance = (1 / unlabelled_rate[best_bin] - 1) / total + (
        1 / positive_rate[best_bin] - 1
    ) / len(margins)
    relative_error = variance**0.5 + 1 / len(margins)
    return float(
        min(unlabelled_rate[best_bin] / positive_rate[best_bin], 1)
        * max(1 - relative_error, 0.75)
    )
