"""A toxicity classifier that scores text normalized by `deobfuscation`.

Features ("cues") are words, regardless of position or text length, and word prefixes that repeat
within a passage, which generalize to inflections missing from the labelled data. Spark counts each
feature in toxic and clean examples; a logistic regression is then fitted on the features strongly
associated with the toxic class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    explode,
    log,
    when,
)

from jobloom.llm.arrays import (
    WordSpans,
    alphanumeric,
    segment_unique,
    flatten_list_array,
    hash_ranges,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sum,
    slice_texts,
)
from jobloom.llm.corpus import (
    sample_documents,
    broadcast_if_small,
    select_document_texts,
)
from jobloom.llm.deobfuscation import fit_character_model, deobfuscate_text_column
from jobloom.llm.descent import minimize, sigmoid
from jobloom.sources.scratch import materialize

# Stems are 4- to 7-byte word prefixes, used only if they occur twice within _PASSAGE_WORDS words.
_SHORTEST_STEM = 4
_STEM_LENGTHS = 4
_PASSAGE_WORDS = 400
# Curly quotes, dashes, emoji and similar symbols, treated as word delimiters like ASCII punctuation.
_NON_ASCII_SYMBOL = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    Attributes:
        max_examples: maximum number of labelled documents to train on. The character model is
            fitted on all documents.
        max_cues: maximum number of features, selected by highest log-likelihood ratio.
        min_evidence: minimum log-likelihood ratio of a feature in favour of the toxic class.
        steps: number of full-batch gradient steps.
        decay: L2 regularization strength, relative to the summed loss.
    """

    max_examples: int = 50_000
    max_cues: int = 20_000
    min_evidence: float = 4.0
    steps: int = 400
    decay: float = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: character model costs, sorted feature hashes, their weights and the bias."""

    character_costs: np.ndarray
    cues: np.ndarray
    weights: np.ndarray
    bias: float


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature hashes of each deobfuscated text, and the per-text offsets."""
    words = WordSpans(
        pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL, " "), alphanumeric
    )
    word_hashes, _, word_offsets = segment_unique(words.hashes(), words.bounds)
    stem_counts = np.clip(words.ends - words.starts - _SHORTEST_STEM, 0, _STEM_LENGTHS)
    word_ids = np.repeat(np.arange(len(stem_counts)), stem_counts)
    starts = words.starts[word_ids]
    stems = ~hash_ranges(
        words.data, starts, starts + concat_ranges(_SHORTEST_STEM, stem_counts)
    )
    order = np.argsort(stems, kind="stable")
    stems, word_ids = stems[order], word_ids[order]
    text_ids = offsets_to_segment_ids(words.bounds)[word_ids]
    repeats = (
        (stems[1:] == stems[:-1])
        & (np.diff(text_ids) == 0)
        & (np.diff(word_ids) < _PASSAGE_WORDS)
    )
    repeats = np.flatnonzero(repeats)
    repeats = repeats[np.argsort(text_ids[repeats])]
    repeat_offsets = np.searchsorted(text_ids[repeats], np.arange(len(words.bounds)))
    repeated_stems, _, stem_offsets = segment_unique(stems[repeats], repeat_offsets)
    features = np.insert(
        word_hashes,
        word_offsets[1:][offsets_to_segment_ids(stem_offsets)],
        repeated_stems,
    )
    return features.view(np.int64), word_offsets + stem_offsets


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train the classifier on the documents labelled in `labels` (`doc_id`, `toxic` 0 or 1).

    Null labels are ignored, and a document with several labels is toxic if any of them is. Without
    toxic examples, every text scores below 0.5. See `corpus` for other input edge cases.
    """
    texts = select_document_texts(documents)
    character_costs = fit_character_model(texts)
    labels = (
        labels.groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
    )
    labels = labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    labels = materialize(sample_documents(labels, settings.max_examples), "labels")

    def featurize(deobfuscated):
        return pa.concat_arrays(
            [
                to_list_array(*extract_hashed_features(chunk))
                for chunk in slice_texts(deobfuscated)
            ]
        )

    examples = texts.join(
        broadcast_if_small(labels, settings.max_examples), "doc_id"
    ).select(
        "doc_id",
        "toxic",
        arrow_udf(featurize, "array<long>")(
            deobfuscate_text_column(texts, character_costs)
        ),
    )
    examples = materialize(examples.toDF("doc_id", "toxic", "cues"), "examples")
    total_count, toxic_count = examples.agg(count("*"), count_if("toxic")).first()
    base_rate = (toxic_count + 0.5) / (total_count + 2)
    features = _select_features(examples, base_rate, settings)

    def to_feature_indices(hash_lists):
        return to_list_array(
            *_lookup_feature_indices(features, *flatten_list_array(hash_lists))
        )

    train_table = examples.withColumn(
        "cues", arrow_udf(to_feature_indices, "array<int>")("cues")
    ).toArrow()
    weights = _fit_logistic_regression(
        train_table.sort_by("doc_id"), len(features), base_rate, settings
    )
    return ToxicityModel(character_costs, features, weights[:-1], float(weights[-1]))


def toxicity_score(documents: DataFrame, model: ToxicityModel) -> Column:
    """Score each row's full `text` from 0 (clean) to 1 (toxic), treating null as empty text."""
    features = model.cues
    weights = model.weights
    bias = model.bias

    def score(deobfuscated):
        matches = (
            _lookup_feature_indices(features, *extract_hashed_features(chunk))
            for chunk in slice_texts(deobfuscated)
        )
        margins = [
            segment_sum(weights[indices], offsets) for indices, offsets in matches
        ]
        return pa.array(sigmoid(np.concatenate(margins) + bias))

    return arrow_udf(score, "double")(
        deobfuscate_text_column(documents, model.character_costs)
    )


def _lookup_feature_indices(
    features: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Map `hashes` to indices in the sorted `features`, dropping misses; also return new offsets."""
    indices = np.searchsorted(features, hashes)
    hits = np.flatnonzero(
        (np.append(features, 0)[indices] == hashes) & (indices < len(features))
    )
    return indices[hits].astype(np.int32), np.searchsorted(hits, offsets)


def _select_features(
    examples: DataFrame, base_rate: float, settings: ToxicitySettings
) -> np.ndarray:
    counts = examples.select(explode("cues").alias("cue"), "toxic").groupBy("cue")
    counts = counts.agg(
        count("*").alias("seen"), avg(col("toxic").cast("int")).alias("rate")
    )
    toxic_rate = col("rate")

    def kl_term(observed: Column, expected: float) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    log_likelihood_ratio = col("seen") * (
        kl_term(toxic_rate, base_rate) + kl_term(1 - toxic_rate, 1 - base_rate)
    )
    # Require an odds ratio above 4: with enough examples, far smaller effects would be significant.
    has_high_odds = toxic_rate * (1 - base_rate) > 4 * (1 - toxic_rate) * base_rate
    ranked = counts.filter(
        has_high_odds & (log_likelihood_ratio >= settings.min_evidence)
    ).orderBy(-log_likelihood_ratio, "cue")
    return np.sort(ranked.limit(settings.max_cues).toArrow()["cue"].to_numpy())


def _fit_logistic_regression(
    examples: pa.Table, num_features: int, base_rate: float, settings: ToxicitySettings
) -> np.ndarray:
    """Return the fitted feature weights, with the bias as the last element."""
    initial_weights = np.append(
        np.zeros(num_features), np.log(base_rate / (1 - base_rate))
    )
    if not num_features:
        return initial_weights
    indices, offsets = flatten_list_array(examples["cues"])
    example_ids = offsets_to_segment_ids(offsets)
    labels = examples["toxic"].to_numpy()

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = sigmoid(segment_sum(weights[indices], offsets) + weights[-1]) - labels
        weight_gradients = (
            np.bincount(indices, errors[example_ids], num_features)
            + settings.decay * weights[:-1]
        )
        return np.append(weight_gradients, errors.sum())

    return minimize(gradient, initial_weights, settings.steps, rate=0.3)
