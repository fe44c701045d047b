"""Score documents by log-likelihood under a recurrent language model trained on the corpus.

The network predicts the symbols defined in `vocabulary`. Each symbol's probability is divided among
its words in proportion to their add-one smoothed counts, so the vocabulary can grow with the corpus
while the network size stays fixed.

Training runs for a single epoch, split into a few rounds of parameter averaging. In each round, all
tasks start from the same weights and train on a shard of their documents, and Spark averages the
resulting weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from jobloom.llm.arrays import (
    slice_batches,
    segment_sum,
    slice_texts,
    unpack_binary_array,
)
from jobloom.llm.corpus import select_document_texts
from jobloom.llm.descent import Adam
from jobloom.llm.recurrent import RecurrentNetwork, NetworkShape, init_weights
from jobloom.llm.vocabulary import Vocabulary, build_word_blocks
from jobloom.sources.scratch import release

# Bytes of encoded symbols that a task processes at once (two bytes per symbol).
_BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class LanguageModelSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        shape: network dimensions; half of the symbols are words and half are word suffixes.
        rounds: number of rounds of weight averaging across tasks.
        steps: sequence length, in tokens, for truncated backpropagation through time.
        updates: target number of updates per batch and round; tasks shrink their windows to reach it.
        rate: initial learning rate, which decays to zero over the rounds.
    """

    shape: NetworkShape = NetworkShape()
    rounds: int = 4
    steps: int = 16
    updates: int = 100
    rate: float = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its vocabulary of word counts."""

    vocabulary: Vocabulary
    network: RecurrentNetwork


def fit_and_score(
    documents: DataFrame,
    held_out: Column,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> tuple[LanguageModel, DataFrame]:
    """Train on the documents where `held_out` is false or null, then score all documents.

    Returns the model and the output of `score_documents` with an added `held_out` column. If there
    are no training documents, the network keeps its initial weights. The trained weights vary
    slightly with the input partitioning.
    """
    if not 2 <= settings.shape.symbols <= 1 << 16:
        raise ValueError("the network has 2 to 65,536 symbols")
    blocks = build_word_blocks(
        select_document_texts(documents, held_out.eqNullSafe(True).alias("held_out"))
    )
    vocabulary = Vocabulary(blocks, settings.shape.symbols)
    encoded = vocabulary.encode(blocks)
    release(blocks)

    weights = init_weights(settings.shape, vocabulary.masses)
    training = encoded.filter("NOT held_out")
    for round_index in range(settings.rounds):
        shard = training.filter(
            pmod(xxhash64("doc_id"), lit(settings.rounds)) == round_index
        )
        weights = _run_averaging_round(shard, weights, round_index, settings)
    model = LanguageModel(vocabulary, RecurrentNetwork(settings.shape, weights))
    return model, _scored(encoded, model)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each document's log10 probability (`score`) and add-one unigram `base_score`.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-document token appended; a
    null or empty text has only that token. The output also includes `n_tokens`, `n_known` (tokens
    seen in training) and `train_tokens` (total training tokens). See `corpus` for other edge cases.
    """
    blocks = build_word_blocks(
        select_document_texts(documents, lit(True).alias("held_out"))
    )
    encoded = model.vocabulary.encode(blocks)
    release(blocks)
    return _scored(encoded, model).drop("held_out")


def _scored(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    vocabulary = model.vocabulary
    network = model.network
    log_masses = np.log(np.maximum(vocabulary.masses, 1))

    def score_symbols(column):
        log_scores = []
        for chunk in slice_texts(column, _BLOCK_BYTES):
            symbols, bounds = unpack_binary_array(chunk, np.uint16)
            log_normalizers = segment_sum(log_masses[symbols], bounds)
            log_scores.append(
                network.log_likelihoods(symbols, bounds) - log_normalizers
            )
        return pa.array(np.concatenate(log_scores) / np.log(10))

    log_counts = col("log_counts")
    log_total = math.log10(vocabulary.tokens + vocabulary.words + 1)
    return encoded.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + arrow_udf(score_symbols, "double")("symbols")).alias("score"),
    )


def _run_averaging_round(
    encoded: DataFrame,
    weights: np.ndarray,
    number: int,
    settings: LanguageModelSettings,
) -> np.ndarray:
    train_fn = partial(
        _train_partition, weights=weights, number=number, settings=settings
    )
    partition_weights = encoded.select("symbols").mapInArrow(
        train_fn, "index int, weight float, tokens long"
    )
    weighted_mean = F.sum(col("weight") * col("tokens").cast("double")) / F.sum(
        "tokens"
    )
    averaged = (
        partition_weights.groupBy("index").agg(weighted_mean.alias("weight")).toArrow()
    )
    weights = weights.copy()
    weights[averaged["index"].to_numpy()] = averaged["weight"].to_numpy()
    return weights


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    weights: np.ndarray,
    number: int,
    settings: LanguageModelSettings,
) -> Iterator[pa.RecordBatch]:
    network = RecurrentNetwork(settings.shape, weights.copy())
    token_count = 0
    optimizer = Adam(network.flat)
    learning_rates = tuple(
        settings.rate * (1 - rounds_done / settings.rounds)
        for rounds_done in (number, number + 1)
    )
    for batch in slice_batches(batches, _BLOCK_BYTES, "symbols"):
        symbols, _ = unpack_binary_array(batch["symbols"], np.uint16)
        network.train(
            symbols, optimizer, settings.steps, settings.updates, learning_rates
        )
        token_count += len(symbols)
    if token_count:
        yield pa.record_batch(
            {
                "index": np.arange(len(weights), dtype=np.int32),
                "weight": network.flat,
                "tokens": np.full(len(weights), token_count),
            }
        )
