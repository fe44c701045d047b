"""Tests for the recurrent language model: gradients, probabilities and held-out performance."""

import math
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from jobloom.llm import queries, queries_sql, recurrent
from jobloom.llm.arrays import lengths_to_offsets
from jobloom.llm.language_model import fit_and_score, score_documents
from jobloom.llm.recurrent import RecurrentNetwork, NetworkShape, init_weights
from tests.comparing import assert_same_rows, create_duckdb_connection
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.samples import collect_sorted_rows

SMALL_NETWORK_SHAPE = NetworkShape(hidden=3, classes=2, members=3)


@pytest.fixture
def network():
    num_weights = len(
        init_weights(SMALL_NETWORK_SHAPE, np.ones(SMALL_NETWORK_SHAPE.symbols))
    )
    return RecurrentNetwork(
        SMALL_NETWORK_SHAPE, np.random.default_rng(1).normal(size=num_weights)
    )


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    (inputs, targets), state = rng.integers(0, 6, (2, 7, 4)), rng.normal(size=(4, 3))
    gradient = np.zeros_like(network.flat)
    network.window(inputs, targets, state, gradient)

    def loss(weights):
        return (
            -RecurrentNetwork(SMALL_NETWORK_SHAPE, weights)
            .window(inputs, targets, state)[0]
            .sum()
        )

    steps = np.eye(len(gradient)) * 1e-6
    numerical_gradient = [
        (loss(network.flat + step) - loss(network.flat - step)) / 2e-6 for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_continuation_probabilities_sum_to_one(network):
    targets = np.array(list(product(range(6), repeat=3))).T
    inputs = np.vstack([np.zeros(216, int), targets[:-1]])
    log_probs, _ = network.window(inputs, targets, np.zeros((216, 3)))
    assert np.exp(log_probs.sum(axis=0)).sum() == pytest.approx(1)


def test_log_likelihoods_are_independent_of_windowing_and_batching(
    network, monkeypatch
):
    rng = np.random.default_rng(3)
    documents = [np.append(rng.integers(1, 6, size), 0) for size in (90, 0, 7, 31)]
    unbatched_scores = [
        network.window(np.roll(doc, 1)[:, None], doc[:, None], np.zeros((1, 3)))[
            0
        ].sum()
        for doc in documents
    ]
    monkeypatch.setattr(recurrent, "_WINDOW_SYMBOLS", 10)
    offsets = lengths_to_offsets([len(doc) for doc in documents])
    assert network.log_likelihoods(np.concatenate(documents), offsets) == pytest.approx(
        unbatched_scores
    )


def test_baseline_matches_reference_sql_and_model_beats_it_on_held_out_text(
    spark, data_dir
):
    scored = queries.language_model_scores(spark, data_dir).toArrow()
    doc_ids = scored["doc_id"].to_pylist()
    connection = create_duckdb_connection(data_dir)
    held_out_mask = np.array(
        [crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids]
    )
    connection.register(
        "training", pa.table({"doc_id": np.array(doc_ids)[~held_out_mask]})
    )
    expected_baseline = connection.sql(queries_sql.ADD_ONE_SCORES).to_arrow_table()
    assert_same_rows(scored.drop_columns(["held_out", "score"]), expected_baseline)
    assert scored["held_out"].to_pylist() == held_out_mask.tolist()
    held_out_pdf = scored.to_pandas()[held_out_mask]
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.15


def test_learns_word_order_without_training_on_held_out_text(corpus):
    def compute_scores(last_text):
        texts = [
            *["one two three four five " * 9] * 200,
            "five four three two one " * 9,
            last_text,
        ]
        _, scored = fit_and_score(corpus(*texts).coalesce(1), col("doc_id") >= 199)
        return collect_sorted_rows(
            scored.where("doc_id IN (199, 200)"), "doc_id", "base_score", "score"
        )

    (_, forward_base, forward_score), (_, reversed_base, reversed_score) = first_run = (
        compute_scores("six")
    )
    assert (
        forward_base == pytest.approx(reversed_base)
        and forward_score > forward_base > reversed_score
    )
    assert compute_scores("five four three two one " * 500) == first_run


def test_rescoring_edge_case_rows_gives_same_scores(odd_documents):
    model, scored = fit_and_score(odd_documents, when(col("doc_id") == 5, True))
    assert collect_sorted_rows(scored, "doc_id", "n_tokens", "held_out") == [
        (doc_id, len(text.encode().split()) + 1, doc_id == 5)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ]
    assert all(-math.inf < score < 0 for score in collect_sorted_rows(scored, "score"))
    rescored = score_documents(odd_documents, model)
    assert collect_sorted_rows(rescored, "score") == pytest.approx(
        collect_sorted_rows(scored, "score"), rel=1e-5
    )


def test_handles_empty_training_set(corpus):
    assert collect_sorted_rows(fit_and_score(corpus(), lit(False))[1]) == []
    ((*other_fields, score),) = collect_sorted_rows(
        fit_and_score(corpus("a b"), lit(True))[1]
    )
    assert other_fields == [0, True, 3, 0, 0, 0]
    assert score == pytest.approx(-3 * math.log10(513), rel=1e-4)
