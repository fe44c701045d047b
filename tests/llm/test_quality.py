"""Tests for the quality classifier, including its accuracy on held-out documents."""

import numpy as np
import pytest

from jobloom.llm import quality, queries
from jobloom.llm.corpus import sample_documents
from jobloom.llm.descent import sigmoid
from jobloom.llm.quality import (
    QualitySettings,
    fit_quality_model,
    mean_score,
    quality_score,
    risk_gradient,
)
from tests.llm.samples import EDGE_CASE_ROWS, prose
from tests.samples import collect_sorted_rows


@pytest.mark.parametrize("tables", ["data_dir", "large_data_dir"])
def test_classifies_held_out_documents_accurately(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    labels = queries.read_table(spark, input_dir, "labels")
    scored_df = (
        queries.quality_scores(spark, input_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    acceptance_rates = scored_df.toPandas().groupby("quality").predicted.mean()
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.08


@pytest.mark.parametrize("good", [600, 900, 1000])
def test_estimates_prior_and_rejects_only_low_quality_documents(corpus, good):
    # Synthetic low-quality text: sequences of numbers.
    low_quality_texts = (
        " ".join(map(str, range(n, n + 60))) for n in range(1000 - good)
    )
    documents = corpus(*map(prose, range(good)), *low_quality_texts)
    trusted_df = documents.where(f"doc_id < {good} AND doc_id % 2 = 0")
    model = fit_quality_model(documents, trusted_df, QualitySettings(max_examples=800))
    assert model.prior == pytest.approx(good / 1000, abs=0.06)
    assert collect_sorted_rows(
        documents.where(quality_score(model) >= 0.7), "doc_id"
    ) == list(range(good))


def test_learns_to_reject_low_quality_documents_missing_from_sample(corpus):
    sampled_ids = set(
        collect_sorted_rows(sample_documents(corpus(*[""] * 1500), 400), "doc_id")
    )
    good_ids = [n for n in range(1500) if n in sampled_ids or n % 3]
    # Synthetic low-quality text: sequences of numbers.
    texts = (
        prose(n) if n in good_ids else " ".join(map(str, range(n, n + 60)))
        for n in range(1500)
    )
    documents = corpus(*texts)
    trusted_df = documents.where(documents.doc_id.isin(good_ids))
    model = fit_quality_model(documents, trusted_df, QualitySettings(max_examples=400))
    assert (
        collect_sorted_rows(documents.where(quality_score(model) >= 0.7), "doc_id")
        == good_ids
    )


def test_local_and_distributed_fits_produce_same_weights(corpus, monkeypatch):
    # Synthetic low-quality text: repeated symbols.
    documents = corpus(*map(prose, range(60)), *("$ " * n for n in range(20)))
    fit_args = (
        documents,
        documents.where("doc_id < 40"),
        QualitySettings(steps=3, tolerance=1),
    )
    local_model = fit_quality_model(*fit_args)
    monkeypatch.setattr(quality, "_LOCAL_ROWS", 0)
    assert fit_quality_model(*fit_args).weights == pytest.approx(
        local_model.weights, abs=1e-6
    )


@pytest.mark.parametrize("shift", [0, -3], ids=["unbiased", "held at zero"])
def test_non_negative_risk_gradient_matches_finite_differences(shift):
    rng = np.random.default_rng(1)
    positives = rng.normal(size=(50, 3))
    unlabelled = rng.normal(shift, size=(80, 3))

    def risk(weights):
        positive_mean = sigmoid(positives @ weights).mean()
        unlabelled_mean = sigmoid(unlabelled @ weights).mean()
        return 0.6 * (1 - positive_mean) + max(0, unlabelled_mean - 0.6 * positive_mean)

    numerical_gradient = [
        (risk(1 + step) - risk(1 - step)) / 2e-6 for step in np.eye(3) * 1e-6
    ]
    means = (mean_score(examples, np.ones(3)) for examples in (positives, unlabelled))
    assert risk_gradient(*means, prior=0.6) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_scores_all_edge_case_rows(odd_documents):
    model = fit_quality_model(odd_documents, odd_documents)
    scores = collect_sorted_rows(
        odd_documents.withColumn("score", quality_score(model)), "doc_id", "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]


def test_accepts_everything_without_trusted_documents(corpus):
    score = quality_score(fit_quality_model(corpus(), corpus()))
    assert corpus("$$$", None).where(score >= 0.7).count() == 2
    assert corpus().where(score >= 0.7).isEmpty()
