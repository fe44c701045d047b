"""Semantic matching of resumes and jobs.

Latent semantic analysis (LSA) learns a few dozen topic vectors from term co-occurrence in the
documents, so two texts can be similar without sharing a term. The topic basis is a DataFrame with
one row per term; only topic-by-topic matrices are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobloom.learning.neighbours import find_nearest_jobs
from jobloom.learning.vectors import (
    SparseBlock,
    TermVectors,
    matrix_to_arrow,
    arrow_to_matrix,
    build_term_vectors,
)
from jobloom.operators.matching import MATCHES_PER_RESUME
from jobloom.operators.scoring import (
    DESCRIPTION_PATH_COLUMN,
    filter_jobs_with_description_path,
)
from jobloom.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TopicSettings:
    """Hyperparameters for fitting the topic basis.

    Attributes:
        topics: number of topics, capped at one per four vocabulary terms.
        min_documents: minimum document frequency for a term to be included.
        max_iterations: iteration limit; a warning is logged if fitting has not converged by then.
        tolerance: convergence threshold on the relative change in the sum of the eigenvalues.
    """

    topics: int = 48
    min_documents: int = 2
    max_iterations: int = 8
    tolerance: float = 0.05


def find_semantic_matches(
    jobs: DataFrame,
    descriptions: DataFrame,
    resumes: DataFrame,
    limit: int = MATCHES_PER_RESUME,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Return each resume's nearest jobs overall, ranked from 1, with their cosine `similarity`."""
    return find_nearest_jobs(embed(jobs, descriptions, resumes, settings), limit)


def embed(
    jobs: DataFrame,
    descriptions: DataFrame,
    resumes: DataFrame,
    settings: TopicSettings = TopicSettings(),
) -> DataFrame:
    """Return `is_job`, `id` and an L2-normalized `embedding` for each job and resume.

    Documents with no vocabulary terms are omitted.
    """
    job_texts = descriptions.join(
        filter_jobs_with_description_path(jobs).select("id", DESCRIPTION_PATH_COLUMN),
        DESCRIPTION_PATH_COLUMN,
    )
    documents = job_texts.selectExpr(
        "true AS is_job", "id", "description AS text"
    ).union(resumes.selectExpr("false", "resume_id", "resume_text"))
    vectors = build_term_vectors(
        documents, ["is_job", "id"], "text", settings.min_documents
    )
    width = min(settings.topics, max(-(-vectors.vocabulary.count() // 4), 1))
    with vectors.held_in_blocks() as cached_vectors:
        return _project_embeddings(
            cached_vectors, width, *_learn_basis(cached_vectors, width, settings)
        )


def _project_embeddings(
    vectors: TermVectors, width: int, basis: DataFrame, rotation: np.ndarray
) -> DataFrame:
    def embed_block(block: SparseBlock, products: np.ndarray) -> pa.Table:
        embeddings = products @ rotation
        embeddings /= np.maximum(
            np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-300
        )
        keys = block.documents.select(["is_job", "id"])
        return keys.append_column(
            "embedding", matrix_to_arrow(embeddings.astype(np.float32))
        )

    schema = "is_job boolean, id bigint, embedding array<float>"
    return materialize(
        vectors.map_products(basis, width, embed_block, schema), "embeddings"
    )


def _learn_basis(
    vectors: TermVectors, width: int, settings: TopicSettings
) -> tuple[DataFrame, np.ndarray]:
    """Approximate the top eigenvectors of X'X by randomized subspace iteration.

    X is the document-term matrix. Returns a factor table and the small matrix that orthonormalizes
    its columns.
    """
    random_init = f"transform(sequence(1, {width}), topic -> xxhash64(term_id, topic) / pow(2, 63))"
    basis = vectors.vocabulary.selectExpr("term_id", f"{random_init} AS factors")
    rotation, eigenvalue_sum = np.eye(width), 0.0

    def gram_product(
        block: SparseBlock, products: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return block.term_ids, block.transposed_times(products @ rotation)

    for _ in range(settings.max_iterations):
        basis = vectors.sum_products(basis, width, gram_product)
        squared_eigenvalues, eigenvectors = np.linalg.eigh(_gram_matrix(basis, width))
        eigenvalues = np.sqrt(
            np.where(
                squared_eigenvalues > 1e-12 * squared_eigenvalues.max(),
                squared_eigenvalues,
                0,
            )
        )
        rotation = eigenvectors / np.where(eigenvalues > 0, eigenvalues, np.inf)
        previous_sum = eigenvalue_sum
        eigenvalue_sum = eigenvalues.sum()
        if abs(eigenvalue_sum - previous_sum) <= settings.tolerance * eigenvalue_sum:
            break
    else:
        log.warning(
            "topic learning stopped at its limit of %d passes", settings.max_iterations
        )
    return basis, rotation


def _gram_matrix(factors: DataFrame, width: int) -> np.ndarray:
    """Compute the Gram matrix B'B of a factor table B."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (arrow_to_matrix(batch["factors"], width) for batch in batches)
        total = sum(
            (matrix.T @ matrix for matrix in matrices), np.zeros((width, width))
        )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    gram = np.zeros((width, width))
    cells = (
        factors.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    for cell, value in cells.collect():
        gram.flat[cell] = value
    return gram
