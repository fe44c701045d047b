"""Exact nearest-neighbour search from resumes to jobs over unit-length embeddings.

With dozens of dimensions, distance bounds prune very few jobs, so every resume is compared with
every job using matrix products within bounded `tiles`. A float32 pass selects the blocks of jobs
that may contain a top match, and a float64 pass ranks those candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from jobloom.learning.vectors import arrow_to_matrix
from jobloom.operators.matching import MATCHES_PER_RESUME
from jobloom.operators.rows import top_per_group
from jobloom.operators.tiles import (
    TILE_SIZE,
    batch_matches,
    apply_per_tile,
    assign_tiles,
)
from jobloom.sources.scratch import materialize

# Batch sizes that keep each matrix product in the CPU cache, and the number of jobs per block.
_JOBS_AT_ONCE = 512
_RESUMES_AT_ONCE = 256
_RUN = 32


def find_nearest_jobs(
    embeddings: DataFrame, limit: int = MATCHES_PER_RESUME
) -> DataFrame:
    """Return each resume's top jobs by cosine `similarity` to six decimals, breaking ties by id."""

    def match_tile(
        jobs: pa.RecordBatch, resumes: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        num_dims = len(jobs["embedding"][0])
        job_vectors, resume_vectors = (
            arrow_to_matrix(batch["embedding"], num_dims) for batch in (jobs, resumes)
        )
        for resume_indices, job_indices, similarity in batch_matches(
            _top_k_neighbours(job_vectors, resume_vectors, limit)
        ):
            yield pa.record_batch(
                {
                    "resume_id": resumes["id"].take(resume_indices),
                    "job_id": jobs["id"].take(job_indices),
                    "similarity": similarity,
                }
            )

    # Among jobs with identical embeddings, only the first `limit` by id can be a top match.
    candidate_jobs = top_per_group(
        embeddings.filter("is_job"), ["embedding"], ["id"], limit, "copy"
    )
    combined_df = materialize(
        candidate_jobs.drop("copy").union(embeddings.filter("NOT is_job")), "points"
    )
    schema = "resume_id bigint, job_id bigint, similarity double"
    pairs_df = apply_per_tile(assign_tiles(combined_df, TILE_SIZE), match_tile, schema)
    order_by = [desc("similarity"), "job_id"]
    ranked_df = top_per_group(pairs_df, ["resume_id"], order_by, limit, "match_rank")
    return ranked_df.select("resume_id", "match_rank", "job_id", "similarity")


def _top_k_neighbours(
    points: np.ndarray, queries: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and similarities of the nearest points for each query, in order."""
    padded = np.pad(points, ((0, -len(points) % _RUN), (0, 0)), "edge")
    point_batches = np.split(padded, range(_JOBS_AT_ONCE, len(padded), _JOBS_AT_ONCE))
    # Upper bound on the gap that float32 error and six-decimal rounding create between tied scores.
    margin = 2 * points.shape[1] * np.finfo(np.float32).eps + 2e-6
    for query_batch in np.split(
        queries, range(_RESUMES_AT_ONCE, len(queries), _RESUMES_AT_ONCE)
    ):
        products = (
            (batch @ query_batch.T).reshape(-1, _RUN, len(query_batch))
            for batch in point_batches
        )
        block_maxima = np.hstack([product.max(axis=1).T for product in products])
        for query, query_maxima in zip(
            query_batch.astype(float), np.ascontiguousarray(block_maxima)
        ):
            threshold = (
                np.partition(query_maxima, -limit)[-limit]
                if 0 < limit <= len(query_maxima)
                else -np.inf
            )
            candidate_blocks = np.flatnonzero(query_maxima >= threshold - margin)
            indices = (candidate_blocks[:, None] * _RUN + np.arange(_RUN)).ravel()
            indices = indices[indices < len(points)]
            similarity = (points[indices].astype(float) @ query).round(6).clip(-1, 1)
            top_k = np.argsort(-similarity, kind="stable")[:limit]
            yield indices[top_k], similarity[top_k]
