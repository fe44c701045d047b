"""Exact keyword overlap between all jobs and all resumes, computed per tile (see `tiles`).

Each task builds an inverted index from keywords to jobs, then uses it to count the shared keywords
for each resume. All keywords are counted, regardless of frequency.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from jobloom.operators.tiles import (
    TILE_SIZE,
    Tiles,
    batch_matches,
    apply_per_tile,
    assign_tiles,
)
from jobloom.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# For keywords in more than 1 in N jobs, adding a dense vector is faster than per-job increments.
_DENSE_ONE_IN = 64
_RUN = 512
_PAIRS = "resume_id bigint, job_id bigint, match_score double"


def find_top_pairs(
    documents: DataFrame, limit: int, through: str | None = None
) -> DataFrame:
    """Return the top `limit` jobs per resume and tile, ranked by score and then by id.

    `through` optionally names a second keyword array column on the jobs. If set, a job is only a
    candidate for resumes that contain at least one of those keywords.
    """

    def score_tile(
        jobs: pa.RecordBatch, resumes: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        size_order = np.argsort(_sizes(jobs), kind="stable")
        jobs = jobs.take(size_order)
        counts = _count_shared_keywords(jobs, resumes)
        if through:
            candidate_counts = _count_shared_keywords(
                pa.record_batch({"keywords": jobs[through]}), resumes
            )
            counts = (
                shared * (hits > 0) for shared, hits in zip(counts, candidate_counts)
            )
        return _build_pair_batches(
            jobs, resumes, _select_top_jobs(counts, _sizes(jobs), size_order, limit)
        )

    tiles = _build_tiles(documents, through) if through else _build_tiles(documents)
    return apply_per_tile(tiles, score_tile, _PAIRS)


def find_pairs_above_threshold(
    documents: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return pairs that share a keyword and exceed the resume's `score_to_beat` in `thresholds`."""

    def score_tile(
        jobs: pa.RecordBatch, resumes: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        score_filter = _make_score_filter(_sizes(jobs))

        def filter_above_threshold(
            counts: np.ndarray, threshold: float
        ) -> tuple[np.ndarray, np.ndarray]:
            job_indices, scores = score_filter(counts, threshold)
            return job_indices[scores > threshold], scores[scores > threshold]

        matches = map(
            filter_above_threshold,
            _count_shared_keywords(jobs, resumes),
            resumes["score_to_beat"].to_pylist(),
        )
        return _build_pair_batches(jobs, resumes, matches, "score_to_beat")

    thresholds = thresholds.selectExpr(
        "resume_id AS id", "double(score_to_beat) AS score_to_beat"
    )
    eligible_resumes = documents.filter("NOT is_job").join(
        thresholds.filter("score_to_beat < 1"), "id"
    )
    # Materialize because tiling reads its input twice: once to count it and once to partition it.
    eligible_resumes = materialize(eligible_resumes, "seekers")
    combined = documents.filter("is_job").unionByName(
        eligible_resumes, allowMissingColumns=True
    )
    return apply_per_tile(
        _build_tiles(combined, "score_to_beat"),
        score_tile,
        f"{_PAIRS}, score_to_beat double",
    )


def aggregate_qualifying_matches(documents: DataFrame, min_score: float) -> DataFrame:
    """Per tile and job, count resumes scoring at least `min_score` (`good_resumes`) and pick the best."""

    def aggregate_tile(
        jobs: pa.RecordBatch, resumes: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        score_filter = _make_score_filter(_sizes(jobs))
        match_counts, best_resume_indices = np.zeros((2, jobs.num_rows), np.int64)
        best_scores = np.zeros(jobs.num_rows)
        for resume_idx, counts in enumerate(_count_shared_keywords(jobs, resumes)):
            job_indices, scores = score_filter(counts, min_score)
            match_counts[job_indices] += 1
            improved = np.flatnonzero(scores > best_scores[job_indices])
            (
                best_scores[job_indices[improved]],
                best_resume_indices[job_indices[improved]],
            ) = (scores[improved], resume_idx)
        yield pa.record_batch(
            {
                "resume_id": resumes["id"].take(best_resume_indices),
                "job_id": jobs["id"],
                "match_score": best_scores,
                "good_resumes": match_counts,
            }
        ).filter(match_counts > 0)

    return apply_per_tile(
        _build_tiles(documents),
        aggregate_tile,
        f"{_PAIRS}, good_resumes bigint",
        "job_id",
    )


def _build_tiles(documents: DataFrame, *extra_cols: str) -> Tiles:
    documents = documents.selectExpr(
        "is_job", "bigint(id) AS id", "keywords", *extra_cols
    )
    replicated, num_tiles = assign_tiles(
        documents.filter("size(keywords) > 0"), TILE_SIZE
    )
    return Tiles(replicated.distinct(), num_tiles)


def _sizes(documents: pa.RecordBatch) -> np.ndarray:
    """Return each document's keyword count, using the smallest dtype that fits."""
    sizes = pc.list_value_length(documents["keywords"]).to_numpy()
    return sizes.astype(np.min_scalar_type(sizes.max()))


def _count_shared_keywords(
    jobs: pa.RecordBatch, resumes: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield, for each resume, the number of keywords it shares with each job."""
    resume_keywords = resumes["keywords"].flatten().dictionary_encode()
    sizes = _sizes(jobs)
    codes = (
        pc.index_in(jobs["keywords"].flatten(), resume_keywords.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    matched = np.flatnonzero(codes >= 0)
    matched = matched[np.argsort(codes[matched], kind="stable")]
    split_points = np.searchsorted(
        codes[matched], np.arange(1, len(resume_keywords.dictionary))
    )
    inverted_index = np.split(
        np.repeat(np.arange(len(sizes)), sizes)[matched], split_points
    )
    dense_vectors = {}
    for code, job_indices in enumerate(inverted_index):
        if len(job_indices) * _DENSE_ONE_IN > len(sizes):
            dense_vectors[code] = np.zeros_like(sizes)
            dense_vectors[code][job_indices] = 1

    for resume_codes in np.split(
        resume_keywords.indices.to_numpy(), np.cumsum(_sizes(resumes))[:-1]
    ):
        counts, resume_codes = np.zeros_like(sizes), resume_codes.tolist()
        for code in dense_vectors.keys() & resume_codes:
            counts += dense_vectors[code]
        if sparse_indices := [
            inverted_index[code] for code in resume_codes if code not in dense_vectors
        ]:
            np.add.at(counts, np.concatenate(sparse_indices), sizes.dtype.type(1))
        yield counts


def _make_score_filter(
    sizes: np.ndarray,
) -> Callable[[np.ndarray, float], tuple[np.ndarray, np.ndarray]]:
    """Build a function mapping overlap counts and a minimum score to qualifying job indices and scores."""

    @lru_cache(maxsize=256)
    def get_required_counts(min_score: float) -> np.ndarray:
        rounded_down = np.floor(sizes * np.float64(min_score))
        return np.maximum(rounded_down + (rounded_down / sizes < min_score), 1).astype(
            sizes.dtype
        )

    def filter_by_score(
        counts: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        job_indices = (
            np.flatnonzero(counts >= get_required_counts(min_score))
            if min_score <= 1
            else np.arange(0)
        )
        return job_indices, counts[job_indices] / sizes[job_indices]

    return filter_by_score


def _select_top_jobs(
    shared: Iterable[np.ndarray], sizes: np.ndarray, tiebreakers: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and scores of each resume's top `limit` jobs.

    `sizes` must be sorted ascending, and ties go to the lower value in `tiebreakers`. Jobs are
    split into blocks with the same keyword count. The `limit`-th highest block maximum is a lower
    bound on the last match's score, so jobs below it are pruned before sorting.
    """
    block_starts = np.union1d(
        np.unique(sizes, return_index=True)[1], np.arange(0, len(sizes), _RUN)
    )
    score_filter = _make_score_filter(sizes)
    for counts in shared:
        block_maxima = np.maximum.reduceat(counts, block_starts) / sizes[block_starts]
        job_indices, scores = score_filter(
            counts,
            np.sort(block_maxima)[-limit] if 0 < limit <= len(block_maxima) else 0,
        )
        top_k = np.lexsort((tiebreakers[job_indices], -scores))[:limit]
        yield job_indices[top_k], scores[top_k]


def _build_pair_batches(
    jobs: pa.RecordBatch,
    resumes: pa.RecordBatch,
    matches: Iterable[tuple[np.ndarray, np.ndarray]],
    *resume_cols: str,
) -> Iterator[pa.RecordBatch]:
    for resume_indices, job_indices, scores in batch_matches(matches):
        yield pa.record_batch(
            {
                "resume_id": resumes["id"].take(resume_indices),
                "job_id": jobs["id"].take(job_indices),
                "match_score": scores,
                **{name: resumes[name].take(resume_indices) for name in resume_cols},
            }
        )
