"""Exact top-k search over a sharded inverted index, one block of queries at a time.

Every query is broadcast to every shard, and the per-shard top documents are merged. A hit is packed
into a 64-bit integer, with the score in the high half and the bitwise complement of the row index
in the low half, so a larger value is a better hit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from jobloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary_array,
    concat_ranges,
    slice_batches,
    segment_sum,
    unpack_binary_array,
)

_QUERIES_PER_MERGE = 256
# Size limits for one scoring step, which bound the size of a task's working arrays.
_STEP_DOCUMENTS, _STEP_BYTES = 256, 1 << 19
# Each term's posting list of queries is stored in runs of this length, each fetched as a unit.
_RUN_LENGTH = 16
_RUNS_PER_BATCH = 1 << 15
# A term matching over 1 in N query-document pairs is cheaper to score by matmul than by postings.
_DENSE_ONE_IN, _MATRIX_TERMS = 70, 1024
# Prefiltering scores only pays off when at most 1 in N can enter a top-k list.
_SIFT_ONE_IN = 8
_HALF_WIDTH_BITS = np.uint64(32)


def quantize_weights(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Quantize to float16 so that each document's weights sum exactly in float32, in any order."""
    _, exponents = np.frexp(segment_sum(weights, offsets))
    step_sizes = np.repeat(np.ldexp(1.0, exponents - 23), np.diff(offsets))
    return (np.round(weights / step_sizes) * step_sizes).astype(np.float16)


def best_neighbours(
    index: DataFrame,
    doc_ids: Broadcast,
    seeds: np.ndarray,
    eligible: np.ndarray,
    top_k: int,
    shard_documents: int,
    shard_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and scores of each seed's `top_k` eligible documents, by score, then row.

    `index` holds each document's `doc_id`, distinct `terms` and their `weights`. Term IDs start at
    0, ideally with the most frequent first. Rows are indices into the sorted `doc_ids`, and at
    least `top_k` of them must be eligible.
    """
    spark = index.sparkSession
    queries = pa.table({"doc_id": doc_ids.value[seeds], "turn": np.arange(len(seeds))})
    queries = index.join(broadcast(spark.createDataFrame(queries)), "doc_id")
    query_terms, offsets = unpack_binary_array(
        queries.select("turn", "terms").toArrow().sort_by("turn")[1], np.uint32
    )
    search_state = spark.sparkContext.broadcast(
        (_build_inverted_index(query_terms, offsets), np.packbits(eligible))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused across tasks, and Arrow's pool retains memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        block = _QueryBlock(*search_state.value[0], len(seeds))
        bitmap = search_state.value[1]
        shards = _rebatch_into_shards(
            _filter_batches(batches, doc_ids.value, bitmap),
            shard_documents,
            shard_bytes,
        )
        steps = (step for shard in shards for step in _steps(shard))
        scored_batches = (
            (block.scores(step), ~_lookup_row_indices(step, doc_ids.value))
            for step in steps
        )
        top_hits = _collect_top_hits(scored_batches, len(seeds), top_k)
        chunk_starts = np.arange(0, len(top_hits), _QUERIES_PER_MERGE)
        hits = pack_binary_array(
            top_hits.ravel(), np.append(chunk_starts, len(top_hits)) * top_k
        )
        yield pa.record_batch({"turn": chunk_starts, "hits": hits})

    def merge_hits(group: pa.Table) -> pa.Table:
        hits = unpack_binary_array(group["hits"], np.uint64)[0].reshape(
            group.num_rows, -1, top_k
        )
        return pa.table(
            {
                "turn": group["turn"][:1],
                "hits": [_merge_top_k([*hits], top_k).tobytes()],
            }
        )

    schema = "turn long, hits binary"
    # Every task emits full top-k lists, so the task count must not grow with the index size.
    results = index.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
        search_partition, schema
    )
    results = results.groupBy("turn").applyInArrow(merge_hits, schema).toArrow()
    search_state.destroy()
    hits = unpack_binary_array(results.sort_by("turn")["hits"], np.uint64)[0].reshape(
        -1, top_k
    )
    hits = np.sort(hits)[:, ::-1]
    return ~hits.astype(np.uint32), (hits >> _HALF_WIDTH_BITS).astype(np.uint32).view(
        np.float32
    )


def filter_eligible_entries(
    index: DataFrame, doc_ids: Broadcast, eligible: np.ndarray
) -> DataFrame:
    """Return the index entries of the eligible documents."""
    bitmap = index.sparkSession.sparkContext.broadcast(np.packbits(eligible))
    return index.mapInArrow(
        lambda batches: _filter_batches(batches, doc_ids.value, bitmap.value),
        index.schema,
    )


def _lookup_row_indices(batch: pa.RecordBatch, doc_ids: np.ndarray) -> np.ndarray:
    return np.searchsorted(doc_ids, batch["doc_id"].to_numpy()).astype(np.uint32)


def _filter_batches(
    batches: Iterator[pa.RecordBatch], doc_ids: np.ndarray, bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    mask = np.unpackbits(bitmap).view(bool)
    return (
        batch.filter(mask[_lookup_row_indices(batch, doc_ids)]) for batch in batches
    )


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], max_documents: int, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches of any size into shards of `max_documents` rows or about `target_bytes`."""
    pending = []
    for batch in slice_batches(batches, target_bytes, "terms"):
        buffer = pa.concat_batches([*pending, batch])
        while buffer.num_rows >= max_documents or (
            buffer.num_rows and buffer["terms"].nbytes >= target_bytes
        ):
            yield buffer[:max_documents]
            buffer = buffer[max_documents:]
        pending = [buffer] if buffer.num_rows else []
    yield from pending


def _steps(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a shard into scoring batches, sorted by most common term and then by length.

    The sort puts documents that share many terms in the same batch.
    """
    terms, offsets = unpack_binary_array(shard["terms"], np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    min_term_ids = np.zeros(shard.num_rows, np.uint32)
    min_term_ids[non_empty] = np.minimum.reduceat(terms, offsets[non_empty])
    # Long documents tend to score high, so scoring them first prunes most later candidates.
    order = np.lexsort((-np.diff(offsets), min_term_ids))
    chunks = np.array_split(order, -(-len(order) // _STEP_DOCUMENTS))
    return slice_batches(map(shard.take, chunks), _STEP_BYTES, "terms")


def _collect_top_hits(
    scored_batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_queries: int,
    top_k: int,
) -> np.ndarray:
    """Return each query's `top_k` hits, deferring merges until `top_k` candidates are pending."""
    top_hits, pending = np.zeros((num_queries, top_k), np.uint64), []
    thresholds = top_hits[:, :1]
    for scores, inverted_rows in scored_batches:
        pending.append(_select_candidate_hits(thresholds, scores, inverted_rows))
        del scores
        if sum(max(hits.shape[1], 1) for hits in pending) >= top_k:
            for start in range(0, num_queries, _QUERIES_PER_MERGE):
                query_slice = slice(start, start + _QUERIES_PER_MERGE)
                top_hits[query_slice] = _merge_top_k(
                    [hits[query_slice] for hits in (top_hits, *pending)], top_k
                )
            thresholds, pending = top_hits.min(axis=1, keepdims=True), []
    return _merge_top_k([top_hits, *pending], top_k)


def _select_candidate_hits(
    top_hits: np.ndarray, scores: np.ndarray, inverted_rows: np.ndarray
) -> np.ndarray:
    """Return each query's hits that reach the minimum of its `top_hits`, padded with zeros.

    If too many scores pass for filtering to pay off, all hits are returned.
    """
    score_bits = scores.view(np.uint32)
    thresholds = top_hits.min(axis=1)
    is_candidate = score_bits.T >= (thresholds >> _HALF_WIDTH_BITS).astype(np.uint32)
    if np.count_nonzero(is_candidate) * _SIFT_ONE_IN > is_candidate.size:
        hits = score_bits.astype(np.uint64, order="C")
        hits <<= _HALF_WIDTH_BITS
        hits |= inverted_rows
        return hits
    doc_idx, query_idx = np.divmod(np.flatnonzero(is_candidate), len(top_hits))
    candidates = (
        score_bits[query_idx, doc_idx].astype(np.uint64) << _HALF_WIDTH_BITS
        | inverted_rows[doc_idx]
    )
    selected = np.flatnonzero(candidates >= thresholds[query_idx])
    selected = selected[
        np.argsort(
            query_idx[selected].astype(np.min_scalar_type(len(top_hits))), kind="stable"
        )
    ]
    counts = np.bincount(query_idx[selected], minlength=len(top_hits))
    hits = np.zeros((len(top_hits), counts.max()), np.uint64)
    hits[query_idx[selected], concat_ranges(0, counts)] = candidates[selected]
    return hits


def _merge_top_k(hits: list[np.ndarray], top_k: int) -> np.ndarray:
    combined = np.hstack(hits)
    combined.partition(-top_k)
    return combined[:, -top_k:].copy()


def _build_inverted_index(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct query terms, most frequent first, with flat postings and offsets."""
    keys = terms.astype(np.uint64) << _HALF_WIDTH_BITS
    keys |= offsets_to_segment_ids(offsets).view(np.uint64)
    keys.sort()
    vocabulary, term_counts = np.unique(terms, return_counts=True)
    order = np.argsort(-term_counts, kind="stable")
    postings = keys.astype(np.min_scalar_type(len(offsets) + _RUN_LENGTH))
    postings = postings[
        concat_ranges(lengths_to_offsets(term_counts)[order], term_counts[order])
    ]
    return vocabulary[order], postings, lengths_to_offsets(term_counts[order])


class _QueryBlock:
    """A block of queries indexed by term, so documents can be scored in their stored layout."""

    def __init__(
        self,
        vocabulary: np.ndarray,
        postings: np.ndarray,
        offsets: np.ndarray,
        count: int,
    ):
        # Terms that appear in no query map to a final sentinel index, which has no postings.
        self._count = count
        self._unasked = np.int32(len(vocabulary))
        self._places = np.full(int(vocabulary.max(initial=0)) + 2, self._unasked)
        self._places[vocabulary] = np.arange(len(vocabulary))
        posting_counts = np.diff(offsets)
        self._run_bounds = lengths_to_offsets(-(-posting_counts // _RUN_LENGTH)).astype(
            np.int32
        )
        run_sizes = np.full(self._run_bounds[-1], _RUN_LENGTH, np.uint8)
        run_sizes[self._run_bounds[1:] - 1] = (posting_counts - 1) % _RUN_LENGTH + 1
        # Pad each term's last run with dummy queries, whose scores are never read.
        self._runs = np.tile(
            np.arange(count, count + _RUN_LENGTH, dtype=postings.dtype),
            (len(run_sizes), 1),
        )
        self._runs[np.arange(_RUN_LENGTH, dtype=np.uint8) < run_sizes[:, None]] = (
            postings
        )

        offsets = offsets[: _MATRIX_TERMS + 1]
        self._sizes = np.diff(offsets)
        self._matrix = np.zeros((len(offsets) - 1, count + _RUN_LENGTH), bool)
        self._matrix[offsets_to_segment_ids(offsets), postings[: offsets[-1]]] = True

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the query-by-document score matrix for a batch of documents."""
        terms, offsets = unpack_binary_array(batch["terms"], np.uint32)
        term_indices = self._places.take(terms, mode="clip")
        weights = unpack_binary_array(batch["weights"], np.float16)[0].astype(
            np.float32
        )

        num_matrix_terms = len(self._matrix)
        clipped_indices = np.minimum(term_indices, num_matrix_terms, dtype=np.intp)
        pair_counts = (
            np.bincount(clipped_indices, minlength=num_matrix_terms)[:num_matrix_terms]
            * self._sizes
        )
        dense_terms = np.flatnonzero(
            pair_counts * _DENSE_ONE_IN > self._count * batch.num_rows
        )
        columns = np.full(num_matrix_terms + 1, len(dense_terms))
        columns[dense_terms] = np.arange(len(dense_terms))
        columns = columns[clipped_indices]
        dense_weights = np.zeros((batch.num_rows, len(dense_terms) + 1), np.float32)
        dense_weights.reshape(-1)[
            offsets_to_segment_ids(offsets) * dense_weights.shape[1] + columns
        ] = weights
        scores = dense_weights[:, :-1] @ self._matrix[dense_terms].view(
            np.uint8
        ).astype(np.float32)

        sparse_idx = np.flatnonzero(
            (columns == len(dense_terms)) & (term_indices < self._unasked)
        )
        self._add_postings(
            scores,
            term_indices[sparse_idx],
            weights[sparse_idx],
            np.searchsorted(sparse_idx, offsets),
        )
        return scores[:, : self._count].T

    def _add_postings(
        self,
        scores: np.ndarray,
        term_indices: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Add each term's weight to its document's score for every query containing the term."""
        run_starts = self._run_bounds.take(term_indices)
        run_counts = self._run_bounds[1:].take(term_indices) - run_starts
        run_offsets = lengths_to_offsets(run_counts)
        batch_starts = np.unique(
            np.searchsorted(run_offsets, np.arange(0, run_offsets[-1], _RUNS_PER_BATCH))
        )
        for start, end in pairwise([*batch_starts, len(run_counts)]):
            run_ids = concat_ranges(run_starts[start:end], run_counts[start:end])
            run_weights = weights[start:end].repeat(run_counts[start:end])
            doc_offsets = (
                run_offsets[offsets.clip(start, end)] - run_offsets[start]
            ).tolist()
            for row in np.flatnonzero(np.diff(doc_offsets)).tolist():
                doc_slice = slice(doc_offsets[row], doc_offsets[row + 1])
                query_ids = (
                    self._runs.take(run_ids[doc_slice], axis=0).ravel().astype(np.intp)
                )
                np.add.at(
                    scores[row], query_ids, run_weights[doc_slice].repeat(_RUN_LENGTH)
                )
