"""Tests for the resource usage and correctness of index search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from jobloom.llm import retrieval


def test_search_task_count_does_not_grow_with_index_size(spark, frame, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    term = np.uint32([7]).tobytes()
    num_docs = 6 * num_cores
    entries = (
        (doc_id, term, np.float16([doc_id + 1]).tobytes()) for doc_id in range(num_docs)
    )
    index = frame("doc_id long, terms binary, weights binary", *entries).repartition(
        3 * num_cores
    )
    task_counts = []
    map_in_arrow = type(index).mapInArrow

    def map_in_arrow_spy(df, *args):
        task_counts.append(df.rdd.getNumPartitions())
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(index), "mapInArrow", map_in_arrow_spy)
    doc_ids = spark.sparkContext.broadcast(np.arange(num_docs))
    eligible = np.ones(num_docs, bool)
    hits, _ = retrieval.best_neighbours(
        index, doc_ids, np.array([0]), eligible, 2, 16, 1 << 20
    )
    assert hits.tolist() == [[num_docs - 1, num_docs - 2]]
    assert task_counts == [num_cores]


def test_combines_small_batches_into_full_shards():
    index = pa.record_batch({"doc_id": range(10), "terms": [b"term"] * 10})
    shards = retrieval._rebatch_into_shards(
        (index[start : start + 3] for start in range(0, 13, 3)), 4, 999
    )
    assert [shard["doc_id"].to_pylist() for shard in shards] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]


def test_selects_only_top_k_candidates_including_ties():
    scores = np.arange(100, dtype=np.float32)[None]
    rows = ~np.arange(100, dtype=np.uint32)
    hits = scores.view(np.uint32).astype(np.uint64) << np.uint64(32) | rows
    tied_later_row_hit = hits[:, 97:98] - np.uint64(500)
    assert (
        retrieval._select_candidate_hits(tied_later_row_hit, scores, rows).tolist()
        == hits[:, 97:].tolist()
    )


def build_random_index(spark, lengths):
    """Return a single-partition synthetic index (few common, many rare terms), its terms and weights."""
    rng = np.random.default_rng(1)
    terms = [np.unique((100_000 ** rng.random(n)).astype(np.uint32)) for n in lengths]
    weights = [
        (rng.integers(1, 40, len(doc_terms)) / 4).astype(np.float16)
        for doc_terms in terms
    ]
    columns = {
        "doc_id": range(len(terms)),
        "terms": [doc_terms.tobytes() for doc_terms in terms],
        "weights": [doc_weights.tobytes() for doc_weights in weights],
    }
    return spark.createDataFrame(pa.table(columns)).repartition(1), terms, weights


def test_task_peak_memory_is_bounded_for_full_block_and_shard(spark, monkeypatch):
    index, *_ = build_random_index(spark, [400] * 4096)
    peak_bytes = spark.sparkContext.accumulator(0)
    map_in_arrow = type(index).mapInArrow

    def traced_map_in_arrow(df, search, schema):
        def traced_search(batches):
            tracemalloc.start()
            yield from search(batches)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

        return map_in_arrow(df, traced_search, schema)

    monkeypatch.setattr(type(index), "mapInArrow", traced_map_in_arrow)
    doc_ids = spark.sparkContext.broadcast(np.arange(4096))
    eligible = np.ones(4096, bool)
    retrieval.best_neighbours(
        index, doc_ids, np.arange(4096), eligible, 128, 4096, 8 << 20
    )
    assert 0 < peak_bytes.value < 75e6


@pytest.mark.parametrize("seeds", [1, 2, 238, 239, 256, 600])
def test_hits_and_tie_breaking_match_brute_force(spark, seeds):
    index, terms, weights = build_random_index(spark, [0, 40, 1, 3000, 300, 5] * 100)
    eligible = np.arange(600) % 7 > 0
    doc_ids = spark.sparkContext.broadcast(np.arange(600))
    actual = retrieval.best_neighbours(
        index, doc_ids, np.arange(seeds), eligible, 9, 300, 8 << 20
    )
    vocabulary = np.unique(np.concatenate(terms))
    doc_term_matrix = np.zeros((600, len(vocabulary)), np.float32)
    for row, doc_terms in enumerate(terms):
        doc_term_matrix[row, np.searchsorted(vocabulary, doc_terms)] = weights[row]
    scores = np.where(
        eligible, np.sign(doc_term_matrix[:seeds]) @ doc_term_matrix.T, -1
    )
    expected_hits = np.argsort(-scores, kind="stable")[:, :9]
    assert actual[0].tolist() == expected_hits.tolist()
    assert actual[1].tolist() == np.take_along_axis(scores, expected_hits, 1).tolist()
