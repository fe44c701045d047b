"""Tests that shuffling into shards gives exact shard sizes and a uniform random permutation."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from jobloom.llm import queries
from jobloom.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.samples import collect_sorted_rows


def test_query_fills_sixteen_shards_evenly_without_gaps(spark, data_dir):
    texts = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    sharded_df = queries.shuffled_shards(spark, data_dir)
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode())) for doc_id, text in texts
    ]
    assert collect_sorted_rows(sharded_df, "slot", "shard") == [
        divmod(n, 16) for n in range(len(texts))
    ]


@pytest.mark.parametrize(
    ("good", "bad", "draws"), [(5, 7, 6), (3, 1, 3), (0, 0, 0), (900, 9000, 50)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, bad, draws):
    param_cols = (lit(param).cast("long") for param in (good, bad, draws))
    samples_df = spark.range(20_000).withColumn(
        "drawn", sample_hypergeometric(*param_cols, col("id"))
    )
    observed_counts = Counter(collect_sorted_rows(samples_df, "drawn"))
    for value in range(draws + 1):
        num_combinations = math.comb(good, value) * math.comb(bad, draws - value)
        expected_count = 20_000 * num_combinations / math.comb(good + bad, draws)
        assert abs(observed_counts[value] - expected_count) <= 4 * math.sqrt(
            expected_count
        ) + (num_combinations > 0)


def test_communication_matrix_has_exact_marginals_and_uniform_shuffle_variance(frame):
    sizes = np.array([3_000_000_000, *range(100_000, 100_099)])
    matrix = sample_communication_matrix(
        frame("source long, count long", *enumerate(sizes)), shards=7
    )
    counts = np.array([row for _, row in collect_sorted_rows(matrix)])
    assert (
        counts.sum(axis=1).tolist() == sizes.tolist()
        and np.ptp(counts.sum(axis=0)) <= 1
    )
    means = sizes[1:, None] / 7
    assert np.mean((counts[1:] - means) ** 2 / (means * 6 / 7)) == pytest.approx(
        1, abs=0.2
    )


def test_order_is_random_and_depends_only_on_seed(spark):
    documents = spark.range(5000).selectExpr("id AS doc_id", "'a copy' AS text")

    def get_assignments(df, seed):
        return np.array(
            collect_sorted_rows(
                shuffle_into_shards(df, 4, seed), "doc_id", "shard", "slot"
            )
        )

    first = get_assignments(documents, 1)
    second = get_assignments(documents, 2)
    assert (first == get_assignments(documents.repartition(3), 1)).all()
    columns = np.hstack([first, second[:, 1:], np.roll(first[:, 1:], 1, axis=0)])
    assert np.abs(np.corrcoef(columns.T) - np.eye(7)).max() < 0.05


def test_edge_case_rows_keep_columns_and_are_written_in_order(odd_documents, tmp_path):
    sharded_df = shuffle_into_shards(odd_documents, 2)
    assert collect_sorted_rows(sharded_df.fillna(""), "doc_id", "text") == sorted(
        EDGE_CASE_TEXTS.items()
    )
    assert set(collect_sorted_rows(sharded_df, "source", "row", "rank")) == {
        ("the caller's",) * 3
    }
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert pq.read_table(tmp_path / "shards" / "shard=0")["slot"].to_pylist() == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_handles_fewer_documents_than_shards(corpus):
    assert collect_sorted_rows(
        shuffle_into_shards(corpus("a", "b"), 5), "shard", "slot"
    ) == [(0, 0), (1, 0)]
    assert collect_sorted_rows(shuffle_into_shards(corpus(), 5)) == []
