"""Sparse, IDF-weighted, L2-normalized term vectors for documents.

Each vocabulary term has its own dimension, regardless of vocabulary size. Per-term model
parameters, such as cluster centroids or topic vectors, are stored in a *factor table*: a `term_id`
and an array of `factors`. When multiplying by a factor table, each block of documents receives
only the rows for the terms it contains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    col,
    count,
    explode,
    expr,
    lit,
    ln,
    pmod,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from jobloom.functions.text import clean_html, is_stop_word, lower_words
from jobloom.operators.rows import lookup_list_items, skew_join, with_new_ids
from jobloom.sources.scratch import materialize

# Average words per block; a task holds one block in memory. Once there is a block per core, blocks
# grow instead of multiplying, because the factors of common terms are replicated to every block.
WORDS_PER_BLOCK = 250_000
MAX_WORDS_PER_BLOCK = 2_000_000


def arrow_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    return pc.list_flatten(column).to_numpy().reshape(-1, width)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class SparseBlock:
    """A sparse matrix X with one row per entry in `documents` and one column per ID in `term_ids`."""

    def __init__(self, documents: pa.Table):
        self.documents = documents
        term_lists = documents["term_ids"].combine_chunks()
        encoded_terms = term_lists.flatten().dictionary_encode()
        self.term_ids = encoded_terms.dictionary
        self._columns = encoded_terms.indices.to_numpy().astype(np.intp)
        self._values = documents["values"].combine_chunks().flatten().to_numpy()
        self._lengths = term_lists.value_lengths().to_numpy()

    def times(self, factors: pa.Table, width: int) -> np.ndarray:
        """Multiply X by rows of a factor table, treating missing terms as zero vectors."""
        dense = np.zeros((width, len(self.term_ids)))
        term_indices = pc.index_in(factors["term_id"], self.term_ids).to_numpy()
        dense[:, term_indices] = arrow_to_matrix(factors["factors"], width).T
        row_starts = np.cumsum(self._lengths) - self._lengths
        products = (self._values * column[self._columns] for column in dense)
        return np.column_stack(
            [np.add.reduceat(product, row_starts) for product in products]
        )

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply X' by a matrix with one row per document, returning one row per term."""
        products = (self._values * column.repeat(self._lengths) for column in matrix.T)
        return np.column_stack(
            [np.bincount(self._columns, product) for product in products]
        )


@dataclass(frozen=True)
class TermVectors:
    """A vocabulary and the vectors of all documents that contain at least one of its terms.

    Attributes:
        documents: the key columns, `block`, `term_ids` and their `values`.
        block_terms: distinct (`block`, `term_id`) pairs.
        vocabulary: `term`, `term_id`, document frequency (`documents`) and IDF (`weight`).
        blocks: the number of blocks.
        held: a cached copy of the documents, partitioned by block, used for matrix products.
    """

    documents: DataFrame
    block_terms: DataFrame
    vocabulary: DataFrame
    blocks: int
    held: DataFrame | None = None

    @contextmanager
    def held_in_blocks(self) -> Iterator[TermVectors]:
        """Yield the vectors persisted to executor disk by block, so products shuffle only factors."""
        cached = self.documents.repartitionById(
            self.blocks, "block"
        ).sortWithinPartitions("block")
        cached.persist(StorageLevel.DISK_ONLY)
        try:
            # Spark only uses a cache's partitioning once the cache is materialized.
            cached.count()
            yield replace(self, held=cached)
        finally:
            cached.unpersist()

    def map_products(
        self,
        factors: DataFrame,
        width: int,
        func: Callable[[SparseBlock, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and its product with a factor table."""
        block_factors = skew_join(self.block_terms, factors, "term_id")
        block_factors = block_factors.repartitionById(self.blocks, "block").groupBy(
            "block"
        )

        def apply_to_block(document_rows, factor_rows):
            block = SparseBlock(document_rows)
            return func(block, block.times(factor_rows, width))

        documents = self.documents if self.held is None else self.held
        return (
            documents.groupBy("block")
            .cogroup(block_factors)
            .applyInArrow(apply_to_block, schema)
        )

    def sum_products(
        self,
        factors: DataFrame,
        width: int,
        func: Callable[[SparseBlock, np.ndarray], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Sum the per-term rows that `func` returns for each block into a materialized factor table."""

        def to_factor_table(block: SparseBlock, products: np.ndarray) -> pa.Table:
            term_ids, rows = func(block, products)
            return pa.table({"term_id": term_ids, "factors": matrix_to_arrow(rows)})

        partial_sums = self.map_products(
            factors, width, to_factor_table, "term_id long, factors array<double>"
        )
        sum_exprs = ", ".join(f"sum(factors[{column}])" for column in range(width))
        summed = partial_sums.groupBy("term_id").agg(
            expr(f"array({sum_exprs}) AS factors")
        )
        return materialize(summed, "factors")


def build_term_vectors(
    documents: DataFrame, key: Sequence[str], text_col: str, min_documents: int
) -> TermVectors:
    """Build L2-normalized vectors, weighting each term by its IDF, ln(N / df).

    Stop words and terms that occur in fewer than `min_documents` documents, or in all of them, are
    excluded. Term IDs are positive.
    """
    words = array_distinct(lower_words(clean_html(text_col)))
    tokenized = materialize(documents.select(*key, words.alias("words")), "bags")
    num_documents, num_words = tokenized.agg(count("*"), F.sum(size("words"))).first()
    terms = tokenized.select(explode("words").alias("term"))
    doc_frequencies = terms.groupBy("term").agg(count("*").alias("documents"))
    # Filter stop words after aggregating, so the check runs once per term instead of per document.
    in_frequency_range = col("documents").between(min_documents, num_documents - 1)
    filtered_terms = doc_frequencies.filter(
        when(in_frequency_range, ~is_stop_word(col("term")))
    )
    weighted_terms = filtered_terms.withColumn(
        "weight", ln(num_documents / col("documents"))
    )
    vocabulary = materialize(
        with_new_ids(weighted_terms, ["term"], above=0, name="term_id"), "terms"
    )

    norm = sqrt(aggregate("entries.weight", lit(0.0), lambda acc, w: acc + w * w))
    values = zip_with("entries.weight", array_repeat(norm, size("entries")), try_divide)
    num_words = num_words or 0
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(
        num_words // WORDS_PER_BLOCK + 1,
        (num_words // (MAX_WORDS_PER_BLOCK * num_cores) + 1) * num_cores,
    )
    block_id = pmod(xxhash64(*key), lit(num_blocks)).cast("int")
    vectors = lookup_list_items(
        tokenized, key, "words", vocabulary, struct("term_id", "weight")
    )
    vectors = vectors.filter(size("entries") > 0).select(
        *key, block_id, "entries.term_id", values
    )
    vectors = materialize(vectors.toDF(*key, "block", "term_ids", "values"), "vectors")
    block_terms = vectors.select(
        "block", explode("term_ids").alias("term_id")
    ).distinct()
    return TermVectors(
        vectors, materialize(block_terms, "block-terms"), vocabulary, num_blocks
    )
