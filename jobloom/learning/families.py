"""Cluster job descriptions into job families with k-means on their term vectors.

A clustering is stored as a factor table of cluster sums: one row per term, holding its total weight
in each cluster. Clusterings from several initializations share that table, so a single pass over
the data updates them all.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from jobloom.learning.vectors import SparseBlock, TermVectors, build_term_vectors
from jobloom.operators.rows import top_per_group
from jobloom.operators.scoring import DESCRIPTION_PATH_COLUMN
from jobloom.schemas import Table
from jobloom.sources.scratch import materialize, release
from jobloom.sources.store import Store

log = logging.getLogger(__name__)

DESCRIPTION_CLUSTERS = Table(
    "description_clusters", {DESCRIPTION_PATH_COLUMN: "string", "cluster": "int"}
)
JOB_FAMILIES = Table(
    "job_families",
    {"cluster": "int", "size": "bigint", "leading_terms": "array<string>"},
    format="json",
)

NUM_TOP_TERMS = 10
# Reserved term id for the row of the sums table that holds the cluster sizes.
_SIZES = 0


@dataclass(frozen=True)
class FamilySettings:
    """Hyperparameters for k-means clustering.

    Attributes:
        min_documents: minimum document frequency; rarer terms are dropped.
        starts: number of initializations fitted together; the one with the lowest inertia is kept.
        max_iterations, tolerance: a fit converges when the relative gain in explained variance is
            within `tolerance`; otherwise it stops with a warning after `max_iterations`.
        max_spread, attempts: while the ratio of within-cluster to total sum of squares exceeds
            `max_spread`, the fit is retried with new seeds, up to `attempts` fits in total.
    """

    families: int = 12
    min_documents: int = 5
    starts: int = 2
    max_iterations: int = 30
    tolerance: float = 0.01
    max_spread: float = 0.97
    attempts: int = 3


@dataclass(frozen=True)
class _KMeansState:
    """The cluster sums table, plus each cluster's size and squared sum norm per initialization."""

    sums: DataFrame
    sizes: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, sums: DataFrame, shape: tuple[int, int]) -> _KMeansState:
        exploded_df = sums.select(
            "term_id", posexplode("factors").alias("column", "sum")
        )
        is_size = col("term_id") == _SIZES
        stats_df = exploded_df.groupBy("column").agg(
            F.sum(when(is_size, col("sum"))), F.sum(when(~is_size, F.pow("sum", 2)))
        )
        _, sizes, squared_norms = np.array(sorted(stats_df.collect())).T
        return cls(sums, sizes.reshape(shape), squared_norms.reshape(shape))

    def explained(self) -> np.ndarray:
        """Return the document count minus the within-cluster sum of squares, per initialization."""
        return (self.squares / np.maximum(self.sizes, 1)).sum(axis=1)

    def chooser(self):
        """Return a function that finds each document's nearest cluster per initialization.

        The function takes the dot products of the documents with the cluster sums.
        """
        sizes = np.maximum(self.sizes, 1)
        offsets = np.where(self.sizes > 0, self.squares / sizes**2, np.inf)
        return lambda products: (
            offsets - 2 * products.reshape(-1, *sizes.shape) / sizes
        ).argmin(2)


def cluster_job_families(
    store: Store, descriptions: DataFrame, settings: FamilySettings = FamilySettings()
) -> DataFrame:
    """Cluster descriptions, and write the assignments and each cluster's size and top terms.

    Returns the `cluster` of every description, or null if it has no terms in the vocabulary.
    """
    vectors = build_term_vectors(
        descriptions, [DESCRIPTION_PATH_COLUMN], "description", settings.min_documents
    )
    with vectors.held_in_blocks() as blocked_vectors:
        if num_documents := vectors.documents.count():
            assignments = _assign_clusters(
                blocked_vectors,
                _fit_best_clustering(blocked_vectors, num_documents, settings),
            )
        else:
            assignments = DESCRIPTION_CLUSTERS.empty(store.spark)
        with store.transaction() as transaction:
            clusters = transaction.replace(DESCRIPTION_CLUSTERS, assignments)
            transaction.replace(JOB_FAMILIES, _summarize_clusters(clusters, vectors))
    return descriptions.select(DESCRIPTION_PATH_COLUMN).join(
        clusters, DESCRIPTION_PATH_COLUMN, "left"
    )


def _explode_term_weights(documents: DataFrame, *keep_cols: str) -> DataFrame:
    entries = inline(arrays_zip("term_ids", "values")).alias("term_id", "value")
    return documents.select(*keep_cols, entries)


def _fit_best_clustering(
    vectors: TermVectors, num_documents: int, settings: FamilySettings
) -> _KMeansState:
    term_totals = (
        _explode_term_weights(vectors.documents)
        .groupBy("term_id")
        .agg(F.sum("value").alias("sum"))
    )
    baseline = term_totals.agg(F.sum(F.pow("sum", 2))).first()[0] / num_documents
    states = []
    for attempt in range(settings.attempts):
        states.append(_fit_kmeans(vectors, attempt, baseline, settings))
        if (
            num_documents - states[-1].explained().max()
            <= settings.max_spread * (num_documents - baseline) + 1e-9
        ):
            break
    else:
        log.warning("no clustering came within a spread of %s", settings.max_spread)
    return max(states, key=lambda state: state.explained().max())


def _fit_kmeans(
    vectors: TermVectors, seed: int, baseline: float, settings: FamilySettings
) -> _KMeansState:
    shape = (settings.starts, settings.families)
    state = _KMeansState.of(_init_cluster_sums(vectors, seed, shape), shape)
    gain = 0.0
    for _ in range(settings.max_iterations):
        previous_state = state
        state = _KMeansState.of(_update_cluster_sums(vectors, state), shape)
        release(previous_state.sums)
        previous_gain = gain
        gain = state.explained().max() - baseline
        if gain - previous_gain <= settings.tolerance * abs(gain):
            break
    else:
        log.warning(
            "k-means stopped at its limit of %d iterations", settings.max_iterations
        )
    return state


def _init_cluster_sums(
    vectors: TermVectors, seed: int, shape: tuple[int, int]
) -> DataFrame:
    """Seed each cluster with a distinct document.

    Sampling is uniform rather than distance-weighted, because distant sparse vectors are outliers.
    """
    num_centroids = shape[0] * shape[1]
    hashed_df = vectors.documents.withColumn("lot", xxhash64(lit(seed), "term_ids"))
    sampled_hashes = [
        row.lot
        for row in hashed_df.select("lot").distinct().orderBy("lot").take(num_centroids)
    ]
    sampled_df = hashed_df.filter(col("lot").isin(sampled_hashes)).dropDuplicates(
        ["lot"]
    )
    entries = _explode_term_weights(sampled_df, "lot").union(
        sampled_df.select("lot", lit(_SIZES), lit(1.0))
    )
    sum_exprs = [
        f"sum(if(lot = {doc_hash}, value, 0D))" for doc_hash in sampled_hashes
    ] + ["0D"] * (num_centroids - len(sampled_hashes))
    factors = expr(f"array({', '.join(sum_exprs)})").alias("factors")
    return materialize(entries.groupBy("term_id").agg(factors), "factors")


def _update_cluster_sums(vectors: TermVectors, state: _KMeansState) -> DataFrame:
    find_nearest = state.chooser()
    num_clusters = state.sizes.shape[1]

    def compute_partial_sums(
        block: SparseBlock, products: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        membership = np.eye(num_clusters)[find_nearest(products)].reshape(
            products.shape
        )
        sums = np.vstack([block.transposed_times(membership), membership.sum(axis=0)])
        return np.append(block.term_ids, _SIZES), sums

    return vectors.sum_products(state.sums, state.sizes.size, compute_partial_sums)


def _assign_clusters(vectors: TermVectors, state: _KMeansState) -> DataFrame:
    find_nearest = state.chooser()
    best_init = state.explained().argmax()

    def assign_block(block: SparseBlock, products: np.ndarray) -> pa.Table:
        clusters = find_nearest(products)[:, best_init].astype(np.int32)
        return pa.table(
            {
                DESCRIPTION_PATH_COLUMN: block.documents[DESCRIPTION_PATH_COLUMN],
                "cluster": clusters,
            }
        )

    return vectors.map_products(
        state.sums, state.sizes.size, assign_block, DESCRIPTION_CLUSTERS.ddl
    )


def _summarize_clusters(clusters: DataFrame, vectors: TermVectors) -> DataFrame:
    term_weights = (
        _explode_term_weights(
            vectors.documents.join(clusters, DESCRIPTION_PATH_COLUMN), "cluster"
        )
        .groupBy("cluster", "term_id")
        .agg(F.sum("value").alias("mass"))
        .join(vectors.vocabulary, "term_id")
    )
    order_by = [desc("mass"), desc("documents"), "term"]
    top_terms = (
        top_per_group(term_weights, ["cluster"], order_by, NUM_TOP_TERMS, "place")
        .groupBy("cluster")
        .agg(
            sort_array(collect_list(struct("place", "term")))["term"].alias(
                "leading_terms"
            )
        )
    )
    return (
        clusters.groupBy("cluster")
        .agg(count("*").alias("size"))
        .join(top_terms, "cluster")
    )
