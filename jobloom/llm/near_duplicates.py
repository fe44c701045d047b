"""Near-duplicate detection using one-permutation MinHash, optimal densification and LSH banding.

Each shingle is hashed once and assigned to one bin of the signature; empty bins are filled from
other bins as in Shrivastava (ICML 2017). Documents whose signatures match in a band share a bucket.
Each bucket produces a star graph instead of all pairs: every member is compared with the bucket's
centre using their full shingle sets.

Two members can be similar even if neither is similar to the centre. For buckets that still span
multiple connected components, a second pass uses an exact overlap bound to find the members that
could still match, and builds small star graphs around only those. This preserves connectivity
between any two similar documents that share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    max_by,
    row_number,
    struct,
)

from jobloom.llm.arrays import (
    GOLDEN,
    WordSpans,
    lengths_to_offsets,
    segment_unique,
    to_list_array,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    slice_batches,
)
from jobloom.llm.corpus import broadcast_if_small, select_document_texts
from jobloom.operators.graphs import connected_components
from jobloom.operators.rows import skew_join
from jobloom.sources.scratch import materialize


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two shingle sets match if their Jaccard similarity is at least `percent` percent. A pair with
    similarity s shares no bucket with probability (1 - s**band_rows)**bands. With the defaults,
    this false negative rate is 5e-6 at the threshold and 5e-8 at s = 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near duplicates and return `n_shingles`, `component_id` and `kept` per document.

    `component_id` is the smallest id in the document's connected component. Text is split on ASCII
    whitespace, with A-Z lowercased, and shingles are compared by their 64-bit hashes. A text shorter
    than the shingle width yields one shingle. A null text or one without words has no shingles and
    matches nothing. See `corpus` for other edge cases.
    """
    texts = select_document_texts(documents)
    sketches = texts.mapInArrow(
        partial(_sketch_batches, settings=settings),
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )
    sketches = materialize(sketches, "sketches")
    # Deduplicate identical shingle sets so that each is compared only once.
    digest_groups = sketches.filter("n_shingles > 0").groupBy("digest")
    members = materialize(_bucket_members(digest_groups), "buckets")
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    shingle_sets = texts.join(candidate_ids, "doc_id", "left_semi").mapInArrow(
        partial(_shingle_batches, width=settings.shingle_words),
        "doc_id long, shingles array<long>",
    )
    shingle_sets = materialize(shingle_sets, "shingle-sets")

    star_edges = members.filter("doc_id != centre")
    sizes = col("n_shingles"), col("centre_shingles")
    candidate_edges = star_edges.filter(
        _meets_jaccard_threshold(least(*sizes), *sizes, settings)
    )
    components = connected_components(
        _verify_candidate_edges(candidate_edges, shingle_sets, settings)
    )
    cross_edges = _verify_candidate_edges(
        _find_cross_component_candidates(
            star_edges, components, shingle_sets, settings
        ),
        shingle_sets,
        settings,
    )
    if not cross_edges.isEmpty():
        components = connected_components(cross_edges.union(components))

    digest_components = _fill_missing_components(
        digest_groups.agg(F.min("doc_id").alias("doc_id")), components
    )
    labelled = skew_join(
        sketches, digest_components.select("digest", "component"), "digest", "left"
    )
    component = coalesce("component", "doc_id")
    is_canonical = component == col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, settings: MinHashSettings
) -> Column:
    """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    return (100 + settings.percent) * overlap.cast("long") >= settings.percent * (
        size_a + size_b
    )


def _bucket_members(digest_groups: GroupedData) -> DataFrame:
    """Return the members of each bucket with at least two documents, along with its centre.

    The centre is the member whose buckets have the largest total size. It is the most likely source
    of a cluster of edited copies and tends to be chosen in most of that cluster's buckets, which
    reduces the number of distinct edges.
    """
    members = digest_groups.agg(
        F.min("doc_id").alias("doc_id"),
        first("n_shingles").alias("n_shingles"),
        first("buckets").alias("buckets"),
    ).select("doc_id", "n_shingles", explode("buckets").alias("bucket"))
    members = skew_join(
        members, members.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    members = materialize(
        members.withColumn("company", total_bucket_size).drop("count"), "members"
    )
    centre = F.min(struct(-col("company"), "doc_id", "n_shingles"))
    centres = members.groupBy("bucket").agg(
        centre["doc_id"].alias("centre"), centre["n_shingles"].alias("centre_shingles")
    )
    return skew_join(members.drop("company"), centres, "bucket")


def _verify_candidate_edges(
    edges: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the (`centre`, `doc_id`) edges that meet the exact Jaccard threshold, as (a, b)."""
    edges = materialize(edges.select("centre", "doc_id").distinct(), "edges")
    edge_count = edges.count()
    centre_sets = shingle_sets.toDF("centre", "others").join(
        broadcast_if_small(edges.select("centre").distinct(), edge_count),
        "centre",
        "left_semi",
    )
    pairs = skew_join(
        shingle_sets.join(broadcast_if_small(edges, edge_count), "doc_id"),
        centre_sets,
        "centre",
    )
    sizes = (F.size(name).cast("long") for name in ("shingles", "others"))
    is_similar = _meets_jaccard_threshold(
        F.size(array_intersect("shingles", "others")), *sizes, settings
    )
    return materialize(
        pairs.filter(is_similar).selectExpr("centre AS a", "doc_id AS b"), "links"
    )


def _fill_missing_components(df: DataFrame, components: DataFrame) -> DataFrame:
    df = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return df.withColumn("component", coalesce("component", "doc_id"))


def _filter_cross_component_rows(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in multiple components, and add the row `count` per key."""
    spans_components = F.min("component") < F.max("component")
    key_stats = df.groupBy(key).agg(
        count("*").alias("count"), spans_components.alias("spans")
    )
    return skew_join(df, key_stats.filter("spans").drop("spans"), key)


def _find_cross_component_candidates(
    star_edges: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return candidate edges for all pairs that could still merge components sharing a bucket.

    Uses prefix filtering: each document ranks the shingles it shares with other components by
    descending frequency. The overlap of two documents is at most the rank of their rarest shared
    shingle in either document, so they only need to be joined on shingles near the end of both
    rankings. This prunes documents that merely quote the same passage, and edited copies that have
    no edit in common.
    """
    star_edges = _fill_missing_components(
        star_edges.select("bucket", "doc_id"), components
    )
    unresolved_docs = (
        _filter_cross_component_rows(star_edges, "bucket")
        .select("doc_id", "component")
        .distinct()
    )
    unresolved_docs = broadcast_if_small(materialize(unresolved_docs, "undecided"))
    size, rank = col("size"), col("listed")
    shingles = shingle_sets.join(unresolved_docs, "doc_id").withColumn(
        "size", F.size("shingles").cast("long")
    )
    shingles = shingles.select(
        "doc_id", "component", size, explode("shingles").alias("shingle")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    rare_shingles = _filter_cross_component_rows(shingles, "shingle").withColumn(
        "listed", row_number().over(frequency_window)
    )
    rare_shingles = materialize(
        rare_shingles.filter(_meets_jaccard_threshold(rank, size, rank, settings)),
        "rare-shingles",
    )

    # The largest component per shingle needs no centres: the other components' centres are
    # already paired with its members.
    component_stats = rare_shingles.groupBy("shingle", "component").agg(
        count("*").alias("members"), F.min(size).alias("smallest")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        max_by("component", struct("members", "component")).alias("largest"),
        F.min("smallest").alias("smallest"),
    )
    centres = skew_join(rare_shingles, shingle_stats, "shingle").filter(
        "component != largest"
    )
    centres = centres.filter(
        _meets_jaccard_threshold(rank, size, col("smallest"), settings)
    ).select(
        "shingle", "largest", struct("doc_id", "component", size, rank).alias("hub")
    )
    pairs = skew_join(rare_shingles, centres, "shingle").filter(
        "component = largest OR component > hub.component"
    )
    is_candidate = _meets_jaccard_threshold(
        least(rank, "hub.listed"), size, col("hub.size"), settings
    )
    return pairs.filter(is_candidate).select(
        col("hub.doc_id").alias("centre"), "doc_id"
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, plus segment offsets."""
    words = WordSpans(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN + padded[offset : offset + len(rolling_hashes)]
        )
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)])
    shingles, _, bounds = segment_unique(shingles, lengths_to_offsets(shingle_counts))
    return shingles, bounds


def compute_minhash_signatures(
    shingles: np.ndarray, bounds: np.ndarray, bins: int
) -> np.ndarray:
    """Return one signature row per sorted shingle set, holding the minimum hash of each bin.

    Empty bins are densified by copying the first non-empty bin in a pseudorandom probe order. Each
    bin has its own probe order, which is the same for all documents.
    """
    bin_ids = ((shingles >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(
        np.int64
    )
    flat_indices = offsets_to_segment_ids(bounds) * bins + bin_ids
    min_positions = np.flatnonzero(np.diff(flat_indices, prepend=-1))
    signatures = np.zeros((len(bounds) - 1, bins), np.uint64)
    filled = np.zeros(signatures.shape, bool)
    (
        signatures.flat[flat_indices[min_positions]],
        filled.flat[flat_indices[min_positions]],
    ) = (shingles[min_positions], True)

    probe_keys = mix64(np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN).reshape(
        bins, bins
    )
    for target_bin, probes in enumerate(probe_keys.argsort(axis=1)):
        empty_rows = np.flatnonzero(~filled[:, target_bin])
        signatures[empty_rows, target_bin] = signatures[
            empty_rows, probes[filled[empty_rows][:, probes].argmax(axis=1)]
        ]
    return signatures


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], settings: MinHashSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 1 << 20):
        shingles, bounds = compute_shingle_sets(batch["text"], settings.shingle_words)
        signatures = compute_minhash_signatures(
            shingles, bounds, settings.bands * settings.band_rows
        )
        buckets = mix64(np.arange(settings.bands, dtype=np.uint64))
        for band_row in np.hsplit(signatures, settings.band_rows):
            buckets = mix64(buckets + band_row)
        digests = [
            sha256(shingles[start:end]).digest()[:16] for start, end in pairwise(bounds)
        ]
        band_bounds = np.arange(len(bounds)) * settings.bands
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(bounds),
                "digest": digests,
                "buckets": to_list_array(buckets.ravel().view(np.int64), band_bounds),
            }
        )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, bounds = compute_shingle_sets(batch["text"], width)
        shingle_sets = to_list_array(shingles.view(np.int64), bounds)
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_sets})
