"""Tiled all-pairs comparison of jobs and resumes.

Both sides are hashed into buckets, and each combination of a job bucket and a resume bucket forms a
tile. A task therefore holds only two buckets, regardless of table size or skew, and emits only the
relevant pairs. The number of comparisons is still O(jobs * resumes), but they run as vectorized
operations and the cross product is never materialized as rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of jobs, and of resumes, that a single task compares.
TILE_SIZE = 1 << 17
_PAIRS_PER_BATCH = 1 << 16


class Tiles(NamedTuple):
    """Documents with a `tile` column, and the number of tiles. Each tile is its own partition."""

    documents: DataFrame
    number: int


def assign_tiles(documents: DataFrame, tile_size: int) -> Tiles:
    """Replicate documents (`is_job`, `id`) so that each job-resume pair shares exactly one `tile`."""
    is_job = col("is_job")
    num_jobs, num_resumes = documents.agg(count_if(is_job), count_if(~is_job)).first()
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_resume_buckets = max(-(-num_resumes // tile_size), 1)
    num_job_buckets = max(
        -(-num_jobs // tile_size), -(-parallelism // num_resume_buckets)
    )

    bucket = pmod(
        xxhash64("id"), when(is_job, num_job_buckets).otherwise(num_resume_buckets)
    )
    other_buckets = sequence(
        lit(0), when(is_job, num_resume_buckets).otherwise(num_job_buckets) - 1
    )
    other_bucket = col("tile")
    tile = when(is_job, bucket * num_resume_buckets + other_bucket).otherwise(
        other_bucket * num_resume_buckets + bucket
    )
    replicated = documents.withColumn("tile", explode(other_buckets)).withColumn(
        "tile", tile.cast("int")
    )
    num_tiles = num_job_buckets * num_resume_buckets
    return Tiles(replicated.repartitionById(num_tiles, "tile"), num_tiles)


def apply_per_tile(
    tiles: Tiles,
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
    partition_col: str = "resume_id",
) -> DataFrame:
    """Apply `func` to each tile's jobs and resumes, sorted by id. Skip tiles missing either side.

    The output is repartitioned by `partition_col` so that the downstream merge keeps the same
    parallelism.
    """

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.concat_batches(list(batches))
        tile = tile.sort_by([("is_job", "descending"), ("id", "ascending")])
        num_jobs = pc.sum(tile["is_job"]).as_py()
        if 0 < num_jobs < tile.num_rows:
            yield from func(tile[:num_jobs], tile[num_jobs:])

    result = tiles.documents.groupBy("tile").applyInArrow(process_tile, schema)
    return result.repartition(tiles.number, partition_col)


def batch_matches(
    matches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, ...]]:
    """Group per-resume matches into bounded batches of (resume indices, job indices, scores)."""
    buffer, num_pairs = [], 0
    for resume_idx, (job_indices, scores) in enumerate(matches):
        buffer.append((np.full(len(job_indices), resume_idx), job_indices, scores))
        num_pairs += len(job_indices)
        if num_pairs >= _PAIRS_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, num_pairs = [], 0
    if num_pairs:
        yield tuple(map(np.concatenate, zip(*buffer)))
