"""SparkSession configuration, partition sizing and concurrency helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # One board can hold a third of all rows, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A job generates more classes than the default codegen cache holds. Caching them and sharing
    # them between plans keeps them JIT-optimized across steps and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.session.timeZone": "UTC",
    # Text is several times larger in memory than on disk; account for that in broadcast estimates.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Streaming state retains every key seen, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of each expression dominates the time to build a large plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_FEWEST_BYTES_PER_TASK = 2 << 20
_MOST_BYTES_PER_TASK = 64 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit.

    Results don't depend on these settings, so any other session works too.
    """
    builder = SparkSession.builder.appName("jobloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions for joins and aggregations."""
    configured = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(configured or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(
    df: DataFrame, max_bytes_per_task: int | None = None
) -> int:
    """Estimate the partition count for a step that is expensive relative to its input size.

    AQE coalesces partitions by size, which would leave cores idle in such a step. Use at least one
    partition per core, scale up with small tasks to the session's shuffle partition count, and
    exceed that only to keep tasks within `max_bytes_per_task`. That last term is capped by the
    bytes actually scanned, since Spark estimates a join's size as the product of its inputs.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    estimated_bytes = int(plan.stats().sizeInBytes())
    leaves = plan.collectLeaves()
    leaf_sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    scanned_bytes = sum(
        size for size in leaf_sizes if size != spark._jconf.defaultSizeInBytes()
    )
    return max(
        spark.sparkContext.defaultParallelism,
        min(estimated_bytes // _FEWEST_BYTES_PER_TASK, shuffle_partitions(spark)),
        min(estimated_bytes, scanned_bytes)
        // (max_bytes_per_task or _MOST_BYTES_PER_TASK),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
