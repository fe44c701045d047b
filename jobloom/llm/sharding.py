"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

Follows Gustedt (2003): sample how many rows each source partition sends to each shard, from the
distribution those counts have under a uniform permutation; permute each partition and split it by
its counts; exchange the rows; and permute each shard. All randomness comes from seeded hashes, so
the shards are deterministic across task retries, file layouts and clusters. Everything runs as
Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from jobloom.llm.corpus import deduplicate_documents
from jobloom.operators.rows import with_columns_no_pushdown
from jobloom.sources.scratch import materialize

ROWS_PER_PARTITION = 256
MAX_PARTITIONS = 1 << 18
# Number of levels of the matrix's bisection tree that a task expands between repartitions.
_LEVELS_PER_STAGE = 6


def shuffle_into_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add a random `shard` and a `slot` within it (contiguous from 0), keeping all other columns.

    Shard sizes differ by at most one row, with the larger shards first. With fewer documents than
    shards, the last shards are empty. Assignment ignores the text, so duplicate texts are
    distributed like any other rows. See `corpus` for edge cases.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    df = deduplicate_documents(documents).drop("shard", "slot")
    df = df.select("doc_id", struct("*").alias("row"))
    num_partitions = min(df.count() // ROWS_PER_PARTITION + 1, MAX_PARTITIONS)

    def hash_doc_id(salt: str) -> Column:
        return xxhash64(lit(f"{salt} {seed}"), "doc_id")

    def rank_within(*group_cols: str) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(
            hash_doc_id(f"order in {group_cols[0]}"), "doc_id"
        )
        return row_number().over(window) - 1

    df = df.withColumn("source", pmod(hash_doc_id("source"), lit(num_partitions)))
    matrix = sample_communication_matrix(df.groupBy("source").count(), shards, seed)
    split_points = materialize(
        matrix.select("source", _cumulative_sums("counts").alias("cuts")), "matrix"
    )
    df = df.withColumn("rank", rank_within("source")).join(split_points, "source")
    shard = size(F.filter("cuts", lambda split_point: split_point <= col("rank")))

    # Permute each shard as concatenated random sub-partitions (lanes), so no task gets a whole shard.
    lane = pmod(hash_doc_id("lane"), lit(-(-num_partitions // shards)))
    df = df.select("doc_id", "row", shard.alias("shard"), lane.alias("lane"))
    lane_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    lane_offsets = (
        df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", lane_offset.alias("before"))
    )
    df = df.withColumn("rank", rank_within("shard", "lane"))
    df = df.join(materialize(lane_offsets, "lanes"), ["shard", "lane"])
    return df.select("row.*", "shard", (col("before") + col("rank")).alias("slot"))


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def sample_communication_matrix(
    partition_sizes: DataFrame, shards: int, seed: int = 0
) -> DataFrame:
    """Sample the per-shard row `counts` that each `source` sends, given its total row `count`.

    The sources are bisected recursively. At each split, the first half samples its rows without
    replacement from the per-shard counts allocated to both halves. Supports at most
    `MAX_PARTITIONS` sources.
    """
    partition_sizes = materialize(partition_sizes, "partition-sizes")
    num_partitions, total_rows = partition_sizes.agg(
        F.count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    if num_partitions > MAX_PARTITIONS:
        raise ValueError(f"there may be at most {MAX_PARTITIONS} sources")
    shard_sizes = transform(
        sequence(lit(0), lit(shards - 1)),
        lambda shard: (shard < total_rows % shards).cast("long") + total_rows // shards,
    )
    nodes = partition_sizes.agg(
        sort_array(collect_list(struct("source", "count"))).alias("sources")
    )
    nodes = nodes.withColumn("counts", shard_sizes).filter(size("sources") > 0)
    for level in range(max(num_partitions - 1, 0).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(1 << level)
        nodes = _bisect_nodes(
            nodes, xxhash64(lit(f"{seed} {level}"), get("sources", 0))
        )
    return nodes.select(get("sources", 0)["source"].alias("source"), "counts")


def _bisect_nodes(nodes: DataFrame, key: Column) -> DataFrame:
    num_sources = size("sources")
    midpoint = ceil(num_sources / 2).cast("int")
    left = F.slice("sources", 1, midpoint)
    right = F.slice("sources", midpoint + 1, num_sources)
    nodes = with_columns_no_pushdown(
        nodes,
        drawn=_sample_multivariate_hypergeometric(
            col("counts"), _array_sum(left["count"]), key
        ),
    )
    right_counts = zip_with("counts", "drawn", lambda count, drawn: count - drawn)
    children = array(
        struct(left.alias("sources"), col("drawn").alias("counts")),
        struct(right.alias("sources"), right_counts.alias("counts")),
    )
    return nodes.select(inline(children)).filter(num_sources > 0)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _cumulative_sums(col_name: str) -> Column:
    def append_running_total(acc: Column, x: Column) -> Column:
        prev_total = coalesce(try_element_at(acc, lit(-1)), lit(0))
        return array_append(acc, prev_total + x)

    return aggregate(col_name, array().cast("array<long>"), append_running_total)


def _sample_multivariate_hypergeometric(
    category_sizes: Column, draws: Column, key: Column
) -> Column:
    """Sample the count per category among `draws` items drawn without replacement."""

    def sample_next_category(acc: Column, category_size: Column) -> Column:
        category_idx = size(acc)
        remaining_items = _array_sum(
            F.slice(category_sizes, category_idx + 2, size(category_sizes))
        )
        remaining = struct(
            remaining_items.alias("others"), (draws - _array_sum(acc)).alias("draws")
        )
        # Transform a one-element array so the two sums are evaluated once, not at every step.
        sampled = transform(
            array(remaining),
            lambda x: sample_hypergeometric(
                category_size, x["others"], x["draws"], xxhash64(key, category_idx)
            ),
        )
        return concat(acc, sampled)

    return aggregate(category_sizes, array().cast("array<long>"), sample_next_category)


def sample_hypergeometric(
    num_good: Column, num_bad: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of good items among `draws` without replacement, seeded by `key`.

    Uses weighted reservoir sampling over the possible values: each is selected with its share of
    the cumulative probability so far, which only requires the ratio of consecutive probabilities.
    The scan covers ten standard deviations plus 40 values on either side of the mean; the
    probability beyond that is below double precision.
    """
    mean = draws * (num_good / greatest(num_good + num_bad, lit(1)))
    radius = ceil(10 * sqrt(mean)) + 40
    lower_bound = greatest(draws - num_bad, floor(mean) - radius, lit(0))
    upper_bound = least(num_good, draws, floor(mean) + radius)

    def update_reservoir(state: Column, value: Column) -> Column:
        pmf_ratio = ((num_good - value + 1) / value) * (
            (draws - value + 1) / (num_bad - draws + value)
        )
        accept_prob = when(value == lower_bound, 1.0).otherwise(
            1 / (1 + 1 / (pmf_ratio * state["share"]))
        )
        uniform = shiftrightunsigned(xxhash64(key, value), 11) / float(1 << 53)
        choice = when(uniform < accept_prob, value).otherwise(state["choice"])
        return struct(
            greatest(accept_prob, lit(1e-200)).alias("share"), choice.alias("choice")
        )

    initial_state = struct(lit(1.0).alias("share"), lower_bound.alias("choice"))
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["choice"]
