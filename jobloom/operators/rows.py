"""DataFrame utilities that stay parallel when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from jobloom.session import estimate_partition_count

# New ids are generated in this many hash buckets, each an independent, interleaved sequence.
ID_BUCKETS = 1 << 16
_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier so they are evaluated only once.

    Spark pushes a filter below a projection by inlining the expressions into it, which would parse
    the same text once per use. It doesn't push filters through a generator, so a single-row
    generator prevents the repeated evaluation.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution can always split skewed keys across tasks.

    Spark splits them only if both sides come straight from the join's own shuffles and the next
    operator doesn't reuse that partitioning. Next to an aggregation on the same key, neither holds.
    A no-op coalesce hides the partitioning from the planner, which restores both conditions.
    """

    def hide_partitioning(df: DataFrame) -> DataFrame:
        return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)

    return hide_partitioning(
        hide_partitioning(left).join(hide_partitioning(right), on, how)
    )


def union_for_partitioned_write(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union by name so that a write partitioned by a constant column needs no sort.

    Spark pushes later projections into each side of a plain union, and then no longer recognizes
    the column as constant.
    """
    return first.unionByName(second).coalesce(_PARTITION_COUNT_UPPER_BOUND)


def lookup_list_items(
    df: DataFrame,
    key: Sequence[str],
    items_column: str,
    vocabulary: DataFrame,
    entry: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Look up the items of `items_column` in the vocabulary; return sorted `entries` per key.

    The vocabulary's first column is the join key, and `entry` is an expression over its columns.
    Items not in the vocabulary are dropped. Spark estimates exploded rows at their size before the
    explode and might broadcast them; putting them on the left of an outer join prevents that.

    By default the input is repartitioned by key first, which is the only shuffle if the vocabulary
    is broadcast. With `num_partitions`, the joined entries are repartitioned instead. That shuffles
    less data when they are smaller than the items or the vocabulary grows with the input.
    """
    join_key = vocabulary.columns[0]
    source = (
        df if num_partitions else df.repartition(estimate_partition_count(df), *key)
    )
    exploded = source.select(*key, explode(items_column).alias(join_key))
    joined = exploded.join(vocabulary.withColumn("_entry", entry), join_key, "left")
    if num_partitions:
        joined = joined.repartition(num_partitions, *key)
    return joined.groupBy(*key).agg(sort_array(collect_list("_entry")).alias("entries"))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit within each task before the shuffle, which shrinks skewed groups early.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_position").drop("_position")


def with_new_ids(
    df: DataFrame, key: Sequence[str], above: int, name: str = "id"
) -> DataFrame:
    """Assign unique ids greater than `above` to rows with distinct keys.

    The ids depend only on the set of keys, so they are deterministic across retries and reruns.
    They are not consecutive, which avoids a global sort.
    """
    bucket = pmod(xxhash64(*key), lit(ID_BUCKETS))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint") - 1
    )
    return df.withColumn(name, index_in_bucket * ID_BUCKETS + bucket + (above + 1))


def with_sequence_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    blocks: Sequence[Column],
    *,
    sum_before: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    greatest_before: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima, lags and leads within groups that may be too large for one task.

    Each group is split into blocks that are windowed independently. A second window, over one
    summary row per block, then carries values across block boundaries.

    Args:
        keys: the non-null grouping columns.
        order: the columns that order a group's rows, without ties.
        blocks: expressions that are non-decreasing in `order`, such as a timestamp's date; with
            several, from coarse to fine, the summaries are recursively split into blocks too.
        sum_before: maps each output column to a value summed over the group's preceding rows.
        previous, following: map each output column to a non-null value to lag or lead by one row.
        greatest_before: maps each output column to a value to take the max of over preceding rows.
    """
    block_columns = [f"_block{level}" for level in range(len(blocks))]
    with_blocks = df.withColumns(dict(zip(block_columns, blocks)))
    column_specs = (
        spec or {} for spec in (sum_before, previous, following, greatest_before)
    )
    return _window_by_blocks(
        with_blocks, list(keys), block_columns, order, *column_specs
    ).drop(*block_columns)


def _window_by_blocks(
    df: DataFrame,
    keys: list[str],
    blocks: list[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    lags: Mapping[str, Column],
    leads: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*keys, *blocks).orderBy(*order)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    within_blocks = df.withColumns(
        {
            name: coalesce(F.sum(value).over(preceding), lit(0))
            for name, value in sums.items()
        }
        | {name: lag(value).over(window) for name, value in lags.items()}
        | {name: lead(value).over(window) for name, value in leads.items()}
        | {name: F.max(value).over(preceding) for name, value in maxima.items()}
    )
    if not blocks:
        return within_blocks

    sort_key = struct(*order)
    summaries = df.groupBy(*keys, *blocks).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(max_by(value, sort_key).alias(name) for name, value in lags.items()),
        *(min_by(value, sort_key).alias(name) for name, value in leads.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    column_specs = (sums, lags, leads, maxima)
    outer_specs = (
        {f"_outer_{name}": col(name) for name in spec} for spec in column_specs
    )
    across_blocks = _window_by_blocks(
        summaries, keys, blocks[:-1], blocks[-1:], *outer_specs
    )
    outer_names = {name: f"_outer_{name}" for spec in column_specs for name in spec}
    return (
        within_blocks.join(across_blocks.drop(*outer_names), keys + blocks)
        .withColumns(
            {name: col(name) + col(outer_names[name]) for name in sums}
            | {name: coalesce(name, outer_names[name]) for name in (*lags, *leads)}
            | {name: greatest(name, outer_names[name]) for name in maxima}
        )
        .drop(*outer_names.values())
    )


def with_row_number_by_id(
    df: DataFrame, keys: Sequence[str], id_column: str, name: str
) -> DataFrame:
    """Number each group's rows consecutively from 0, ordered by a unique 64-bit id.

    Each block level covers 16 bits of the id, so no window partition exceeds 65,536 rows,
    regardless of the row count or the id distribution.
    """
    blocks = [shiftright(id_column, bits) for bits in (48, 32, 16)]
    return with_sequence_windows(
        df, keys, [id_column], blocks, sum_before={name: lit(1)}
    )


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in another plan."""
    return df.agg(count("*")).scalar()
