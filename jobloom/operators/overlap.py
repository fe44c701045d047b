"""Exact keyword overlap between all jobs and all resumes, without a cross join.

Joining on the keyword would pair a third of the jobs with a third of the resumes for one common
word. Three steps avoid that:

1. Keywords are ordered from rare to common. A document is assigned to one prefix *group* per
   keyword, with only its suffix (`rest`): the keywords that are more common. The group of a pair's
   rarest shared keyword yields its full overlap; any other group yields a partial overlap.
2. Documents with the same suffix are equivalent within a group and are compared only once. The
   more common the keyword, the shorter the suffixes and the fewer distinct ones there are.
3. A group that still has many distinct suffixes on both sides is *oversized*, and is split in the
   same way by a second keyword, then a third, and so on. Its documents also remain in the parent
   group with an empty suffix, to cover the pairs that share no further keywords.

Every final group has at most `max_rests` distinct suffixes on one side, and no pair is missed.
Each split replicates its documents, and large tables of varied documents need ever deeper splits.
"""

from __future__ import annotations

from functools import reduce
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    posexplode,
    size,
    struct,
)

from jobloom.operators.rows import lookup_list_items, with_new_ids
from jobloom.sources.scratch import materialize

# Approximate break-even point: comparing each suffix with this many others costs one more split.
MAX_SUFFIXES = 96


def group_entries(
    documents: DataFrame, max_rests: int = MAX_SUFFIXES
) -> tuple[DataFrame, int]:
    """Assign documents to prefix groups; return the entries and the length of the longest prefix.

    Args:
        documents: `is_job`, `id` and distinct `keywords`; it is read more than once.

    Returns:
        Entries with `is_job`, `id`, the document's `keyword_count`, the prefix in `group` (codes of
        the keywords that all its members have) and the suffix in `rest`.
    """
    current_level = _extend_prefixes(_encode_keywords(documents))
    completed_levels = []
    while True:
        current_level = materialize(current_level, "overlap-groups")
        oversized_groups = _find_oversized_groups(current_level, max_rests)
        if oversized_groups.isEmpty():
            completed_levels.append(current_level)
            break
        oversized_groups = materialize(oversized_groups, "crowded-groups")
        to_split = current_level.join(oversized_groups, "group", "left_semi")
        flagged = current_level.join(
            oversized_groups.withColumn("emptied", array()), "group", "left"
        )
        completed_levels.append(
            flagged.withColumn("rest", coalesce("emptied", "rest")).drop("emptied")
        )
        current_level = _extend_prefixes(to_split)
    return reduce(DataFrame.unionByName, completed_levels), len(completed_levels)


def _encode_keywords(documents: DataFrame) -> DataFrame:
    """Encode each document's keywords as integers, rarest first, dropping any not on both sides."""
    exploded = documents.select("is_job", explode("keywords").alias("keyword"))
    is_job = col("is_job")
    pair_count = (count_if(is_job).cast("double") * count_if(~is_job)).alias("pairs")
    shared_keywords = (
        exploded.groupBy("keyword").agg(pair_count).filter(col("pairs") > 0)
    )
    codes = materialize(
        with_new_ids(shared_keywords, ["keyword"], above=0, name="code"),
        "keyword-codes",
    )
    with_counts = documents.withColumn("keyword_count", size("keywords"))
    key = ["id", "is_job", "keyword_count"]
    encoded = lookup_list_items(
        with_counts, key, "keywords", codes, struct("pairs", "code")
    )
    return encoded.withColumns(
        {"group": array().cast("array<bigint>"), "rest": col("entries.code")}
    )


def _extend_prefixes(entries: DataFrame) -> DataFrame:
    """Explode each entry into one subgroup per keyword in its suffix."""
    return entries.select("*", posexplode("rest").alias("index", "code")).select(
        "is_job",
        "id",
        "keyword_count",
        array_append("group", col("code")).alias("group"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
    )


def _find_oversized_groups(entries: DataFrame, max_rests: int) -> DataFrame:
    is_job = col("is_job")
    min_suffix_count = least(count_if(is_job), count_if(~is_job)).alias("rests")
    group_sizes = (
        entries.select("group", "is_job", "rest")
        .distinct()
        .groupBy("group")
        .agg(min_suffix_count)
    )
    return group_sizes.filter(col("rests") > max_rests).select("group")


def threshold_weight(
    depth: Column, suffix_overlap: Column, min_overlap: Column, max_depth: int
) -> Column:
    """Return a pair's weight in one group, so that qualifying pairs are counted exactly once.

    A pair's weights sum to 1 across groups if it shares at least `min_overlap` keywords, else to 0.
    `depth` is the length of the group's prefix and `suffix_overlap` the overlap of the two
    suffixes. Without splits, only the group that yields exactly `min_overlap` keywords counts. Each
    split takes a finite difference of that rule, which gives the signed binomial coefficients of
    inclusion-exclusion.
    """
    signed_binomials = [
        [(-1) ** (n - k) * comb(n, k) for k in range(n + 1)] for n in range(max_depth)
    ]
    return coalesce(
        get(get(lit(signed_binomials), depth - 1), min_overlap - 1 - suffix_overlap),
        lit(0),
    )
