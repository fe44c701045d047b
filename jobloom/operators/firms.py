"""Entity resolution: identify job boards that belong to the same firm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    length,
    lower,
)

from jobloom.functions.text import digest
from jobloom.operators.graphs import connected_components
from jobloom.operators.rows import skew_join
from jobloom.sources.scratch import materialize

# Shorter descriptions are boilerplate that unrelated firms share.
MIN_EVIDENCE_LENGTH = 200


def group_companies_into_firms(
    companies: DataFrame,
    jobs: DataFrame,
    descriptions: DataFrame,
    min_length: int = MIN_EVIDENCE_LENGTH,
) -> DataFrame:
    """Group companies linked, directly or transitively, by a shared name or an identical job.

    Companies that share a match key are linked to the one with the smallest id rather than
    pairwise, so the edge count stays linear even if a million boards copy the same description.
    """
    boards = companies.selectExpr("id AS company_id", "name", "platform")
    description_hashes = descriptions.filter(
        length("description") >= min_length
    ).select("description_path", digest("description").alias("text"))
    job_keys = jobs.join(description_hashes, "description_path").select(
        "company_id", concat("text", col("title").cast("binary")).alias("clue")
    )
    name_keys = boards.select("company_id", digest(lower("name")))
    match_keys = skew_join(job_keys, boards, "company_id", "left_semi").union(name_keys)
    match_keys = materialize(match_keys.distinct(), "clues")
    key_stats = match_keys.groupBy("clue").agg(
        F.min("company_id").alias("b"), count("*").alias("holders")
    )
    edges = skew_join(match_keys, key_stats.filter("holders > 1"), "clue").selectExpr(
        "company_id AS a", "b"
    )

    components = connected_components(edges).withColumnRenamed("node", "company_id")
    members = boards.join(components, "company_id", "left").withColumn(
        "group_id", coalesce("component", "company_id")
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        count_distinct("platform").alias("platform_count"),
    )
    members_with_stats = skew_join(members, group_stats, "group_id")
    return members_with_stats.select(
        "company_id", "group_id", "group_size", "platform_count"
    )
