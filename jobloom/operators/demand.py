"""Keyword demand metrics, computed from one row per job with a `keywords` array of strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_overlap,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    split,
)

from jobloom.functions.times import month_of
from jobloom.operators.rows import (
    lookup_list_items,
    row_count,
    top_per_group,
    with_new_ids,
)
from jobloom.session import estimate_partition_count
from jobloom.sources.scratch import materialize

# Twenty keywords yield 190 pairs, so a task's pair counts are far larger than its compressed input.
_LIST_BYTES_PER_TASK = 1 << 20


def _explode_keywords_with_total() -> Column:
    """Explode the keywords plus one null sentinel per job, so the null count is the job total."""
    return explode(array_append("keywords", lit(None).cast("string"))).alias("keyword")


def compute_monthly_demand(jobs: DataFrame, limit: int = 100) -> DataFrame:
    """Return each month's top keywords with their share of its jobs and previous month's count."""
    counts = (
        jobs.filter(col("published_date").isNotNull())
        .select(
            month_of("published_date").alias("month_start"),
            _explode_keywords_with_total(),
        )
        .groupBy("month_start", "keyword")
        .agg(count("*").alias("job_count"))
    )
    counts = materialize(counts, "monthly-keywords")
    totals = counts.filter("keyword IS NULL").selectExpr(
        "month_start", "job_count AS month_jobs"
    )
    keyword_counts = counts.filter("keyword IS NOT NULL")
    previous_month_counts = keyword_counts.selectExpr(
        "add_months(month_start, 1) AS month_start",
        "keyword",
        "job_count AS previous_count",
    )
    rank_order = [desc("job_count"), "keyword"]
    return (
        top_per_group(
            keyword_counts, ["month_start"], rank_order, limit, "keyword_rank"
        )
        .join(totals, "month_start")
        .join(previous_month_counts, ["month_start", "keyword"], "left")
        .select(
            "month_start",
            "keyword_rank",
            "keyword",
            "job_count",
            (col("job_count") / col("month_jobs")).alias("share"),
            coalesce("previous_count", lit(0)).alias("previous_count"),
        )
    )


def find_frequent_keywords(jobs: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the keywords that appear in at least `min_share` of all jobs.

    Counts are exact: they are so cheap relative to keyword extraction that an approximate sketch
    would save nothing.
    """
    exploded = jobs.select(_explode_keywords_with_total())
    counts = exploded.groupBy("keyword").agg(count("*").alias("job_count"))
    counts = materialize(counts, "keyword-counts")
    total_jobs = counts.filter("keyword IS NULL").select("job_count").scalar()
    is_frequent = col("job_count") / col("total_jobs") >= min_share
    return counts.withColumn("total_jobs", total_jobs).filter(
        col("keyword").isNotNull() & is_frequent
    )


def count_co_occurrences(jobs: DataFrame, min_jobs: int = 5) -> DataFrame:
    """Count keyword pairs that share no term and co-occur in at least `min_jobs` jobs.

    Pairs are generated only within a job's keyword list, whose size is capped during extraction.
    Keywords with support below `min_jobs` are pruned first. The rest are paired and counted by
    integer ID, and keyword text is joined back only for pairs that meet the threshold.
    """
    jobs = materialize(jobs.select("job_id", "keywords"), "job-keywords")
    exploded = jobs.select("job_id", explode("keywords").alias("keyword"))
    support = exploded.groupBy("keyword").agg(count("*").alias("jobs"))
    support = with_new_ids(
        support.filter(col("jobs") >= min_jobs), ["keyword"], above=0
    )
    support = materialize(support, "keyword-support")
    num_partitions = estimate_partition_count(jobs, _LIST_BYTES_PER_TASK)
    keyword_id_lists = lookup_list_items(
        jobs, ["job_id"], "keywords", support, col("id"), num_partitions
    )
    subsequent_ids = F.slice("entries", col("index") + 2, size("entries"))
    pairs = (
        keyword_id_lists.select("entries", posexplode("entries").alias("index", "a"))
        .select("a", explode(subsequent_ids).alias("b"))
        .groupBy("a", "b")
        .agg(count("*").alias("job_count"))
        .filter(col("job_count") >= min_jobs)
        .join(support.selectExpr("id AS a", "keyword AS text_a", "jobs AS jobs_a"), "a")
        .join(support.selectExpr("id AS b", "keyword AS text_b", "jobs AS jobs_b"), "b")
    )
    has_shared_term = arrays_overlap(split("text_a", " "), split("text_b", " "))
    support_product = col("jobs_a").cast("double") * col("jobs_b")
    return pairs.filter(~has_shared_term).select(
        least("text_a", "text_b").alias("keyword_a"),
        greatest("text_a", "text_b").alias("keyword_b"),
        "job_count",
        (col("job_count").cast("double") * row_count(jobs) / support_product).alias(
            "lift"
        ),
    )
