"""Derive posting lifecycles and version history from repeated fetches of a board.

Windows are computed by `with_sequence_windows` in one-second buckets to mitigate skew: a board or
posting that is fetched far more often than the others is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_diff,
    when,
    xxhash64,
)

from jobloom.functions.text import digest
from jobloom.functions.times import time_bucket_keys, time_literal, week_of
from jobloom.operators.payloads import (
    BOARD_KEY,
    FETCH_ORDER,
    POSTING_KEY,
    is_successful_fetch,
    parse_responses,
    parse_postings_with_duplicates,
    explode_postings,
)
from jobloom.operators.rows import with_sequence_windows
from jobloom.platforms import STANDARD_PLATFORMS, Platform
from jobloom.schemas import Table
from jobloom.sources.scratch import materialize

VERSIONED_COLUMNS = ("title", "location", "employment", "description")
RETENTION = timedelta(days=7)
# An HLL sketch with 2^14 buckets takes about 8 KB and has a relative error of about 0.8%.
SKETCH_LG_CONFIG_K = 14
POSTING_SKETCHES = Table(
    "posting_sketches",
    {"platform": "string", "week": "date", "sightings": "bigint", "sketch": "binary"},
)


def parse_postings_with_id(
    payloads: DataFrame, platforms: Sequence[Platform] = STANDARD_PLATFORMS
) -> DataFrame:
    """Return raw postings that have an id, including invalid ones and those of duplicate responses."""
    return parse_postings_with_duplicates(payloads, platforms).filter(
        col("platform_job_id").isNotNull()
    )


def compute_posting_lifecycles(
    payloads: DataFrame, platforms: Sequence[Platform] = STANDARD_PLATFORMS
) -> DataFrame:
    """Compute each posting's first and last seen times, seen and missed counts, and close time.

    Missed fetches are never enumerated. Each board's successful fetches get a running count, and
    its difference between a posting's first and last sighting gives the number of fetches that
    could have listed it.
    """
    successful = (
        parse_responses(payloads, platforms).filter(is_successful_fetch()).drop("body")
    )
    listings = explode_postings(successful, platforms).select(
        *POSTING_KEY, "fetch_id", "fetched_at"
    )
    listings = materialize(listings.distinct(), "listings")

    fetch_counts = listings.groupBy(*BOARD_KEY, "fetched_at").agg(
        count_distinct("fetch_id").alias("n")
    )
    timeline = with_sequence_windows(
        fetch_counts,
        keys=BOARD_KEY,
        order=["fetched_at"],
        blocks=time_bucket_keys("fetched_at"),
        sum_before={"earlier": col("n")},
        following={"next_fetch": col("fetched_at")},
    )
    starts = timeline.selectExpr(
        *BOARD_KEY, "fetched_at AS first_seen", "earlier + n AS through_first"
    )
    ends = timeline.selectExpr(
        *BOARD_KEY,
        "fetched_at AS last_seen",
        "earlier AS before_last",
        "next_fetch AS closed_at",
    )
    spans = (
        listings.filter(col("platform_job_id").isNotNull())
        .groupBy(*POSTING_KEY, "fetched_at")
        .agg(count("*").alias("n"))
        .groupBy(*POSTING_KEY)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.sum("n").alias("fetches_seen"),
            (min_by("n", "fetched_at") + max_by("n", "fetched_at")).alias(
                "seen_at_ends"
            ),
        )
    )
    fetches_between = col("before_last") - col("through_first")
    seen_between = col("fetches_seen") - col("seen_at_ends")
    missed = when(
        col("first_seen") < col("last_seen"), fetches_between - seen_between
    ).otherwise(0)
    return (
        spans.join(starts, [*BOARD_KEY, "first_seen"])
        .join(ends, [*BOARD_KEY, "last_seen"])
        .withColumn("fetches_missed", missed)
        .select(
            *POSTING_KEY,
            "first_seen",
            "last_seen",
            "fetches_seen",
            "fetches_missed",
            "closed_at",
        )
    )


def build_posting_versions(
    payloads: DataFrame, platforms: Sequence[Platform] = STANDARD_PLATFORMS
) -> DataFrame:
    """Build SCD Type 2 posting history: each version's values, `changed` columns and validity range."""
    description_hash = digest("description").alias("description")
    content = struct("title", "location", "employment", description_hash)
    snapshots = parse_postings_with_id(payloads, platforms).select(
        *POSTING_KEY, *FETCH_ORDER, content.alias("content")
    )
    snapshots = materialize(snapshots.distinct(), "contents")
    window_args = {
        "keys": POSTING_KEY,
        "order": FETCH_ORDER,
        "blocks": time_bucket_keys("fetched_at"),
    }

    curr, prev = col("content"), col("before")
    changes = with_sequence_windows(
        snapshots, **window_args, previous={"before": curr}
    ).filter(~curr.eqNullSafe(prev))
    changed_columns = (
        when(prev.isNotNull() & ~curr[name].eqNullSafe(prev[name]), name)
        for name in VERSIONED_COLUMNS
    )
    versions = with_sequence_windows(
        changes.withColumn("changed", array_compact(array(*changed_columns))),
        **window_args,
        sum_before={"earlier": lit(1)},
        following={"valid_to": col("fetched_at")},
    )
    return versions.select(
        *POSTING_KEY,
        (col("earlier") + 1).cast("int").alias("version_no"),
        "content.title",
        "content.location",
        "content.employment",
        "changed",
        col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def compute_sighting_spans(
    postings: DataFrame, retention: timedelta = RETENTION
) -> DataFrame:
    """Aggregate sightings to one (first_seen, last_seen) span per posting and time bucket.

    Each bucket is `retention` long, so it cannot hide a gap that would split an episode.
    """
    epoch_seconds = timestamp_diff(
        "SECOND", time_literal(datetime(1970, 1, 1)), "fetched_at"
    )
    period = floor(epoch_seconds / retention.total_seconds()).alias("period")
    return (
        postings.groupBy(*POSTING_KEY, period)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, retention: timedelta = RETENTION) -> DataFrame:
    """Sessionize each posting's spans into episodes, splitting on gaps longer than `retention`."""
    window = Window.partitionBy(*POSTING_KEY).orderBy("first_seen", "last_seen")
    max_previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", col("first_seen") > max_previous_end + lit(retention)
        )
        .withColumn("episode", count_if("after_gap").over(window))
        .groupBy(*POSTING_KEY, "episode")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .drop("episode")
    )


def build_weekly_sketches(postings: DataFrame) -> DataFrame:
    """Count sightings and build a mergeable HLL sketch of the postings per platform and week."""
    posting_hash = xxhash64("company_code", "platform_job_id").alias("identity")
    week = week_of("fetched_at").alias("week")
    sightings = postings.select(
        "fetch_id", "posting_no", "platform", week, posting_hash
    ).distinct()
    return sightings.groupBy("platform", "week").agg(
        count("*").alias("sightings"),
        hll_sketch_agg("identity", SKETCH_LG_CONFIG_K).alias("sketch"),
    )


def estimate_postings(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge weekly sketches into sightings and estimated distinct postings per platform and period."""
    return sketches.groupBy("platform", period).agg(
        F.sum("sightings").alias("sightings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_postings"),
    )
