"""Streaming jobs over job board responses: continuous collection, posting episodes and fetch health.

Late data is never dropped, and results do not depend on micro-batch boundaries or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from jobloom.functions.times import day_of
from jobloom.operators.canonical import build_jobs_from_earliest_postings
from jobloom.operators.history import (
    RETENTION,
    parse_postings_with_id,
    merge_spans,
    compute_sighting_spans,
)
from jobloom.operators.payloads import FETCH_ORDER, POSTING_KEY, parse_responses
from jobloom.operators.rows import with_new_ids
from jobloom.plans.administration import get_max_id
from jobloom.plans.collection import (
    Collector,
    save_descriptions,
    filter_selected_postings,
    find_existing_job_keys,
)
from jobloom.plans.editing import touch_companies
from jobloom.plans.quarantine import save_quarantine
from jobloom.platforms import STANDARD_PLATFORMS, Platform
from jobloom.schemas import COMPANIES, JOB_KEY, JOBS, Table
from jobloom.session import run_concurrently
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Store, Transaction
from jobloom.streaming.sink import build_store_writer

# Tracks the jobs inserted by the stream and the source sighting of each job's values.
STREAMED_JOBS = Table(
    "streamed_jobs",
    {
        "id": "bigint",
        "company_id": "bigint",
        "platform_job_id": "string",
        "fetched_at": "timestamp_ntz",
        "fetch_id": "bigint",
        "posting_no": "int",
    },
    key=("id",),
)

# Episodes are more than one retention period apart, so each posting's array stays small.
POSTING_EPISODES = Table(
    "posting_episodes",
    {
        **dict.fromkeys(POSTING_KEY, "string"),
        "episodes": "array<struct<first_seen:timestamp_ntz,last_seen:timestamp_ntz>>",
    },
    key=tuple(POSTING_KEY),
)

_HEALTH_COUNT_COLUMNS = ("fetches", "failed", "broken", "late", "postings")
FETCH_HEALTH = Table(
    "fetch_health",
    {
        "platform": "string",
        "fetch_date": "date",
        **dict.fromkeys(_HEALTH_COUNT_COLUMNS, "bigint"),
    },
    key=("platform", "fetch_date"),
)


def collect_stream(
    payloads: DataFrame, store: Store, config: Collector
) -> DataStreamWriter:
    """Insert new postings that match the collection config as jobs, as responses arrive.

    If an earlier sighting arrives late, it overwrites the values the stream inserted and the job
    keeps its id. Jobs from other sources are never updated.
    """

    def upsert_jobs(transaction: Transaction, postings: DataFrame) -> None:
        jobs = materialize(_build_job_upserts(transaction, postings), "streamed-jobs")
        run_concurrently(
            store.spark,
            lambda: transaction.upsert(JOBS, jobs),
            lambda: transaction.upsert(STREAMED_JOBS, jobs),
            lambda: save_descriptions(transaction, jobs),
        )

    def merge_batch(transaction: Transaction, screened: DataFrame) -> None:
        transaction.create(STREAMED_JOBS)
        postings = config.postings(screened, transaction.read(COMPANIES))
        run_concurrently(
            store.spark,
            lambda: upsert_jobs(transaction, materialize(postings, "postings")),
            lambda: touch_companies(transaction, filter_selected_postings(screened)),
            lambda: save_quarantine(transaction, screened),
        )

    return build_store_writer(payloads, store, "collection", merge_batch, config.screen)


def _build_job_upserts(transaction: Transaction, postings: DataFrame) -> DataFrame:
    fetch_order = struct(*FETCH_ORDER)
    streamed_jobs = transaction.read(STREAMED_JOBS).select(
        *JOB_KEY, "id", fetch_order.alias("inserted_from")
    )
    streamed_jobs = streamed_jobs.join(
        postings.select(*JOB_KEY).distinct(), JOB_KEY, "left_semi"
    )
    existing_keys = find_existing_job_keys(transaction, postings).withColumn(
        "stored", lit(True)
    )
    upserts = (
        build_jobs_from_earliest_postings(postings)
        .join(streamed_jobs, JOB_KEY, "left")
        .join(existing_keys, JOB_KEY, "left")
        .filter(col("stored").isNull() | (fetch_order < col("inserted_from")))
    )
    upserts_with_ids = with_new_ids(
        upserts, JOB_KEY, get_max_id(transaction, JOBS), name="new_id"
    )
    return upserts_with_ids.withColumn("id", coalesce("id", "new_id"))


def episode_stream(
    payloads: DataFrame,
    store: Store,
    retention: timedelta = RETENTION,
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
) -> DataStreamWriter:
    """Sessionize each posting's sightings into episodes, using `retention` as the maximum gap.

    A late sighting can extend an episode or merge two. Only postings in the batch are rewritten.
    """

    def compute_spans(batch_df: DataFrame) -> DataFrame:
        return compute_sighting_spans(
            parse_postings_with_id(batch_df, platforms), retention
        )

    def merge_batch(transaction: Transaction, spans: DataFrame) -> None:
        transaction.create(POSTING_EPISODES)
        existing = transaction.read(POSTING_EPISODES).join(
            spans, POSTING_KEY, "left_semi"
        )
        merged = merge_spans(episodes(existing).unionByName(spans), retention)
        episodes_col = sort_array(
            collect_list(struct("first_seen", "last_seen"))
        ).alias("episodes")
        transaction.upsert(
            POSTING_EPISODES, merged.groupBy(*POSTING_KEY).agg(episodes_col)
        )

    return build_store_writer(payloads, store, "episodes", merge_batch, compute_spans)


def episodes(posting_episodes: DataFrame) -> DataFrame:
    """Explode the posting episodes table into one row per episode."""
    return posting_episodes.select(*POSTING_KEY, inline("episodes"))


def deduplicate_postings_stream(
    payloads: DataFrame,
    retention: timedelta = RETENTION,
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
) -> DataFrame:
    """Emit each posting immediately and drop its duplicates within `retention`, e.g. for alerting.

    Unlike `episode_stream`, state is bounded by a watermark, so responses that arrive more than
    `retention` late are dropped.
    """
    return (
        parse_postings_with_id(payloads, platforms)
        .select(*POSTING_KEY, *FETCH_ORDER, "title", "url")
        .withColumn("event_time", col("fetched_at").cast("timestamp"))
        .withWatermark("event_time", f"{int(retention.total_seconds())} seconds")
        .dropDuplicatesWithinWatermark(POSTING_KEY)
        .drop("event_time")
    )


def health_stream(
    payloads: DataFrame,
    store: Store,
    late_after: timedelta = timedelta(hours=1),
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
) -> DataStreamWriter:
    """Count fetches, postings, and failed, broken and late responses per platform and day.

    Fetch ids are kept in the streaming state, so duplicates are dropped across all batches.
    """
    outcome = col("outcome")
    fetches = parse_responses(payloads, platforms).select(
        "fetch_id",
        "platform",
        day_of("fetched_at").alias("fetch_date"),
        lit(1).alias("fetches"),
        (outcome == "failed").cast("int").alias("failed"),
        (outcome == "broken").cast("int").alias("broken"),
        (col("landed_at") > col("fetched_at") + lit(late_after))
        .cast("int")
        .alias("late"),
        col("posting_count").alias("postings"),
    )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*FETCH_HEALTH.key).agg(
            *(F.sum(c).alias(c) for c in _HEALTH_COUNT_COLUMNS)
        )

    def merge_batch(transaction: Transaction, counts: DataFrame) -> None:
        transaction.create(FETCH_HEALTH)
        transaction.replace(
            FETCH_HEALTH, sum_counts(transaction.read(FETCH_HEALTH).union(counts))
        )

    return build_store_writer(
        fetches.dropDuplicates(["fetch_id"]),
        store,
        "fetch-health",
        merge_batch,
        sum_counts,
    )
