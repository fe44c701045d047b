"""Backfill queries that run a full input table through a streaming job and return the result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, size
from pyspark.sql.streaming import DataStreamWriter

from jobloom.operators.changes import UPDATABLE_COLUMNS
from jobloom.plans.analysis import JOB_KEYWORDS
from jobloom.plans.collection import JOB_COLUMNS_KEYS_FIRST, Collector
from jobloom.schemas import (
    COMPANIES,
    DESCRIPTIONS,
    JOB_CHANGES,
    JOBS,
    PAYLOADS,
    SEARCH_PAGES,
    Table,
)
from jobloom.sources.inputs import read_for_parsing
from jobloom.sources.landing import Landing
from jobloom.sources.scratch import new_scratch_path
from jobloom.sources.store import create_scratch_store
from jobloom.streaming import companies, jobs, postings
from jobloom.streaming.sink import backfill


def _backfill_from_input(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    job: Callable[[DataFrame], DataStreamWriter],
) -> None:
    landing = Landing(spark, table, new_scratch_path(spark, "landing"))
    backfill(read_for_parsing(spark, data_dir, table), landing, job)


def stream_collect_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs inserted by the collection stream."""
    store = create_scratch_store(spark, data_dir, COMPANIES, JOBS)
    config = Collector.from_inputs(spark, data_dir)
    _backfill_from_input(
        spark, data_dir, PAYLOADS, lambda df: postings.collect_stream(df, store, config)
    )
    inserted = store.read(JOBS).join(
        store.read(postings.STREAMED_JOBS), "id", "left_semi"
    )
    return inserted.select(*JOB_COLUMNS_KEYS_FIRST)


def stream_dedupe_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings into one row per episode; a gap of over seven days starts a new one."""
    store = create_scratch_store(spark, data_dir)
    _backfill_from_input(
        spark, data_dir, PAYLOADS, lambda df: postings.episode_stream(df, store)
    )
    return postings.episodes(store.read(postings.POSTING_EPISODES))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, broken and late responses per platform and day."""
    store = create_scratch_store(spark, data_dir)
    _backfill_from_input(
        spark, data_dir, PAYLOADS, lambda df: postings.health_stream(df, store)
    )
    return store.read(postings.FETCH_HEALTH)


def stream_upsert_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert companies from the discovery stream and return all companies with sighting counts."""
    store = create_scratch_store(spark, data_dir, COMPANIES)
    _backfill_from_input(
        spark, data_dir, SEARCH_PAGES, lambda df: companies.discovery_stream(df, store)
    )
    companies_with_sightings = companies.get_companies_with_sightings(store)
    return companies_with_sightings.select(
        "id", "name", "platform", "updated_at", "sightings", "is_new"
    )


def stream_score_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unscored jobs as their descriptions arrive and return the newly scored jobs."""
    store = create_scratch_store(spark, data_dir, JOBS)
    _backfill_from_input(
        spark, data_dir, DESCRIPTIONS, lambda df: jobs.scoring_stream(df, store)
    )
    scores = store.read(JOBS).selectExpr("id AS job_id", "score")
    summaries = store.read(JOB_KEYWORDS).select(
        "job_id",
        size("keywords").alias("keyword_count"),
        get("keywords.keyword", 0).alias("top_keyword"),
    )
    return summaries.join(scores, "job_id")


def stream_job_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs after streaming updates and deletes, including late and duplicate ones."""
    store = create_scratch_store(spark, data_dir, JOBS)
    _backfill_from_input(
        spark, data_dir, JOB_CHANGES, lambda df: jobs.change_stream(df, store)
    )
    flags = store.read(jobs.NET_CHANGES).selectExpr("job_id AS id", "updated")
    flagged = store.read(JOBS).join(flags, "id", "left").fillna({"updated": False})
    return flagged.select("id", *UPDATABLE_COLUMNS, "updated")
