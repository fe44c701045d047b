"""Alerts: find newly collected jobs that outscore a resume's saved matches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, inline, sort_array, struct

from jobloom.functions.times import time_literal
from jobloom.operators.keywords import KeywordSettings
from jobloom.operators.matching import (
    MATCHES_PER_RESUME,
    find_top_jobs,
    union_keyword_sets,
    find_jobs_above_threshold,
)
from jobloom.operators.rows import skew_join, top_per_group
from jobloom.plans.analysis import (
    DESCRIPTION_KEYWORDS,
    get_cached_keyword_sets,
    with_cached_keywords,
)
from jobloom.plans.collection import Collector, collect
from jobloom.schemas import DESCRIPTIONS, Table
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Store, Transaction

# Top jobs per resume, with the digest of the resume text they were computed from.
RESUME_MATCHES = Table(
    "resume_matches",
    {
        "resume_id": "bigint",
        "digest": "binary",
        "matches": "array<struct<match_rank:int,job_id:bigint,match_score:double>>",
    },
    key=("resume_id",),
)
# Alerts to be consumed by a downstream mailer.
JOB_ALERTS = Table(
    "job_alerts",
    {
        "run_time": "timestamp_ntz",
        "resume_id": "bigint",
        "job_id": "bigint",
        "company_id": "bigint",
        "platform_job_id": "string",
        "title": "string",
        "url": "string",
        "shared": "int",
        "match_score": "double",
        "score_to_beat": "double",
    },
)
_MATCHES_STATE_KEY = "resume_matches"
_PAIR_COLUMNS = ["resume_id", "job_id", "match_score"]


def run_alerts(
    store: Store,
    payloads: DataFrame,
    config: Collector,
    resumes: DataFrame,
    run_time: datetime,
    limit: int = MATCHES_PER_RESUME,
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Run collection and return an alert for each new job that outscores a resume's lowest saved match.

    A resume with fewer than `limit` matches gets an alert for every new job that shares a keyword.
    Jobs, keywords, matches and alerts are committed atomically, so no alert is lost or duplicated.
    """
    with store.transaction() as transaction:
        transaction.create(DESCRIPTIONS)
        job_keywords, resume_keywords = get_cached_keyword_sets(
            transaction, resumes, settings
        )
        resume_keywords = materialize(resume_keywords, "resume-keywords")
        matches = _refresh_matches(transaction, job_keywords, resume_keywords, limit)
        matches = materialize(matches, "matches")
        cutoff_matches = matches.filter(col("match_rank") == limit)
        thresholds = resume_keywords.join(
            cutoff_matches, "resume_id", "left"
        ).selectExpr("resume_id", "coalesce(match_score, 0D) AS score_to_beat")

        collection_result = collect(transaction, payloads, config)
        new_jobs = collection_result.jobs.withColumnRenamed("id", "job_id")
        job_ids = new_jobs.select("job_id")
        descriptions = new_jobs.select("job_id", "description")
        new_job_keywords = with_cached_keywords(
            transaction,
            DESCRIPTION_KEYWORDS,
            job_ids,
            descriptions,
            settings,
            with_scores=False,
        )
        new_matches = find_jobs_above_threshold(
            union_keyword_sets(new_job_keywords, resume_keywords), thresholds
        )
        new_matches = new_matches.withColumn("run_time", time_literal(run_time))
        alerts = transaction.append(
            JOB_ALERTS, skew_join(new_matches, new_jobs, "job_id")
        )

        # New jobs have higher ids and lose ties, so only alerted jobs can enter the top matches.
        _save_matches(
            transaction, _merge_top_matches(matches, alerts, limit), resume_keywords
        )
        transaction.record(
            _MATCHES_STATE_KEY, {"limit": limit, "last_job": collection_result.last_id}
        )
    return alerts


def _merge_top_matches(
    existing_pairs: DataFrame, new_pairs: DataFrame, limit: int
) -> DataFrame:
    all_pairs = existing_pairs.select(*_PAIR_COLUMNS).union(
        new_pairs.select(*_PAIR_COLUMNS)
    )
    order_by = [desc("match_score"), "job_id"]
    return top_per_group(all_pairs, ["resume_id"], order_by, limit, "match_rank")


def _refresh_matches(
    transaction: Transaction,
    job_keywords: DataFrame,
    resume_keywords: DataFrame,
    limit: int,
) -> DataFrame:
    """Incrementally compute each resume's top stored jobs, reusing saved matches that are still valid.

    Resumes that are new, have changed, or matched a job that is no longer available are compared
    with all jobs. The rest are compared only with jobs added since the matches were saved, so an
    existing job whose description was replaced is not rescored for them.
    """
    state = transaction.progress(_MATCHES_STATE_KEY)
    if not state or state["limit"] != limit:
        return find_top_jobs(
            union_keyword_sets(job_keywords, resume_keywords), limit
        ).select(*_PAIR_COLUMNS, "match_rank")
    saved_matches = transaction.read(RESUME_MATCHES)
    saved_pairs = saved_matches.select("resume_id", inline("matches"))
    orphaned_pairs = skew_join(
        saved_pairs, job_keywords.select("job_id"), "job_id", "left_anti"
    )
    valid_matches = saved_matches.join(orphaned_pairs, "resume_id", "left_anti")
    join_keys = ["resume_id", "digest"]
    unchanged_resumes, stale_resumes = (
        resume_keywords.join(valid_matches, join_keys, how) for how in ("semi", "anti")
    )
    new_jobs = job_keywords.filter(col("job_id") > state["last_job"])
    new_pairs = find_top_jobs(
        union_keyword_sets(job_keywords, stale_resumes), limit
    ).unionByName(find_top_jobs(union_keyword_sets(new_jobs, unchanged_resumes), limit))
    return _merge_top_matches(
        saved_pairs.join(unchanged_resumes, "resume_id", "left_semi"), new_pairs, limit
    )


def _save_matches(
    transaction: Transaction, matches: DataFrame, resume_keywords: DataFrame
) -> None:
    ranked_matches = sort_array(
        collect_list(struct("match_rank", "job_id", "match_score"))
    )
    matches_by_resume = matches.groupBy("resume_id").agg(
        ranked_matches.alias("matches")
    )
    transaction.replace(
        RESUME_MATCHES, resume_keywords.join(matches_by_resume, "resume_id", "left")
    )
