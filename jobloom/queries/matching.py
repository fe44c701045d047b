"""Queries that match resumes to jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from jobloom.learning.semantic import find_semantic_matches
from jobloom.operators import matching
from jobloom.operators.scoring import (
    extract_job_keyword_sets,
    extract_resume_keyword_sets,
)
from jobloom.plans.alerts import run_alerts
from jobloom.plans.analysis import run_matching
from jobloom.plans.collection import Collector
from jobloom.queries import RUN_TIME
from jobloom.schemas import COMPANIES, DESCRIPTIONS, JOBS, PAYLOADS, RESUMES
from jobloom.sources.inputs import read_for_parsing, read_input
from jobloom.sources.store import create_scratch_store


def _inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, table) for table in (JOBS, DESCRIPTIONS, RESUMES)
    ]


def match_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 jobs for each resume, with their shared keywords."""
    store = create_scratch_store(spark, data_dir, JOBS, DESCRIPTIONS)
    return run_matching(store, read_input(spark, data_dir, RESUMES))


def new_job_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run collection and return alerts for new jobs that outscore a resume's 10th-best match."""
    alerts = run_alerts(
        create_scratch_store(spark, data_dir, COMPANIES, JOBS, DESCRIPTIONS),
        read_for_parsing(spark, data_dir, PAYLOADS),
        Collector.from_inputs(spark, data_dir),
        read_input(spark, data_dir, RESUMES),
        RUN_TIME,
    )
    return alerts.drop("run_time", "job_id")


def match_one_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every job against the most recently uploaded resume."""
    jobs, descriptions, resumes = _inputs(spark, data_dir)
    latest_resume = resumes.orderBy(desc("uploaded_at"), desc("resume_id")).limit(1)
    return matching.match_single_resume(
        extract_job_keyword_sets(jobs, descriptions),
        extract_resume_keyword_sets(latest_resume),
    )


def best_resume_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's best resume and how many resumes match at least 20% of its keywords."""
    return matching.find_best_resumes(
        matching.keyword_documents(*_inputs(spark, data_dir))
    )


def resume_keyword_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resume's five missing keywords that are most frequent in its top jobs."""
    documents = matching.keyword_documents(*_inputs(spark, data_dir))
    return matching.find_keyword_gaps(matching.find_top_jobs(documents))


def approx_resume_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 jobs for each resume, breaking ties arbitrarily."""
    documents = matching.keyword_documents(*_inputs(spark, data_dir))
    matches = matching.approx_top_jobs(documents)
    return matches.select("resume_id", "job_id", "shared", "match_score")


def semantic_resume_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resume's top 10 jobs by semantic similarity, regardless of keyword overlap."""
    return find_semantic_matches(
        read_input(spark, data_dir, JOBS),
        read_for_parsing(spark, data_dir, DESCRIPTIONS),
        read_input(spark, data_dir, RESUMES),
    )
