"""Queries that initialize, modify, search and validate the store."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from jobloom.operators import applications, integrity, logs, lookup
from jobloom.operators.changes import UPDATABLE_COLUMNS
from jobloom.plans import administration, editing, loading
from jobloom.queries import RUN_TIME
from jobloom.schemas import (
    APPLICATIONS,
    COMPANIES,
    COMPANY_KEY,
    CORE_TABLES,
    DESCRIPTIONS,
    JOB_CHANGES,
    JOBS,
    OPERATION_LOGS,
    REQUIRED_TABLES,
)
from jobloom.sources.inputs import read_for_parsing, read_input
from jobloom.sources.store import create_scratch_store

RECENT_JOBS_PER_COMPANY = """
WITH recent AS (
    SELECT company_id,
           count(*) AS job_count,
           count_if(score = -1) AS unscored_count,
           avg(score) FILTER (WHERE score BETWEEN 0 AND 1) AS mean_score,
           max(published_date) AS latest_published
    FROM jobs
    WHERE published_date >= :since
    GROUP BY company_id
)
SELECT id AS company_id,
       name,
       coalesce(job_count, 0) AS job_count,
       coalesce(unscored_count, 0) AS unscored_count,
       mean_score,
       latest_published
FROM companies LEFT JOIN recent ON id = company_id
WHERE platform = :platform
"""


def initialize_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, load the inputs with nulls replaced by defaults, and return its jobs."""
    store = create_scratch_store(spark, data_dir)
    administration.create_tables(store)
    table_inputs = [
        (table, read_input(spark, data_dir, table)) for table in REQUIRED_TABLES
    ]
    loading.import_rows(store, table_inputs, RUN_TIME)
    return store.read(JOBS)


def constrained_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty store with constraints enforced and report whether each row was accepted."""
    table_inputs = [
        (table, read_input(spark, data_dir, table)) for table in REQUIRED_TABLES
    ]
    return loading.load_valid_rows(
        create_scratch_store(spark, data_dir), table_inputs, RUN_TIME
    )


def store_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's row count, columns and status (OK, Empty or Missing)."""
    return administration.build_health_report(
        create_scratch_store(spark, data_dir, *CORE_TABLES)
    )


def store_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the constraints and violation count for each column of the required tables."""
    profiles = (
        integrity.profile_columns(read_input(spark, data_dir, table), table)
        for table in REQUIRED_TABLES
    )
    return reduce(DataFrame.union, profiles)


def duplicate_job_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings stored more than once. Fails if there are duplicate company keys."""
    companies = read_input(spark, data_dir, COMPANIES)
    integrity.require_unique(companies, COMPANY_KEY)
    return integrity.find_duplicate_jobs(read_input(spark, data_dir, JOBS), companies)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dangling links between companies, jobs, applications and descriptions."""
    return integrity.find_orphans(
        *(read_input(spark, data_dir, table) for table in CORE_TABLES)
    )


def bulk_update_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all update requests and return the updatable columns of every job."""
    store = create_scratch_store(spark, data_dir, JOBS)
    result = editing.update_jobs(store, read_for_parsing(spark, data_dir, JOB_CHANGES))
    return result.jobs.select("id", *UPDATABLE_COLUMNS, "updated")


def bulk_delete_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all delete requests and return the remaining jobs."""
    store = create_scratch_store(spark, data_dir, JOBS)
    deletes = read_input(spark, data_dir, JOB_CHANGES).filter(
        col("change_kind") == "delete"
    )
    editing.delete(store, JOBS, deletes.select("job_id"))
    return store.read(JOBS)


def edit_jobs_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply change requests by job ID in timestamp order and return the job's state after each."""
    store = create_scratch_store(spark, data_dir, JOBS)
    return editing.edit_jobs(store, read_input(spark, data_dir, JOB_CHANGES))


def close_most_applied_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the job with the most applications and set its company's `updated_at`.

    Uses single-row get, update and delete operations by ID. If the job or its company does not
    exist, the corresponding steps are no-ops. Returns the companies with their job counts.
    """
    store = create_scratch_store(spark, data_dir, *REQUIRED_TABLES)
    application_counts = (
        store.read(APPLICATIONS).dropna(subset="job_id").groupBy("job_id").count()
    )
    for job_id, _ in application_counts.orderBy(desc("count"), "job_id").take(1):
        job = editing.get(store, JOBS, job_id)
        if job and job.company_id is not None:
            editing.update(store, COMPANIES, job.company_id, updated_at=RUN_TIME)
        editing.delete(store, JOBS, job_id)
    job_counts = store.read(JOBS).groupBy("company_id").count().toDF("id", "job_count")
    companies = (
        store.read(COMPANIES).join(job_counts, "id", "left").fillna({"job_count": 0})
    )
    return companies.select("id", "name", "platform", "updated_at", "job_count")


def compact_description_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact descriptions into a few large files by platform and return control totals."""
    descriptions = read_input(spark, data_dir, DESCRIPTIONS)
    compacted = administration.compact(
        create_scratch_store(spark, data_dir), DESCRIPTIONS, descriptions
    )
    return integrity.description_control_totals(compacted)


def find_jobs_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three named filters for jobs that need attention, flagging the first match of each."""
    named_filters = {
        "unscored_full_time": {"employment_type": "FT", "score": -1},
        "no_location": {"location": None, "compensation": -1},
        "no_company": {"company_id": None},
    }
    matches = lookup.apply_named_filters(
        read_input(spark, data_dir, JOBS), named_filters
    )
    return matches.select("filter_name", "id", "title", "url", "is_first")


def fetch_jobs_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all jobs with at least one application."""
    applied_job_ids = read_input(spark, data_dir, APPLICATIONS).select("job_id")
    return lookup.filter_by_ids(read_input(spark, data_dir, JOBS), applied_job_ids)


def company_jobs_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each Ashby company's jobs since July 2024 using SQL with named parameters."""
    store = create_scratch_store(spark, data_dir, COMPANIES, JOBS)
    parameters = {"platform": "Ashby", "since": datetime(2024, 7, 1)}
    return administration.run_sql(store, RECENT_JOBS_PER_COMPANY, parameters)


def jobs_with_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every job with its company's name and platform."""
    jobs = read_input(spark, data_dir, JOBS)
    companies = read_input(spark, data_dir, COMPANIES)
    joined = applications.join_jobs_with_companies(jobs, companies)
    return joined.select(*JOBS.columns, "company_name", "platform")


def application_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every application enriched with its job and company details."""
    tables = (
        read_input(spark, data_dir, table) for table in (APPLICATIONS, JOBS, COMPANIES)
    )
    return applications.enrich_applications(*tables)


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications that led to interviews and offers, per platform and month."""
    tables = (
        read_input(spark, data_dir, table) for table in (APPLICATIONS, JOBS, COMPANIES)
    )
    return applications.compute_application_funnel(*tables)


def recent_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 20 lines of each operation log."""
    return logs.tail_logs(read_input(spark, data_dir, OPERATION_LOGS))


def operation_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts, failures and durations for each store operation."""
    return logs.daily_operation_stats(read_input(spark, data_dir, OPERATION_LOGS))
