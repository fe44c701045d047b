"""Enrich applications with job and company data, and compute funnel metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lower,
    trim,
    try_divide,
)

from jobloom.functions.times import day_of, month_of


def normalized_status() -> Column:
    """Return the application status, trimmed and lowercased."""
    return lower(trim("status"))


def join_jobs_with_companies(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Add `company_name` and `platform` to each job; both are null if the company is unknown."""
    company_lookup = companies.selectExpr(
        "id AS company_id", "name AS company_name", "platform"
    )
    return jobs.join(company_lookup, "company_id", "left")


def enrich_applications(
    applications: DataFrame, jobs: DataFrame, companies: DataFrame
) -> DataFrame:
    """Add job details, company details and the days from publication to each application."""
    renamed = applications.withColumnRenamed("id", "application_id")
    with_job = renamed.join(jobs.withColumnRenamed("id", "job_id"), "job_id", "left")
    days_after_publication = datediff(day_of("applied_date"), day_of("published_date"))
    return join_jobs_with_companies(with_job, companies).select(
        "application_id",
        "job_id",
        "status",
        "applied_date",
        "title",
        "url",
        "score",
        "company_name",
        "platform",
        days_after_publication.alias("days_after_publication"),
    )


def compute_application_funnel(
    applications: DataFrame, jobs: DataFrame, companies: DataFrame
) -> DataFrame:
    """Count applications, interviews, offers and rejections per platform and month.

    Applications are pre-aggregated per job and month, so a very popular job does not skew the join.
    """
    status_by_metric = {
        "interviews": "interview",
        "offers": "offer",
        "rejections": "rejected",
    }
    per_job = (
        applications.filter(col("applied_date").isNotNull())
        .groupBy(
            col("job_id").alias("id"), month_of("applied_date").alias("month_start")
        )
        .agg(
            count("*").alias("applications"),
            *(
                count_if(normalized_status() == status).alias(name)
                for name, status in status_by_metric.items()
            ),
        )
    )
    with_platform = join_jobs_with_companies(
        per_job.join(jobs, "id", "left"), companies
    )
    totals = (
        with_platform.fillna({"platform": "unknown"})
        .groupBy("platform", "month_start")
        .agg(
            F.sum("applications").alias("applications"),
            count("id").alias("jobs_applied"),
            *(F.sum(name).alias(name) for name in status_by_metric),
        )
    )
    positive_responses = col("interviews") + col("offers")
    total_responses = positive_responses + col("rejections")
    return totals.withColumn(
        "response_rate", try_divide(positive_responses, total_responses)
    )
