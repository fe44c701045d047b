"""Keyword extraction and scoring for stored jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, least, lit, size

from jobloom.operators.keywords import KeywordSettings, extract_keywords
from jobloom.operators.rows import with_row_number_by_id
from jobloom.schemas import UNSCORED

DESCRIPTION_PATH_COLUMN = "description_path"
KEYWORDS_FOR_FULL_SCORE = 20
SCORING_BATCH_SIZE = 50


def filter_jobs_with_description_path(jobs: DataFrame) -> DataFrame:
    """Return the jobs with a non-empty description path."""
    return jobs.filter(col(DESCRIPTION_PATH_COLUMN) != "")


def filter_pending_jobs(jobs: DataFrame) -> DataFrame:
    """Return the unscored jobs with a non-empty description path."""
    return filter_jobs_with_description_path(jobs).filter(col("score") == UNSCORED)


def build_scoring_queue(
    jobs: DataFrame, descriptions: DataFrame, batch_size: int = SCORING_BATCH_SIZE
) -> DataFrame:
    """Batch pending jobs by id and join their descriptions; `readable` marks those found."""
    numbered = with_row_number_by_id(
        filter_pending_jobs(jobs).selectExpr("id AS job_id", DESCRIPTION_PATH_COLUMN),
        [],
        "job_id",
        "place",
    )
    description_lookup = descriptions.select(
        DESCRIPTION_PATH_COLUMN, "description", lit(True).alias("found")
    )
    return numbered.join(description_lookup, DESCRIPTION_PATH_COLUMN, "left").select(
        "job_id",
        DESCRIPTION_PATH_COLUMN,
        col("found").isNotNull().alias("readable"),
        "description",
        floor(col("place") / batch_size).alias("batch_no"),
    )


def with_keywords(
    jobs: DataFrame,
    descriptions: DataFrame,
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Return the jobs whose description exists, with its extracted `keywords`.

    Only descriptions referenced by a job are processed, each once even if several jobs share it.
    """
    return extract_keywords(
        descriptions,
        DESCRIPTION_PATH_COLUMN,
        "description",
        settings,
        wanted=filter_jobs_with_description_path(jobs),
    )


def keyword_score(
    keywords: Column | str, full_at: int = KEYWORDS_FOR_FULL_SCORE
) -> Column:
    """Return a score that scales linearly from 0 for no keywords to 1 for `full_at` or more."""
    return least(lit(1.0), size(keywords) / full_at)


def extract_job_keyword_sets(
    jobs: DataFrame,
    descriptions: DataFrame,
    settings: KeywordSettings = KeywordSettings(),
) -> DataFrame:
    """Return `job_id` and a `keywords` string array for each job with a description."""
    extracted = with_keywords(jobs, descriptions, settings)
    return extracted.selectExpr("id AS job_id", "keywords.keyword AS keywords")


def extract_resume_keyword_sets(
    resumes: DataFrame, settings: KeywordSettings = KeywordSettings()
) -> DataFrame:
    """Return `resume_id` and a `keywords` string array for each resume."""
    extracted = extract_keywords(resumes, "resume_id", "resume_text", settings)
    return extracted.selectExpr("resume_id", "keywords.keyword AS keywords")
