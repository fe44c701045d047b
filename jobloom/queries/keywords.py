"""Queries for each stage of keyword extraction from descriptions and resumes, and job scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from jobloom.functions.text import clean_html
from jobloom.operators import keywords, scoring
from jobloom.operators.scoring import DESCRIPTION_PATH_COLUMN
from jobloom.plans.analysis import run_scoring
from jobloom.queries import RUN_TIME
from jobloom.schemas import DESCRIPTIONS, JOBS, RESUMES
from jobloom.sources.inputs import read_for_parsing, read_input
from jobloom.sources.store import create_scratch_store


def _read_jobs_and_descriptions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, JOBS), read_input(spark, data_dir, DESCRIPTIONS)


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each description from HTML to plain text."""
    descriptions = read_for_parsing(spark, data_dir, DESCRIPTIONS)
    cleaned = descriptions.select(
        DESCRIPTION_PATH_COLUMN, clean_html("description").alias("clean_text")
    )
    return cleaned.withColumn("clean_chars", length("clean_text"))


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize descriptions into one row per sentence, with its tokens and terms."""
    descriptions = read_for_parsing(spark, data_dir, DESCRIPTIONS)
    return keywords.tokenize_sentences(
        descriptions, DESCRIPTION_PATH_COLUMN, "description"
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency, casing, position and context statistics per description and term."""
    return keywords.compute_term_statistics(
        read_input(spark, data_dir, DESCRIPTIONS),
        DESCRIPTION_PATH_COLUMN,
        "description",
    )


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's weight within its description; lower means more relevant."""
    return keywords.compute_term_weights(
        read_input(spark, data_dir, DESCRIPTIONS),
        DESCRIPTION_PATH_COLUMN,
        "description",
    )


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all n-grams of one to three terms that score at or below the threshold."""
    descriptions = read_input(spark, data_dir, DESCRIPTIONS)
    return keywords.extract_keyword_candidates(
        descriptions, DESCRIPTION_PATH_COLUMN, "description"
    )


def description_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's top 20 keywords as a ranked array."""
    job_keywords = scoring.with_keywords(*_read_jobs_and_descriptions(spark, data_dir))
    return job_keywords.selectExpr(
        "id AS job_id", "keywords", "size(keywords) AS keyword_count"
    )


def job_keyword_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each job's keywords into one row per keyword, for tools without array support."""
    return keywords.flatten_keywords(description_keywords(spark, data_dir), "job_id")


def resume_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resume's top 20 keywords, one row per keyword."""
    resumes = read_input(spark, data_dir, RESUMES)
    keyword_lists = keywords.extract_keywords(resumes, "resume_id", "resume_text")
    return keywords.flatten_keywords(keyword_lists, "resume_id")


def scoring_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unscored jobs with their descriptions, in batches of 50."""
    return scoring.build_scoring_queue(*_read_jobs_and_descriptions(spark, data_dir))


def extract_and_score_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pending jobs and return every job's score, flagging those scored in this run."""
    store = create_scratch_store(spark, data_dir, JOBS, DESCRIPTIONS)
    job_keywords = run_scoring(store, RUN_TIME).keywords
    keyword_counts = job_keywords.selectExpr(
        "job_id AS id", "size(keywords) AS keyword_count"
    )
    jobs = store.read(JOBS).join(keyword_counts, "id", "left")
    return jobs.selectExpr(
        "id", "score", "keyword_count IS NOT NULL AS scored", "keyword_count"
    )


def rescore_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview job scores with shorter n-grams, a stricter threshold and a lower keyword limit."""
    settings = keywords.KeywordSettings(max_terms=2, threshold=0.2, limit=15)
    return scoring.with_keywords(
        *_read_jobs_and_descriptions(spark, data_dir), settings
    ).select(
        col("id").alias("job_id"),
        col("keywords.keyword").alias("keywords"),
        col("score").alias("old_score"),
        scoring.keyword_score("keywords", full_at=12).alias("new_score"),
    )
