"""ML queries. Supervised models train on data before December 2024 and predict on the rest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobloom.learning import predictions
from jobloom.learning.families import cluster_job_families
from jobloom.schemas import APPLICATIONS, DESCRIPTIONS, GAZETTEER, JOBS
from jobloom.sources.inputs import read_for_parsing, read_input
from jobloom.sources.store import create_scratch_store

TRAINING_CUTOFF = datetime(2024, 12, 1)


def learn_role_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the target-role probability of each post-cutoff job from its description."""
    descriptions = read_for_parsing(spark, data_dir, DESCRIPTIONS)
    return predictions.predict_role(
        read_input(spark, data_dir, JOBS), descriptions, TRAINING_CUTOFF
    )


def learn_employment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the full-time probability of post-cutoff or unlabelled jobs from descriptions."""
    descriptions = read_for_parsing(spark, data_dir, DESCRIPTIONS)
    return predictions.predict_full_time(
        read_input(spark, data_dir, JOBS), descriptions, TRAINING_CUTOFF
    )


def learn_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict annual pay for post-cutoff jobs and jobs with no listed compensation."""
    jobs = read_input(spark, data_dir, JOBS)
    gazetteer = read_input(spark, data_dir, GAZETTEER)
    return predictions.predict_pay(jobs, gazetteer, TRAINING_CUTOFF)


def learn_application_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each post-cutoff application leads to an interview."""
    applications = read_input(spark, data_dir, APPLICATIONS)
    return predictions.predict_response(
        applications, read_input(spark, data_dir, JOBS), TRAINING_CUTOFF
    )


def cluster_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster descriptions into 12 job families to find roles that the title filter misses."""
    descriptions = read_for_parsing(spark, data_dir, DESCRIPTIONS)
    return cluster_job_families(create_scratch_store(spark, data_dir), descriptions)
