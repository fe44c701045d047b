"""Predictions about jobs and applications.

Each model trains on the labelled rows before a `cutoff` time and predicts all other rows, so the
result is a held-out test set that also includes every unlabelled row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    datediff,
    exp,
    greatest,
    least,
    lit,
    ln,
    transform,
    when,
)

from jobloom.functions.text import clean_html, contains_any, lower_words
from jobloom.functions.times import day_of, time_literal
from jobloom.learning.models import ModelSettings, classify, regress, with_bigrams
from jobloom.operators.applications import normalized_status
from jobloom.operators.scoring import (
    DESCRIPTION_PATH_COLUMN,
    filter_jobs_with_description_path,
)
from jobloom.platforms import ROLES
from jobloom.schemas import FULL_TIME, UNKNOWN_EMPLOYMENT

# Annual pay outside this range is treated as a typo or unit error.
MIN_PAY, MAX_PAY = 10_000, 1_000_000
# Thresholds in days from publication to application. Each one reached adds a token, which lets a
# linear model fit a nonlinear effect.
_DELAY_BUCKET_BOUNDS = (0, 2, 4, 7, 10, 14, 20, 28, 40)


def _split_train_test(df: DataFrame, time_col: str, cutoff: datetime) -> DataFrame:
    is_before_cutoff = (col(time_col) < time_literal(cutoff)).eqNullSafe(True)
    return df.withColumn("is_training", is_before_cutoff & col("label").isNotNull())


def _tokenize(text_col: str) -> Column:
    return lower_words(coalesce(text_col, lit("")))


def _categorical_feature(name: str, value: Column | str) -> Column:
    return array(concat_ws("=", lit(f"#{name}"), value))


def _classify_descriptions(
    jobs: DataFrame,
    descriptions: DataFrame,
    label: Column,
    cutoff: datetime,
    settings: ModelSettings,
) -> DataFrame:
    labels_df = filter_jobs_with_description_path(jobs).select(
        col("id").alias("job_id"),
        DESCRIPTION_PATH_COLUMN,
        "published_date",
        label.alias("label"),
    )
    words = array_distinct(lower_words(clean_html("description")))
    tokens_df = descriptions.select(DESCRIPTION_PATH_COLUMN, words.alias("tokens"))
    examples = _split_train_test(
        tokens_df.join(labels_df, DESCRIPTION_PATH_COLUMN).drop(
            DESCRIPTION_PATH_COLUMN
        ),
        "published_date",
        cutoff,
    )
    return classify(examples, settings).select("job_id", "label", "probability")


def predict_role(
    jobs: DataFrame,
    descriptions: DataFrame,
    cutoff: datetime,
    roles: Sequence[str] = ROLES,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Predict from the description alone whether a job's title contains one of the roles."""
    label = contains_any("title", roles)
    scored_df = _classify_descriptions(jobs, descriptions, label, cutoff, settings)
    return scored_df.withColumn("predicted", col("probability") >= 0.5)


def predict_full_time(
    jobs: DataFrame,
    descriptions: DataFrame,
    cutoff: datetime,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Predict from the description alone whether a job is full-time."""
    employment_type = col("employment_type")
    label = when(
        ~employment_type.isin(UNKNOWN_EMPLOYMENT, ""), employment_type == FULL_TIME
    )
    return _classify_descriptions(jobs, descriptions, label, cutoff, settings)


def predict_pay(
    jobs: DataFrame,
    gazetteer: DataFrame,
    cutoff: datetime,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Predict annual pay from the title, employment type and location.

    Seniority, role and country have multiplicative effects on pay, so the model fits log pay.
    """
    known_pay = when(col("compensation").between(MIN_PAY, MAX_PAY), col("compensation"))
    location_words = transform(
        _tokenize("location"), lambda word: concat(lit("@"), word)
    )
    country_feature = _categorical_feature("country", "country_code")
    location_tokens = when(col("country_code").isNull(), location_words).otherwise(
        country_feature
    )
    tokens = concat(
        with_bigrams("title_words"),
        _categorical_feature("employment", "employment_type"),
        location_tokens,
    )
    examples = (
        jobs.join(gazetteer, "location", "left")
        .withColumn("title_words", lower_words("title"))
        .select(
            col("id").alias("job_id"),
            "published_date",
            known_pay.alias("known_pay"),
            ln(known_pay).alias("label"),
            tokens.alias("tokens"),
        )
    )
    default_log_pay = math.log(MIN_PAY * MAX_PAY) / 2
    scored_df = regress(
        _split_train_test(examples, "published_date", cutoff), default_log_pay, settings
    )
    clamped_pay = least(greatest(exp("prediction"), lit(MIN_PAY)), lit(MAX_PAY))
    return scored_df.select("job_id", "known_pay", clamped_pay.alias("predicted_pay"))


def predict_response(
    applications: DataFrame,
    jobs: DataFrame,
    cutoff: datetime,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Predict whether a decided application reached an interview, from its notes and timing."""
    decided_df = applications.filter(
        normalized_status().isin("interview", "offer", "rejected")
    )
    delay_days = datediff(day_of("applied_date"), day_of("published_date"))
    delay_tokens = array(
        when(delay_days.isNull() | (delay_days < 0), "#wait=unknown"),
        *(when(delay_days >= days, f"#wait>={days}") for days in _DELAY_BUCKET_BOUNDS),
    )
    tokens = concat(_tokenize("notes"), array_compact(delay_tokens))
    examples = decided_df.join(
        jobs.selectExpr("id AS job_id", "published_date"), "job_id"
    ).select(
        col("id").alias("application_id"),
        "applied_date",
        (normalized_status() != "rejected").alias("label"),
        tokens.alias("tokens"),
    )
    scored_df = classify(_split_train_test(examples, "applied_date", cutoff), settings)
    return scored_df.select("application_id", "label", "probability")
