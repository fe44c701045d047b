"""Pay range extraction and compensation statistics for jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx

from jobloom.functions.pay import extract_pay_range, parse_pay_range
from jobloom.functions.text import clean_html, find_first_phrase
from jobloom.operators.rows import with_columns_no_pushdown
from jobloom.operators.scoring import (
    DESCRIPTION_PATH_COLUMN,
    filter_jobs_with_description_path,
)
from jobloom.platforms import ROLES
from jobloom.schemas import UNKNOWN_COMPENSATION

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def ranges_from_text(jobs: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Extract the first pay range from the description of each job with unknown compensation."""
    jobs_missing_pay = filter_jobs_with_description_path(jobs).filter(
        coalesce("compensation", lit(UNKNOWN_COMPENSATION)) == UNKNOWN_COMPENSATION
    )
    with_currency = descriptions.filter(col("description").rlike("[$€£]"))
    passages = with_columns_no_pushdown(
        with_currency, passage=extract_pay_range(clean_html("description"))
    )
    ranges = passages.filter("passage != ''").select(
        DESCRIPTION_PATH_COLUMN, *parse_pay_range(col("passage"))
    )
    return (
        jobs_missing_pay.selectExpr("id AS job_id", DESCRIPTION_PATH_COLUMN)
        .join(ranges, DESCRIPTION_PATH_COLUMN)
        .drop(DESCRIPTION_PATH_COLUMN)
    )


def compute_pay_quantiles(
    jobs: DataFrame, gazetteer: DataFrame, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Approximate the 10th, 50th and 90th pay percentile per role and country in bounded memory."""
    jobs_with_pay = jobs.filter(col("compensation") > 0).join(
        gazetteer, "location", "left"
    )
    role = coalesce(find_first_phrase("title", roles), lit("other")).alias(
        "matched_role"
    )
    country = coalesce("country_code", lit("unknown")).alias("country_code")
    quantiles = percentile_approx("compensation", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return jobs_with_pay.groupBy(role, country).agg(
        count("*").alias("job_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p10", "p50", "p90"))
        ),
    )
