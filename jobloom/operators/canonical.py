"""Normalize raw postings to the canonical schema and build rows for the jobs table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from jobloom.functions.pay import stated_pay
from jobloom.functions.text import clean_html
from jobloom.operators.filters import add_filter_flags
from jobloom.operators.payloads import (
    BOARD_KEY,
    FETCH_ORDER,
    parse_postings_with_duplicates,
    deduplicate_postings,
)
from jobloom.operators.rows import first_per_group, skew_join
from jobloom.platforms import STANDARD_PLATFORMS, Criteria, Platform
from jobloom.platforms.spec import RAW_FIELDS, is_platform_in, dispatch_by_platform
from jobloom.schemas import FULL_TIME, JOB_KEY, POSTINGS, UNKNOWN_COMPENSATION, UNSCORED
from jobloom.sources.board_folders import description_path
from jobloom.sources.scratch import materialize


def get_latest_page_texts(pages: DataFrame) -> DataFrame:
    """Return the plain text of the latest page with non-null HTML for each URL, as `page_text`."""
    pages_with_html = pages.filter(col("html").isNotNull())
    latest_html = max_by("html", "fetched_at")
    return pages_with_html.groupBy("url").agg(
        clean_html(latest_html).alias("page_text")
    )


def to_canonical(
    valid_postings: DataFrame,
    pages: DataFrame | None = None,
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Map valid raw postings to the canonical columns, followed by `extra_columns`.

    `pages` supplies descriptions for platforms whose responses omit them. Only postings from those
    platforms are joined, and only their pages are shuffled and cleaned; without a page, the
    description defaults to ''. When pages are joined, `valid_postings` is scanned three times.
    """
    page_platforms = [
        platform for platform in platforms if platform.description_on_page
    ]
    if page_platforms and pages is not None:
        to_enrich = valid_postings.filter(is_platform_in(page_platforms))
        matched_pages = skew_join(
            pages, to_enrich.select("url").distinct(), "url", "left_semi"
        )
        joined = skew_join(
            to_enrich, get_latest_page_texts(matched_pages), "url", "left"
        )
        enriched = joined.withColumn(
            "description", coalesce("page_text", "description")
        )
        valid_postings = valid_postings.filter(
            ~is_platform_in(page_platforms)
        ).unionByName(enriched.drop("page_text"))

    employment = col("employment")
    non_full_time_type = dispatch_by_platform(
        [platform for platform in platforms if platform.full_time_word],
        lambda platform: when(employment != platform.full_time_word, employment),
    )
    public_pay_platforms = [
        platform for platform in platforms if "pay_is_public" not in platform.fields
    ]
    public_pay = when(
        col("pay_is_public") | is_platform_in(public_pay_platforms), col("pay")
    )
    return valid_postings.withColumns(
        {
            "platform_job_id": coalesce("platform_job_id", lit("")),
            "location": coalesce("location", lit("")),
            "description": coalesce("description", lit("")),
            "employment_type": coalesce(non_full_time_type, lit(FULL_TIME)),
            "compensation": coalesce(public_pay, lit(str(UNKNOWN_COMPENSATION))),
        }
    ).select(*POSTINGS.columns, *extra_columns)


def parse_canonical_postings(
    payloads: DataFrame,
    pages: DataFrame | None = None,
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
) -> DataFrame:
    """Parse all valid postings from the payloads into the canonical schema, without filtering."""
    valid_postings = parse_postings_with_duplicates(payloads, platforms).filter(
        col("reason").isNull()
    )
    return _to_canonical_deduplicated(valid_postings, pages, platforms)


def _to_canonical_deduplicated(
    valid_postings: DataFrame, pages: DataFrame | None, platforms: Sequence[Platform]
) -> DataFrame:
    """Deduplicate postings and apply `to_canonical`, without parsing any payload twice."""
    source_columns = ["platform", "company_code", *FETCH_ORDER]
    valid_postings = deduplicate_postings(
        valid_postings.select(*source_columns, *RAW_FIELDS, "published_date")
    )
    if pages is not None and any(
        platform.description_on_page for platform in platforms
    ):
        valid_postings = materialize(valid_postings, "valid-postings")
    return to_canonical(valid_postings, pages, platforms)


def select_postings(
    payloads: DataFrame,
    gazetteer: DataFrame,
    pages: DataFrame | None = None,
    criteria: Criteria = Criteria(),
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
) -> DataFrame:
    """Return the valid postings that match the criteria, in the canonical schema."""
    flagged = add_filter_flags(
        parse_postings_with_duplicates(payloads, platforms),
        gazetteer,
        criteria,
        platforms,
    )
    return _to_canonical_deduplicated(flagged.filter("selected"), pages, platforms)


def apply_criteria_labels(postings: DataFrame, criteria: Criteria) -> DataFrame:
    """Overwrite `employment_type` and `location` with the criteria's job type and country."""
    return postings.withColumns(
        {"employment_type": lit(criteria.job_type), "location": lit(criteria.country)}
    )


def join_known_companies(postings: DataFrame, companies: DataFrame) -> DataFrame:
    """Keep the postings whose board is in `companies` and add their `company_id`."""
    boards = companies.selectExpr(
        "id AS company_id", "name AS company_code", "platform"
    )
    return skew_join(postings, boards, BOARD_KEY)


def build_jobs_from_earliest_postings(postings: DataFrame) -> DataFrame:
    """Build a job row, without `id`, from the earliest posting per (company_id, platform_job_id)."""
    return first_per_group(postings, JOB_KEY, FETCH_ORDER).withColumns(
        {
            "published_date": coalesce("published_date", "fetched_at"),
            "compensation": stated_pay(col("compensation")),
            "description_path": description_path(),
            "score": lit(UNSCORED),
        }
    )
