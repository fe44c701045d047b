"""Queries that parse, validate, normalize and filter postings from saved job board responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.operators import canonical, filters, locations
from jobloom.operators.integrity import POSTING_MAX_LENGTHS, find_overlong_values
from jobloom.operators.payloads import (
    profile_fields,
    parse_postings_with_duplicates,
    parse_raw_postings,
    deduplicate_postings,
)
from jobloom.plans.quarantine import quarantine_postings, quarantine_responses
from jobloom.platforms import (
    ASHBY,
    GREENHOUSE,
    LEVER,
    RIPPLING,
    WORKABLE,
    Criteria,
    Platform,
)
from jobloom.platforms.hirequill import HIREQUILL
from jobloom.schemas import GAZETTEER, JOBS, PAYLOADS, POSTING_PAGES
from jobloom.sources.inputs import read_for_parsing, read_input
from jobloom.sources.landing import Landing
from jobloom.sources.scratch import new_scratch_path
from jobloom.sources.store import create_scratch_store

_ORIGIN = ["fetch_id", "posting_no", "platform", "company_code"]


def _read_postings_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_postings_with_duplicates(read_for_parsing(spark, data_dir, PAYLOADS))


def _normalize_postings(
    spark: SparkSession, data_dir: str, platform: Platform
) -> DataFrame:
    payloads = read_for_parsing(spark, data_dir, PAYLOADS)
    pages = (
        read_input(spark, data_dir, POSTING_PAGES)
        if platform.description_on_page
        else None
    )
    return canonical.parse_canonical_postings(payloads, pages, [platform]).drop(
        "platform", "fetched_at"
    )


def _select_postings(
    spark: SparkSession, data_dir: str, criteria: Criteria
) -> DataFrame:
    return canonical.select_postings(
        read_for_parsing(spark, data_dir, PAYLOADS),
        read_input(spark, data_dir, GAZETTEER),
        read_input(spark, data_dir, POSTING_PAGES),
        criteria,
    )


def payload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify responses as ok, empty, failed, broken or unsupported; quarantine broken ones."""
    payloads = read_for_parsing(spark, data_dir, PAYLOADS)
    return quarantine_responses(create_scratch_store(spark, data_dir), payloads)


def payload_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses to a landing zone and parse them into one row of raw fields per posting."""
    landing = Landing(spark, PAYLOADS, new_scratch_path(spark, "landing"))
    landing.deliver(read_for_parsing(spark, data_dir, PAYLOADS))
    return parse_raw_postings(landing.read()).select(
        *_ORIGIN,
        "fetched_at",
        "platform_job_id",
        "title",
        "url",
        "location",
        "employment",
        "description",
        "published",
        "country",
        "country_code",
    )


def posting_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine postings with a missing ID, title or URL, or an unparseable date."""
    payloads = read_for_parsing(spark, data_dir, PAYLOADS)
    return quarantine_postings(create_scratch_store(spark, data_dir), payloads).drop(
        "content"
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields of each platform's postings to detect API schema drift."""
    return profile_fields(read_for_parsing(spark, data_dir, PAYLOADS))


def normalize_ashby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid Ashby postings, including compensation only if the board displays it."""
    return _normalize_postings(spark, data_dir, ASHBY)


def normalize_greenhouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid Greenhouse postings to the canonical schema."""
    return _normalize_postings(spark, data_dir, GREENHOUSE)


def normalize_lever(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid Lever postings to the canonical schema."""
    return _normalize_postings(spark, data_dir, LEVER)


def normalize_workable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid Workable postings, using the first listed location of each."""
    return _normalize_postings(spark, data_dir, WORKABLE)


def normalize_rippling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid Rippling postings, taking descriptions from their saved web pages."""
    return _normalize_postings(spark, data_dir, RIPPLING)


def canonical_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid postings from all five platforms in the canonical schema."""
    payloads = read_for_parsing(spark, data_dir, PAYLOADS)
    return canonical.parse_canonical_postings(
        payloads, read_input(spark, data_dir, POSTING_PAGES)
    )


def added_platform_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matching postings from Hirequill, a platform added through configuration only."""
    selected = canonical.select_postings(
        read_input(spark, data_dir, PAYLOADS),
        read_input(spark, data_dir, GAZETTEER),
        platforms=[HIREQUILL],
    )
    return selected.drop("platform", "fetched_at")


def posting_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in valid postings that exceed the store's column length limits."""
    postings = canonical.parse_canonical_postings(
        read_for_parsing(spark, data_dir, PAYLOADS)
    )
    violations = find_overlong_values(
        postings, POSTING_MAX_LENGTHS, ["fetch_id", "posting_no", "platform"]
    )
    return violations.select(
        "fetch_id",
        "posting_no",
        "column_name",
        "platform",
        "value_length",
        "max_length",
    )


def filter_role_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings whose title contains a target role."""
    filtered = filters.add_matched_role(
        _read_postings_with_duplicates(spark, data_dir)
    ).filter(col("matched_role").isNotNull())
    return deduplicate_postings(filtered).select(*_ORIGIN, "title", "matched_role")


def filter_employment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that are full-time according to their platform's employment rule."""
    filtered = filters.judge_employment(
        _read_postings_with_duplicates(spark, data_dir)
    ).filter("employment_ok")
    return deduplicate_postings(filtered).select(*_ORIGIN, "title", "employment")


def filter_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings located in the US according to their platform's location rule."""
    gazetteer = read_input(spark, data_dir, GAZETTEER)
    filtered = filters.add_location_flag(
        _read_postings_with_duplicates(spark, data_dir), gazetteer
    ).filter("location_ok")
    return deduplicate_postings(filtered).select(
        *_ORIGIN, "title", "location", "country", "country_code"
    )


def recent_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid postings that were at most seven days old at fetch time."""
    filtered = filters.filter_published_within(
        _read_postings_with_duplicates(spark, data_dir), timedelta(days=7)
    )
    return deduplicate_postings(filtered).select(
        *_ORIGIN, "title", "fetched_at", "published_date"
    )


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings remaining after each filter and after validation, per board."""
    flagged = filters.add_filter_flags(
        _read_postings_with_duplicates(spark, data_dir),
        read_input(spark, data_dir, GAZETTEER),
    )
    return filters.compute_filter_funnel(deduplicate_postings(flagged))


def selected_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid postings for full-time engineering and data roles in the US."""
    return _select_postings(spark, data_dir, Criteria())


def requested_job_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select postings for Germany and a broader set of roles, labeled with the search criteria."""
    criteria = Criteria(country="DE", roles=("engineer", "scientist", "designer"))
    return canonical.apply_criteria_labels(
        _select_postings(spark, data_dir, criteria), criteria
    )


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each distinct location in the jobs table is in the US."""
    jobs = read_input(spark, data_dir, JOBS)
    gazetteer = read_input(spark, data_dir, GAZETTEER)
    return locations.resolve_locations(jobs, gazetteer, Criteria().country)


def fuzzy_role_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored titles that the role filter misses due to typos, hyphens or irregular spacing."""
    return filters.find_near_miss_titles(read_input(spark, data_dir, JOBS))
