"""Queries that discover job boards from saved search result pages."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators import search
from jobloom.plans import editing
from jobloom.plans.discovery import (
    export_companies,
    run_discovery,
    run_weekly_discovery,
)
from jobloom.platforms import ROLES, STANDARD_PLATFORMS
from jobloom.queries import RUN_TIME
from jobloom.schemas import COMPANIES, PAYLOADS, SEARCH_PAGES
from jobloom.sources.inputs import read_for_parsing, read_input
from jobloom.sources.scratch import materialize
from jobloom.sources.store import create_scratch_store


def _read_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.extract_page_links(read_for_parsing(spark, data_dir, SEARCH_PAGES))


def search_result_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per search result, with its URL and job board slug."""
    links = search.explode_result_links(_read_page_links(spark, data_dir))
    return links.select(
        *search.PAGE_KEY, "result_no", "platform", "fetched_at", "href", "slug"
    )


def search_page_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the pages fetched before their search reached 100 new companies or 200 results."""
    pages = materialize(_read_page_links(spark, data_dir), "linked-pages")
    flagged_pages = search.flag_pages_within_budget(
        pages, read_input(spark, data_dir, COMPANIES)
    )
    return flagged_pages.select(
        *search.PAGE_KEY, "results", "seen_before", "new_before", "kept"
    )


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search counts and the latest search time per standard platform and target role."""
    platforms = [platform.name for platform in STANDARD_PLATFORMS]
    return search.compute_search_coverage(
        _read_page_links(spark, data_dir), platforms, ROLES
    )


def discover_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run discovery and return all companies, each marked as added, updated or kept."""
    store = create_scratch_store(spark, data_dir, COMPANIES)
    return run_discovery(
        store, read_for_parsing(spark, data_dir, SEARCH_PAGES), RUN_TIME
    ).companies


def discovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added and updated companies per platform and role, with totals and a notify flag."""
    store = create_scratch_store(spark, data_dir, COMPANIES)
    return run_discovery(
        store, read_for_parsing(spark, data_dir, SEARCH_PAGES), RUN_TIME
    ).report


def discover_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run discovery incrementally, one week at a time, and return the weekly reports."""
    store = create_scratch_store(spark, data_dir, COMPANIES)
    return run_weekly_discovery(
        store, read_for_parsing(spark, data_dir, SEARCH_PAGES), date.max
    )


def export_classified_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify links into platforms by URL prefix and export the job boards to CSV."""
    pages = read_for_parsing(spark, data_dir, SEARCH_PAGES)
    exported = export_companies(create_scratch_store(spark, data_dir), pages)
    return exported.toDF("company", "url", "platform")


def get_or_create_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company for each fetched board, inserting any that are missing from the store."""
    store = create_scratch_store(spark, data_dir, COMPANIES)
    companies = editing.get_or_create_companies(
        store, read_input(spark, data_dir, PAYLOADS)
    )
    return companies.select("id", "name", "platform", "updated_at", "created")
