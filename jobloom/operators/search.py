"""Discover job boards from saved search result pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    left,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    replace,
    shiftright,
    size,
    struct,
)

from jobloom.functions.links import extract_board_slug, result_hrefs
from jobloom.operators.rows import with_sequence_windows
from jobloom.schemas import COMPANY_KEY

PAGE_KEY = ["search_id", "page_no"]
PLATFORM_ROLE_KEY = ["platform", "search_role"]
MAX_COMPANIES_PER_SEARCH = 100
RESULTS_PER_TARGET_COMPANY = 2


def extract_page_links(search_pages: DataFrame) -> DataFrame:
    """Replace each page's HTML with the `hrefs` of its results and deduplicate the pages.

    On a stream, the pages seen so far are kept as deduplication state.
    """
    return (
        search_pages.withColumn("hrefs", result_hrefs("html"))
        .drop("html")
        .dropDuplicates(PAGE_KEY)
    )


def explode_result_links(pages: DataFrame) -> DataFrame:
    """Explode `hrefs` into one row per result, with `result_no`, `href` and the board's `slug`."""
    links = pages.select("*", posexplode("hrefs").alias("result_no", "href")).drop(
        "hrefs"
    )
    return links.withColumn("slug", extract_board_slug(col("href"), col("url_pattern")))


def sightings(pages: DataFrame) -> DataFrame:
    """Return the results that link to a job board, with its slug as the company's `name`."""
    return (
        explode_result_links(pages)
        .filter(col("slug").isNotNull())
        .withColumnRenamed("slug", "name")
    )


def flag_pages_within_budget(
    pages: DataFrame,
    companies: DataFrame,
    max_companies: int = MAX_COMPANIES_PER_SEARCH,
) -> DataFrame:
    """Add a `kept` flag for pages within the search budget, and the running counts it is based on.

    A search continues until it has found `max_companies` new boards or seen twice as many
    results. The page that crosses a limit is kept in full.
    """
    new_board_counts = (
        sightings(pages)
        .groupBy("search_id", *COMPANY_KEY)
        .agg(F.min("page_no").alias("page_no"))
        .join(companies, COMPANY_KEY, "left_anti")
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("newcomers"))
    )
    page_counts = pages.join(new_board_counts, PAGE_KEY, "left").withColumn(
        "results", size("hrefs").cast("bigint")
    )
    running_totals = with_sequence_windows(
        page_counts,
        keys=["search_id"],
        order=["page_no"],
        blocks=[shiftright("page_no", 12)],
        sum_before={"seen_before": col("results"), "new_before": col("newcomers")},
    )
    max_results = max_companies * RESULTS_PER_TARGET_COMPANY
    is_within_budget = (col("new_before") < max_companies) & (
        col("seen_before") < max_results
    )
    return running_totals.withColumn("kept", is_within_budget).drop("newcomers")


def aggregate_boards_by_role(board_links: DataFrame) -> DataFrame:
    """Aggregate `sightings` per board and search role: count, first occurrence and latest time."""
    return board_links.groupBy(*COMPANY_KEY, "search_role").agg(
        count("*").alias("sightings"),
        F.min(struct("fetched_at", *PAGE_KEY, "result_no")).alias("first_sighting"),
        F.max("fetched_at").alias("seen_at"),
    )


def summarize_searches(
    pages: DataFrame, boards: DataFrame, companies: DataFrame
) -> DataFrame:
    """Count the board links that did and didn't add a company, per searched platform and role.

    `boards` comes from `aggregate_boards_by_role`. A new board is attributed to the role whose
    search found it first.
    """
    new_companies = (
        boards.join(companies, COMPANY_KEY, "left_anti")
        .groupBy(*COMPANY_KEY)
        .agg(min_by("search_role", "first_sighting").alias("search_role"))
    )
    partial_counts = (
        pages.selectExpr(*PLATFORM_ROLE_KEY, "0L AS sightings", "0L AS added")
        .union(boards.selectExpr(*PLATFORM_ROLE_KEY, "sightings", "0L"))
        .union(new_companies.selectExpr(*PLATFORM_ROLE_KEY, "0L", "1L"))
    )
    return partial_counts.groupBy(*PLATFORM_ROLE_KEY).agg(
        F.sum("added").alias("companies_added"),
        F.sum(col("sightings") - col("added")).alias("companies_updated"),
    )


def classify_links(pages: DataFrame, patterns: DataFrame) -> DataFrame:
    """Match links to platforms by URL prefix, returning one (company, url, platform) per board.

    `patterns` has `platform` and `url_pattern`. Each link is truncated to every distinct pattern
    length, which turns the prefix match into an equi-join.
    """
    pattern_lengths = patterns.agg(collect_set(length("url_pattern"))).scalar()
    prefixes = (
        pages.select(explode("hrefs").alias("href"))
        .withColumn("lengths", pattern_lengths)
        .select("href", explode_outer("lengths").alias("length"))
        .select("href", left("href", "length").alias("url_pattern"))
    )
    return (
        prefixes.join(patterns, "url_pattern")
        .withColumn("company", extract_board_slug(col("href"), col("url_pattern")))
        .filter(col("company").isNotNull())
        .groupBy("company", "platform")
        .agg(F.min("href").alias("url"))
        .select("company", "url", "platform")
    )


def compute_search_coverage(
    pages: DataFrame, platforms: Sequence[str], roles: Sequence[str]
) -> DataFrame:
    """Compare the planned searches, one per platform and role, with those actually run.

    Roles are compared case-insensitively. A planned search without pages has counts of 0, and its
    `task_name` can be used to name the missing crawl.
    """
    planned_searches = (
        pages.sparkSession.range(0, 1, 1, 1)
        .select(explode(lit(list(platforms))).alias("platform"))
        .withColumn("search_role", explode(lit([role.lower() for role in roles])))
        .withColumn("planned", lit(True))
    )
    actual_searches = pages.groupBy(
        "platform", lower("search_role").alias("search_role")
    ).agg(
        count_distinct("search_id").alias("searches"),
        count("*").alias("pages"),
        F.sum(size("hrefs")).alias("results"),
        F.max("fetched_at").alias("last_searched"),
    )
    defaults = {"planned": False, "searches": 0, "pages": 0, "results": 0}
    task_name = replace(
        concat_ws(" ", lit("search"), *PLATFORM_ROLE_KEY), lit(" "), lit("_")
    )
    return (
        planned_searches.join(actual_searches, PLATFORM_ROLE_KEY, "full")
        .fillna(defaults)
        .withColumn("task_name", task_name)
    )
