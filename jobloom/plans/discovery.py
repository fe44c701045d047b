"""Discovery: upsert the companies found in saved search result pages."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, format_string, lit, when

from jobloom.functions.times import to_utc, time_literal, week_of
from jobloom.operators import search
from jobloom.operators.companies import build_company_upserts
from jobloom.operators.integrity import require_unique
from jobloom.operators.rows import row_count, skew_join
from jobloom.operators.search import MAX_COMPANIES_PER_SEARCH
from jobloom.plans.administration import get_max_id
from jobloom.schemas import COMPANIES, COMPANY_KEY, Table
from jobloom.session import run_concurrently
from jobloom.sources.company_lists import COMPANY_CSV
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Store, Transaction

# Reports from all runs. Rerunning with the same `run_time` overwrites that run's rows.
DISCOVERY_REPORT = Table(
    "discovery_report",
    {
        "run_time": "timestamp_ntz",
        "is_total": "boolean",
        "platform": "string",
        "search_role": "string",
        "companies_added": "bigint",
        "companies_updated": "bigint",
        "line": "string",
        "companies_in_store": "bigint",
        "notify": "boolean",
    },
    key=("run_time",),
)
# One text file per run that added companies, to be consumed by a mailer or chat bot.
DISCOVERY_NOTICES = Table("discovery_notices", {"value": "string"}, format="text")

# Format string for one line of the report.
REPORT_LINE_FORMAT = (
    "Platform: %s, Role: %s, Companies Added: %d, Companies Updated: %d"
)
_WEEKLY_PROGRESS_KEY = "weekly_discovery"


@dataclass(frozen=True)
class BoardSearchResult:
    """A run's `pages` with their extracted links, and the `boards` found within each search's budget."""

    pages: DataFrame
    boards: DataFrame


def _disable_broadcast(companies: DataFrame) -> DataFrame:
    """Hint a sort-merge join: a run joins companies repeatedly, and each broadcast would re-collect them."""
    return companies.hint("merge")


def find_boards(
    search_pages: DataFrame,
    companies: DataFrame,
    max_companies: int = MAX_COMPANIES_PER_SEARCH,
) -> BoardSearchResult:
    """Extract boards from the search pages in one pass, skipping unparseable pages and results."""
    pages = materialize(search.extract_page_links(search_pages), "linked-pages")
    pages_within_budget = search.flag_pages_within_budget(
        pages, _disable_broadcast(companies), max_companies
    ).filter("kept")
    return BoardSearchResult(
        pages,
        materialize(
            search.aggregate_boards_by_role(search.sightings(pages_within_budget)),
            "boards",
        ),
    )


def upsert_companies(
    transaction: Transaction, search_result: BoardSearchResult, max_id: int
) -> DataFrame:
    """Upsert the discovered boards and return all companies with an `outcome` (added, updated or kept)."""
    boards = search_result.boards.groupBy(*COMPANY_KEY).agg(
        F.max("seen_at").alias("seen_at")
    )
    upserts = build_company_upserts(
        boards, _disable_broadcast(transaction.read(COMPANIES)), max_id
    )
    outcome = when(col("id") > max_id, "added").otherwise("updated").alias("outcome")
    outcomes = transaction.upsert(COMPANIES, upserts).select("id", outcome)
    companies = transaction.read(COMPANIES)
    require_unique(companies, COMPANY_KEY)
    return companies.join(outcomes, "id", "left").fillna({"outcome": "kept"})


def save_report(
    transaction: Transaction,
    search_result: BoardSearchResult,
    existing_companies: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Write and return the run's report, and write a notification if any companies were added."""
    summary = search.summarize_searches(
        search_result.pages,
        search_result.boards,
        _disable_broadcast(existing_companies),
    )
    count_cols = ["companies_added", "companies_updated"]
    detail_rows = summary.withColumns(
        {
            "is_total": lit(False),
            "line": format_string(
                REPORT_LINE_FORMAT, *search.PLATFORM_ROLE_KEY, *count_cols
            ),
        }
    )
    companies_added = col("companies_added")
    totals = summary.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
    )
    total_row = totals.withColumns(
        {
            "is_total": lit(True),
            "platform": lit(""),
            "search_role": lit(""),
            "companies_in_store": row_count(existing_companies) + companies_added,
            "notify": companies_added > 0,
        }
    )
    report = detail_rows.unionByName(total_row, allowMissingColumns=True)
    timestamped_report = report.withColumn("run_time", time_literal(run_time))
    report = transaction.upsert(DISCOVERY_REPORT, timestamped_report).drop("run_time")
    _save_notice(transaction, report, run_time)
    return report


def _save_notice(
    transaction: Transaction, report: DataFrame, run_time: datetime
) -> None:
    total_row = report.filter("is_total AND notify")
    if total_row.isEmpty():
        return
    header_format = (
        f"Job board discovery of {to_utc(run_time):%Y-%m-%d}%n%n"
        "Companies added: %d%nCompanies updated: %d%nCompanies in the store: %d%n"
    )
    header = format_string(
        header_format, "companies_added", "companies_updated", "companies_in_store"
    )
    # Use a single partition to get one human-readable file, with a line per platform and role.
    sorted_report = report.repartition(1).sortWithinPartitions(
        desc("is_total"), *search.PLATFORM_ROLE_KEY
    )
    transaction.append(
        DISCOVERY_NOTICES, sorted_report.withColumn("value", coalesce("line", header))
    )


@dataclass(frozen=True)
class DiscoveryResult:
    """All companies after a run, with their `outcome`, and the run's saved report.

    `ids_above` is the highest company id in use before the run.
    """

    companies: DataFrame
    report: DataFrame
    ids_above: int


def discover(
    transaction: Transaction,
    search_pages: DataFrame,
    run_time: datetime,
    max_companies: int = MAX_COMPANIES_PER_SEARCH,
) -> DiscoveryResult:
    """Write all outputs of a discovery run within a transaction."""
    existing_companies = transaction.read(COMPANIES)
    max_id = get_max_id(transaction, COMPANIES)
    search_result = find_boards(search_pages, existing_companies, max_companies)
    companies, report = run_concurrently(
        transaction.spark,
        lambda: upsert_companies(transaction, search_result, max_id),
        lambda: save_report(transaction, search_result, existing_companies, run_time),
    )
    return DiscoveryResult(companies, report, max_id)


def run_discovery(
    store: Store,
    search_pages: DataFrame,
    run_time: datetime,
    max_companies: int = MAX_COMPANIES_PER_SEARCH,
) -> DiscoveryResult:
    """Upsert the discovered boards and commit them atomically with the report and notification.

    Known boards don't count toward a search's budget, so a later run can process more of its pages.
    """
    with store.transaction() as transaction:
        return discover(transaction, search_pages, run_time, max_companies)


def run_weekly_discovery(
    store: Store,
    search_pages: DataFrame,
    until: date,
    max_companies: int = MAX_COMPANIES_PER_SEARCH,
) -> DataFrame:
    """Run discovery for each unprocessed week and return the reports of all processed weeks.

    A search is assigned to the week of its first page. The week containing `until` and later weeks
    are deferred to a future call. Weeks run in order, each building on the previous one and
    committed in its own transaction with its Monday as the run time.
    """
    processed_weeks = store.snapshot().progress(_WEEKLY_PROGRESS_KEY) or []
    cutoff_week = until - timedelta(days=until.weekday())
    searches = search_pages.groupBy("search_id").agg(
        F.min(week_of("fetched_at")).alias("week")
    )
    week = col("week")
    searches = searches.filter(
        ~week.cast("string").isin(processed_weeks) & (week < lit(cutoff_week))
    )
    pages = materialize(skew_join(search_pages, searches, "search_id"), "weeks", "week")
    for (week_start,) in sorted(pages.select("week").distinct().collect()):
        with store.transaction() as transaction:
            week_pages = pages.filter(week == week_start).drop("week")
            discover(
                transaction,
                week_pages,
                datetime.combine(week_start, time()),
                max_companies,
            )
            processed_weeks = [*processed_weeks, week_start.isoformat()]
            transaction.record(_WEEKLY_PROGRESS_KEY, processed_weeks)
    reports = (
        store.read(DISCOVERY_REPORT)
        if processed_weeks
        else DISCOVERY_REPORT.empty(store.spark)
    )
    is_weekly_run = col("run_time").isin(
        [time_literal(datetime.fromisoformat(day)) for day in processed_weeks]
    )
    return (
        reports.filter(is_weekly_run)
        .selectExpr("date(run_time) AS week_start", "*")
        .drop("run_time")
    )


def export_companies(store: Store, search_pages: DataFrame) -> DataFrame:
    """Export all linked boards as a CSV company list and return it as read back from the store."""
    patterns = search_pages.select("platform", "url_pattern").distinct()
    boards = search.classify_links(search.extract_page_links(search_pages), patterns)
    with store.transaction() as transaction:
        return transaction.replace(COMPANY_CSV, boards)
