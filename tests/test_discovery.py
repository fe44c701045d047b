"""Tests for company discovery on synthetic search pages."""

import pyarrow as pa
import pytest

from jobloom.operators import search
from jobloom.operators.integrity import DuplicateKeyError
from jobloom.plans import discovery, editing
from jobloom.queries import discovery_sql
from jobloom.queries.discovery import discover_and_report
from jobloom.schemas import COMPANIES, PAYLOADS, SEARCH_PAGES
from tests.comparing import assert_same_rows, create_duckdb_connection
from tests.samples import (
    make_company,
    day,
    make_fetch,
    make_search_result_html,
    collect_sorted_rows,
    make_search_page,
)


def test_page_that_reaches_a_limit_is_the_last_one_kept(frame):
    pages = frame(
        SEARCH_PAGES,
        make_search_page(1, 9000, "late"),
        make_search_page(1, 1, "a", "a"),
        make_search_page(1, 1, "a", "a"),
        make_search_page(1, 2, "b"),
        make_search_page(2, 1, html=None),
        make_search_page(2, 2, "known", "known", "known", ""),
        make_search_page(2, 3, "c"),
    )
    companies = frame(COMPANIES, make_company(1, "known", "Lever"))
    flagged_pages = search.flag_pages_within_budget(
        search.extract_page_links(pages), companies, max_companies=2
    )
    assert collect_sorted_rows(
        flagged_pages,
        "search_id",
        "page_no",
        "results",
        "seen_before",
        "new_before",
        "kept",
    ) == [
        (1, 1, 2, 0, 0, True),
        (1, 2, 1, 2, 1, True),
        (1, 9000, 1, 3, 2, False),
        (2, 1, 0, 0, 0, True),
        (2, 2, 4, 0, 0, True),
        (2, 3, 1, 4, 0, False),
    ]


def test_discovery_never_decreases_updated_at_and_is_idempotent(store, fill, frame):
    fill(
        COMPANIES,
        make_company(1, "fresh", "Lever", updated_at=day(9), type="startup"),
        make_company(2, "undated", "Lever"),
        make_company(3, "Acme", "Lever"),
    )
    pages = frame(
        SEARCH_PAGES, make_search_page(1, 1, "fresh", "undated", "acme", at=1)
    )
    companies = discovery.run_discovery(store, pages, day(2)).companies
    assert collect_sorted_rows(companies, "name", "type", "updated_at", "outcome") == [
        ("Acme", None, None, "kept"),
        ("acme", None, day(1), "added"),
        ("fresh", "startup", day(9), "updated"),
        ("undated", None, day(1), "updated"),
    ]
    first_run_rows = collect_sorted_rows(store.read(COMPANIES))
    discovery.run_discovery(store, pages, day(2))
    assert collect_sorted_rows(store.read(COMPANIES)) == first_run_rows


def test_duplicate_company_key_fails_the_run_before_commit(store, fill, frame):
    fill(COMPANIES, make_company(1), make_company(2))
    with pytest.raises(DuplicateKeyError, match="acme"):
        discovery.run_discovery(
            store, frame(SEARCH_PAGES, make_search_page(1, 1, "new")), day(0)
        )
    assert store.read(COMPANIES).count() == 2


def test_notice_is_written_only_when_a_company_is_added(store, fill, frame):
    fill(COMPANIES, make_company(1, "known", "Lever"))
    known_company_page = make_search_page(1, 1, "known", "known")
    report = discovery.run_discovery(
        store, frame(SEARCH_PAGES, known_company_page), day(0)
    ).report
    assert collect_sorted_rows(
        report.filter("is_total"), "companies_updated", "notify"
    ) == [(2, False)]
    assert not store.snapshot().has(discovery.DISCOVERY_NOTICES)

    new_company_pages = [
        make_search_page(2, 1, "new", at=2),
        make_search_page(3, 1, "new", at=1, search_role="Analyst"),
    ]
    discovery.run_discovery(
        store, frame(SEARCH_PAGES, known_company_page, *new_company_pages), day(0)
    )
    notice_rows = store.read(discovery.DISCOVERY_NOTICES).collect()
    assert [row.value for row in notice_rows if row.value] == [
        "Job board discovery of 2025-03-03",
        "Companies added: 1",
        "Companies updated: 3",
        "Companies in the store: 2",
        "Platform: Lever, Role: Analyst, Companies Added: 1, Companies Updated: 0",
        "Platform: Lever, Role: Data Engineer, Companies Added: 0, Companies Updated: 3",
    ]


def test_links_are_matched_against_all_url_patterns_regardless_of_search(store, frame):
    other_platform_page = make_search_page(
        2, 1, platform="Other", url_pattern="https://o.example"
    )
    cross_platform_page = make_search_page(
        3,
        1,
        html=make_search_result_html("https://o.example/b,c/2")
        + make_search_result_html("https://o.example/b,c/1"),
    )
    exported = discovery.export_companies(
        store,
        frame(
            SEARCH_PAGES,
            make_search_page(1, 1, "a"),
            other_platform_page,
            cross_platform_page,
        ),
    )
    assert collect_sorted_rows(exported) == [
        ("a", "https://jobs.lever.example/a", "Lever"),
        ("b,c", "https://o.example/b,c/1", "Other"),
    ]


def test_get_or_create_returns_the_same_ids_on_a_rerun(store, fill, frame):
    fill(COMPANIES, make_company(1), make_company(2, "unfetched"))
    responses = frame(
        PAYLOADS,
        make_fetch(1, []),
        make_fetch(2, None, "Other", at=3),
        make_fetch(3, None, "Other", at=2),
    )
    first_run, second_run = (
        editing.get_or_create_companies(store, responses) for _ in range(2)
    )
    assert collect_sorted_rows(first_run, "platform", "updated_at", "created") == [
        ("Ashby", None, False),
        ("Other", day(2), True),
    ]
    assert collect_sorted_rows(second_run, "id", "created") == [
        (company_id, False) for company_id in collect_sorted_rows(first_run, "id")
    ]


def test_weekly_discovery_is_incremental_and_skips_the_incomplete_week(
    store, fill, frame
):
    fill(COMPANIES)
    pages = frame(
        SEARCH_PAGES,
        make_search_page(1, 1, "a", at=6),
        make_search_page(1, 2, "b", at=8),
        make_search_page(2, 1, "b", at=7),
    )
    report_columns = [
        "week_start",
        "companies_added",
        "companies_updated",
        "companies_in_store",
        "notify",
    ]
    expected_totals = [(day(0).date(), 2, 0, 2, True), (day(7).date(), 0, 1, 2, False)]
    for day_offset, completed_weeks in [(3, 0), (9, 1), (14, 2), (15, 2)]:
        reports = discovery.run_weekly_discovery(
            store, pages, until=day(day_offset).date()
        )
        assert (
            collect_sorted_rows(reports.filter("is_total"), *report_columns)
            == expected_totals[:completed_weeks]
        )
    assert len(store.read(discovery.DISCOVERY_NOTICES).inputFiles()) == 1


def test_weekly_reports_match_reference_sql_applied_week_by_week(spark, data_dir):
    connection = create_duckdb_connection(data_dir)
    connection.sql(
        """CREATE TABLE dated AS SELECT *, date_trunc('week', min(fetched_at) OVER search)::DATE
        AS week FROM search_pages WINDOW search AS (PARTITION BY search_id)"""
    )
    expected_reports = []
    for (week,) in connection.sql(
        "SELECT DISTINCT week FROM dated ORDER BY week"
    ).fetchall():
        connection.sql(
            f"CREATE OR REPLACE VIEW search_pages AS FROM dated WHERE week = '{week}'"
        )
        report_sql = f"SELECT DATE '{week}' AS week_start, * FROM ({discovery_sql.DISCOVERY_REPORT})"
        expected_reports.append(connection.sql(report_sql).to_arrow_table())
        companies_sql = f"SELECT 0 AS id, name, platform FROM ({discovery_sql.COMPANIES_AFTER_DISCOVERY})"
        connection.sql(
            f'CREATE TABLE "{week}" AS SELECT *, NULL::TIMESTAMP updated_at FROM ({companies_sql})'
        )
        null_columns = "NULL AS type, NULL AS description"
        connection.sql(
            f'CREATE OR REPLACE VIEW companies AS SELECT *, {null_columns} FROM "{week}"'
        )
    assert len(expected_reports) > 1
    assert_same_rows(
        discover_and_report(spark, data_dir).toArrow(),
        pa.concat_tables(expected_reports),
    )


def test_coverage_reports_missing_and_unplanned_searches(frame):
    page_rows = [
        make_search_page(1, 1, "a", "b"),
        make_search_page(1, 2),
        make_search_page(2, 1, search_role="Chef"),
    ]
    pages = search.extract_page_links(frame(SEARCH_PAGES, *page_rows))
    coverage = search.compute_search_coverage(
        pages, ["Lever", "Ashby"], ["data engineer"]
    )
    assert collect_sorted_rows(
        coverage, "task_name", "planned", "searches", "pages", "results"
    ) == [
        ("search_Ashby_data_engineer", True, 0, 0, 0),
        ("search_Lever_chef", False, 1, 1, 0),
        ("search_Lever_data_engineer", True, 1, 2, 2),
    ]


def test_discovery_does_not_broadcast_the_companies_table(
    store, fill, frame, monkeypatch
):
    fill(COMPANIES, make_company(1, "known", "Lever"))
    pages = frame(SEARCH_PAGES, make_search_page(1, 1, "known", "new"))
    physical_plans = []
    original_join = type(pages).join

    def recording_join(left, right, on=None, how=None):
        joined = original_join(left, right, on, how)
        if isinstance(on, list) and set(on) == {"name", "platform"}:
            physical_plans.append(joined._jdf.queryExecution().sparkPlan().toString())
        return joined

    monkeypatch.setattr(type(pages), "join", recording_join)
    companies = discovery.run_discovery(store, pages, day(9)).companies
    assert collect_sorted_rows(companies, "name", "outcome") == [
        ("known", "updated"),
        ("new", "added"),
    ]
    assert physical_plans and not any("Broadcast" in plan for plan in physical_plans)
