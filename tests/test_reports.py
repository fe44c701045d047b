"""Tests for log, integrity and application reports. The malformed log lines are synthetic."""

import logging
from datetime import date
from itertools import combinations

import pytest
from pyspark.errors import AnalysisException

from jobloom.operators import applications, demand, integrity, logs
from jobloom.schemas import APPLICATIONS, COMPANIES, DESCRIPTIONS, JOBS, OPERATION_LOGS
from jobloom.sources.files import read_lines
from jobloom.sources.operation_log import LINE_FORMAT
from tests.samples import (
    make_company,
    day,
    make_description,
    make_job,
    collect_sorted_rows,
)


def test_operation_stats_ignore_malformed_lines_and_invalid_timestamps(frame):
    timestamp = "2025-03-09 02:30:00,000"
    lines = [
        f"{timestamp} - INFO - Starting get_1 - args: (0.55,)",
        *[f"{timestamp} - INFO - Completed add in 0.10s"] * 2,
        f"{timestamp} - ERROR - Database error in add after 0.20s: Completed other in 9.00s",
        f"{timestamp} - ERROR - Error in add after 1.5s: one decimal",
        f"{timestamp} - info - Completed add in 0.10s",
        "2025-02-30 10:00:00,000 - INFO - Completed add in 0.10s",
        "2025-03-09 24:00:00,000 - INFO - Completed add in 0.10s",
        "Completed add in 0.10s",
        "",
    ]
    logs_df = frame(
        OPERATION_LOGS, *((1, line_no, line) for line_no, line in enumerate(lines))
    )
    assert collect_sorted_rows(logs.daily_operation_stats(logs_df)) == [
        (date(2025, 3, 9), "add", 0, 2, 1, 0.4, 0.2),
        (date(2025, 3, 9), "get_1", 1, 0, 0, None, None),
    ]


def test_operation_stats_parse_store_log_output(spark, store, fill, caplog, tmp_path):
    caplog.set_level(logging.INFO, "jobloom")
    fill(JOBS, make_job(1))
    with pytest.raises(AnalysisException):
        store.begin().append(JOBS, spark.range(1))
    log_path = tmp_path / "operations.log"
    log_path.write_text(
        "\n".join(map(logging.Formatter(LINE_FORMAT).format, caplog.records))
    )
    stats = logs.daily_operation_stats(read_lines(spark, str(log_path)))
    totals = stats.groupBy("operation").sum("started", "completed", "failed")
    assert collect_sorted_rows(totals) == [("write_jobs", 2, 1, 1)]


def test_tail_logs_ignores_line_number_gaps_and_row_order(frame):
    logs_df = frame(
        OPERATION_LOGS, (1, 90, "c"), (1, 2, "a"), (1, 7, ""), (2, 5, "only")
    )
    assert collect_sorted_rows(logs.tail_logs(logs_df, 2)) == [
        (1, 7, 1, ""),
        (1, 90, 2, "c"),
        (2, 5, 1, "only"),
    ]


def test_duplicate_check_skips_null_keys_but_not_empty_keys(frame):
    keys = [
        (1, ""),
        (1, ""),
        (1, None),
        (1, None),
        (9, "a"),
        (9, "a"),
        (9, "A"),
        (1, "a"),
    ]
    jobs = frame(
        JOBS,
        *(
            make_job(n, company_id=c, platform_job_id=p)
            for n, (c, p) in enumerate(keys)
        ),
    )
    assert collect_sorted_rows(
        integrity.find_duplicate_jobs(jobs, frame(COMPANIES, make_company(1)))
    ) == [
        (1, "", "acme", 2, 0, [0, 1]),
        (9, "a", None, 2, 4, [4, 5]),
    ]


def test_null_and_empty_foreign_keys_are_not_orphans(frame):
    orphans = integrity.find_orphans(
        frame(COMPANIES),
        frame(
            JOBS,
            make_job(1, company_id=9, description_path="lost"),
            make_job(2, description_path=""),
        ),
        frame(APPLICATIONS, (1, None), (2, 404), (3, 1)),
        frame(DESCRIPTIONS, make_description("unused", None)),
    )
    assert collect_sorted_rows(orphans) == [
        ("application_without_job", "2", "404"),
        ("description_without_job", "unused", None),
        ("job_without_company", "1", "9"),
        ("job_without_description", "1", "lost"),
    ]


def test_max_length_counts_code_points_and_is_inclusive(frame):
    companies = frame(
        COMPANIES,
        make_company(1, "🚀" * 255),
        make_company(2, "x" * 256),
        make_company(3, None),
    )
    profile = integrity.profile_columns(companies, COMPANIES).filter("violations > 0")
    assert collect_sorted_rows(
        profile, "column_name", "null_count", "longest", "violations"
    ) == [("name", 1, 256, 2)]


def test_funnel_normalizes_statuses_and_keeps_unknown_jobs(frame):
    rows = [
        (1, " Offer "),
        (1, "REJECTED"),
        (1, "rejected"),
        (1, None),
        (None, "applied"),
        (9, ""),
    ]
    applications_df = frame(
        APPLICATIONS,
        *((n, *row, day(0)) for n, row in enumerate(rows)),
        (99, 1, "offer"),
    )
    tables = frame(JOBS, make_job(1, company_id=1)), frame(COMPANIES, make_company(1))
    assert collect_sorted_rows(
        applications.compute_application_funnel(applications_df, *tables).drop(
            "month_start"
        )
    ) == [
        ("Ashby", 4, 1, 0, 1, 2, 1 / 3),
        ("unknown", 2, 1, 0, 0, 0, None),
    ]


def test_previous_month_count_ignores_rank_and_resets_after_gap(frame):
    rows = [(0, ["a", "b"]), (0, ["a"]), (31, ["b"]), (31, []), (92, ["b"])]
    jobs = frame(
        "published_date timestamp_ntz, keywords array<string>",
        *((day(n), k) for n, k in rows),
    )
    assert collect_sorted_rows(
        demand.compute_monthly_demand(jobs, limit=1).drop("keyword_rank")
    ) == [
        (date(2025, 3, 1), "a", 2, 1.0, 0),
        (date(2025, 4, 1), "b", 1, 0.5, 1),
        (date(2025, 6, 1), "b", 1, 1.0, 0),
    ]


def test_co_occurrences_exclude_keywords_that_share_a_term(frame):
    keyword_lists = [
        ["sql", "data", "big data"],
        ["data", "big data", "sql"],
        ["sql", "rare"],
        [],
    ]
    jobs = frame("job_id bigint, keywords array<string>", *enumerate(keyword_lists))
    assert collect_sorted_rows(demand.count_co_occurrences(jobs, min_jobs=2)) == [
        ("big data", "sql", 2, 2 * 4 / (2 * 3)),
        ("data", "sql", 2, 2 * 4 / (2 * 3)),
    ]


def test_co_occurrences_use_code_point_order_regardless_of_input_order(frame):
    words = ["sql", "Zig", "équipe", "検索", "ａ", "🚀", "ada", ""]
    jobs = frame("job_id bigint, keywords array<string>", (1, words), (2, words[::-1]))
    assert collect_sorted_rows(demand.count_co_occurrences(jobs, min_jobs=2)) == [
        (*pair, 2, 1.0) for pair in combinations(sorted(words), 2)
    ]


def test_co_occurrences_skip_null_keywords_and_merge_lists_for_duplicate_or_null_ids(
    frame,
):
    schema = "job_id bigint, keywords array<string>"
    keywords = ["sql", None, "ada"]
    rows = [
        (1, keywords),
        (1, keywords),
        (None, ["sql"]),
        (None, ["ada"]),
        (2, None),
        (3, []),
    ]
    assert collect_sorted_rows(
        demand.count_co_occurrences(frame(schema, *rows), min_jobs=2)
    ) == [("ada", "sql", 5, 5 * 6 / (3 * 3))]
    assert demand.count_co_occurrences(frame(schema)).isEmpty()


def test_company_join_keeps_unmatched_jobs(frame):
    jobs = frame(
        JOBS, make_job(1, company_id=1), make_job(2, company_id=404), make_job(3)
    )
    joined = applications.join_jobs_with_companies(
        jobs, frame(COMPANIES, make_company(1), make_company(2, "idle"))
    )
    assert collect_sorted_rows(joined, "id", "company_name", "platform") == [
        (1, "acme", "Ashby"),
        (2, None, None),
        (3, None, None),
    ]
