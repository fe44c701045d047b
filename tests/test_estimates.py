"""Tests that the approximate queries stay within their error bounds."""

import math

import pytest

from jobloom.queries import (
    collection,
    collection_sql,
    market,
    market_sql,
    matching,
    matching_sql,
)
from tests.comparing import create_duckdb_connection


def test_distinct_postings_are_within_five_percent(spark, data_dir, expected):
    estimates = collection.approx_distinct_postings(spark, data_dir).collect()
    exact_rows = expected(collection_sql.EXACT_DISTINCT_POSTINGS).to_pylist()
    exact_by_key = {(row["platform"], row["week"]): row for row in exact_rows}
    assert sorted((row.platform, row.week) for row in estimates) == sorted(exact_by_key)
    for row in estimates:
        exact_row = exact_by_key[row.platform, row.week]
        assert row.sightings == exact_row["sightings"]
        error = abs(row.distinct_postings - exact_row["distinct_postings"])
        assert error <= max(2, 0.05 * exact_row["distinct_postings"])


def test_pay_quantiles_are_within_one_percent_rank_error(spark, data_dir, expected):
    estimates = market.approx_pay_quantiles(spark, data_dir).collect()
    exact_rows = expected(market_sql.SORTED_PAY_PER_ROLE_AND_COUNTRY).to_pylist()
    pay_by_group = {
        (row["matched_role"], row["country_code"]): row["pay"] for row in exact_rows
    }
    assert sorted((row.matched_role, row.country_code) for row in estimates) == sorted(
        pay_by_group
    )
    for row in estimates:
        sorted_pay = pay_by_group[row.matched_role, row.country_code]
        assert row.job_count == len(sorted_pay)
        for quantile, estimate in {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}.items():
            min_rank = max(math.floor((quantile - 0.01) * len(sorted_pay)), 1)
            assert (
                estimate
                in sorted_pay[
                    min_rank - 1 : math.ceil((quantile + 0.01) * len(sorted_pay))
                ]
            )


@pytest.mark.parametrize("tables", ["data_dir", "large_data_dir"])
def test_approximate_matches_have_exact_scores_and_ninety_percent_recall(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    approx_matches = matching.approx_resume_matches(spark, input_dir).collect()
    exact_pairs = (
        create_duckdb_connection(input_dir).sql(matching_sql.ALL_MATCHING_PAIRS).df()
    )
    assert set(map(tuple, approx_matches)) <= set(
        exact_pairs.itertuples(index=False, name=None)
    )
    top_matches = exact_pairs.sort_values("match_score").groupby("resume_id").tail(10)
    cutoff_scores = top_matches.groupby("resume_id").match_score.min()
    assert sum(
        row.match_score >= cutoff_scores[row.resume_id] for row in approx_matches
    ) >= 0.9 * len(top_matches)
    assert len(set(approx_matches)) == len(approx_matches) <= len(top_matches)
