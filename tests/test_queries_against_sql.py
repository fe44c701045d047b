"""Tests that compare each built-in query with independent reference SQL over full tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, expr, when

from jobloom.queries import (
    collection,
    collection_sql,
    discovery,
    discovery_sql,
    keywords,
    keywords_sql,
    market,
    market_sql,
    matching,
    matching_sql,
    postings,
    postings_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)
from tests.comparing import assert_same_rows

SQL_MODULE_BY_QUERY_MODULE = {
    collection: collection_sql,
    discovery: discovery_sql,
    keywords: keywords_sql,
    market: market_sql,
    matching: matching_sql,
    postings: postings_sql,
    store: store_sql,
    streams: streams_sql,
}
QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in SQL_MODULE_BY_QUERY_MODULE.items()
    for name, query in vars(query_module).items()
    if callable(query)
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
]


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Run the selected tests' queries concurrently, as one small query leaves most cores idle."""
    tests = [test for test in request.session.items if "result_of" in test.fixturenames]
    queries = [test.callspec.params["query"] for test in tests]
    pool = ThreadPoolExecutor(3)
    futures = {
        query: pool.submit(lambda q=query: q(spark, data_dir).toArrow())
        for query in queries
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(result_of, expected, query, statement):
    expected_table = expected(statement)
    assert expected_table.num_rows > 0
    assert_same_rows(result_of(query), expected_table)


@pytest.mark.parametrize(
    ("query", "statement", "is_new"),
    [
        (
            discovery.discover_companies,
            discovery_sql.COMPANIES_AFTER_DISCOVERY,
            "outcome = 'added'",
        ),
        (
            discovery.get_or_create_companies,
            discovery_sql.COMPANIES_OF_FETCHED_BOARDS,
            "created",
        ),
        (streams.stream_upsert_companies, streams_sql.SIGHTED_COMPANIES, "is_new"),
    ],
    ids=["discovery", "get_or_create", "stream"],
)
def test_companies_match_reference_sql_and_new_ids_are_unique(
    spark, data_dir, expected, query, statement, is_new
):
    companies = query(spark, data_dir)
    without_new_ids = companies.withColumn("id", when(~expr(is_new), col("id")))
    assert_same_rows(without_new_ids.toArrow(), expected(statement))
    new_ids = [row.id for row in companies.filter(is_new).collect()]
    existing_ids = expected("SELECT id FROM companies")["id"].to_pylist()
    assert new_ids and len(set(new_ids) - {None, *existing_ids}) == len(new_ids)


@pytest.mark.parametrize(
    ("query", "left_out"),
    [
        (collection.collect_postings, []),
        (streams.stream_collect_postings, ["description"]),
    ],
    ids=["batch", "stream"],
)
def test_collected_jobs_match_reference_sql_and_new_ids_are_unique(
    spark, data_dir, expected, query, left_out
):
    jobs = query(spark, data_dir).toArrow()
    expected_table = expected(collection_sql.COLLECTED_JOBS).drop_columns(left_out)
    assert_same_rows(jobs.drop_columns("id"), expected_table)
    existing_ids = expected("SELECT id FROM jobs")["id"].to_pylist()
    assert len(set(jobs["id"].to_pylist()) - {None, *existing_ids}) == jobs.num_rows > 0


def test_export_totals_match_reference_sql_and_files_contain_postings(
    spark, data_dir, expected
):
    totals = collection.export_posting_files(spark, data_dir).toArrow()
    expected_table = expected(collection_sql.EXPORTED_POSTING_TOTALS)
    assert_same_rows(totals.drop_columns("file_path"), expected_table)
    first_row = totals.to_pylist()[0]
    exported = spark.read.schema("company_id bigint").json(first_row["file_path"])
    assert (
        exported.filter(col("company_id") == first_row["company_id"]).count()
        == first_row["job_count"]
    )
