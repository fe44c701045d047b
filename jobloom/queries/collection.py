"""Collection runs, and posting history derived from repeated fetches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobloom.operators import history
from jobloom.plans.administration import get_max_id
from jobloom.plans.collection import (
    Collector,
    compute_company_totals,
    run_collection,
    build_crawl_queue,
)
from jobloom.plans.full_run import FullRun
from jobloom.plans.incremental_collection import WeeklyCollection, get_completed_runs
from jobloom.plans.listed_collection import run_listed_collection
from jobloom.plans.posting_files import export_postings
from jobloom.platforms import ASHBY, HIREQUILL
from jobloom.queries import RUN_TIME, postings
from jobloom.schemas import (
    COMPANIES,
    COMPANY_LISTS,
    CORE_TABLES,
    GAZETTEER,
    JOBS,
    PAYLOADS,
    SEARCH_PAGES,
)
from jobloom.sources.inputs import read_for_parsing, read_input
from jobloom.sources.store import Store, create_scratch_store


def collection_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the boards to fetch per platform in batches of ten, flagging the first five as a trial."""
    return build_crawl_queue(read_input(spark, data_dir, COMPANIES))


def collect_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a collection and return the inserted jobs with their descriptions."""
    store = create_scratch_store(spark, data_dir, COMPANIES, JOBS)
    payloads = read_for_parsing(spark, data_dir, PAYLOADS)
    return run_collection(store, payloads, Collector.from_inputs(spark, data_dir)).jobs


def collect_chosen_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect Ashby, then the optional Hirequill platform, and return per-company totals."""
    store = create_scratch_store(spark, data_dir, COMPANIES, JOBS)
    prev_max_id = get_max_id(store.snapshot(), JOBS)
    for platform in (ASHBY, HIREQUILL):
        config = Collector.from_inputs(spark, data_dir, platforms=[platform])
        run_collection(store, read_for_parsing(spark, data_dir, PAYLOADS), config)
    return compute_company_totals(store.snapshot(), new_ids_above=prev_max_id)


def export_posting_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the selected postings as JSON and return each company's totals and output path."""
    store = create_scratch_store(spark, data_dir, COMPANIES)
    return export_postings(store, postings.selected_postings(spark, data_dir))


def collect_listed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and count the current matching postings of the boards in the CSV lists."""
    return run_listed_collection(
        create_scratch_store(spark, data_dir),
        read_input(spark, data_dir, COMPANY_LISTS),
        read_for_parsing(spark, data_dir, PAYLOADS),
        Collector(read_input(spark, data_dir, GAZETTEER)),
    )


def collection_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: collect week by week, leave one week uncommitted, and restart.

    Returns the metrics for each week, which match those of an uninterrupted run.
    """
    store_root = create_scratch_store(spark, data_dir, COMPANIES, JOBS).root

    def create_collection() -> WeeklyCollection:
        payloads = read_for_parsing(spark, data_dir, PAYLOADS)
        config = Collector.from_inputs(spark, data_dir)
        return WeeklyCollection(
            Store(spark, store_root), payloads, config, until=date.max
        )

    first_attempt = create_collection()
    first_attempt.run(max_weeks=len(first_attempt.open_weeks()) // 2)
    for week in first_attempt.open_weeks()[:1]:
        first_attempt.write_week(week)
    create_collection().run()
    return get_completed_runs(Store(spark, store_root))


def weekly_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the health check, discovery, collection and scoring, and return a per-company summary."""
    return FullRun(
        create_scratch_store(spark, data_dir, *CORE_TABLES),
        read_for_parsing(spark, data_dir, SEARCH_PAGES),
        read_for_parsing(spark, data_dir, PAYLOADS),
        Collector.from_inputs(spark, data_dir),
        RUN_TIME,
    ).run()


def posting_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each posting was first seen, how often it went missing, and when it closed."""
    return history.compute_posting_lifecycles(
        read_for_parsing(spark, data_dir, PAYLOADS)
    )


def posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's version history, which an insert-only collection doesn't capture."""
    return history.build_posting_versions(read_for_parsing(spark, data_dir, PAYLOADS))


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings per platform, by week and for 'all' weeks, from stored sketches."""
    observations = history.parse_postings_with_id(
        read_for_parsing(spark, data_dir, PAYLOADS)
    )
    with create_scratch_store(spark, data_dir).transaction() as transaction:
        sketches = transaction.append(
            history.POSTING_SKETCHES, history.build_weekly_sketches(observations)
        )
    weekly_estimates = history.estimate_postings(
        sketches, col("week").cast("string").alias("week")
    )
    return weekly_estimates.union(
        history.estimate_postings(sketches, lit("all").alias("week"))
    )
