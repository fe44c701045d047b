"""Collection: ingest saved job board responses into the jobs and descriptions tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lower, when

from jobloom.operators.canonical import (
    build_jobs_from_earliest_postings,
    join_known_companies,
    to_canonical,
)
from jobloom.operators.filters import add_filter_flags
from jobloom.operators.payloads import (
    FETCH_ORDER,
    parse_responses,
    explode_postings,
    deduplicate_postings,
)
from jobloom.operators.rows import (
    first_per_group,
    with_row_number_by_id,
    skew_join,
    with_new_ids,
)
from jobloom.plans.administration import get_max_id
from jobloom.plans.editing import touch_companies
from jobloom.plans.posting_files import (
    COMPANY_SHARDS,
    POSTING_FILES,
    save_posting_files,
)
from jobloom.plans.quarantine import BROKEN_RESPONSE_REASON, save_quarantine
from jobloom.platforms import STANDARD_PLATFORMS, Criteria, Platform
from jobloom.platforms.spec import RAW_FIELDS, is_platform_in
from jobloom.schemas import (
    COMPANIES,
    DESCRIPTIONS,
    GAZETTEER,
    JOB_KEY,
    JOBS,
    POSTING_PAGES,
)
from jobloom.session import run_concurrently
from jobloom.sources.inputs import read_input
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)

# Column order of the jobs returned by a collection run.
JOB_COLUMNS_KEYS_FIRST = list(dict.fromkeys(["id", *JOB_KEY, *JOBS.columns]))


@dataclass(frozen=True)
class Collector:
    """Filter criteria, platforms and lookup tables for a collection run.

    `shards` is the number of posting file directories per platform; increase it for larger runs.
    """

    gazetteer: DataFrame
    pages: DataFrame | None = None
    criteria: Criteria = Criteria()
    platforms: Sequence[Platform] = STANDARD_PLATFORMS
    shards: int = COMPANY_SHARDS

    @classmethod
    def from_inputs(
        cls,
        spark: SparkSession,
        data_dir: str,
        criteria: Criteria = Criteria(),
        platforms: Sequence[Platform] = STANDARD_PLATFORMS,
    ) -> Collector:
        """Build a config from the gazetteer in `data_dir`, plus posting pages if a platform needs them."""
        needs_pages = any(platform.description_on_page for platform in platforms)
        pages = read_input(spark, data_dir, POSTING_PAGES) if needs_pages else None
        return cls(read_input(spark, data_dir, GAZETTEER), pages, criteria, platforms)

    def screen(self, payloads: DataFrame) -> DataFrame:
        """Return the selected raw postings and the rows to quarantine (with a `reason`) in one pass."""
        responses = parse_responses(
            payloads.filter(is_platform_in(self.platforms)), self.platforms
        )
        is_broken = col("outcome") == "broken"
        responses = responses.withColumn("body", when(is_broken, col("body")))
        raw_postings = explode_postings(responses, self.platforms)
        flagged = add_filter_flags(
            raw_postings, self.gazetteer, self.criteria, self.platforms
        )
        is_invalid = col("reason").isNotNull()
        screened = flagged.filter(is_broken | is_invalid | col("selected")).select(
            *FETCH_ORDER,
            "landed_at",
            "platform",
            "company_code",
            *RAW_FIELDS,
            "published_date",
            when(is_broken, BROKEN_RESPONSE_REASON)
            .otherwise(col("reason"))
            .alias("reason"),
            when(is_invalid, col("posting")).otherwise(col("body")).alias("content"),
        )
        return deduplicate_postings(screened)

    def postings(self, screened: DataFrame, companies: DataFrame) -> DataFrame:
        """Return the selected postings of known companies in the canonical schema, with `company_id`."""
        canonical = to_canonical(
            filter_selected_postings(screened),
            self.pages,
            self.platforms,
            ["landed_at"],
        )
        return join_known_companies(canonical, companies)


@dataclass(frozen=True)
class CollectionResult:
    """A run's selected postings, its inserted jobs with their `description`, and the insert count.

    `ids_above` and `last_id` are the highest job ids in use before and after the run, respectively.
    """

    postings: DataFrame
    jobs: DataFrame
    jobs_added: int
    ids_above: int
    last_id: int


def build_crawl_queue(
    companies: DataFrame,
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
    batch_size: int = 10,
    trial_size: int = 5,
) -> DataFrame:
    """Return the boards to crawl, ordered by id within each platform and split into batches.

    The first `trial_size` boards of each platform are flagged for a trial run.
    """
    boards = companies.filter(is_platform_in(platforms)).select(
        "id", "name", "platform"
    )
    position = col("queue_no")
    return (
        with_row_number_by_id(boards, ["platform"], "id", "queue_no")
        .select("id", "name", "platform", position)
        .withColumns(
            {
                "batch_no": floor(position / batch_size),
                "in_trial": position < trial_size,
            }
        )
    )


def filter_selected_postings(screened: DataFrame) -> DataFrame:
    """Return the valid, selected postings, dropping the rows marked for quarantine."""
    return screened.filter(col("reason").isNull())


def find_existing_job_keys(snapshot: Snapshot, postings: DataFrame) -> DataFrame:
    """Return the posting keys that already exist in the jobs table.

    A run is usually small relative to the store. This semi join only scans the jobs table, whereas
    an anti join against the full table would have to shuffle it.
    """
    job_keys = snapshot.read(JOBS).select(*JOB_KEY)
    posting_keys = postings.select(*JOB_KEY).distinct()
    return skew_join(job_keys, posting_keys, JOB_KEY, "left_semi").distinct()


def build_new_jobs(snapshot: Snapshot, postings: DataFrame, max_id: int) -> DataFrame:
    """Build a job row with a new id for each posting that is not yet in the jobs table."""
    existing_keys = find_existing_job_keys(snapshot, postings)
    new_jobs = build_jobs_from_earliest_postings(postings).join(
        existing_keys, JOB_KEY, "left_anti"
    )
    return with_new_ids(new_jobs, JOB_KEY, max_id)


def save_descriptions(transaction: Transaction, jobs: DataFrame) -> None:
    """Upsert the descriptions of collected jobs, keyed by description path."""
    deduplicated = first_per_group(jobs, ["description_path"], FETCH_ORDER)
    transaction.upsert(
        DESCRIPTIONS, deduplicated.withColumn("platform", lower("platform"))
    )


def save_new_jobs(transaction: Transaction, postings: DataFrame) -> CollectionResult:
    """Insert new postings as jobs, along with their descriptions. Existing jobs are never updated."""
    max_id = get_max_id(transaction, JOBS)
    new_jobs = materialize(build_new_jobs(transaction, postings, max_id), "new-jobs")
    _, _, (num_added, last_id) = run_concurrently(
        transaction.spark,
        lambda: save_descriptions(transaction, new_jobs),
        lambda: transaction.append(JOBS, new_jobs),
        new_jobs.agg(count("*"), F.max("id")).first,
    )
    log.info("jobs added: %d", num_added)
    inserted = new_jobs.select(*JOB_COLUMNS_KEYS_FIRST, "description")
    return CollectionResult(postings, inserted, num_added, max_id, last_id or max_id)


def save_collection(
    transaction: Transaction, screened: DataFrame, config: Collector
) -> CollectionResult:
    """Write all outputs of a collection run from its materialized, screened rows."""
    companies = transaction.read(COMPANIES)
    platforms = config.platforms

    def save_postings() -> CollectionResult:
        postings = materialize(config.postings(screened, companies), "postings")
        result, _ = run_concurrently(
            transaction.spark,
            lambda: save_new_jobs(transaction, postings),
            lambda: save_posting_files(transaction, postings, config.shards, platforms),
        )
        return result

    result, *_ = run_concurrently(
        transaction.spark,
        save_postings,
        lambda: touch_companies(transaction, filter_selected_postings(screened)),
        lambda: save_quarantine(transaction, screened),
    )
    return result


def collect(
    transaction: Transaction, payloads: DataFrame, config: Collector
) -> CollectionResult:
    """Parse the responses and write all outputs of a collection run within a transaction."""
    screened = materialize(config.screen(payloads), "screened")
    return save_collection(transaction, screened, config)


def run_collection(
    store: Store, payloads: DataFrame, config: Collector
) -> CollectionResult:
    """Insert new postings that match the filter criteria as jobs.

    Jobs, descriptions, company updates, posting files and quarantined rows are committed
    atomically. Rows and files of platforms that are not in `config` are left unchanged.
    """
    with store.transaction() as transaction:
        return collect(transaction, payloads, config)


def compute_company_totals(snapshot: Snapshot, new_ids_above: int) -> DataFrame:
    """Return per-company totals of saved postings, new jobs, their description length, and all jobs."""
    path_col = "description_path"
    jobs = snapshot.read(JOBS)
    description_lengths = snapshot.read(DESCRIPTIONS).selectExpr(
        path_col, "length(description) AS description_chars"
    )
    new_jobs = jobs.filter(col("id") > new_ids_above).join(
        description_lengths, path_col, "left"
    )
    metrics = snapshot.read(POSTING_FILES).selectExpr("company_id", "1 AS job_count")
    for df in (
        new_jobs.selectExpr("company_id", "1 AS jobs_added", "description_chars"),
        jobs.selectExpr("company_id", "1 AS jobs_total"),
    ):
        metrics = metrics.unionByName(df, allowMissingColumns=True)
    metric_cols = ["job_count", "jobs_added", "jobs_total", "description_chars"]
    totals = metrics.groupBy("company_id").sum(*metric_cols).toDF("id", *metric_cols)
    companies = (
        snapshot.read(COMPANIES).join(totals, "id", "left").fillna(0, metric_cols)
    )
    return companies.selectExpr(
        "id AS company_id", "name", "platform", *metric_cols, "updated_at"
    )
