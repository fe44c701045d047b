"""CRUD operations on the store's tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from jobloom.operators.changes import (
    compute_request_outcomes,
    apply_changes,
    compute_net_changes,
    parse_change_requests,
    update_row,
    validate_max_lengths,
)
from jobloom.operators.companies import build_new_companies, refresh_company_timestamps
from jobloom.operators.integrity import (
    ConstraintError,
    require_unique,
    value_violation_reason,
    flag_orphaned_rows,
)
from jobloom.operators.lookup import Ids, filter_by_ids
from jobloom.operators.rows import with_new_ids
from jobloom.plans.administration import get_max_id
from jobloom.plans.loading import append_validated, read_parent_tables
from jobloom.schemas import COMPANIES, COMPANY_KEY, JOB_CHANGES, JOBS, Table
from jobloom.session import run_concurrently
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Store, Transaction

log = logging.getLogger(__name__)

REJECTED_CHANGES = Table(
    "rejected_changes", {**JOB_CHANGES.columns, "reason": "string"}, key=("change_id",)
)


@dataclass(frozen=True)
class BulkUpdateResult:
    """Result of `update_jobs`: all stored jobs with an `updated` flag, and the matched count."""

    jobs: DataFrame
    jobs_matched: int


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct rejected requests."""
    return (
        requests.filter(col("reason").isNotNull())
        .select(*REJECTED_CHANGES.columns)
        .distinct()
    )


def apply_job_changes(transaction: Transaction, net_changes: DataFrame) -> None:
    """Apply net changes, rewriting only the files that contain an affected job."""
    changed_ids = net_changes.selectExpr("job_id AS id")
    transaction.rewrite(
        JOBS,
        lambda jobs: jobs.join(changed_ids, "id", "left_semi"),
        lambda jobs: apply_changes(jobs, net_changes),
    )


def update_jobs(store: Store, changes: DataFrame) -> BulkUpdateResult:
    """Apply the update requests in `changes` and quarantine the rejected ones."""
    requests = materialize(
        parse_change_requests(changes.filter("change_kind = 'update'")), "requests"
    )
    updated_ids = (
        requests.filter("updated").selectExpr("job_id AS id", "updated").distinct()
    )
    with store.transaction() as transaction:
        matched_count, *_ = run_concurrently(
            store.spark,
            transaction.read(JOBS).join(updated_ids, "id", "left_semi").count,
            lambda: apply_job_changes(transaction, compute_net_changes(requests)),
            lambda: transaction.upsert(
                REJECTED_CHANGES, get_rejected_requests(requests)
            ),
        )
    log.info("jobs matched by updates: %d", matched_count)
    flagged_jobs = transaction.read(JOBS).join(updated_ids, "id", "left")
    return BulkUpdateResult(flagged_jobs.fillna({"updated": False}), matched_count)


def edit_jobs(store: Store, changes: DataFrame) -> DataFrame:
    """Apply update and delete requests in chronological order and return each one's outcome.

    An update is rejected and quarantined if it is malformed or would violate a constraint.
    See `compute_request_outcomes` for the result format.
    """
    edits = changes.filter(col("change_kind").isin("update", "delete"))
    requests = validate_max_lengths(
        parse_change_requests(edits.dropDuplicates(["change_id"]))
    )
    requests = materialize(requests, "requests")
    with store.transaction() as transaction:
        outcomes = compute_request_outcomes(transaction.read(JOBS), requests)
        run_concurrently(
            store.spark,
            lambda: apply_job_changes(transaction, compute_net_changes(requests)),
            lambda: transaction.upsert(
                REJECTED_CHANGES, get_rejected_requests(requests)
            ),
        )
    return outcomes


def insert(
    store: Store,
    table: Table,
    rows: DataFrame,
    natural_key: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Insert rows with generated ids and the table's defaults, and return them as stored.

    Raises ConstraintError and inserts nothing if a row violates a table constraint, or if its
    natural key is duplicated in the input or already exists.
    """
    with store.transaction() as transaction:
        rows_with_ids = with_new_ids(rows, natural_key, get_max_id(transaction, table))
        inserted = append_validated(transaction, table, rows_with_ids, run_time)
        same_key_rows = transaction.read(table).join(
            inserted, list(natural_key), "left_semi"
        )
        require_unique(same_key_rows, natural_key)
    return inserted


def get(store: Store, table: Table, row_id: int) -> Row | None:
    """Return the row with the given id, or None if it doesn't exist."""
    return filter_by_ids(store.read(table), row_id).first()


def update(store: Store, table: Table, row_id: int, /, **values: object) -> DataFrame:
    """Update columns of one row and return it as stored; the result is empty for an unknown id.

    Raises ConstraintError and changes nothing if a new value violates a table constraint.
    """
    if "id" in values:
        raise ValueError("a row's id can't be changed")
    with store.transaction() as transaction:
        updated = transaction.upsert(
            table, update_row(transaction.read(table), row_id, values)
        )
        parents = read_parent_tables(transaction, table)
        flagged = flag_orphaned_rows(
            updated, {c: parents[c] for c in values if c in parents}
        )
        reason = value_violation_reason(table, {name: col(name) for name in values})
        violations = flagged.select(
            coalesce(reason, when(col("orphaned"), "unknown_parent"))
        )
        if violation := violations.dropna().first():
            raise ConstraintError(
                f"{table.name}: {violation[0]} in the row with id {row_id}"
            )
        for key in table.unique:
            if values.keys() & key:
                require_unique(
                    transaction.read(table).join(updated, list(key), "left_semi"), key
                )
    return updated


def delete(store: Store, table: Table, ids: Ids) -> int:
    """Delete rows by one or more ids and return the number of rows deleted."""
    with store.transaction() as transaction:
        matched_ids = filter_by_ids(transaction.read(table), ids).select("id")
        count, _ = run_concurrently(
            store.spark,
            matched_ids.count,
            lambda: transaction.delete(table, matched_ids),
        )
    log.info("%s deleted: %d", table.name, count)
    return count


def touch_companies(transaction: Transaction, postings: DataFrame) -> DataFrame:
    """Advance known companies' `updated_at` to their latest fetch time and return those rows."""
    boards = postings.groupBy(col("company_code").alias("name"), "platform").agg(
        F.max("fetched_at").alias("seen_at")
    )
    return transaction.upsert(
        COMPANIES, refresh_company_timestamps(boards, transaction.read(COMPANIES))
    )


def get_or_create_companies(store: Store, payloads: DataFrame) -> DataFrame:
    """Return the company for each fetched board; missing ones are inserted, flagged `created`."""
    boards = payloads.groupBy(col("company_code").alias("name"), "platform").agg(
        F.min("fetched_at").alias("seen_at")
    )
    with store.transaction() as transaction:
        max_id = get_max_id(transaction, COMPANIES)
        transaction.append(
            COMPANIES, build_new_companies(boards, transaction.read(COMPANIES), max_id)
        )
        companies = transaction.read(COMPANIES)
        require_unique(companies, ["id"], COMPANY_KEY)
    fetched_companies = companies.join(boards, COMPANY_KEY, "left_semi")
    return fetched_companies.withColumn("created", col("id") > max_id)
