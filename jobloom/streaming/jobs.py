"""Streams that modify the jobs table: description scoring, and update and delete requests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from jobloom.operators.changes import (
    UPDATABLE_COLUMNS,
    compute_net_changes,
    filter_newer_assignments,
    parse_change_requests,
)
from jobloom.operators.keywords import KeywordSettings
from jobloom.operators.scoring import DESCRIPTION_PATH_COLUMN
from jobloom.plans.analysis import score_waiting_jobs
from jobloom.plans.editing import (
    REJECTED_CHANGES,
    apply_job_changes,
    get_rejected_requests,
)
from jobloom.schemas import JOBS, Table
from jobloom.session import run_concurrently
from jobloom.sources.store import Store, Transaction
from jobloom.streaming.sink import build_store_writer

# The latest change per job and column, kept so that late-arriving requests can be ordered against it.
NET_CHANGES = Table(
    "net_job_changes",
    {
        "job_id": "bigint",
        **{
            f"set_{name}": (
                f"struct<changed_at:timestamp_ntz,change_id:bigint,value:{JOBS.columns[name]}>"
            )
            for name in UPDATABLE_COLUMNS
        },
        "updated": "boolean",
        "deleted": "boolean",
    },
    key=("job_id",),
)


def scoring_stream(
    descriptions: DataFrame, store: Store, settings: KeywordSettings = KeywordSettings()
) -> DataStreamWriter:
    """Score each pending job when its description arrives. Scored jobs are not rescored."""

    def deduplicate_descriptions(batch_df: DataFrame) -> DataFrame:
        return batch_df.select(DESCRIPTION_PATH_COLUMN, "description").dropDuplicates(
            [DESCRIPTION_PATH_COLUMN]
        )

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        score_waiting_jobs(transaction, batch_df, datetime.now(timezone.utc), settings)

    return build_store_writer(
        descriptions, store, "scoring", merge_batch, deduplicate_descriptions
    )


def change_stream(changes: DataFrame, store: Store) -> DataStreamWriter:
    """Apply change requests with last-write-wins semantics by event time. Deletes are permanent.

    A micro-batch only sets columns for which it has the latest request, so it doesn't revert
    other writers' updates.
    """

    def apply_changes(transaction: Transaction, requests_df: DataFrame) -> None:
        incoming_df = compute_net_changes(requests_df)
        existing_df = transaction.read(NET_CHANGES).join(
            incoming_df, "job_id", "left_semi"
        )
        run_concurrently(
            store.spark,
            lambda: transaction.upsert(
                NET_CHANGES, compute_net_changes(existing_df.unionByName(incoming_df))
            ),
            lambda: apply_job_changes(
                transaction, filter_newer_assignments(incoming_df, existing_df)
            ),
        )

    def merge_batch(transaction: Transaction, requests_df: DataFrame) -> None:
        transaction.create(NET_CHANGES)
        run_concurrently(
            store.spark,
            lambda: apply_changes(transaction, requests_df),
            lambda: transaction.upsert(
                REJECTED_CHANGES, get_rejected_requests(requests_df)
            ),
        )

    return build_store_writer(
        parse_change_requests(changes), store, "job-changes", merge_batch
    )
