"""Quarantine invalid input with its rejection reason for manual review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from jobloom.operators.payloads import (
    parse_responses,
    parse_postings_with_duplicates,
    deduplicate_postings,
)
from jobloom.platforms import STANDARD_PLATFORMS, Platform
from jobloom.schemas import Table
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Store, Transaction

# Invalid postings with their JSON, and broken responses with their body.
QUARANTINE = Table(
    "quarantine",
    {
        "fetch_id": "bigint",
        "posting_no": "int",
        "platform": "string",
        "company_code": "string",
        "platform_job_id": "string",
        "published": "string",
        "reason": "string",
        "content": "string",
    },
    key=("fetch_id", "posting_no"),
)
BROKEN_RESPONSE_REASON = "broken_response"
WHOLE_RESPONSE_POSTING_NO = -1


def save_quarantine(transaction: Transaction, screened: DataFrame) -> DataFrame:
    """Upsert rows with a rejection reason into the quarantine, so reruns add no duplicates."""
    rejected = screened.filter(col("reason").isNotNull())
    keyed = rejected.withColumn(
        "posting_no", coalesce("posting_no", lit(WHOLE_RESPONSE_POSTING_NO))
    )
    return transaction.upsert(QUARANTINE, keyed)


def quarantine_responses(
    store: Store,
    payloads: DataFrame,
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
) -> DataFrame:
    """Quarantine broken responses and return every fetch's `outcome` and `posting_count`."""
    content = when(col("outcome") == "broken", col("body")).alias("content")
    outcomes = parse_responses(payloads, platforms).select(
        "fetch_id", "platform", "company_code", "outcome", "posting_count", content
    )
    outcomes = materialize(outcomes.distinct(), "outcomes")
    null_columns = dict.fromkeys(
        ["posting_no", "platform_job_id", "published"], lit(None)
    )
    broken = outcomes.filter("outcome = 'broken'").withColumns(
        {**null_columns, "reason": lit(BROKEN_RESPONSE_REASON)}
    )
    with store.transaction() as transaction:
        save_quarantine(transaction, broken)
    return outcomes.drop("content")


def quarantine_postings(
    store: Store,
    payloads: DataFrame,
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
) -> DataFrame:
    """Quarantine invalid postings and return the rows written."""
    invalid = parse_postings_with_duplicates(payloads, platforms).filter(
        col("reason").isNotNull()
    )
    with store.transaction() as transaction:
        rows = deduplicate_postings(invalid).withColumnRenamed("posting", "content")
        return save_quarantine(transaction, rows)
