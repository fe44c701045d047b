"""Streaming company discovery from search result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from jobloom.operators.companies import build_company_upserts
from jobloom.operators.search import extract_page_links, sightings
from jobloom.plans.administration import get_max_id
from jobloom.schemas import COMPANIES, COMPANY_KEY, Table
from jobloom.session import run_concurrently
from jobloom.sources.store import Store, Transaction
from jobloom.streaming.sink import build_store_writer

# One row per micro-batch and board: its sighting count, and whether that batch inserted it.
BOARD_SIGHTINGS = Table(
    "board_sightings",
    {
        "name": "string",
        "platform": "string",
        "sightings": "bigint",
        "is_new": "boolean",
    },
)


def discovery_stream(search_pages: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert a company for each linked board. Pages are deduplicated across micro-batches."""

    def aggregate_sightings(pages_df: DataFrame) -> DataFrame:
        by_board = sightings(pages_df).groupBy(*COMPANY_KEY)
        return by_board.agg(
            count("*").alias("sightings"), F.max("fetched_at").alias("seen_at")
        )

    def merge_batch(transaction: Transaction, boards_df: DataFrame) -> None:
        max_id = get_max_id(transaction, COMPANIES)
        upserts_df = build_company_upserts(
            boards_df, transaction.read(COMPANIES), max_id
        )
        sightings_df = upserts_df.withColumn("is_new", col("outcome") == "added")
        run_concurrently(
            store.spark,
            lambda: transaction.upsert(COMPANIES, upserts_df),
            lambda: transaction.append(BOARD_SIGHTINGS, sightings_df),
        )

    return build_store_writer(
        extract_page_links(search_pages),
        store,
        "discovery",
        merge_batch,
        aggregate_sightings,
    )


def get_companies_with_sightings(store: Store) -> DataFrame:
    """Return all companies with their total `sightings` and whether the stream added them (`is_new`)."""
    snapshot = store.snapshot()
    totals_df = (
        snapshot.read(BOARD_SIGHTINGS)
        .groupBy(*COMPANY_KEY)
        .agg(F.sum("sightings").alias("sightings"), F.max("is_new").alias("is_new"))
    )
    companies_df = snapshot.read(COMPANIES).join(totals_df, COMPANY_KEY, "left")
    return companies_df.fillna({"sightings": 0, "is_new": False})
