"""Export the selected postings of each platform's latest run as JSON for external consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    length,
    lit,
    lower,
    pmod,
    xxhash64,
)

from jobloom.operators.canonical import join_known_companies
from jobloom.plans.editing import touch_companies
from jobloom.platforms import STANDARD_PLATFORMS, Platform
from jobloom.schemas import COMPANIES, POSTINGS, Table
from jobloom.sources.store import Snapshot, Store, Transaction

# Hash companies into shards: one partition per company would create millions of small files.
POSTING_FILES = Table(
    "posting_files",
    {
        **POSTINGS.columns,
        "company_id": "bigint",
        "platform_folder": "string",
        "shard": "int",
    },
    format="json",
    partition_by=("platform_folder", "shard"),
)
COMPANY_SHARDS = 4
_SHARD_COUNTS_KEY = "posting_files/shards"


def _shard(company_code: Column, num_shards: int) -> Column:
    return pmod(xxhash64(company_code), lit(num_shards)).cast("int")


def save_posting_files(
    transaction: Transaction,
    postings: DataFrame,
    num_shards: int,
    platforms: Sequence[Platform],
) -> DataFrame:
    """Overwrite the given platforms' JSON partitions with the postings and read them back."""
    folders = [platform.name.lower() for platform in platforms]
    is_stale = col("platform_folder").isin(folders)
    transaction.create(POSTING_FILES)
    transaction.rewrite(
        POSTING_FILES, lambda df: df.filter(is_stale), lambda df: df.limit(0)
    )
    for folder in folders:
        transaction.record(f"{_SHARD_COUNTS_KEY}/{folder}", num_shards)
    shard = _shard(col("company_code"), num_shards)
    sharded = postings.withColumns(
        {"platform_folder": lower("platform"), "shard": shard}
    )
    return transaction.append(
        POSTING_FILES, sharded.hint("rebalance", *POSTING_FILES.partition_by)
    )


def read_company_postings(
    snapshot: Snapshot, platform: str, company_code: str
) -> DataFrame:
    """Read one board's postings from its platform's latest run, scanning only its shard."""
    num_shards = snapshot.progress(f"{_SHARD_COUNTS_KEY}/{platform.lower()}") or 1
    return snapshot.read(POSTING_FILES).filter(
        (col("platform_folder") == platform.lower())
        & (col("shard") == _shard(lit(company_code), num_shards))
        & (col("company_code") == company_code)
    )


def export_postings(
    store: Store,
    selected_postings: DataFrame,
    num_shards: int = COMPANY_SHARDS,
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
) -> DataFrame:
    """Write the canonical postings of known boards as JSON and return a per-company summary."""
    with store.transaction() as transaction:
        postings = join_known_companies(selected_postings, transaction.read(COMPANIES))
        written = save_posting_files(transaction, postings, num_shards, platforms)
        updated_companies = touch_companies(transaction, written).selectExpr(
            "id AS company_id", "updated_at"
        )
        base_path = next(reversed(transaction.parts(POSTING_FILES)), None)
    company_columns = ["company_id", "company_code", "platform"]
    totals = written.groupBy(*company_columns, *POSTING_FILES.partition_by).agg(
        count("*").alias("job_count"),
        F.sum(length("description")).alias("description_chars"),
        F.max("published_date").alias("latest_published"),
    )
    partition_dirs = (
        concat_ws("=", lit(name), name) for name in POSTING_FILES.partition_by
    )
    path = concat_ws("/", lit(base_path), *partition_dirs)
    summary = totals.join(updated_companies, "company_id").withColumn("file_path", path)
    return summary.drop(*POSTING_FILES.partition_by)
