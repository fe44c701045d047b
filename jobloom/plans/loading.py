"""Load rows into the store, enforcing not-null, length, unique and foreign key constraints."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from jobloom.operators.integrity import (
    ConstraintError,
    validate_inserts,
    require_unique,
    with_defaults,
)
from jobloom.operators.lookup import filter_by_ids
from jobloom.schemas import Table
from jobloom.session import run_concurrently
from jobloom.sources.store import Snapshot, Store, Transaction

# Rejected rows that aren't already in the store, as JSON, with the latest rejection reason.
REJECTED_ROWS = Table(
    "refused_rows",
    {"table_name": "string", "content": "string", "reason": "string"},
    key=("table_name", "content"),
)

TableLoads = Sequence[tuple[Table, DataFrame]]


def read_parent_tables(snapshot: Snapshot, table: Table) -> dict[str, DataFrame]:
    """Map each foreign key column to the rows of its parent table."""
    return {
        column: (
            snapshot.read(parent)
            if snapshot.has(parent)
            else parent.empty(snapshot.spark)
        )
        for column, parent in table.parents.items()
    }


def _validate_rows(
    transaction: Transaction, table: Table, rows: DataFrame, run_time: datetime
) -> DataFrame:
    transaction.create(table)
    rows = with_defaults(rows, table, run_time)
    return validate_inserts(
        rows, table, transaction.read(table), read_parent_tables(transaction, table)
    )


def append_validated(
    transaction: Transaction, table: Table, rows: DataFrame, run_time: datetime
) -> DataFrame:
    """Append rows with the table's defaults, or raise ConstraintError with sample violations."""
    validated = _validate_rows(transaction, table, rows, run_time)
    violations = validated.filter("reason IS NOT NULL").select(
        "reason", to_json(struct("*"))
    )
    if examples := violations.take(5):
        details = "; ".join(f"{reason} in {row[:200]}" for reason, row in examples)
        raise ConstraintError(f"{table.name}: {details}")
    return transaction.append(table, validated)


def insert_rows(store: Store, loads: TableLoads, run_time: datetime) -> None:
    """Insert all rows atomically, parent tables first. Any invalid row raises ConstraintError."""
    with store.transaction() as transaction:
        for table, rows in loads:
            append_validated(transaction, table, rows, run_time)


def load_valid_rows(store: Store, loads: TableLoads, run_time: datetime) -> DataFrame:
    """Insert the rows that satisfy the constraints, parent tables first, and quarantine the rest.

    Returns each input row's `table_name`, `id`, `accepted` flag and rejection `reason`.
    A row that references a rejected row is also rejected. The load is idempotent.
    """
    outcomes = []
    with store.transaction() as transaction:
        for table, rows in loads:
            validated = _validate_rows(transaction, table, rows, run_time)
            validated = validated.withColumn("table_name", lit(table.name))
            transaction.append(table, validated.filter("reason IS NULL"))
            _quarantine_rows(transaction, table, validated.filter("reason IS NOT NULL"))
            outcomes.append(
                validated.selectExpr("table_name", "id", "reason IS NULL", "reason")
            )
    return reduce(DataFrame.union, outcomes).toDF(
        "table_name", "id", "accepted", "reason"
    )


def _quarantine_rows(
    transaction: Transaction, table: Table, rejected: DataFrame
) -> None:
    content = to_json(struct(*table.columns)).alias("content")
    existing = filter_by_ids(transaction.read(table), rejected.select("id")).select(
        content
    )
    rejected = rejected.select("table_name", content, "reason").distinct()
    transaction.upsert(REJECTED_ROWS, rejected.join(existing, "content", "left_anti"))


def import_rows(store: Store, loads: TableLoads, run_time: datetime) -> None:
    """Import exported rows as is, filling nulls with the declared defaults.

    Overlong values and orphaned foreign keys are kept so that the integrity reports show them.
    A duplicate or already stored key raises DuplicateKeyError, and nothing is committed.
    """

    def import_table(transaction: Transaction, table: Table, rows: DataFrame) -> None:
        transaction.append(table, with_defaults(rows, table, run_time))
        if keys := [key for key in (table.key, *table.unique) if key]:
            require_unique(transaction.read(table), *keys)

    with store.transaction() as transaction:
        run_concurrently(
            store.spark, *(partial(import_table, transaction, *load) for load in loads)
        )
