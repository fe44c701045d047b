"""Input conventions shared by all corpus operators.

- A document is identified by its `doc_id`. Operators that compare documents drop rows with a null
  ID and deduplicate by ID, keeping the row with the lexicographically greatest text.
- Null text is treated as an empty string, and text is never truncated.
- Extra columns never affect a result. Operators that pass them through overwrite any whose name
  collides with an output column.
- Empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

# Broadcast threshold for narrow rows (a few numbers or one word each): tens of megabytes in total.
MAX_BROADCAST_ROWS = 1_000_000


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return one full row per non-null `doc_id`. Text is shuffled only if there are duplicate IDs."""
    with_ids = documents.filter(col("doc_id").isNotNull())
    if with_ids.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return with_ids
    row_structs = with_ids.select("doc_id", struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row")))
    return row_structs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_document_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deduplicate documents and select non-null `doc_id` and `text`, plus any `extra_cols`."""
    return deduplicate_documents(documents).select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, one of `num_folds` deterministic, uniform folds."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def sample_documents(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, uniform sample of at most `limit` rows, chosen by `doc_id` hash."""
    return df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough; otherwise its join shuffles.

    Pass a known upper bound as `row_count` to avoid counting the rows.
    """
    row_count = df.count() if row_count is None else row_count
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df
