"""Exactly-once sink that merges a stream's micro-batches into a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number
from pyspark.sql.streaming import DataStreamWriter

from jobloom.session import estimate_partition_count
from jobloom.sources.landing import Landing
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Store, Transaction


def build_store_writer(
    stream: DataFrame,
    store: Store,
    name: str,
    merge_batch: Callable[[Transaction, DataFrame], object],
    prepare_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Build a writer that commits one transaction per batch. The caller sets a trigger and starts it.

    The checkpoint is kept in the store under `name`, so a restart resumes automatically. The batch
    id is committed together with the batch's writes: if the job fails between that commit and
    Spark's own checkpoint, the replayed batch is detected and skipped.

    `prepare_batch` reduces a batch to the input of `merge_batch`. Its result is materialized so
    that it is computed only once.
    """
    progress_key = f"stream/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.snapshot().progress(progress_key)
        if last_committed_id is not None and batch_id <= last_committed_id:
            # Upstream stateful operators still need to process the replayed batch.
            batch_df.write.format("noop").mode("append").save()
            return
        prepared_df = materialize(prepare_batch(batch_df), name, read_with=store.spark)
        with store.transaction() as transaction:
            merge_batch(transaction, prepared_df)
            transaction.record(progress_key, batch_id)

    checkpoint_path = f"{store.root}/_streams/{name}"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def backfill(
    history: DataFrame,
    landing: Landing,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_deliveries: int = 3,
) -> None:
    """Replay a table through a streaming job in several deliveries, in arbitrary row order.

    The job stops after each delivery and resumes from its checkpoint for the next. Duplicate rows
    are spread across deliveries to simulate crawler retries.
    """
    # The number of state partitions is fixed when a stream first starts, and every batch writes all
    # of them. Size them for this history, in a separate session dedicated to the stream.
    session = landing.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", estimate_partition_count(history))
    landing = replace(landing, spark=session)
    key_columns = landing.table.key
    duplicate_rank = row_number().over(
        Window.partitionBy(*key_columns).orderBy(*key_columns)
    )
    delivery_col = pmod(
        F.hash(*key_columns).cast("bigint") + duplicate_rank, lit(num_deliveries)
    )
    partitioned_df = materialize(
        history.withColumn("delivery", delivery_col), "history", "delivery"
    )
    for delivery in range(num_deliveries):
        landing.deliver(partitioned_df.filter(col("delivery") == delivery))
        run_available_now(build_writer(landing.stream()))
