"""Parse, validate and apply requests to update or delete stored jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    is_variant_null,
    length,
    lit,
    schema_of_variant,
    struct,
    when,
)

from jobloom.functions.json_text import get_parsed_value, json_type, parse_json_strict
from jobloom.functions.times import time_bucket_keys
from jobloom.operators.lookup import constant, require_columns
from jobloom.operators.rows import (
    with_columns_no_pushdown,
    with_sequence_windows,
    skew_join,
)
from jobloom.schemas import JOBS

UPDATABLE_COLUMNS = ("title", "employment_type", "location", "compensation", "score")


def parse_change_requests(changes: DataFrame) -> DataFrame:
    """Add a rejection `reason` to invalid updates and `set_<column>` assignments to valid ones.

    Each `set_<column>` is a (changed_at, change_id, value) struct, or null if the request omits the
    column. This distinguishes 'set to null' from 'unchanged', and taking the maximum struct gives
    last-write-wins semantics.
    """
    is_update = col("change_kind") == "update"
    schema = f"STRUCT<{', '.join(f'{name}: VARIANT' for name in UPDATABLE_COLUMNS)}>"
    parsed = changes.withColumn(
        "_document", parse_json_strict(col("attributes"), schema)
    )
    requests = with_columns_no_pushdown(
        parsed, _given=get_parsed_value(col("_document"))
    )
    attributes = col("_given")

    reason = when(~is_update, None).when(attributes.isNull(), "not_a_json_object")
    for name in UPDATABLE_COLUMNS:
        is_null = is_variant_null(attributes[name])
        if name in JOBS.required:
            reason = reason.when(is_null, f"null_{name}")
        is_wrong_type = (
            attributes[name].isNotNull()
            & ~is_null
            & ~_matches_sql_type(attributes[name], JOBS.columns[name])
        )
        reason = reason.when(is_wrong_type, f"wrong_type_{name}")

    def build_assignment(name: str) -> Column:
        value = attributes[name].try_cast(JOBS.columns[name]).alias("value")
        should_assign = (
            is_update & col("reason").isNull() & attributes[name].isNotNull()
        )
        return when(should_assign, struct("changed_at", "change_id", value))

    return (
        with_columns_no_pushdown(requests, reason=reason)
        .withColumns(
            {f"set_{name}": build_assignment(name) for name in UPDATABLE_COLUMNS}
        )
        .withColumns(
            {
                "updated": is_update & col("reason").isNull(),
                "deleted": col("change_kind") == "delete",
            }
        )
        .drop("_document", "_given")
    )


def _matches_sql_type(value: Column, sql_type: str) -> Column:
    if sql_type == "int":
        return (schema_of_variant(value) == "BIGINT") & value.try_cast(
            "int"
        ).isNotNull()
    return json_type(value) == ("string" if sql_type == "string" else "number")


def compute_net_changes(requests: DataFrame) -> DataFrame:
    """Aggregate requests into one row per `job_id`: the latest assignments, `updated` and `deleted`.

    The aggregation is order-independent and idempotent, and its output can be aggregated again
    with later requests.
    """
    change_columns = [
        *(f"set_{name}" for name in UPDATABLE_COLUMNS),
        "updated",
        "deleted",
    ]
    accepted = requests.filter(col("updated") | col("deleted"))
    return accepted.groupBy("job_id").agg(
        *(F.max(name).alias(name) for name in change_columns)
    )


def filter_newer_assignments(
    new_changes: DataFrame, previous_changes: DataFrame
) -> DataFrame:
    """Null out assignments in `new_changes` that are not newer than those in `previous_changes`.

    Stale assignments have already been processed, and another job may have changed their columns
    since.
    """
    set_columns = [f"set_{name}" for name in UPDATABLE_COLUMNS]
    previous = previous_changes.select("job_id", struct(*set_columns).alias("before"))
    null_if_stale = {
        name: when(col(name) <= col("before")[name], None) for name in set_columns
    }
    newer_assignments = {
        name: when_stale.otherwise(col(name))
        for name, when_stale in null_if_stale.items()
    }
    return (
        new_changes.join(previous, "job_id", "left")
        .withColumns(newer_assignments)
        .drop("before")
    )


def _updated_column_values() -> dict[str, Column]:
    """Return an expression per updatable column that applies its `set_<column>`, if present."""
    return {
        name: expr(f"if(set_{name} IS NULL, {name}, set_{name}.value)")
        for name in UPDATABLE_COLUMNS
    }


def apply_changes(jobs: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Apply net changes to `jobs`, dropping deleted rows and updating the rest."""
    joined = jobs.join(net_changes.withColumnRenamed("job_id", "id"), "id", "left")
    return (
        joined.filter("deleted IS NOT TRUE")
        .withColumns(_updated_column_values())
        .select(*jobs.columns)
    )


def validate_max_lengths(requests: DataFrame) -> DataFrame:
    """Reject updates that exceed a column's maximum length, preserving existing rejections."""
    reason = when(col("reason").isNotNull(), col("reason"))
    for name in filter(JOBS.max_lengths.get, UPDATABLE_COLUMNS):
        is_too_long = length(f"set_{name}.value") > JOBS.max_lengths[name]
        reason = reason.when(is_too_long, f"too_long_{name}")
    requests = requests.withColumn("reason", reason)
    is_accepted = col("updated") & col("reason").isNull()
    valid_assignments = {
        f"set_{name}": when(is_accepted, col(f"set_{name}"))
        for name in UPDATABLE_COLUMNS
    }
    return requests.withColumns({**valid_assignments, "updated": is_accepted})


def compute_request_outcomes(jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each distinct request's `outcome` and resulting job state, as if applied sequentially.

    The outcome is not_found, deleted, refused or updated. A column's value after a request is the
    running maximum of its assignments, so a job's requests need not be in the same partition.
    """
    running_state = with_sequence_windows(
        requests.drop("attributes"),
        keys=["job_id"],
        order=["changed_at", "change_id"],
        blocks=time_bucket_keys("changed_at"),
        sum_before={"earlier_deletes": col("deleted").cast("int")},
        greatest_before={
            f"was_{name}": col(f"set_{name}") for name in UPDATABLE_COLUMNS
        },
    ).withColumns(
        {
            f"set_{name}": greatest(f"set_{name}", f"was_{name}")
            for name in UPDATABLE_COLUMNS
        }
    )
    existing_jobs = jobs.select(
        col("id").alias("job_id"), *UPDATABLE_COLUMNS, lit(True).alias("known")
    )
    outcome = (
        when(col("known").isNull() | (col("earlier_deletes") > 0), "not_found")
        .when(col("deleted"), "deleted")
        .when(col("updated"), "updated")
        .otherwise("refused")
    )
    job_exists = outcome.isin("updated", "refused")
    values = (
        when(job_exists, value).alias(name)
        for name, value in _updated_column_values().items()
    )
    joined = skew_join(running_state, existing_jobs, "job_id", "left")
    return joined.select("change_id", "job_id", outcome.alias("outcome"), *values)


def update_row(df: DataFrame, row_id: int, values: Mapping[str, object]) -> DataFrame:
    """Return the row matching `row_id`, if any, with the given column values applied."""
    require_columns(df, values)
    assignments = {name: constant(value) for name, value in values.items()}
    return df.filter(col("id") == row_id).withColumns(assignments)
