"""Integrity checks that return the rows violating the store's constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    inline_outer,
    least,
    lit,
    md5,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)

from jobloom.operators.lookup import constant
from jobloom.operators.rows import skew_join
from jobloom.schemas import COMPANIES, JOB_KEY, JOBS, Table
from jobloom.sources.scratch import materialize

# Length limits for storing a canonical posting; its `company_code` is stored as the company name.
POSTING_MAX_LENGTHS = {
    "platform_job_id": JOBS.max_lengths["platform_job_id"],
    "title": JOBS.max_lengths["title"],
    "location": JOBS.max_lengths["location"],
    "employment_type": JOBS.max_lengths["employment_type"],
    "company_code": COMPANIES.max_lengths["name"],
}


class ConstraintError(ValueError):
    """Raised when rows violate a table constraint."""


class DuplicateKeyError(ConstraintError):
    """Raised when rows violate a unique key constraint."""


def with_defaults(df: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Fill nulls with the table's declared defaults, treating missing columns as null."""
    defaults = {**table.defaults, **dict.fromkeys(table.defaults_to_run_time, run_time)}
    missing_columns = {
        name: lit(None) for name in table.columns if name not in df.columns
    }
    filled_columns = {
        name: coalesce(name, constant(value)) for name, value in defaults.items()
    }
    return table.conform(df.withColumns(missing_columns)).withColumns(filled_columns)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated key values, with their row count as `copies`."""
    return df.groupBy(*key).agg(count("*").alias("copies")).filter(col("copies") > 1)


def require_unique(df: DataFrame, *keys: Sequence[str]) -> None:
    """Raise DuplicateKeyError with a few example values if any of the keys is not unique."""
    duplicates = (
        find_duplicate_keys(df, key).select(to_json(struct(*key))) for key in keys
    )
    if examples := reduce(DataFrame.union, duplicates).take(5):
        raise DuplicateKeyError(
            f"repeated keys: {', '.join(row[0] for row in examples)}"
        )


def value_violation_reason(table: Table, values: Mapping[str, Column]) -> Column:
    """Return 'null_value' or 'too_long' if a value violates its column's constraints, else null."""
    null_checks = (
        value.isNull() for name, value in values.items() if name in table.required
    )
    limited_columns = table.max_lengths.keys() & values.keys()
    length_checks = (
        F.length(values[name]) > table.max_lengths[name]
        for name in sorted(limited_columns)
    )
    is_null, is_too_long = (
        reduce(or_, checks, lit(False)) for checks in (null_checks, length_checks)
    )
    return when(is_null, "null_value").when(is_too_long, "too_long")


def flag_orphaned_rows(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add `orphaned`, true if any non-null foreign key has no matching `id` in its parent table."""
    df = df.withColumn("orphaned", lit(False))
    for foreign_key, parent in parents.items():
        parent_ids = parent.select(
            col("id").alias(foreign_key), lit(True).alias("known")
        ).distinct()
        is_orphaned = col("orphaned") | (
            col(foreign_key).isNotNull() & col("known").isNull()
        )
        df = (
            skew_join(df, parent_ids, foreign_key, "left")
            .withColumn("orphaned", is_orphaned)
            .drop("known")
        )
    return df


def validate_inserts(
    df: DataFrame, table: Table, existing: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each row's rejection `reason`, simulating row-by-row inserts in ascending key order.

    The reason is the first of null_value, too_long, duplicate_key and unknown_parent that applies.
    Only accepted rows reserve a key. With multiple unique keys, a row may conflict with one that is
    itself rejected on another key, so rows are revalidated against the previous iteration's
    accepted rows until that set converges.
    """
    keys = [list(key) for key in (table.key, *table.unique) if key]
    distinct_rows = (
        table.conform(df).groupBy(*table.columns).agg(count("*").alias("copies"))
    )
    violation = value_violation_reason(
        table, {name: col(name) for name in table.columns}
    )
    insert_order = struct(
        *table.key, md5(to_json(struct(*table.columns))).alias("content")
    )
    incoming = flag_orphaned_rows(distinct_rows, parents).withColumns(
        {"fault": violation, "turn": insert_order}
    )
    incoming = materialize(incoming, "offered")

    def with_first_insert_order(
        candidates: DataFrame, key_owners: DataFrame
    ) -> DataFrame:
        candidates = candidates.withColumn("first_turn", col("turn"))
        for key in keys:
            first_inserts = key_owners.groupBy(*key).agg(F.min("turn").alias("holder"))
            candidates = skew_join(candidates, first_inserts, key, "left")
            candidates = candidates.withColumn(
                "first_turn", least("first_turn", "holder")
            )
            candidates = candidates.drop("holder")
        return candidates

    incoming = incoming.withColumn("taken", lit(False))
    for key in keys:
        conflicts = skew_join(
            existing.select(*key), incoming.select(*key).distinct(), key, "left_semi"
        )
        incoming = skew_join(
            incoming, conflicts.distinct().withColumn("held", lit(True)), key, "left"
        )
        incoming = incoming.withColumn("taken", expr("taken OR held IS NOT NULL")).drop(
            "held"
        )

    is_eligible = expr("fault IS NULL AND NOT orphaned AND NOT taken")
    key_owners = incoming.filter(is_eligible)
    while True:
        validated = materialize(with_first_insert_order(incoming, key_owners), "judged")
        accepted = validated.filter(is_eligible & (col("turn") == col("first_turn")))
        insert_orders = accepted.select("turn").union(key_owners.select("turn"))
        if (
            len(keys) < 2
            or insert_orders.groupBy("turn").count().filter("count = 1").isEmpty()
        ):
            break
        key_owners = accepted

    copy_no = explode(sequence(lit(1), col("copies")))
    is_exact_duplicate = (col("copy") > 1) & ~col("orphaned") & lit(bool(keys))
    is_duplicate = col("taken") | (col("first_turn") < col("turn")) | is_exact_duplicate
    reason = when(is_duplicate, "duplicate_key").when(col("orphaned"), "unknown_parent")
    validated = validated.withColumn("copy", copy_no)
    return validated.select(*table.columns, coalesce("fault", reason).alias("reason"))


def find_duplicate_jobs(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Return postings stored more than once, with all their ids and the id to keep."""
    keyed_jobs = jobs.dropna(subset=JOB_KEY)
    # Counting first is cheap, and limits collect_list to the few duplicated keys.
    groups = (
        skew_join(
            keyed_jobs, find_duplicate_keys(keyed_jobs, JOB_KEY), JOB_KEY, "left_semi"
        )
        .groupBy(*JOB_KEY)
        .agg(
            count("*").alias("job_count"),
            F.min("id").alias("keep_id"),
            sort_array(collect_list("id")).alias("job_ids"),
        )
    )
    company_names = companies.selectExpr("id AS company_id", "name AS company_name")
    enriched = groups.join(company_names, "company_id", "left")
    return enriched.select(*JOB_KEY, "company_name", "job_count", "keep_id", "job_ids")


def find_overlong_values(
    df: DataFrame, max_lengths: Mapping[str, int], keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols`, `column_name`, `value_length` and `max_length` for each overlong value."""
    length_structs = (
        struct(
            lit(name).alias("column_name"),
            F.length(name).alias("value_length"),
            lit(limit).alias("max_length"),
        )
        for name, limit in max_lengths.items()
    )
    lengths = df.select(*keep_cols, inline(array(*length_structs)))
    return lengths.filter(col("value_length") > col("max_length"))


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return the null count, longest value length and violation count of each declared column."""

    def profile_column(name: str, data_type: str) -> Column:
        limit = lit(table.max_lengths.get(name)).cast("int")
        length = F.length(name) if data_type == "string" else lit(None).cast("int")
        is_missing = col(name).isNull() & lit(name in table.required)
        return struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(data_type).alias("column_type"),
            lit(name in table.required).alias("required"),
            limit.alias("max_length"),
            count_if(col(name).isNull()).alias("null_count"),
            F.max(length).alias("longest"),
            count_if(is_missing | (length > limit)).alias("violations"),
        )

    profiles = array(
        *(profile_column(name, data_type) for name, data_type in table.columns.items())
    )
    return df.agg(profiles.alias("profiles")).select(inline_outer("profiles"))


def find_orphans(
    companies: DataFrame,
    jobs: DataFrame,
    applications: DataFrame,
    descriptions: DataFrame,
) -> DataFrame:
    """Return rows with dangling foreign keys, and descriptions that no job references."""

    def find_dangling_refs(
        kind: str, df: DataFrame, foreign_key: str, parent_keys: DataFrame
    ) -> DataFrame:
        orphans = df.dropna(subset=[foreign_key]).join(
            parent_keys.toDF(foreign_key), foreign_key, "left_anti"
        )
        return orphans.select(
            lit(kind), col("id").cast("string"), col(foreign_key).cast("string")
        )

    path_col = "description_path"
    jobs_with_path = jobs.filter(col(path_col) != "")
    unreferenced = descriptions.join(
        jobs.select(path_col).distinct(), path_col, "left_anti"
    )
    violations = [
        find_dangling_refs(
            "job_without_company", jobs, "company_id", companies.select("id")
        ),
        find_dangling_refs(
            "application_without_job", applications, "job_id", jobs.select("id")
        ),
        find_dangling_refs(
            "job_without_description",
            jobs_with_path,
            path_col,
            descriptions.select(path_col),
        ),
        unreferenced.select(
            lit("description_without_job"), path_col, lit(None).cast("string")
        ),
    ]
    return reduce(DataFrame.union, violations).toDF("kind", "row_key", "missing_key")


def description_control_totals(descriptions: DataFrame) -> DataFrame:
    """Compute per-board control totals to reconcile a rewritten descriptions table with its source."""
    text = col("description")
    length = coalesce(F.length(text), lit(0))
    longest_path = F.min(struct(-length, "description_path"))["description_path"]
    return descriptions.groupBy("platform", "company_code").agg(
        count("*").alias("description_count"),
        count_if(text.isNull()).alias("null_count"),
        count_if(text == "").alias("empty_count"),
        F.sum(length).alias("total_chars"),
        longest_path.alias("longest_path"),
    )
