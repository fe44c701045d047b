"""Row lookups by id or by equality filters, for any table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lit, when

from jobloom.functions.times import time_literal

# Id lists up to this size are pushed down to the scan as an IN filter; larger ones are joined.
MAX_INLINE_IDS = 1000

Ids = int | Iterable[int | None] | DataFrame


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ValueError if any of the named columns is missing from the DataFrame."""
    if unknown := sorted(set(names) - set(df.columns)):
        raise ValueError(f"unknown columns: {', '.join(unknown)}")


def constant(value: object) -> Column:
    """Convert a Python value to a literal column, interpreting datetimes as UTC."""
    return time_literal(value) if isinstance(value, datetime) else lit(value)


def _build_predicate(df: DataFrame, conditions: Mapping[str, object]) -> Column:
    require_columns(df, conditions)
    predicates = (
        col(name).isNull() if value is None else col(name) == constant(value)
        for name, value in conditions.items()
    )
    return reduce(and_, predicates, lit(True))


def filter_rows(df: DataFrame, /, **conditions: object) -> DataFrame:
    """Return the rows whose columns equal the given values; None matches null."""
    return df.filter(_build_predicate(df, conditions))


def find_first(df: DataFrame, /, **conditions: object) -> DataFrame:
    """Return the matching row with the smallest id, if there is one."""
    return filter_rows(df, **conditions).orderBy("id").limit(1)


def apply_named_filters(
    df: DataFrame, filters: Mapping[str, Mapping[str, object]]
) -> DataFrame:
    """Apply named filters in one scan; return a row per match with `filter_name` and `is_first`."""
    predicates = {
        name: _build_predicate(df, conditions) for name, conditions in filters.items()
    }
    matched_names = array(
        *(when(predicate, name) for name, predicate in predicates.items())
    ).cast("array<string>")
    matches = (
        df.filter(reduce(or_, predicates.values(), lit(False)))
        .select(explode(matched_names).alias("filter_name"), "*")
        .filter(col("filter_name").isNotNull())
    )
    # Safe to broadcast: there is at most one row per filter.
    first_ids = broadcast(
        matches.groupBy("filter_name").agg(F.min("id").alias("first_id"))
    )
    joined = matches.join(first_ids, "filter_name")
    return joined.withColumn("is_first", col("id") == col("first_id")).drop("first_id")


def filter_by_ids(df: DataFrame, ids: Ids) -> DataFrame:
    """Filter rows by a single id, an iterable of ids, or the ids in a DataFrame's first column."""
    if not isinstance(ids, DataFrame):
        id_list = [ids] if isinstance(ids, int) else sorted(set(ids) - {None})
        if len(id_list) <= MAX_INLINE_IDS:
            return df.filter(col("id").isin(id_list))
        ids = df.sparkSession.createDataFrame(
            [(row_id,) for row_id in id_list], "id bigint"
        )
    return df.join(_distinct_ids(ids), "id", "left_semi").select(*df.columns)


def _distinct_ids(ids: DataFrame) -> DataFrame:
    """Deduplicate ids before the join's shuffle, so that a hot key can't cause skew."""
    return ids.select(col(ids.columns[0]).alias("id")).distinct()
