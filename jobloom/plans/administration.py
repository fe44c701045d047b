"""Store administration: table creation, health checks, SQL queries and compaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from jobloom.operators.lookup import constant
from jobloom.schemas import REQUIRED_TABLES, Table
from jobloom.sources.store import MissingTablesError, Snapshot, Store


def create_tables(store: Store, tables: Sequence[Table] = REQUIRED_TABLES) -> list[str]:
    """Create any missing tables and return their names. Existing tables are left unchanged."""
    with store.transaction() as transaction:
        return [table.name for table in tables if transaction.create(table)]


def get_max_id(snapshot: Snapshot, table: Table) -> int:
    """Return the highest id in use for the table. New ids must be greater.

    Ids referenced by foreign keys count as in use, so orphaned rows never end up pointing to a
    new row.
    """
    ids = snapshot.read(table).select("id")
    for child in filter(snapshot.has, REQUIRED_TABLES):
        for foreign_key, parent in child.parents.items():
            if parent.name == table.name:
                ids = ids.union(snapshot.read(child).select(foreign_key))
    return max(ids.agg(F.max("id")).first()[0] or 0, 0)


def build_health_report(
    store: Store, required_tables: Sequence[Table] = REQUIRED_TABLES
) -> DataFrame:
    """Return each existing or required table's row count, columns and status (OK, Empty or Missing)."""
    snapshot = store.snapshot()
    required_names = {table.name for table in required_tables}
    existing_tables = {table.name: table for table in snapshot.tables()}

    def summarize_table(name: str) -> DataFrame:
        if name in existing_tables:
            df = snapshot.read(existing_tables[name])
            count_expr = count("*")
            columns = snapshot.column_names(existing_tables[name])
        else:
            df = store.spark.range(1)
            count_expr = lit(None)
            columns = None
        return df.select(
            lit(name).alias("table_name"),
            lit(name in required_names).alias("required"),
            count_expr.cast("bigint").alias("row_count"),
            lit(columns).cast("array<string>").alias("column_names"),
        )

    row_count = col("row_count")
    status = (
        when(row_count > 0, "OK").when(row_count == 0, "Empty").otherwise("Missing")
    )
    summaries = map(summarize_table, sorted(existing_tables.keys() | required_names))
    return reduce(DataFrame.union, summaries).withColumn("status", status)


def check_health(
    store: Store, required_tables: Sequence[Table] = REQUIRED_TABLES
) -> DataFrame:
    """Return the health report, or raise MissingTablesError listing every missing table."""
    snapshot = store.snapshot()
    if missing := [table.name for table in required_tables if not snapshot.has(table)]:
        raise MissingTablesError(missing)
    return build_health_report(store, required_tables)


def run_sql(
    store: Store, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL query against the store's tables, binding `:name` parameters as literal values.

    Tables are registered as temp views only while the query is analysed. Any session views that
    they shadow are restored afterwards.
    """
    spark, snapshot = store.spark, store.snapshot()
    referenced_tables = [
        table for table in snapshot.tables() if table.name in query.lower()
    ]
    shadowed_views = {
        table.name: spark.table(table.name)
        for table in referenced_tables
        if spark.catalog.tableExists(table.name)
        and spark.catalog.getTable(table.name).isTemporary
    }
    bind_values = {name: constant(value) for name, value in (parameters or {}).items()}
    try:
        for table in referenced_tables:
            snapshot.read(table).createOrReplaceTempView(table.name)
        return spark.sql(query, bind_values)
    finally:
        for table in referenced_tables:
            spark.catalog.dropTempView(table.name)
        for name, view in shadowed_views.items():
            view.createOrReplaceTempView(name)


def compact(
    store: Store, table: Table, replacement_df: DataFrame | None = None
) -> DataFrame:
    """Rewrite a table as a few large files sorted by key, using `replacement_df` as its data if given.

    The files hold disjoint key ranges, so a lookup by key reads one row group.
    """
    sort_cols = [*table.partition_by, *table.key]
    with store.transaction() as transaction:
        df = transaction.read(table) if replacement_df is None else replacement_df
        if table.key:
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        else:
            df = df.hint("rebalance", *table.partition_by)
        return transaction.replace(table, df)
