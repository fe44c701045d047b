"""Build upserts for the companies table from observed job boards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from jobloom.operators.rows import with_new_ids
from jobloom.schemas import COMPANY_KEY


def build_new_companies(
    boards: DataFrame, companies: DataFrame, id_offset: int
) -> DataFrame:
    """Build company rows for the boards that are not yet in `companies`.

    `boards` has one row per (name, platform) with its `seen_at`; other columns are passed through.
    """
    new_boards = boards.join(companies, COMPANY_KEY, "left_anti")
    null_string = lit(None).cast("string")
    return with_new_ids(new_boards, COMPANY_KEY, id_offset).withColumns(
        {"type": null_string, "description": null_string, "updated_at": col("seen_at")}
    )


def refresh_company_timestamps(boards: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the companies matching `boards`, with `updated_at` advanced to `seen_at` if later."""
    matched = companies.join(boards, COMPANY_KEY)
    return matched.withColumn("updated_at", greatest("updated_at", "seen_at"))


def build_company_upserts(
    boards: DataFrame, companies: DataFrame, id_offset: int
) -> DataFrame:
    """Return one company row per board, with `outcome` set to 'added' or 'updated'."""
    added = build_new_companies(boards, companies, id_offset).withColumn(
        "outcome", lit("added")
    )
    updated = refresh_company_timestamps(boards, companies).withColumn(
        "outcome", lit("updated")
    )
    return updated.unionByName(added)
