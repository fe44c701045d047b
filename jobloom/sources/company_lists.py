"""Parser for manually maintained company CSV files with the header Company,URL,Platform."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, from_csv, lit, when

from jobloom.schemas import Table

COMPANY_CSV = Table(
    "classified_companies",
    {"Company": "string", "URL": "string", "Platform": "string"},
    format="csv",
)

# Spark's CSV reader silently repairs stray quotes, so detect malformed lines with a regex.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"


def parse_lines(lines_df: DataFrame, platforms: Sequence[str]) -> DataFrame:
    """Parse `company_code` and `platform` from each line and add a skip `reason` (null if valid)."""
    record = from_csv("line", lit(COMPANY_CSV.ddl), {"escape": '"'})
    fields = {"company_code": col("record.Company"), "platform": col("record.Platform")}
    skip_reason = (
        when(~col("line").rlike(_RECORD_PATTERN), "malformed")
        .when(coalesce("company_code", lit("")) == "", "no_company")
        .when(~coalesce("platform", lit("")).isin(list(platforms)), "other_platform")
    )
    parsed_df = lines_df.withColumn("record", record).withColumns(fields).drop("record")
    return parsed_df.withColumn("reason", skip_reason)
