"""Readers for directory trees of many small files: <root>/<platform>/<company code>/<file>."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    element_at,
    format_string,
    lit,
    lower,
    replace,
    split,
    url_decode,
    xxhash64,
)

from jobloom.schemas import DESCRIPTIONS, PAYLOADS


def description_path() -> Column:
    """Build a posting's description key, formatted as a path in this directory layout."""
    parts = lower("platform"), "company_code", "platform_job_id"
    return format_string("descriptions/%s/%s/%s.parquet", *parts)


def _board_columns_from_path() -> dict[str, Column]:
    # Spark reports file paths as URIs. Escape '+' so that url_decode doesn't turn it into a space.
    segments = split(replace("_metadata.file_path", lit("+"), lit("%2B")), "/")
    return {
        "platform": url_decode(element_at(segments, -3)),
        "company_code": url_decode(element_at(segments, -2)),
    }


def read_description_files(spark: SparkSession, root: str) -> DataFrame:
    """Read per-job Parquet files (`job_id`, `description`) into the descriptions schema."""
    raw_df = spark.read.schema("job_id STRING, description STRING").parquet(
        f"{root}/*/*"
    )
    keyed_df = raw_df.withColumns(
        {**_board_columns_from_path(), "platform_job_id": col("job_id")}
    )
    return DESCRIPTIONS.conform(
        keyed_df.withColumn("description_path", description_path())
    )


def read_response_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each saved response body as a payload, using the file's mtime as the fetch time."""
    modified_at = convert_timezone(None, lit("UTC"), "_metadata.file_modification_time")
    fetch_columns = {
        "fetch_id": xxhash64("_metadata.file_path", "_metadata.file_modification_time"),
        "fetched_at": modified_at,
        "landed_at": modified_at,
        "http_status": lit(200),
        "body": col("value"),
    }
    raw_df = spark.read.text(f"{root}/*/*", wholetext=True)
    return PAYLOADS.conform(
        raw_df.withColumns({**_board_columns_from_path(), **fetch_columns})
    )
