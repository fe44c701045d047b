"""Match free-text locations against a target country.

A gazetteer (an exact-match lookup from location to country code) is used instead of a geocoder.
It is joined without a hint: Spark broadcasts it while it is under the session's broadcast
threshold, and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lower, when

# A remote posting that mentions this location matches regardless of the target country.
REMOTE_LOCATION = "United States"


def is_remote_in(location: Column, country: str) -> Column:
    """Return whether the location contains 'remote' and either the country code or `REMOTE_LOCATION`.

    The code is matched as a plain substring, so 'US' also matches 'REMOTE AUSTRIA'.
    """
    return lower(location).contains("remote") & (
        location.contains(REMOTE_LOCATION) | location.contains(country)
    )


def get_known_locations(gazetteer: DataFrame, country: str) -> DataFrame:
    """Return the gazetteer entries that have a country code, with an `in_country` flag."""
    code = col("country_code")
    return gazetteer.filter(code.isNotNull()).withColumn("in_country", code == country)


def flag_location_match(
    df: DataFrame, column: str, gazetteer: DataFrame, country: str
) -> DataFrame:
    """Add `<column>_wanted`, true if the gazetteer maps the value to the country or it is remote there."""
    location = col(column)
    matched_location = col("_place")
    country_locations = gazetteer.filter(col("country_code") == country).selectExpr(
        "location AS _place"
    )
    is_match = matched_location.isNotNull() | (
        location.isNotNull() & is_remote_in(location, country)
    )
    joined = df.join(country_locations, location == matched_location, "left")
    return joined.withColumn(f"{column}_wanted", is_match).drop("_place")


def resolve_locations(jobs: DataFrame, gazetteer: DataFrame, country: str) -> DataFrame:
    """Return the match result for each distinct job location and the rule that decided it."""
    location_counts = (
        jobs.filter(col("location").isNotNull())
        .groupBy("location")
        .agg(count("*").alias("job_count"))
    )
    is_remote = is_remote_in(col("location"), country)
    code = col("country_code")
    decided_by = (
        when(is_remote, "remote")
        .when(code.isNotNull(), "gazetteer")
        .otherwise("unknown")
    )
    return location_counts.join(gazetteer, "location", "left").withColumns(
        {"decided_by": decided_by, "wanted": is_remote | code.eqNullSafe(country)}
    )
