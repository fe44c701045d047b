"""Timestamp helpers. All values are UTC wall-clock times, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    timestamp_diff,
    trunc,
    when,
)

_EPOCH_MILLISECONDS = r"\A[0-9]{1,13}\z"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIME = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:\z|T{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]+)?))(?:Z|([+-]{_HOUR_MINUTE}))?\z"
)


def parse_published(text: Column) -> Column:
    """Parse epoch milliseconds, an ISO date or an ISO timestamp with optional offset; else null."""
    from_epoch = time_literal(datetime(1970, 1, 1)) + text.try_cast("bigint") * expr(
        "INTERVAL '0.001' SECOND"
    )
    local_time = regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    offset = coalesce(nullif(regexp_extract(text, _ISO_TIME, 2), lit("")), lit("00:00"))
    from_iso = local_time - offset.cast("interval hour to minute")
    return when(text.rlike(_EPOCH_MILLISECONDS), from_epoch).otherwise(from_iso)


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def time_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a `timestamp_ntz` literal."""
    return expr(f"TIMESTAMP_NTZ '{to_utc(timestamp).isoformat()}'")


def run_stamp(run_time: datetime) -> str:
    """Format a run time for use in output names, such as 20250401_020000."""
    return f"{to_utc(run_time):%Y%m%d_%H%M%S}"


def day_of(time_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(time_col).cast("date")


def week_of(time_col: str) -> Column:
    """Truncate a timestamp column to the Monday of its week."""
    return trunc(day_of(time_col), "week")


def month_of(time_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(day_of(time_col), "month")


def time_bucket_keys(time_col: str) -> list[Column]:
    """Return day and second bucket keys, which keep buckets small even for bursts of rows."""
    return [
        day_of(time_col),
        timestamp_diff("SECOND", time_literal(datetime.min), time_col),
    ]
