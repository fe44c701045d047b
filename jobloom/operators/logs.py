"""Parse and aggregate the store's operation logs, given as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    regexp_extract,
    regexp_substr,
    rint,
    substring,
    when,
)

from jobloom.operators.rows import with_columns_no_pushdown, top_per_group

_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9],[0-9]{3}"
)
_SECONDS_PATTERN = r"[0-9]+\.[0-9]{2}"
_MESSAGE_PATTERN = (
    rf"\A(?!0000){_TIMESTAMP_PATTERN} - [A-Z]+ - ("
    r"Starting \w+ - args:"
    rf"|Completed \w+ in {_SECONDS_PATTERN}s"
    rf"|(?:Database error|Error) in \w+ after {_SECONDS_PATTERN}s:)"
)
_OPERATION_PATTERN = r"\A(?:Starting|Completed|Database error in|Error in) (\w+)"


def tail_logs(logs: DataFrame, num_lines: int = 20) -> DataFrame:
    """Return the last `num_lines` lines of each log, with `tail_no` numbering them in order from 1."""
    tail = top_per_group(logs, ["log_id"], [desc("line_no")], num_lines, "from_end")
    tail_no = F.max("from_end").over(Window.partitionBy("log_id")) - col("from_end") + 1
    return tail.select("log_id", "line_no", tail_no.alias("tail_no"), "line")


def parse_operation_events(logs: DataFrame) -> DataFrame:
    """Parse operation log lines into `log_date`, `operation`, `event` and `seconds`."""
    message = col("message")
    event = (
        when(message.startswith("Starting"), "started")
        .when(message.startswith("Completed"), "completed")
        .otherwise("failed")
    )
    return (
        with_columns_no_pushdown(
            logs, message=regexp_extract("line", _MESSAGE_PATTERN, 1)
        )
        .filter(message != "")
        .select(
            substring("line", 1, 10).try_cast("date").alias("log_date"),
            regexp_extract(message, _OPERATION_PATTERN, 1).alias("operation"),
            event.alias("event"),
            regexp_substr(message, lit(_SECONDS_PATTERN))
            .cast("double")
            .alias("seconds"),
        )
        .filter(col("log_date").isNotNull())
    )


def daily_operation_stats(logs: DataFrame) -> DataFrame:
    """Aggregate started, completed and failed counts and durations per day and operation."""
    events = ("started", "completed", "failed")
    # Sum whole centiseconds so the total is exact regardless of task completion order.
    centiseconds = rint(col("seconds") * 100)
    return (
        parse_operation_events(logs)
        .groupBy("log_date", "operation")
        .agg(
            *(count_if(col("event") == event).alias(event) for event in events),
            (F.sum(centiseconds) / 100).alias("total_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
