"""List-driven collection: save the current matching postings of curated boards as raw JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    from_json,
    lit,
    rtrim,
    struct,
    to_json,
)

from jobloom.operators.filters import add_filter_flags
from jobloom.operators.payloads import (
    BOARD_KEY,
    is_successful_fetch,
    parse_responses,
    explode_postings,
)
from jobloom.operators.rows import first_per_group, skew_join
from jobloom.plans.collection import Collector
from jobloom.schemas import Table
from jobloom.session import run_concurrently
from jobloom.sources.company_lists import parse_lines
from jobloom.sources.scratch import materialize
from jobloom.sources.store import Store

SKIPPED_LINES = Table("skipped_list_lines", {"line": "string", "reason": "string"})
# JSON Lines records with platform, company_code, fetch_id, posting_no and the raw `posting`.
RAW_POSTINGS = Table("raw_postings", {"value": "string"}, format="text")


def run_listed_collection(
    store: Store, lines: DataFrame, payloads: DataFrame, config: Collector
) -> DataFrame:
    """Save the matching postings from each listed board's latest successful fetch.

    Returns one row per listed board with that `fetch_id`, if any, and the `job_count` written.
    """
    platforms = config.platforms
    records = parse_lines(lines, [platform.name for platform in platforms])
    boards = (
        records.filter(col("reason").isNull())
        .select("company_code", "platform")
        .distinct()
    )

    listed_payloads = skew_join(payloads, boards, BOARD_KEY, "left_semi")
    successful = parse_responses(listed_payloads, platforms).filter(
        is_successful_fetch()
    )
    newest_first = [desc("fetched_at"), desc("fetch_id")]
    with store.transaction() as transaction:
        latest_fetches, _ = run_concurrently(
            store.spark,
            lambda: materialize(
                first_per_group(successful.drop("body"), BOARD_KEY, newest_first),
                "latest",
            ),
            lambda: transaction.replace(
                SKIPPED_LINES, records.filter(col("reason").isNotNull())
            ),
        )
        postings = explode_postings(latest_fetches, platforms)
        flagged = add_filter_flags(
            postings, config.gazetteer, config.criteria, platforms
        )
        written = transaction.replace(
            RAW_POSTINGS, _to_json_lines(flagged.filter("wanted"))
        )

    board_key_struct = from_json("value", "platform STRING, company_code STRING").alias(
        "owner"
    )
    board_keys = written.select(board_key_struct).select("owner.*")
    job_counts = board_keys.groupBy(*BOARD_KEY).agg(count("*").alias("job_count"))
    return (
        boards.join(latest_fetches.select(*BOARD_KEY, "fetch_id"), BOARD_KEY, "left")
        .join(job_counts, BOARD_KEY, "left")
        .fillna({"job_count": 0})
        .select("company_code", "platform", "fetch_id", "job_count")
    )


def _to_json_lines(postings: DataFrame) -> DataFrame:
    """Embed each posting's raw JSON in a record; a JSON writer would escape it as a string."""
    metadata_json = to_json(struct(*BOARD_KEY, "fetch_id", "posting_no"))
    json_prefix = rtrim(metadata_json, lit("}"))
    return postings.select(
        concat(json_prefix, lit(',"posting":'), "posting", lit("}")).alias("value")
    )
