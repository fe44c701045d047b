"""Filter raw postings by country, employment type, role and age."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    flatten,
    levenshtein,
    lit,
    transform,
)

from jobloom.functions.text import contains_any, find_first_phrase, lower_words
from jobloom.operators.locations import flag_location_match
from jobloom.operators.payloads import BOARD_KEY
from jobloom.operators.rows import with_columns_no_pushdown
from jobloom.platforms import ROLES, STANDARD_PLATFORMS, Criteria, Platform
from jobloom.platforms.spec import dispatch_by_platform


def add_matched_role(postings: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Add `matched_role`, the first role found in the title, or null if none matches."""
    return postings.withColumn("matched_role", find_first_phrase("title", roles))


def judge_employment(
    postings: DataFrame,
    criteria: Criteria = Criteria(),
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
) -> DataFrame:
    """Add the `employment_ok` flag using each posting's platform-specific rule."""
    is_match = dispatch_by_platform(
        platforms, lambda platform: platform.employment_rule(criteria)
    )
    return postings.withColumn("employment_ok", coalesce(is_match, lit(False)))


def add_location_flag(
    postings: DataFrame,
    gazetteer: DataFrame,
    criteria: Criteria = Criteria(),
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
) -> DataFrame:
    """Add the `location_ok` flag using each posting's platform-specific rule."""
    for column in ("location", "country"):
        postings = flag_location_match(postings, column, gazetteer, criteria.country)
    is_match = dispatch_by_platform(
        platforms, lambda platform: platform.location_rule(criteria)
    )
    flagged = postings.withColumn("location_ok", coalesce(is_match, lit(False)))
    return flagged.drop("location_wanted", "country_wanted")


def add_filter_flags(
    postings: DataFrame,
    gazetteer: DataFrame,
    criteria: Criteria = Criteria(),
    platforms: Sequence[Platform] = STANDARD_PLATFORMS,
) -> DataFrame:
    """Add the three filter results, `wanted` (all filters pass) and `selected` (also valid)."""
    flagged = add_location_flag(postings, gazetteer, criteria, platforms)
    flagged = add_matched_role(
        judge_employment(flagged, criteria, platforms), criteria.roles
    )
    passes_filters = (
        col("matched_role").isNotNull() & col("employment_ok") & col("location_ok")
    )
    return flagged.withColumns(
        {"wanted": passes_filters, "selected": passes_filters & col("reason").isNull()}
    )


def compute_filter_funnel(flagged_postings: DataFrame) -> DataFrame:
    """Count the postings remaining per board after each filter and after validation."""
    return flagged_postings.groupBy(*BOARD_KEY).agg(
        count("*").alias("postings"),
        count_if("location_ok").alias("after_location"),
        count_if(col("location_ok") & col("employment_ok")).alias("after_employment"),
        count_if("wanted").alias("after_title"),
        count_if("selected").alias("selected"),
    )


def filter_published_within(postings: DataFrame, max_age: timedelta) -> DataFrame:
    """Return the valid postings that were at most `max_age` old when fetched."""
    is_recent = col("published_date") >= col("fetched_at") - lit(max_age)
    return postings.filter(is_recent & col("reason").isNull())


def find_near_miss_titles(
    jobs: DataFrame,
    roles: Sequence[str] = ROLES,
    max_distance: int = 2,
    max_words: int = 4,
) -> DataFrame:
    """Return titles that match no role but contain an n-gram within `max_distance` edits of one.

    Distances are computed once per distinct title, regardless of how many jobs share it.
    """
    titles = jobs.groupBy("title").agg(count("*").alias("job_count"))
    unmatched = with_columns_no_pushdown(
        titles.filter(~contains_any("title", roles)), words=lower_words("title")
    )

    def build_ngrams(_word: Column, start: Column) -> Column:
        slices = (
            F.slice("words", start + 1, length) for length in range(1, max_words + 1)
        )
        return array(*(array_join(words, " ") for words in slices))

    def min_edit_distance(role: str) -> Column:
        # With a threshold, levenshtein exits early and returns -1 for phrases that exceed it.
        distances = transform(
            "phrases", lambda p: levenshtein(p, lit(role), max_distance)
        )
        return array_min(array_remove(distances, -1))

    with_ngrams = with_columns_no_pushdown(
        unmatched, phrases=array_distinct(flatten(transform("words", build_ngrams)))
    )
    with_distances = with_columns_no_pushdown(
        with_ngrams, distances=array(*map(min_edit_distance, roles))
    )
    distance = array_min("distances")
    nearest_role = element_at(
        lit(list(roles)), array_position("distances", distance).cast("int")
    )
    return with_distances.filter(distance.isNotNull()).select(
        "title",
        nearest_role.alias("matched_role"),
        distance.alias("distance"),
        "job_count",
    )
