"""Filter criteria for a collection run, and the rules that platforms use to filter postings.

A rule builds a predicate on a posting's raw fields from the criteria. Location rules can also use
`location_wanted` and `country_wanted`, which flag whether that field matches the target country.
A null predicate is treated as false.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit

from jobloom.functions.text import contains_any, normalize_token_spacing
from jobloom.schemas import FULL_TIME

# Title phrases that identify the target roles.
ROLES = (
    "software engineer",
    "ai engineer",
    "machine learning engineer",
    "backend engineer",
    "data scientist",
    "data engineer",
)
# Title words that exclude a posting on platforms without an employment field.
EXCLUDED_WORDS = ("intern", "contract", "temporary")


@dataclass(frozen=True)
class Criteria:
    """Posting filter criteria. With `whole_words`, 'intern' doesn't exclude 'Internal Tools'."""

    country: str = "US"
    job_type: str = FULL_TIME
    roles: tuple[str, ...] = ROLES
    excluded_words: tuple[str, ...] = EXCLUDED_WORDS
    whole_words: bool = False


Rule = Callable[[Criteria], Column]


def accept_all(criteria: Criteria) -> Column:
    """Match every posting."""
    return lit(True)


def location_is_wanted(criteria: Criteria) -> Column:
    """Match postings whose location is in the target country."""
    return col("location_wanted")


def location_is_wanted_or_absent(criteria: Criteria) -> Column:
    """Match postings whose location is null or in the target country."""
    return col("location").isNull() | col("location_wanted")


def location_or_country_is_wanted(criteria: Criteria) -> Column:
    """Match postings whose location or country name resolves to the target country."""
    return col("location_wanted") | col("country_wanted")


def country_code_matches(criteria: Criteria) -> Column:
    """Match postings with the target country's code."""
    return col("country_code") == criteria.country


def country_code_or_name_matches(criteria: Criteria) -> Column:
    """Match postings with the target country's code or one of its names."""
    return country_code_matches(criteria) | col("country_wanted")


def title_has_no_excluded_word(criteria: Criteria) -> Column:
    """Match postings whose title is null or has no excluded word, as a proxy for employment type."""
    title, words = coalesce("title", lit("")), criteria.excluded_words
    if criteria.whole_words:
        title = concat(lit(" "), normalize_token_spacing(title), lit(" "))
        words = [f" {word} " for word in words]
    return ~contains_any(title, words)


def employment_equals(job_type_labels: Mapping[str, str]) -> Rule:
    """Build a rule that requires `employment` to be null, empty or equal to the job type's label.

    A job type missing from `job_type_labels` is used as the platform's label unchanged.
    """

    def rule(criteria: Criteria) -> Column:
        label = job_type_labels.get(criteria.job_type, criteria.job_type)
        return col("employment").isNull() | col("employment").isin("", label)

    return rule


def employment_contains(job_type_labels: Mapping[str, str]) -> Rule:
    """Build a rule that requires `employment` to be null or contain the job type's label."""

    def rule(criteria: Criteria) -> Column:
        label = job_type_labels.get(criteria.job_type, criteria.job_type)
        return col("employment").isNull() | col("employment").contains(label)

    return rule
