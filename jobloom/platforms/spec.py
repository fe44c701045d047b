"""Declarative specification of a job board platform."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from jobloom.platforms.rules import Rule, accept_all, location_is_wanted

# The raw fields that a platform can supply, with their types.
RAW_FIELDS = {
    "platform_job_id": "string",
    "title": "string",
    "url": "string",
    "location": "string",
    "employment": "string",
    "description": "string",
    "published": "string",
    "country": "string",
    "country_code": "string",
    "pay": "string",
    "pay_is_public": "boolean",
}

_FIRST_ELEMENT = "[0]"


@dataclass(frozen=True)
class Platform:
    """A platform's JSON field mappings and posting filter rules.

    Attributes:
        name: the value of `platform` in responses and companies.
        postings_at: dotted path of the postings array; '' when the response itself is the array.
        fields: maps each raw field to its dotted path in a posting; `name[0]` is an array's
            first element.
        location_rule, employment_rule: see `jobloom.platforms.rules`.
        full_time_word: if set, a job keeps the platform's employment value, with this label
            normalized to 'FT'. Otherwise every job is stored as 'FT'.
        id_is_optional: if true, a posting without an id is valid and gets the id ''.
        description_on_page: if true, the description is the text of the posting's saved web page.
    """

    name: str
    postings_at: str
    fields: Mapping[str, str]
    location_rule: Rule = location_is_wanted
    employment_rule: Rule = accept_all
    full_time_word: str | None = None
    id_is_optional: bool = False
    description_on_page: bool = False

    def __post_init__(self) -> None:
        if unknown_fields := sorted(self.fields.keys() - RAW_FIELDS.keys()):
            raise ValueError(
                f"{self.name} declares unknown fields: {', '.join(unknown_fields)}"
            )

    @property
    def response_schema(self) -> str:
        """The response schema. Postings stay strings so a malformed one can't fail the others."""
        return _build_nested_schema({self.postings_at: "ARRAY<STRING>"})

    @property
    def posting_schema(self) -> str:
        """The schema of a posting's declared fields."""
        return _build_nested_schema(
            {path: RAW_FIELDS[name] for name, path in self.fields.items()}
        )

    def posting_list(self, response: Column) -> Column:
        """Extract the array of posting JSON strings from a parsed response."""
        return reduce(
            Column.getField, filter(None, self.postings_at.split(".")), response
        )

    def field_sql(self, posting_column: str, field_name: str) -> str:
        """Return the SQL expression that extracts a declared raw field from a parsed posting."""
        return _json_path_sql(
            posting_column, self.fields[field_name], RAW_FIELDS[field_name]
        )


def dispatch_by_platform(
    platforms: Sequence[Platform], build_expr: Callable[[Platform], Column]
) -> Column:
    """Build a CASE expression that applies each row's platform expression; null if unlisted."""
    platform_col = col("platform")
    case_expr = when(lit(False), None)
    for platform in platforms:
        case_expr = case_expr.when(platform_col == platform.name, build_expr(platform))
    return case_expr


def is_platform_in(platforms: Sequence[Platform]) -> Column:
    """Return whether a row belongs to one of the given platforms."""
    return col("platform").isin([platform.name for platform in platforms])


def _build_nested_schema(types_by_path: Mapping[str, str]) -> str:
    """Build a nested DDL schema from dotted paths and their types. Array elements stay strings."""
    if "" in types_by_path:
        return types_by_path[""]
    fields: dict[str, dict[str, str]] = defaultdict(dict)
    for path, data_type in types_by_path.items():
        segment, _, rest = path.partition(".")
        if segment.endswith(_FIRST_ELEMENT):
            fields[segment.removesuffix(_FIRST_ELEMENT)][""] = "ARRAY<STRING>"
        else:
            fields[segment][rest] = data_type
    fields_ddl = ", ".join(
        f"`{name}`: {_build_nested_schema(nested)}" for name, nested in fields.items()
    )
    return f"STRUCT<{fields_ddl}>"


def _json_path_sql(expr: str, path: str, data_type: str) -> str:
    if not path:
        return expr
    segment, _, rest = path.partition(".")
    if not segment.endswith(_FIRST_ELEMENT):
        return _json_path_sql(f"{expr}.`{segment}`", rest, data_type)
    first = f"get({expr}.`{segment.removesuffix(_FIRST_ELEMENT)}`, 0)"
    return (
        _json_path_sql(
            f"from_json({first}, '{_build_nested_schema({rest: data_type})}')",
            rest,
            data_type,
        )
        if rest
        else first
    )
