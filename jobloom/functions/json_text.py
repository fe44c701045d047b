"""Strict JSON parsing with Spark's built-in parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    from_json,
    get_json_object,
    lit,
    md5,
    regexp_replace,
    schema_of_variant,
    substring_index,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}

# Unicode noncharacters, which are reserved for a program's internal use.
_ESCAPE_MARKER = "\ufdd0\ufdef\ufdd1"
_STRING = r'"(?:[^"\\]+|\\.)*+"'
_PLAIN_INTEGER = r"(?!-0)-?[0-9]++(?![.eE])"
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_NEXT_NUMBER_TO_ESCAPE = rf'\G((?:[^"0-9-]+|{_STRING}|{_PLAIN_INTEGER})*+)({_NUMBER})'
# Cheap pre-check that lets most documents skip escaping.
_MAY_NEED_ESCAPING = (
    r'[:,\[]\s*(?:"\{|"\\u007[bB]|(?:-0|-?[0-9]+[.eE][-+0-9eE]+)\s*[,}\]])'
)
_OPENING_BRACE = r'"(?=\{|\\u007[bB])'
_ESCAPED_LITERAL = rf'"{_ESCAPE_MARKER}([-+.0-9eE]++){_ESCAPE_MARKER}"|{_ESCAPE_MARKER}'


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse text that must be exactly one JSON value; pass the result to `get_parsed_value`.

    `from_json` ignores trailing content after the first value. To detect it, the text is wrapped in
    an array followed by its own hash, a sentinel that the text can't contain. The sentinel is the
    second element only if the text is a single complete value.
    """
    sentinel = md5(text)
    second_element = get_json_object(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')), "$[1]"
    )
    envelope = when(
        second_element == sentinel, concat(lit('{"value":'), text, lit("}"))
    )
    return from_json(envelope, f"value {schema}, mismatch STRING", _STRICT_JSON_OPTIONS)


def get_parsed_value(parsed: Column) -> Column:
    """Return the parsed value, or null for truncated JSON, trailing content or schema mismatch."""
    return when(parsed["mismatch"].isNull(), parsed["value"])


def escape_literals(text: Column) -> Column:
    """Escape literals that lose information when parsed as strings; see `unescape_literals`.

    When parsed into a string field, 12345678.50 becomes 1.23456785E7, and a string that contains
    JSON is indistinguishable from an object.
    """
    numbers_escaped = regexp_replace(
        text, _NEXT_NUMBER_TO_ESCAPE, f'$1"{_ESCAPE_MARKER}$2{_ESCAPE_MARKER}"'
    )
    escaped = regexp_replace(numbers_escaped, _OPENING_BRACE, f'"{_ESCAPE_MARKER}')
    return when(text.rlike(_MAY_NEED_ESCAPING), escaped).otherwise(text)


def unescape_literals(text: Column) -> Column:
    """Restore the original literals in text extracted from an escaped document."""
    return when(
        text.contains(_ESCAPE_MARKER), regexp_replace(text, _ESCAPED_LITERAL, "$1")
    ).otherwise(text)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, object or array."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    sql_to_json_type = create_map(
        *(lit(name) for pair in type_names.items() for name in pair)
    )
    sql_type = substring_index(schema_of_variant(value), "<", 1)
    return when(value.isNotNull(), coalesce(sql_to_json_type[sql_type], lit("number")))
