"""Tests for JSON Schema validation against a recursive reference validator. All schemas are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, parse_json

from jobloom.llm.json_schema import find_schema_violations
from jobloom.operators.rows import with_columns_no_pushdown
from tests.samples import collect_sorted_rows

PROPERTY_NAMES = ["a", "ab", "c"]
JSON_TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "integer": int,
    "null": type(None),
}
TREE_SCHEMA = {
    "$ref": "#/$defs/a~1tree",
    "$defs": {
        "a/tree": {
            "required": ["size"],
            "properties": {
                "size": {"anyOf": [{"type": "integer"}, {"type": "null"}]},
                "below": {"items": {"$ref": "#"}},
            },
        }
    },
}


@pytest.fixture(scope="module")
def validate(frame):
    """Return the schema violations for each (value, schema) pair."""
    violations_col = find_schema_violations(col("value"), col("schema")).alias("found")

    def collect_violations(*pairs):
        rows = ((index, *map(json.dumps, pair)) for index, pair in enumerate(pairs))
        df = frame("number int, given string, wanted string", *rows)
        df = with_columns_no_pushdown(
            df, value=parse_json("given"), schema=parse_json("wanted")
        )
        return [
            violations
            for _, violations in collect_sorted_rows(
                df.select("number", violations_col)
            )
        ]

    return collect_violations


def matches_schema(value, schema, root):
    if isinstance(schema, bool):
        return schema

    def is_valid(subschema, instance=value):
        return matches_schema(instance, subschema, root)

    members = value if isinstance(value, dict) else {}
    items = value if isinstance(value, list) else []
    additional_values = [
        member
        for name, member in members.items()
        if name not in schema.get("properties", {})
        and not any(
            re.search(pattern, name) for pattern in schema.get("patternProperties", {})
        )
    ]
    validators = {
        "type": lambda name: isinstance(value, JSON_TYPES[name]),
        "enum": lambda choices: value in choices,
        "minimum": lambda minimum: not isinstance(value, int) or value >= minimum,
        "multipleOf": lambda divisor: not isinstance(value, int)
        or value % divisor == 0,
        "maxProperties": lambda limit: len(members) <= limit,
        "uniqueItems": lambda unique: not unique
        or all(items.count(item) == 1 for item in items),
        "required": lambda names: not isinstance(value, dict)
        or set(names) <= set(value),
        "properties": lambda subschemas: all(
            is_valid(subschemas.get(key, True), members[key]) for key in members
        ),
        "patternProperties": lambda subschemas: all(
            is_valid(subschemas[pattern], members[name])
            for name in members
            for pattern in subschemas
            if re.search(pattern, name)
        ),
        "additionalProperties": lambda subschema: all(
            is_valid(subschema, member) for member in additional_values
        ),
        "propertyNames": lambda subschema: all(
            is_valid(subschema, name) for name in members
        ),
        "prefixItems": lambda subschemas: all(map(is_valid, subschemas, items)),
        "items": lambda subschema: all(
            is_valid(subschema, x) for x in items[len(schema.get("prefixItems", [])) :]
        ),
        "allOf": lambda subschemas: all(map(is_valid, subschemas)),
        "anyOf": lambda subschemas: any(map(is_valid, subschemas)),
        "oneOf": lambda subschemas: sum(map(is_valid, subschemas)) == 1,
        "not": lambda subschema: not is_valid(subschema),
        "if": lambda subschema: is_valid(
            schema.get("then" if is_valid(subschema) else "else", True)
        ),
        "$ref": lambda _: is_valid(root["$defs"]["shared"]),
    }
    return all(
        validators[keyword](schema[keyword])
        for keyword in schema.keys() & validators.keys()
    )


def random_value(rng, depth):
    if not depth or rng.random() < 0.3:
        return rng.choice([None, 0, 1, 2, 3, *PROPERTY_NAMES])
    names = rng.sample(PROPERTY_NAMES, rng.randint(0, 3))
    members = {name: random_value(rng, depth - 1) for name in names}
    return rng.choice([members, list(members.values())])


def random_schema(rng, depth, refers):
    if rng.random() < 0.1:
        return rng.random() < 0.5

    def random_subschema():
        return random_schema(rng, depth - 1, refers)

    factories = {
        "type": lambda: rng.choice(list(JSON_TYPES)),
        "enum": lambda: [random_value(rng, 1) for _ in range(6)],
        "required": lambda: rng.sample(PROPERTY_NAMES, 1),
        "uniqueItems": lambda: rng.random() < 0.8,
        "minimum": lambda: rng.randint(1, 3),
        "multipleOf": lambda: rng.randint(1, 3),
        "maxProperties": lambda: rng.randint(0, 2),
    }
    if refers:
        factories["$ref"] = lambda: "#/$defs/shared"
    if depth:
        factories |= dict.fromkeys(
            "additionalProperties propertyNames items not if".split(), random_subschema
        )
        factories |= dict.fromkeys(
            ["prefixItems", "allOf", "anyOf", "oneOf"],
            lambda: [random_subschema(), random_subschema()],
        )
        factories["properties"] = lambda: {
            name: random_subschema() for name in rng.sample(PROPERTY_NAMES, 2)
        }
        factories["patternProperties"] = lambda: {
            "^a": random_subschema(),
            "b$": random_subschema(),
        }
    schema = {
        keyword: factories[keyword]() for keyword in rng.sample(list(factories), 2)
    }
    if "if" in schema:
        schema |= {
            keyword: random_subschema()
            for keyword in rng.choices(["then", "else"], k=2)
        }
    return schema


def test_matches_reference_validator_on_random_schemas(validate):
    rng, pairs = random.Random(3), []
    for _ in range(3000):
        definitions = {"shared": random_schema(rng, 2, refers=False)}
        schema = {"allOf": [random_schema(rng, 3, refers=True)], "$defs": definitions}
        pairs.append((random_value(rng, 3), schema))
    expected_valid = [matches_schema(value, schema, schema) for value, schema in pairs]
    assert 0.2 < sum(expected_valid) / len(expected_valid) < 0.8
    assert [not violations for violations in validate(*pairs)] == expected_valid


def test_recursive_schema_validates_deep_and_wide_values(validate):
    deep_tree = {"size": "large"}
    for _ in range(60):
        deep_tree = {"size": None, "below": [deep_tree]}
    wide_tree = {"size": 1, "below": [*({"size": size} for size in range(5000)), {}]}
    assert validate((deep_tree, TREE_SCHEMA), (wide_tree, TREE_SCHEMA)) == [
        ["$" + ".below[0]" * 60 + ".size: anyOf"],
        ["$.below[5000]: required size"],
    ]


def test_reports_combinators_as_one_violation_and_unsupported_keywords_without_raising(
    validate,
):
    cases = [
        (1, {"oneOf": [{"minimum": 0}, {"maximum": 5}]}, ["$: oneOf"]),
        (
            1,
            {"allOf": [{"minimum": 2}, {"minimum": 3}], "not": {}},
            ["$: minimum", "$: not"],
        ),
        (1, {"if": {"const": 1.0}, "then": False}, ["$: if"]),
        ([19.99, 0.015], {"items": {"multipleOf": 0.01}}, ["$[1]: multipleOf"]),
        (1, {"multipleOf": 0, "format": "date", "description": "{"}, []),
        (1, {"$ref": "#/x/1/a%20b+", "x": [{}, {"a b+": False}]}, ["$: not allowed"]),
        (1, {"$ref": "#"}, ["$: unsupported $ref"]),
        (1, {"$ref": "#/nowhere"}, ["$: unsupported $ref"]),
        (1, {"anyOf": [{}, {"$ref": "other.json#"}]}, ["$: unsupported $ref"]),
        ("a", {"pattern": "(?P<name>a)"}, ["$: unsupported pattern"]),
        (
            {"a": 1},
            {"patternProperties": {"[": False}},
            ["$: unsupported patternProperties"],
        ),
    ]
    assert validate(*(case[:2] for case in cases)) == [case[2] for case in cases]
