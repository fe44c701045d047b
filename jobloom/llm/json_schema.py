"""Validate JSON values against JSON Schema (2020-12) in a single Spark SQL expression.

Spark expressions can't recurse, so the value and schema are traversed breadth-first. A check
applies one keyword to one part of the value, producing findings and the next level's checks.
A finding inside a branch of a combinator (anyOf, oneOf, not, if) fails only that branch. A second,
bottom-up pass uses the failed branches to determine which combinators are violated.

Annotations such as `format` and unknown keywords are ignored. Anything that can't be validated is
reported as unsupported rather than skipped: keywords in `UNSUPPORTED_KEYWORDS`, patterns that are
not valid Java regexes, and external, unresolvable or circular `$ref`s.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_union,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    forall,
    get,
    length,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    replace,
    rlike,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    try_mod,
    try_reflect,
    try_url_decode,
    try_variant_get,
    when,
)

from jobloom.functions.json_text import json_type

UNSUPPORTED_KEYWORDS = (
    "$dynamicRef",
    "contains",
    "dependencies",
    "dependentRequired",
    "dependentSchemas",
    "unevaluatedItems",
    "unevaluatedProperties",
)
_COMBINATOR_KEYWORDS = ("anyOf", "oneOf", "not", "if")
# Maps each bound keyword to the JSON type it applies to and the comparison that detects a violation.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
    "minProperties": ("object", operator.lt),
    "maxProperties": ("object", operator.gt),
}
# Pseudo-keyword representing the boolean schema `false`.
_NOT_ALLOWED = "not allowed"
# Allows about a million iterations: a thousand per level of the deepest JSON that Spark can parse.
_NESTED_LOOPS, _TURNS_PER_LOOP = 5, 16
_OBJECT = "map<string,variant>"
_ARRAY = "array<variant>"
_FINDINGS_TYPE = "array<struct<id:string,branch:string,choice:string,branches:int,texts:array<string>>>"


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Return a variant's schema violations as a sorted array, e.g. ['$.limit: maximum'].

    The array is empty if the value or schema is null. A violated combinator is reported as a single
    entry, without the errors from its branches.
    """

    def process_level(state: Column) -> Column:
        findings = transform(
            state["checks"], lambda check: _evaluate_check(check, schema)
        )
        findings = F.filter(findings, lambda finding: size(finding["texts"]) > 0)
        children = _flat_map(state["checks"], lambda check: _child_nodes(check, schema))
        return _struct(
            checks=_expand_checks(children),
            findings=concat(state["findings"], findings),
        )

    root = _make_node(
        _bind_schema(lit("$"), value, schema), lit(""), lit(""), _empty_string_array()
    )
    initial_state = _struct(
        checks=_expand_checks(array(root)), findings=array().cast(_FINDINGS_TYPE)
    )
    return _iterate_until_done(
        process_level,
        initial_state,
        finish=lambda state: _collect_violations(state["findings"]),
    )


def _iterate_until_done(
    step: Callable[[Column], Column],
    initial_state: Column,
    finish: Callable[[Column], Column] | None = None,
    loops: int = _NESTED_LOOPS,
) -> Column:
    """Apply `step` until the state has no `checks` left.

    `F.aggregate` can't exit early, so the loops are nested and inner ones are skipped once done.
    """

    def advance(state: Column, _: Column) -> Column:
        next_state = (
            _iterate_until_done(step, state, loops=loops - 1)
            if loops > 1
            else step(state)
        )
        return when(size(state["checks"]) > 0, next_state).otherwise(state)

    return aggregate(
        sequence(lit(1), lit(_TURNS_PER_LOOP)), initial_state, advance, finish
    )


def _bind_schema(path: Column, value: Column, schema: Column) -> Column:
    return _struct(path=path, value=value, schema=schema)


def _make_node(
    binding: Column, node_id: Column, branch: Column, references: Column
) -> Column:
    """Build a traversal node for a schema bound to one part of the value.

    A node's id is prefixed by its ancestors' ids. `branch` is the id of the nearest enclosing
    combinator branch (empty if none), and `references` lists the `$ref`s followed since the
    traversal reached this part of the value.
    """
    fields = {name: binding[name] for name in ("path", "value", "schema")}
    return _struct(
        **fields,
        kind=json_type(binding["value"]),
        id=node_id,
        branch=branch,
        references=references,
    )


def _child_id(parent: Column, index: Column | int) -> Column:
    return concat(parent["id"], lit(index).cast("string"), lit("/"))


def _expand_checks(nodes: Column) -> Column:
    def expand_node(node: Column) -> Column:
        def make_check(entry: Column, index: Column) -> Column:
            return _struct(
                node=node,
                id=_child_id(node, index),
                keyword=entry["key"],
                argument=entry["value"],
            )

        boolean_schema = create_map(lit(_NOT_ALLOWED), node["schema"])
        keywords = coalesce(node["schema"].try_cast(_OBJECT), boolean_schema)
        return when(
            node["value"].isNotNull(), transform(map_entries(keywords), make_check)
        )

    return _flat_map(nodes, expand_node)


def _child_nodes(check: Column, root_schema: Column) -> Column:
    node, keyword = check["node"], check["keyword"]
    visited_refs = array_append(
        node["references"], check["argument"].try_cast("string")
    )
    visited_refs = when(keyword == "$ref", visited_refs).otherwise(node["references"])

    def make_child(binding: Column, index: Column) -> Column:
        node_id = _child_id(check, index)
        branch = when(keyword.isin(*_COMBINATOR_KEYWORDS), node_id).otherwise(
            node["branch"]
        )
        references = when(binding["path"] == node["path"], visited_refs).otherwise(
            _empty_string_array()
        )
        return _make_node(binding, node_id, branch, references)

    return transform(_subschemas(check, root_schema), make_child)


def _subschemas(check: Column, root_schema: Column) -> Column:
    """Return the subschemas a keyword applies to the value or its children, or null if none."""
    node, argument = check["node"], check["argument"]
    schema_map = argument.try_cast(_OBJECT)
    schema_array = argument.try_cast(_ARRAY)

    def get_sibling(keyword: str, sql_type: str = "variant") -> Column:
        return try_variant_get(node["schema"], f"$.{keyword}", sql_type)

    def get_matching_schemas(patterns: Column, name: Column) -> Column:
        return map_values(
            map_filter(patterns, lambda pattern, _: _try_rlike(name, pattern))
        )

    def bind_property(entry: Column) -> Column:
        name = entry["key"]
        is_declared = map_contains_key(get_sibling("properties", _OBJECT), name)
        is_declared |= (
            size(get_matching_schemas(get_sibling("patternProperties", _OBJECT), name))
            > 0
        )
        schemas = {
            "properties": array(try_element_at(schema_map, name)),
            "additionalProperties": when(
                ~is_declared.eqNullSafe(True), array(argument)
            ),
            "patternProperties": get_matching_schemas(schema_map, name),
            "propertyNames": array(argument),
        }
        path = concat_ws(".", node["path"], name)
        instance = when(check["keyword"] == "propertyNames", name.cast("variant"))
        instance = instance.otherwise(entry["value"])
        return transform(
            _switch(check["keyword"], schemas),
            lambda schema: _bind_schema(path, instance, schema),
        )

    def bind_item(item: Column, index: Column) -> Column:
        in_prefix = index < size(get_sibling("prefixItems", _ARRAY))
        schemas = {
            "items": when(~in_prefix.eqNullSafe(True), argument),
            "prefixItems": get(schema_array, index),
        }
        path = concat(node["path"], lit("["), index.cast("string"), lit("]"))
        return _bind_schema(path, item, _switch(check["keyword"], schemas))

    in_place_schemas = dict.fromkeys(("allOf", "anyOf", "oneOf"), schema_array) | {
        "not": array(argument),
        "if": array(argument, get_sibling("then"), get_sibling("else")),
        "$ref": array(_resolve_ref(check, root_schema)),
    }
    in_place_schemas = _switch(check["keyword"], in_place_schemas)
    property_keywords = (
        "properties",
        "additionalProperties",
        "patternProperties",
        "propertyNames",
    )
    properties = map_entries(node["value"].try_cast(_OBJECT))
    items = node["value"].try_cast(_ARRAY)
    return (
        when(
            check["keyword"].isin(*property_keywords),
            _flat_map(properties, bind_property),
        )
        .when(
            check["keyword"].isin("items", "prefixItems"), transform(items, bind_item)
        )
        .otherwise(
            transform(
                in_place_schemas,
                lambda schema: _bind_schema(node["path"], node["value"], schema),
            )
        )
    )


def _resolve_ref(check: Column, root_schema: Column) -> Column:
    """Resolve a reference like '#/$defs/name' against the root schema; null if unresolvable."""
    reference = check["argument"].try_cast("string")
    segments = split(try_url_decode(replace(reference, lit("+"), lit("%2B"))), "/")

    def resolve_segment(current: Column, segment: Column) -> Column:
        name = replace(replace(segment, lit("~1"), lit("/")), lit("~0"), lit("~"))
        item = get(current.try_cast(_ARRAY), segment.try_cast("int"))
        return coalesce(try_element_at(current.try_cast(_OBJECT), name), item)

    is_supported = (get(segments, 0) == "#") & ~array_contains(
        check["node"]["references"], reference
    )
    return when(
        is_supported,
        aggregate(F.slice(segments, 2, size(segments)), root_schema, resolve_segment),
    )


def _evaluate_check(check: Column, root_schema: Column) -> Column:
    """Evaluate a check and return a finding with its error messages in `texts`.

    Messages for a combinator (`choice`) are provisional until it is found to be violated.
    """
    node = check["node"]
    keyword = check["keyword"]
    argument = check["argument"]
    unsupported_conditions = {
        "$ref": _resolve_ref(check, root_schema).isNull(),
        "pattern": ~_is_valid_regex(argument.try_cast("string")),
        "patternProperties": ~forall(
            map_keys(argument.try_cast(_OBJECT)), _is_valid_regex
        ),
    }
    is_unsupported = coalesce(
        _switch(keyword, unsupported_conditions), keyword.isin(*UNSUPPORTED_KEYWORDS)
    )
    present_keys = map_keys(node["value"].try_cast(_OBJECT))
    missing_keys = array_except(argument.try_cast("array<string>"), present_keys)
    is_combinator = keyword.isin(*_COMBINATOR_KEYWORDS)

    def format_message(*words: Column) -> Column:
        return concat_ws(": ", node["path"], concat_ws(" ", *words))

    messages = (
        when(
            keyword == "required",
            transform(missing_keys, lambda name: format_message(keyword, name)),
        )
        .when(is_unsupported, array(format_message(lit("unsupported"), keyword)))
        .when(
            is_combinator | _violates_keyword(node, keyword, argument),
            array(format_message(keyword)),
        )
    )
    return _struct(
        id=check["id"],
        branch=when(is_unsupported, "").otherwise(node["branch"]),
        choice=when(is_combinator, keyword),
        branches=when(is_combinator, size(argument.try_cast(_ARRAY))),
        texts=messages,
    )


def _violates_keyword(node: Column, keyword: Column, argument: Column) -> Column:
    """Return whether the value violates a simple assertion keyword; null for other keywords."""
    value, kind = node["value"], node["kind"]
    number, text, items = (
        value.try_cast(sql_type) for sql_type in ("double", "string", _ARRAY)
    )
    allowed_types = coalesce(
        argument.try_cast("array<string>"), array(argument.try_cast("string"))
    )
    matches_integer = (
        (kind == "number")
        & (number % 1 == 0)
        & array_contains(allowed_types, "integer")
    )
    limit = argument.try_cast("double")
    # Use decimals when the values fit, since doubles can't represent divisors like 0.01 exactly.
    decimal_remainder = try_mod(
        value.try_cast("decimal(38,18)"), argument.try_cast("decimal(38,18)")
    )

    def serialize(values: Column) -> Column:
        return transform(values, lambda element: to_json(element))

    has_duplicates = size(array_distinct(serialize(items))) < size(items)
    violations = {
        "type": ~(array_contains(allowed_types, kind) | matches_integer),
        "enum": ~array_contains(serialize(argument.try_cast(_ARRAY)), to_json(value)),
        "const": to_json(argument) != to_json(value),
        "pattern": (kind == "string") & ~_try_rlike(text, argument.try_cast("string")),
        "multipleOf": (kind == "number")
        & (coalesce(decimal_remainder, try_mod(number, limit)) != 0),
        "uniqueItems": argument.try_cast("boolean") & has_duplicates,
        _NOT_ALLOWED: ~argument.try_cast("boolean"),
    }
    measures = {
        "number": number,
        "string": length(text),
        "array": size(items),
        "object": size(value.try_cast(_OBJECT)),
    }
    for name, (applies_to, violates_bound) in _BOUND_KEYWORDS.items():
        violations[name] = (kind == applies_to) & violates_bound(
            measures[applies_to], limit
        )
    return _switch(keyword, violations)


def _collect_violations(findings: Column) -> Column:
    """Collect the messages of findings outside any branch, excluding satisfied combinators.

    Sorting by descending id places each combinator directly after all of its descendants.
    """

    def is_unconditional(finding: Column) -> Column:
        return (finding["branch"] == "") & finding["choice"].isNull()

    def merge_finding(state: Column, finding: Column) -> Column:
        def branch_failed(index: int) -> Column:
            return array_contains(state["failed"], _child_id(finding, index))

        other_failures = F.filter(
            state["failed"], lambda branch: ~branch.startswith(finding["id"])
        )
        passed_count = finding["branches"] - (
            size(state["failed"]) - size(other_failures)
        )
        failure_conditions = {
            "anyOf": passed_count == 0,
            "oneOf": passed_count != 1,
            "not": ~branch_failed(0),
            "if": when(branch_failed(0), branch_failed(2)).otherwise(branch_failed(1)),
        }
        is_violated = coalesce(
            _switch(finding["choice"], failure_conditions), lit(True)
        )
        messages = when(
            finding["branch"] == "", concat(state["texts"], finding["texts"])
        )
        violated_state = _struct(
            failed=array_union(other_failures, array(finding["branch"])),
            texts=messages.otherwise(state["texts"]),
        )
        return when(is_violated, violated_state).otherwise(
            _struct(failed=other_failures, texts=state["texts"])
        )

    unconditional_messages = flatten(F.filter(findings, is_unconditional)["texts"])
    bottom_up = sort_array(
        F.filter(findings, lambda finding: ~is_unconditional(finding)), asc=False
    )
    final_state = aggregate(
        bottom_up,
        _struct(failed=_empty_string_array(), texts=_empty_string_array()),
        merge_finding,
    )
    return sort_array(array_union(unconditional_messages, final_state["texts"]))


def _is_valid_regex(pattern: Column) -> Column:
    return try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), pattern
    ).isNotNull()


def _try_rlike(text: Column, pattern: Column) -> Column:
    """Like `rlike`, but return null for an invalid pattern instead of failing the job."""
    return when(_is_valid_regex(pattern), rlike(text, pattern))


def _switch(key: Column, cases: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the entry matching `key`, or null if none matches."""
    case_expr = when(lit(False), None)
    for case, result in cases.items():
        case_expr = case_expr.when(key == case, result)
    return case_expr


def _flat_map(items: Column, func: Callable[[Column], Column]) -> Column:
    """Map each item to an array and flatten the results, treating null arrays as empty."""
    return flatten(array_compact(transform(items, func)))


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _empty_string_array() -> Column:
    return array().cast("array<string>")
