"""Tests for tool-call linking and JSON Schema validation. All turns, tools and calls are synthetic."""

import json
import random
from graphlib import TopologicalSorter

import pytest
from pyspark.sql.functions import lit, parse_json

from jobloom.llm.json_schema import find_schema_violations
from jobloom.llm.tool_calls import MESSAGES, TOOLS, link_tool_calls, build_transcripts
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, LONG_TEXT
from tests.samples import collect_sorted_rows

TOOL_SCHEMA = {
    "type": "object",
    "required": ["q"],
    "additionalProperties": False,
    "properties": {
        "q": {"type": ["string", "null"], "minLength": 1, "pattern": "^[a-z]*$"},
        "n": {"type": "integer", "minimum": 1, "exclusiveMaximum": 9},
        "tags": {
            "maxItems": 2,
            "items": {"properties": {"kind": {"enum": ["a", 1, None]}}},
        },
        "version": {"const": {"b": 1, "a": 2}},
        "either": {"anyOf": [{"type": "string"}, {"type": "null"}]},
        "some": {"contains": {}},
    },
}


def make_tool_call(call_id, *dependencies, name="find", arguments='{"q": "x"}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "after": list(dependencies),
    }


def make_assistant_turn(turn, *calls, conv_id=1):
    return (conv_id, turn, "assistant", None, list(calls))


def result(turn, call_id, text="done", conv_id=1):
    return (conv_id, turn, "tool", text, None, call_id)


@pytest.fixture
def link(frame):
    tools = frame(
        TOOLS, *[("find", json.dumps(TOOL_SCHEMA))] * 2, ("broken", "{"), (None, None)
    )

    def link_messages(*messages):
        extra_columns = dict.fromkeys(
            [*CONFLICTING_COLUMN_NAMES, "id", "step", "position", "json"], lit(0)
        )
        return link_tool_calls(
            frame(MESSAGES, *messages).withColumns(extra_columns), tools
        )

    return link_messages


def test_validates_values_against_nested_schemas(frame):
    cases = {
        '{"q": null, "n": 2.0, "tags": [{"kind": 1}, 5], "version": {"a": 2, "b": 1}}': [],
        "{}": ["$: required q"],
        "[]": ["$: type"],
        '{"q": "", "n": "5"}': ["$.n: type", "$.q: minLength"],
        '{"q": "X", "n": 9}': ["$.n: exclusiveMaximum", "$.q: pattern"],
        '{"q": 5, "n": 0.5}': ["$.n: minimum", "$.n: type", "$.q: type"],
        '{"q": "x", "tags": [{}, {"kind": "1"}, []]}': [
            "$.tags: maxItems",
            "$.tags[1].kind: enum",
        ],
        '{"q": "x", "Q": 1, "version": 1}': ["$.Q: not allowed", "$.version: const"],
        '{"q": "x", "either": 1}': ["$.either: anyOf"],
        '{"q": "x", "either": null, "some": []}': ["$.some: unsupported contains"],
        None: [],
    }
    input_df = frame("given string", *((text,) for text in cases))
    violations = find_schema_violations(
        parse_json("given"), parse_json(lit(json.dumps(TOOL_SCHEMA)))
    )
    assert dict(collect_sorted_rows(input_df.withColumn("found", violations))) == cases


def test_results_follow_their_calls_in_canonical_json(link):
    entries = link(
        result(3, "a", "first"),
        result(2, "b", "second"),
        make_assistant_turn(
            1,
            make_tool_call("b", "a"),
            make_tool_call("a", arguments=' {"q" : "y",\n"n": 2}'),
        ),
        (1, 0, "user", 'Say "é"\n'),
        (1, 4, "assistant", "Bye"),
    )
    (transcript,) = build_transcripts(entries).collect()
    call_fields = {"role": "tool_call", "name": "find"}
    expected_entries = [
        {"role": "user", "content": 'Say "é"\n'},
        {"role": "assistant", "content": ""},
        {**call_fields, "id": "a", "arguments": {"q": "y", "n": 2}, "after": []},
        {"role": "tool", "id": "a", "name": "find", "content": "first"},
        {**call_fields, "id": "b", "arguments": {"q": "x"}, "after": ["a"]},
        {"role": "tool", "id": "b", "name": "find", "content": "second"},
        {"role": "assistant", "content": "Bye"},
    ]
    canonical_json = json.dumps(
        expected_entries, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert (transcript.json, transcript.n_calls, transcript.problems) == (
        canonical_json,
        2,
        [],
    )


def test_orders_calls_by_topological_level(link):
    rng = random.Random(1)
    call_ids = [f"c{i}" for i in range(30)]
    graph = {
        call_id: rng.sample(call_ids[:n], min(n, 2))
        for n, call_id in enumerate(call_ids)
    }
    rng.shuffle(call_ids)
    sorter = TopologicalSorter(graph)
    expected_order = []
    sorter.prepare()
    while level := sorter.get_ready():
        expected_order += sorted(level, key=call_ids.index)
        sorter.done(*level)
    entries = link(
        make_assistant_turn(
            0, *(make_tool_call(call_id, *graph[call_id]) for call_id in call_ids)
        )
    ).filter("position > 0")
    assert [
        json.loads(text)["id"]
        for _, text in collect_sorted_rows(entries, "position", "json")
    ] == expected_order


def test_reports_every_problem_without_dropping_entries(link):
    messages_by_problem = {
        "missing_id": [make_assistant_turn(0, make_tool_call(None))],
        "repeated_id": [
            make_assistant_turn(0, make_tool_call("a"), make_tool_call("a"))
        ],
        "unknown_tool": [make_assistant_turn(0, make_tool_call("a", name="broken"))],
        "malformed_arguments": [
            make_assistant_turn(0, make_tool_call("a", arguments='{"q": "x"} and more'))
        ],
        "$: required q": [make_assistant_turn(0, make_tool_call("a", arguments="{}"))],
        "cyclic_dependency": [make_assistant_turn(0, make_tool_call("a", "a"))],
        "unknown_dependency": [make_assistant_turn(0, make_tool_call("a", "z"))],
        "later_dependency": [
            make_assistant_turn(0, make_tool_call("a", "b")),
            make_assistant_turn(2, make_tool_call("b")),
            result(3, "b"),
        ],
        "no_call": [],
        "before_call": [make_assistant_turn(2, make_tool_call("a"))],
        "repeated_result": [
            make_assistant_turn(0, make_tool_call("a")),
            result(2, "a"),
        ],
    }
    messages = [
        (conv_id, *message[1:])
        for conv_id, case_messages in enumerate(messages_by_problem.values())
        for message in (*case_messages, result(1, "a"))
    ]
    entries = link(*messages)
    assert [
        problems
        for _, problems in collect_sorted_rows(
            build_transcripts(entries), "conv_id", "problems"
        )
    ] == [
        ["missing_id", "no_call", "no_result"],
        *([problem] for problem in list(messages_by_problem)[1:]),
    ]
    assert entries.count() == sum(1 + len(message[4] or []) for message in messages)


def test_handles_edge_case_rows(link):
    user_message = (1, 5, "user", LONG_TEXT)
    all_null_call = dict.fromkeys(["id", "name", "arguments", "after"])
    entries = link(
        user_message,
        user_message,
        (1, 5, "user", "a tie"),
        (1,),
        (None, 0),
        make_assistant_turn(0, None, all_null_call),
    )
    assert [role for _, role in collect_sorted_rows(entries, "position", "role")] == [
        "assistant",
        "tool_call",
        "user",
        "user",
        "unknown",
    ]
    assert collect_sorted_rows(link()) == []


def test_large_conversation_is_numbered_contiguously_and_split_into_parts(link):
    entries = link(*((1, 3 * turn, "user", str(turn)) for turn in range(2000)))
    parts = [
        json.loads(text)
        for _, text in collect_sorted_rows(build_transcripts(entries), "part", "json")
    ]
    assert list(map(len, parts)) == [512, 512, 512, 464]
    assert [entry["content"] for part in parts for entry in part] == list(
        map(str, range(2000))
    )


def test_tool_columns_are_optional(frame):
    chat_df = frame(
        "conv_id int, turn int, role string, text string", (1, 0, "user", "Hi")
    )
    assert collect_sorted_rows(link_tool_calls(chat_df, frame(TOOLS)), "json") == [
        '{"content":"Hi","role":"user"}'
    ]


def test_arguments_with_duplicate_key_are_malformed(link):
    entries = link(
        make_assistant_turn(0, make_tool_call("a", arguments='{"q": "x", "q": "y"}')),
        result(1, "a"),
    )
    assert collect_sorted_rows(build_transcripts(entries), "problems") == [
        ["malformed_arguments"]
    ]
