"""Link, order and validate tool calls in chat logs, and serialize them as canonical JSON.

Logs record results in arrival order, not next to their calls. Each result is hash-joined to its
call by ID and placed directly after it, the calls in a message are topologically sorted by their
dependencies, and arguments are validated against the tool's schema. No step collects a whole
conversation, and everything runs as Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    lit,
    md5,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from jobloom.functions.json_text import get_parsed_value, parse_json_strict
from jobloom.llm.corpus import text_or_empty
from jobloom.llm.json_schema import find_schema_violations
from jobloom.operators.rows import (
    with_columns_no_pushdown,
    with_sequence_windows,
    skew_join,
)
from jobloom.schemas import Table
from jobloom.sources.scratch import materialize

MESSAGES = Table(
    "messages",
    {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
        "tool_calls": "array<struct<id:string,name:string,arguments:string,after:array<string>>>",
        "tool_call_id": "string",
    },
)
TOOLS = Table("tools", {"name": "string", "parameters": "string"})

ENTRIES_PER_PART = 512
_CALL_KEY = ["conv_id", "id"]
_MAX_TURN = (1 << 63) - 1


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link tool results to their calls and return one entry per message, call and result.

    The output columns are `conv_id`, `position`, `role`, `problems` and `json`. `messages` follows
    the `MESSAGES` schema: a call lists its dependencies in `after`, and a message with role 'tool'
    is the result of its `tool_call_id`. `tools` maps each `name` to its `parameters` as JSON
    Schema. Canonical JSON has sorted keys and no whitespace.

    Invalid entries are flagged in `problems`, not dropped. Calls can have missing_id, repeated_id
    (the first call keeps the ID), unknown_tool, malformed_arguments (kept as a string), no_result,
    cyclic_dependency, unknown_dependency, later_dependency and schema violations. Results can have
    no_call (the result stays at its own turn), before_call and repeated_result.

    Rows are deduplicated, missing columns are null, extra columns are ignored, and rows without
    `conv_id` are dropped. A null turn sorts last, null text becomes empty, a null role becomes
    'unknown', and ties on turn are broken by a row hash. If a tool has several schemas, the
    lexicographically greatest is used; a tool whose schema is invalid JSON is treated as unknown.
    Empty input produces no entries.
    """
    missing_columns = {
        name: lit(None) for name in MESSAGES.columns if name not in messages.columns
    }
    normalized = MESSAGES.conform(messages.withColumns(missing_columns)).filter(
        "conv_id IS NOT NULL"
    )
    normalized = normalized.withColumns(
        {
            "turn": coalesce("turn", lit(_MAX_TURN)),
            "role": coalesce("role", lit("unknown")),
            "text": text_or_empty(),
        }
    )
    tiebreaker = md5(to_json(struct("*")))
    normalized = materialize(
        normalized.distinct().withColumn("tie", tiebreaker), "messages"
    )
    calls = materialize(_order_calls(normalized), "calls")
    is_result = col("role") == "tool"
    results = normalized.filter(is_result).withColumnRenamed("tool_call_id", "id")
    first_calls = calls.groupBy(*_CALL_KEY).agg(
        F.min(struct("turn", "tie", "step", "name")).alias("owner")
    )
    first_results = results.groupBy(*_CALL_KEY).agg(
        F.min(struct("turn", "tie")).alias("answer")
    )

    message_entries = _build_entries(
        normalized.filter(~is_result).withColumn("step", lit(-1)),
        _collect_problems(),
        content=col("text"),
    )
    entries = message_entries.union(
        _build_call_entries(calls, first_calls, first_results, TOOLS.conform(tools))
    )
    entries = materialize(
        entries.union(_build_result_entries(results, first_calls, first_results)),
        "entries",
    )
    order_by = ["turn", "tie", "step", "arrival"]
    bucket_keys = [shiftright("turn", 10)]
    numbered = with_sequence_windows(
        entries, ["conv_id"], order_by, bucket_keys, sum_before={"position": lit(1)}
    )
    return numbered.select("conv_id", "position", "role", "problems", "json")


def build_transcripts(
    entries: DataFrame, entries_per_part: int = ENTRIES_PER_PART
) -> DataFrame:
    """Serialize each conversation as a canonical JSON array, split into numbered `part`s if long."""
    part = floor(col("position") / entries_per_part).alias("part")
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    return entries.groupBy("conv_id", part).agg(
        count("*").alias("n_entries"),
        count_if(col("role") == "tool_call").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
    )


def topological_order(calls: Column) -> Column:
    """Topologically sort a message's calls into a struct of `ordered` and `stuck` calls.

    `stuck` holds the calls that are part of a cycle or depend on one. Uses Kahn's algorithm level
    by level: each pass emits, in input order, all calls that depend on no remaining call.
    """

    def process_level(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return arrays_overlap(call["after"], state["stuck"]["id"]).eqNullSafe(True)

        ready = F.filter(state["stuck"], lambda call: ~is_blocked(call))
        return struct(
            concat(state["ordered"], ready).alias("ordered"),
            F.filter(state["stuck"], is_blocked).alias("stuck"),
        )

    initial_state = struct(F.slice(calls, 1, 0).alias("ordered"), calls.alias("stuck"))
    return aggregate(calls, initial_state, process_level)


def _order_calls(messages: DataFrame) -> DataFrame:
    messages = messages.filter(size("tool_calls") > 0)
    messages = with_columns_no_pushdown(
        messages, sorting=topological_order(array_compact("tool_calls"))
    )
    calls = messages.select(
        "*",
        posexplode(concat("sorting.ordered", "sorting.stuck")).alias("step", "call"),
    )
    is_blocked = col("step") >= size("sorting.ordered")
    return calls.select(
        "conv_id", "turn", "tie", "step", "call.*", is_blocked.alias("stuck")
    )


def _collect_problems(**conditions: Column) -> Column:
    names = array(*(when(condition, name) for name, condition in conditions.items()))
    return array_compact(names.cast("array<string>"))


def _build_entries(df: DataFrame, problems: Column, **fields: Column) -> DataFrame:
    fields["role"] = col("role")
    canonical_json = to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields)))
    )
    arrival = col("arrival") if "arrival" in df.columns else lit(None).alias("arrival")
    sort_keys = ("conv_id", "turn", "tie", "step", arrival)
    return df.select(
        *sort_keys, "role", problems.alias("problems"), canonical_json.alias("json")
    )


def _parse_variant(column_name: str) -> Column:
    return get_parsed_value(parse_json_strict(col(column_name), "VARIANT"))


def _build_call_entries(
    calls: DataFrame, first_calls: DataFrame, first_results: DataFrame, tools: DataFrame
) -> DataFrame:
    position_key = ["conv_id", "turn", "tie", "step"]
    dependencies = calls.select(*position_key, explode("after").alias("id"))
    is_later = struct("owner.turn", "owner.tie") > struct("turn", "tie")
    dependencies = (
        skew_join(dependencies, first_calls, _CALL_KEY, "left")
        .groupBy(*position_key)
        .agg(
            bool_or(col("owner").isNull()).alias("needs_unknown"),
            bool_or(is_later).alias("needs_later"),
        )
    )
    schemas = tools.groupBy("name").agg(F.max("parameters").alias("parameters"))
    schemas = schemas.select("name", _parse_variant("parameters").alias("schema"))
    calls = skew_join(
        calls.join(dependencies, position_key, "left"), schemas, "name", "left"
    )
    calls = skew_join(calls, first_results.hint("shuffle_hash"), _CALL_KEY, "left")
    calls = with_columns_no_pushdown(
        calls, given=_parse_variant("arguments"), role=lit("tool_call")
    )
    calls = skew_join(calls, first_calls.hint("shuffle_hash"), _CALL_KEY, "left")

    parsed_args = col("given")
    problems = _collect_problems(
        missing_id=col("id").isNull(),
        repeated_id=col("owner") < struct("turn", "tie", "step", "name"),
        unknown_tool=col("schema").isNull(),
        malformed_arguments=parsed_args.isNull(),
        no_result=col("answer").isNull(),
        cyclic_dependency=col("stuck"),
        unknown_dependency=col("needs_unknown"),
        later_dependency=col("needs_later"),
    )
    return _build_entries(
        calls,
        concat(problems, find_schema_violations(parsed_args, col("schema"))),
        id=col("id"),
        name=col("name"),
        arguments=coalesce(parsed_args, col("arguments").cast("variant")),
        after=sort_array(array_distinct(coalesce("after", array()))),
    )


def _build_result_entries(
    results: DataFrame, first_calls: DataFrame, first_results: DataFrame
) -> DataFrame:
    result_call_pairs = first_results.join(first_calls, _CALL_KEY, "left")
    linked = skew_join(
        results, result_call_pairs.hint("shuffle_hash"), _CALL_KEY, "left"
    ).withColumns(
        {
            "arrival": struct("turn", "tie"),
            "turn": coalesce("owner.turn", "turn"),
            "tie": coalesce("owner.tie", "tie"),
            "step": coalesce("owner.step", lit(-1)),
        }
    )
    problems = _collect_problems(
        no_call=col("owner").isNull(),
        before_call=col("arrival.turn") < col("owner.turn"),
        repeated_result=col("arrival") > col("answer"),
    )
    return _build_entries(
        linked, problems, id=col("id"), name=col("owner.name"), content=col("text")
    )
