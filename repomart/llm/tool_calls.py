"""Format tool-use conversations: join each tool call to its result, then order, validate and serialize to JSON.

Calls and results are hash-joined on conversation and call id, and all other work is done per message.
A conversation is never collected into a single task, regardless of its length. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from repomart.llm.expressions import bind_once
from repomart.llm.json_values import canonical_json, schema_violations, sorted_struct
from repomart.operators.joins import join_salted
from repomart.sources.storage import materialize

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
_CALL_JOIN_KEYS = ["conv_id", "id"]


def format_messages(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Serialize each message to one line of canonical JSON, nesting each tool result in its matching call.

    A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls`` of type ``TOOL_CALLS_TYPE``,
    each with JSON arguments and the ids of the calls it depends on. A tool result is a message with a
    ``tool_call_id`` and no calls. ``tools`` maps each tool ``name`` to the JSON Schema of its ``parameters``.

    The output columns are ``conv_id``, ``turn``, ``role``, ``n_calls``, ``errors`` and ``message``. Within a message,
    calls are sorted topologically and otherwise keep their original order. Invalid records are never dropped. Instead,
    ``errors`` reports arguments that are malformed JSON or violate their schema, unknown tools, missing or duplicate
    ids, missing results, and dependencies that are unknown, occur in a later turn or form a cycle. A call with several
    results is matched to the first by turn and text. An unmatched result remains a separate message, with an error.

    Null fields are omitted from the JSON, and a null ``conv_id`` or id never matches. Duplicate messages are all
    returned; for a duplicate tool, the schema that sorts first is used. Extra columns are ignored, and an empty input
    returns no rows.
    """
    # Materialize so that every branch below sees the same generated keys, even after a task retry.
    keyed_messages = materialize(
        messages.to(StructType.fromDDL(_MESSAGE_SCHEMA)).withColumn(
            "key", monotonically_increasing_id()
        )
    )
    calls = keyed_messages.select(
        "key", "conv_id", "turn", posexplode("tool_calls").alias("place", "call")
    )
    calls = calls.select("key", "conv_id", "turn", "place", "call.*")
    is_result = expr("tool_call_id IS NOT NULL AND coalesce(size(tool_calls), 0) < 1")
    call_results = materialize(
        _link_calls_to_results(calls, keyed_messages.filter(is_result))
    )

    call_structs = _build_call_structs(_join_tool_schemas(calls, tools), call_results)
    calls_per_message = call_structs.groupBy("key").agg(
        sort_array(collect_list("call")).alias("calls")
    )
    matched_result_keys = call_results.selectExpr("result_key AS key").dropna()
    output_messages = (
        keyed_messages.select(
            "key",
            "conv_id",
            "turn",
            "role",
            "text",
            "tool_call_id",
            is_result.alias("is_result"),
        )
        .join(matched_result_keys.hint("shuffle_hash"), "key", "left_anti")
        .join(calls_per_message.hint("shuffle_hash"), "key", "left")
        .join(
            _find_unmet_dependencies(calls, call_results).hint("shuffle_hash"),
            "key",
            "left",
        )
        .withColumn("calls", _topological_sort(col("calls")))
    )
    return output_messages.select(
        "conv_id",
        "turn",
        "role",
        coalesce(array_size("calls"), lit(0)).alias("n_calls"),
        _message_errors().alias("errors"),
        _message_to_json().alias("message"),
    )


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call and first result for each call id. Duplicates are pre-aggregated before the shuffle."""
    first_calls = calls.groupBy(*_CALL_JOIN_KEYS).agg(
        F.min(struct("turn", "name", "arguments", "key", "place")).alias("first")
    )
    first_results = results.groupBy("conv_id", col("tool_call_id").alias("id")).agg(
        F.min(struct("turn", "text", "key")).alias("result")
    )
    return (
        first_calls.dropna(subset=_CALL_JOIN_KEYS)
        .join(first_results.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left")
        .selectExpr(
            *_CALL_JOIN_KEYS,
            "first.turn AS first_turn",
            "first.key AS first_key",
            "first.place AS first_place",
            "result.key AS result_key",
            "result.text AS result",
        )
    )


def _join_tool_schemas(calls: DataFrame, tools: DataFrame) -> DataFrame:
    schemas = tools.groupBy("name").agg(
        coalesce(F.min("parameters"), lit("{}")).alias("parameters")
    )
    return join_salted(calls, schemas, ["name"], salt_by=["key"], how="left")


def _build_call_structs(calls: DataFrame, call_results: DataFrame) -> DataFrame:
    """Build a struct for each call, including its result and validation errors."""
    arguments = try_parse_json(coalesce("arguments", lit("{}")))
    schema = try_parse_json("parameters")
    is_first = expr("first_key = key AND first_place = place")
    error_conditions = {
        "no id": col("first_key").isNull(),
        "id used before": ~is_first,
        "no result": is_first & col("result_key").isNull(),
        "unknown tool": col("parameters").isNull(),
        "schema is not JSON": col("parameters").isNotNull() & schema.isNull(),
        "arguments are not JSON": arguments.isNull(),
    }
    errors = concat(
        array_compact(
            array(
                *(
                    when(condition, error)
                    for error, condition in error_conditions.items()
                )
            )
        ),
        coalesce(
            when(arguments.isNotNull(), schema_violations(arguments, schema)), array()
        ),
    )
    result = when(is_first, col("result")).alias("result")
    call = struct(
        "place", "id", "name", "arguments", "depends_on", result, errors.alias("errors")
    )
    return calls.join(
        call_results.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left"
    ).select("key", call.alias("call"))


def _find_unmet_dependencies(calls: DataFrame, call_results: DataFrame) -> DataFrame:
    """Collect errors per message for dependencies on unknown calls or calls in a later turn."""
    dependencies = calls.select(
        "key",
        "conv_id",
        "turn",
        col("id").alias("caller"),
        explode("depends_on").alias("id"),
    )
    unmet = dependencies.join(
        call_results.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left"
    ).filter("first_key IS NULL OR first_turn > turn")
    reason = when(col("first_key").isNull(), "needs unknown call").otherwise(
        "needs later call"
    )
    error = _format_error(col("caller"), concat_ws(" ", reason, "id"))
    return unmet.groupBy("key").agg(collect_set(error).alias("unmet"))


def _topological_sort(calls: Column) -> Column:
    """Sort calls by dependency using Kahn's algorithm. Calls blocked by a cycle are appended with an error."""

    def make_state(sorted_calls: Column, pending_calls: Column) -> Column:
        return struct(sorted_calls.alias("done"), pending_calls.alias("waiting"))

    def process_level(state: Column, _: Column) -> Column:
        def emit_ready_calls(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(call["depends_on"], pending_ids).eqNullSafe(True)

            ready_calls = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            return make_state(
                concat(state["done"], ready_calls),
                F.filter(state["waiting"], is_blocked),
            )

        return when(
            size(state["waiting"]) > 0,
            bind_once(state["waiting"]["id"], emit_ready_calls),
        ).otherwise(state)

    def add_cycle_error(call: Column) -> Column:
        return call.withField(
            "errors", array_append(call["errors"], "depends on a cycle")
        )

    return aggregate(
        calls,
        make_state(F.slice(calls, 1, 0), calls),
        process_level,
        lambda state: concat(
            state["done"], transform(state["waiting"], add_cycle_error)
        ),
    )


def _message_errors() -> Column:
    call_errors = transform(
        "calls",
        lambda call: transform(
            call["errors"], lambda error: _format_error(call["id"], error)
        ),
    )
    unmatched_errors = when(
        col("is_result"),
        array(_format_error(col("tool_call_id"), lit("no call takes this result"))),
    )
    return sort_array(
        flatten(array_compact(array(flatten(call_errors), "unmet", unmatched_errors)))
    )


def _format_error(call_id: Column, reason: Column) -> Column:
    return concat_ws(": ", call_id, reason)


def _message_to_json() -> Column:
    def format_call(call: Column) -> Column:
        arguments = coalesce(call["arguments"], lit("{}"))
        return sorted_struct(
            id=call["id"],
            name=call["name"],
            arguments=coalesce(try_parse_json(arguments), arguments.cast("variant")),
            depends_on=when(
                size(call["depends_on"]) > 0,
                sort_array(array_distinct(call["depends_on"])),
            ),
            result=call["result"],
        )

    return canonical_json(
        role=col("role"),
        content=col("text"),
        tool_call_id=col("tool_call_id"),
        tool_calls=when(size("calls") > 0, transform("calls", format_call)),
    )
