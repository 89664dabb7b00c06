"""Test tool call linking, ordering, validation and serialization. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit, parse_json

from repomart.llm.json_values import schema_violations
from repomart.llm.tool_calls import TOOL_CALLS_TYPE, format_messages
from repomart.sources.literals import literal_table
from tests.compare import get_physical_plan
from tests.samples import create_df

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string, key string"
SEARCH_TOOL_SCHEMA = {
    "type": "object",
    "required": ["query"],
    "additionalProperties": False,
    "properties": {
        "query": {"type": ["string", "null"]},
        "limit": {"type": "integer", "minimum": 1, "maximum": 9},
        "filters": {
            "type": "array",
            "items": {"required": ["by"], "properties": {"by": {"enum": ["date", 7]}}},
        },
    },
}


def make_tool_call(call_id, *depends_on, name="ping", arguments="{}") -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_tool_call_turn(conv_id, turn, *calls) -> dict:
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "assistant",
        "tool_calls": list(calls),
        "key": "extra",
    }


def result(conv_id, turn, call_id, text="done") -> dict:
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "tool",
        "text": text,
        "tool_call_id": call_id,
    }


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("search", json.dumps(SEARCH_TOOL_SCHEMA)),
        ("ping", None),
        ("ping", None),
        ("broken", "{"),
        (None, "{}"),
    ]
    return literal_table(spark, rows, "name string, parameters string")


@pytest.fixture(scope="module")
def formatted(spark, tools):
    arguments = '{ "query": "é\\n😀", "limit": 2.0, "filters": [{"z": 1.50, "by": 7}] }'
    invalid_calls = [
        make_tool_call(None),
        None,
        make_tool_call("u", name="teleport"),
        make_tool_call("v", arguments="{oops"),
        make_tool_call("w", name="broken"),
    ]
    rows = [
        make_tool_call_turn(
            1, 0, make_tool_call("a", name="search", arguments=arguments)
        ),
        result(1, 1, "a", 'say "hi"'),
        make_tool_call_turn(2, 0, make_tool_call("early")),
        make_tool_call_turn(
            2,
            1,
            make_tool_call("d", "b", "c"),
            make_tool_call("c", "a", "early"),
            make_tool_call("b", "a"),
            make_tool_call("a"),
            make_tool_call("e"),
        ),
        *(result(2, 2, call_id) for call_id in ["early", *"abcde"]),
        make_tool_call_turn(
            3,
            0,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("z", "ghost", "late"),
        ),
        make_tool_call_turn(3, 1, make_tool_call("late")),
        *(result(3, 2, call_id) for call_id in ["late", *"xyz"]),
        make_tool_call_turn(4, 0, *invalid_calls),
        result(4, 1, "a"),
        *[make_tool_call_turn(5, 0, make_tool_call("a"))] * 2,
        result(5, 1, "a", "first"),
        result(5, 1, "a", "second"),
        {"conv_id": 6, "text": "long " * 500_000},
        make_tool_call_turn(None, None, make_tool_call("a")),
        result(None, None, "a"),
        {"conv_id": 7},
    ]
    formatted_df = format_messages(create_df(spark, rows, MESSAGE_SCHEMA), tools)
    formatted_rows = formatted_df.orderBy("turn", "errors").collect()
    assert not any(
        node in get_physical_plan(formatted_df)
        for node in ("Python", "Arrow", "SortMergeJoin", "NestedLoop")
    )
    return lambda conv_id: [row for row in formatted_rows if row.conv_id == conv_id]


def test_serializes_message_as_canonical_json_with_embedded_result(formatted):
    [row] = formatted(1)
    arguments = {"query": "é\n😀", "limit": 2, "filters": [{"z": 1.5, "by": 7}]}
    linked_call = {
        "id": "a",
        "name": "search",
        "arguments": arguments,
        "result": 'say "hi"',
    }
    expected = {"role": "assistant", "tool_calls": [linked_call]}
    assert row.message == json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert row.errors == []


def test_sorts_calls_topologically(formatted):
    _, row = formatted(2)
    assert [call["id"] for call in json.loads(row.message)["tool_calls"]] == [
        "a",
        "e",
        "c",
        "b",
        "d",
    ]
    assert (row.n_calls, row.errors) == (5, [])


def test_reports_unsatisfiable_dependencies(formatted):
    row, _ = formatted(3)
    assert row.n_calls == 3
    assert row.errors == [
        "x: depends on a cycle",
        "y: depends on a cycle",
        "z: needs later call late",
        "z: needs unknown call ghost",
    ]


def test_keeps_and_reports_invalid_calls_and_unmatched_results(formatted):
    calls_row, unmatched_row = formatted(4)
    expected = {
        "no id",
        "u: unknown tool",
        "u: no result",
        "v: arguments are not JSON",
        "w: schema is not JSON",
    }
    assert expected <= set(calls_row.errors)
    assert calls_row.n_calls == 5 and '"arguments":"{oops"' in calls_row.message
    assert unmatched_row.errors == ["a: no call takes this result"]


def test_links_only_first_of_duplicate_calls_and_results(formatted):
    linked_row, duplicate_row, unmatched_row = formatted(5)
    assert linked_row.errors == [] and '"result":"first"' in linked_row.message
    assert (
        duplicate_row.errors == ["a: id used before"]
        and "second" in unmatched_row.message
    )


def test_null_keys_do_not_match_and_long_texts_are_not_truncated(formatted):
    assert [row.errors for row in formatted(None)] == [
        ["a: no call takes this result"],
        ["a: no id"],
    ]
    assert json.loads(formatted(6)[0].message) == {"content": "long " * 500_000}
    assert formatted(7)[0].message == "{}"


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "")]], ids=["empty", "plain"])
def test_tool_columns_are_optional(spark, tools, rows):
    messages_df = literal_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    json_lines = [row.message for row in format_messages(messages_df, tools).collect()]
    assert json_lines == ['{"content":"","role":"user"}'] * len(rows)


def test_validates_arguments_against_nested_schema(spark):
    cases = {
        '{"query": null, "limit": 9.0, "filters": []}': [],
        '{"query": 5, "limit": "3"}': ["$.limit: type", "$.query: type"],
        '{"limit": 0.5, "page": 1}': [
            "$.limit: minimum",
            "$.limit: type",
            "$.page: not allowed",
            "$.query: required",
        ],
        '{"query": "", "limit": 10}': ["$.limit: maximum"],
        '{"query": "", "filters": [{"by": 7}, {"by": "7"}, {}]}': [
            "$.filters[1].by: enum",
            "$.filters[2].by: required",
        ],
        '{"query": "", "limit": null}': ["$.limit: type"],
        '"{}"': ["$: type"],
        "[true]": ["$: type"],
    }
    violations = schema_violations(
        parse_json("text"), parse_json(lit(json.dumps(SEARCH_TOOL_SCHEMA)))
    )
    arguments_df = literal_table(spark, [(text,) for text in cases], "text string")
    assert dict(arguments_df.select("text", violations).collect()) == cases


def test_const_and_bound_constraints_are_type_specific(spark):
    range_schema = {"exclusiveMinimum": 0, "exclusiveMaximum": 1}
    string_schema = {"minLength": 1, "maxLength": 2}
    array_schema = {"minItems": 1, "maxItems": 2, "uniqueItems": True}
    cases = [
        ({"const": {"a": 1, "b": 2}}, {"b": 2.0, "a": 1}, []),
        ({"const": 1}, "1", ["$: const"]),
        ({"const": None}, None, []),
        ({"const": None}, False, ["$: const"]),
        (range_schema, 0, ["$: exclusiveMinimum"]),
        (range_schema, 0.5, []),
        (range_schema, 1, ["$: exclusiveMaximum"]),
        (range_schema, "7", []),
        (string_schema, "", ["$: minLength"]),
        (string_schema, "😀😀", []),
        (string_schema, "abc", ["$: maxLength"]),
        (string_schema, 12345, []),
        (array_schema, [], ["$: minItems"]),
        (array_schema, [1, "1"], []),
        (array_schema, [1, 2, 1.0], ["$: maxItems", "$: uniqueItems"]),
        (array_schema, "aaa", []),
        ({"uniqueItems": False}, [1, 1], []),
    ]
    rows = [
        (case_id, json.dumps(schema), json.dumps(value))
        for case_id, (schema, value, _) in enumerate(cases)
    ]
    violations = schema_violations(parse_json("value"), parse_json("schema"))
    violations_df = literal_table(
        spark, rows, "number long, schema string, value string"
    ).select("number", violations)
    assert dict(violations_df.collect()) == {
        case_id: expected for case_id, (_, _, expected) in enumerate(cases)
    }
