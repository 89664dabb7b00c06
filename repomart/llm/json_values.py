"""Canonical JSON and JSON Schema validation, as built-in expressions on Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    flatten,
    format_string,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    regexp_count,
    rint,
    schema_of_variant,
    sequence,
    sort_array,
    struct,
    substring_index,
    to_json,
    transform,
    try_variant_get,
    when,
)

from repomart.llm.expressions import bind_once

_NODES_TYPE = "array<struct<path: string, value: variant, schema: variant>>"

# Maps Spark variant type names to JSON Schema types. All other types are treated as numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def sorted_struct(**fields: Column) -> Column:
    """Build a struct with its fields sorted by name, matching the key order of a variant object."""
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def canonical_json(**fields: Column) -> Column:
    """Serialise the fields as a compact JSON object with sorted keys and no trailing zeros. Null fields are omitted.

    Nested objects must be variants or built with ``sorted_struct``.
    """
    return to_json(sorted_struct(**fields), {"ignoreNullFields": "true"})


def schema_violations(value: Column, schema: Column) -> Column:
    """Validate a value against a JSON Schema and return a sorted array of ``path: keyword`` violations.

    Both arguments are variants. Supports ``type``, ``enum``, ``const``, ``required``, ``properties``,
    ``additionalProperties``, ``items``, ``uniqueItems``, numeric bounds, and string and array length bounds, as defined
    in draft 2020-12. Nested values are validated breadth-first to any depth. Other keywords, such as ``anyOf`` and
    ``pattern``, are ignored.
    """

    def make_state(nodes: Column, violations: Column) -> Column:
        return struct(
            nodes.cast(_NODES_TYPE).alias("nodes"),
            violations.cast("array<string>").alias("violations"),
        )

    def validate_level(acc: Column, _: Column) -> Column:
        violations = flatten(transform(acc["nodes"], _node_violations))
        return make_state(
            flatten(transform(acc["nodes"], _child_nodes)),
            concat(acc["violations"], violations),
        )

    root = array(struct(lit("$"), value, schema))
    levels = sequence(lit(0), regexp_count(to_json(schema), lit('roperties"|"items"')))
    return sort_array(
        aggregate(levels, make_state(root, array()), validate_level)["violations"]
    )


def _node_violations(node: Column) -> Column:
    value, schema = node["value"], node["schema"]

    def check_keywords(json_type: Column) -> Column:
        number = when(json_type == "number", _variant_get(value, "$", "double"))
        length = when(
            json_type == "string", F.length(_variant_get(value, "$", "string"))
        )
        items = when(json_type == "array", _variant_get(value, "$", "array<variant>"))
        distinct_items = array_distinct(transform(items, lambda item: to_json(item)))
        actual_types = array(
            json_type, when(number == rint(number), "integer").otherwise(json_type)
        )
        allowed_types = coalesce(
            _variant_get(schema, "$.type", "array<string>"),
            array(_variant_get(schema, "$.type", "string")),
        )
        enum_values = transform(
            _variant_get(schema, "$.enum", "array<variant>"), lambda x: to_json(x)
        )
        checks = {
            "not allowed": ~_variant_get(schema, "$", "boolean"),
            "type": ~arrays_overlap(allowed_types, actual_types),
            "enum": ~array_contains(enum_values, to_json(value)),
            "const": to_json(_variant_get(schema, "$.const", "variant"))
            != to_json(value),
            "minimum": number < _variant_get(schema, "$.minimum", "double"),
            "maximum": number > _variant_get(schema, "$.maximum", "double"),
            "exclusiveMinimum": number
            <= _variant_get(schema, "$.exclusiveMinimum", "double"),
            "exclusiveMaximum": number
            >= _variant_get(schema, "$.exclusiveMaximum", "double"),
            "minLength": length < _variant_get(schema, "$.minLength", "long"),
            "maxLength": length > _variant_get(schema, "$.maxLength", "long"),
            "minItems": array_size(items) < _variant_get(schema, "$.minItems", "long"),
            "maxItems": array_size(items) > _variant_get(schema, "$.maxItems", "long"),
            "uniqueItems": when(
                _variant_get(schema, "$.uniqueItems", "boolean"),
                array_size(distinct_items) < array_size(items),
            ),
        }
        return array_compact(
            array(*(when(failed, f": {keyword}") for keyword, failed in checks.items()))
        )

    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    missing_keys = array_except(
        _variant_get(schema, "$.required", "array<string>"), map_keys(_members(value))
    )
    violations = concat(
        bind_once(coalesce(type_map[spark_type], lit("number")), check_keywords),
        transform(
            coalesce(missing_keys, array()),
            lambda key: concat(lit("."), key, lit(": required")),
        ),
    )
    return transform(violations, lambda violation: concat(node["path"], violation))


def _child_nodes(node: Column) -> Column:
    """Return a node for each object member or array element that has a subschema."""
    path = node["path"]
    value = node["value"]
    schema = node["schema"]

    def make_member_node(entry: Column) -> Column:
        property_schema = _members(schema, "$.properties")[entry["key"]]
        subschema = coalesce(
            property_schema, _variant_get(schema, "$.additionalProperties", "variant")
        )
        return struct(concat_ws(".", path, entry["key"]), entry["value"], subschema)

    def make_element_node(item: Column, index: Column) -> Column:
        return struct(
            format_string("%s[%d]", path, index),
            item,
            _variant_get(schema, "$.items", "variant"),
        )

    children = coalesce(
        transform(map_entries(_members(value)), make_member_node).cast(_NODES_TYPE),
        transform(_variant_get(value, "$", "array<variant>"), make_element_node).cast(
            _NODES_TYPE
        ),
        array().cast(_NODES_TYPE),
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _members(value: Column, path: str = "$") -> Column:
    return _variant_get(value, path, "map<string, variant>")


def _variant_get(value: Column, path: str, target_type: str) -> Column:
    return try_variant_get(value, path, target_type)
