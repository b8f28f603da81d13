"""Strict, type-aware JSON parsing with built-in functions.

`from_json` is lenient in two ways that could drop or misread data. First, it parses `5` and `"5"`
as the same string. To distinguish them, a space is inserted after every quote: it is ignored
outside a string and acts as a type marker inside one. A *token* is a value parsed this way, whose
first character identifies its JSON type. Second, it ignores content after the first value. To
detect this, the text is parsed as the first element of an array whose second element is a
sentinel containing an unmarked string, which marked input cannot produce.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_repeat,
    array_size,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    map_filter,
    regexp_count,
    replace,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)

from tallyspan.functions.evaluation import bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_MARKER = " "
_NUMERIC_ESCAPES = ((r"\\", r"\u005c"), (r"\"", r"\u0022"))


def parse_object_tokens(text: Column, fields: Sequence[str]) -> Column:
    """Parse top-level `fields` into a struct of tokens; null unless `text` is one JSON object."""

    def struct_type(prefix: str) -> str:
        return f"STRUCT<{', '.join(f'`{prefix}{field}` STRING' for field in fields)}>"

    sentinel = f'{{"{_STRING_MARKER}{fields[0]}":"end"}}'
    return _parse_single_value(
        _mark_strings(text), struct_type(_STRING_MARKER), sentinel
    ).cast(struct_type(""))


def parse_array_elements(text: Column) -> Column:
    """Return each element as JSON text, or null if `text` is not a single JSON array."""

    def as_json(element: Column, token: Column) -> Column:
        requoted = when(
            token.startswith(_STRING_MARKER), to_json(element.cast("variant"))
        )
        return coalesce(requoted, element, lit("null"))

    tokens = _parse_single_value(_mark_strings(text), "ARRAY<STRING>", '["end"]')
    return zip_with(
        from_json(text, "ARRAY<STRING>", _STRICT_JSON_OPTIONS), tokens, as_json
    )


def parse_object_members(document: Column) -> Column:
    """Parse a JSON object into (`key`, `value`) tokens, keeping the last entry for each key."""
    return _parse_token_members(_mark_strings(document))


def extract_leaves(document: Column) -> Column:
    """Extract the `token` of every string, number and boolean at any depth of a JSON object.

    Each leaf includes `field`, its path of object keys. Array indices are not part of the path.
    """

    def make_node(field: Column, token: Column) -> Column:
        return struct(field.alias("field"), token.alias("token"))

    def get_children(parent: Column) -> Column:
        field, token = parent["field"], parent["token"]
        object_children = transform(
            _parse_token_members(token),
            lambda entry: make_node(
                array_append(field, token_to_text(entry["key"])), entry["value"]
            ),
        )
        elements = from_json(token, "ARRAY<STRING>", _STRICT_JSON_OPTIONS)
        array_children = transform(elements, lambda element: make_node(field, element))
        return when(token.startswith("["), array_children).otherwise(object_children)

    def is_nested(child: Column) -> Column:
        return substring(child["token"], 1, 1).isin("{", "[")

    def expand_level(state: Column, _: Column) -> Column:
        def build_next_state(level: Column) -> Column:
            leaves = concat(
                state["found"], F.filter(level, lambda child: ~is_nested(child))
            )
            return struct(
                F.filter(level, is_nested).alias("open"), leaves.alias("found")
            )

        next_state = bind_once(
            flatten(transform(state["open"], get_children)), build_next_state
        )
        return when(size(state["open"]) > 0, next_state).otherwise(state)

    nodes_type = "ARRAY<STRUCT<field ARRAY<STRING>, token STRING>>"
    root = struct(array(make_node(array(), _mark_strings(document))), array())
    steps = array_repeat(lit(0), regexp_count(document, lit(r"[{\[]")))
    return aggregate(
        steps, root.cast(f"STRUCT<open {nodes_type}, found {nodes_type}>"), expand_level
    )["found"]


def drop_json_fields(document: Column, fields: Sequence[str]) -> Column:
    """Drop top-level `fields` from a JSON object; return it unchanged if it cannot be rewritten."""
    parsed = from_json(document, "MAP<STRING, VARIANT>", _STRICT_JSON_OPTIONS)
    return coalesce(
        to_json(map_filter(parsed, lambda key, _: ~key.isin(*fields))), document
    )


def get_token_type(token: Column) -> Column:
    """Return the name of a token's JSON type."""
    first_char = substring(token, 1, 1)
    return (
        when(token.isNull(), "null")
        .when(first_char == _STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def token_to_text(token: Column) -> Column:
    """Return the text of a JSON string token, or null for any other type."""
    return when(token.startswith(_STRING_MARKER), substr(token, lit(2)))


def token_to_id(token: Column) -> Column:
    """Convert a JSON integer or digit string to a 64-bit ID; return null for any other value."""
    is_string = token.startswith(_STRING_MARKER)
    return when(is_string, parse_id(token_to_text(token))).otherwise(
        token.try_cast("bigint")
    )


def parse_id(text: Column) -> Column:
    """Parse a digit string as a 64-bit ID, or return null if invalid."""
    return when(text.rlike(r"^\d+\z"), text.try_cast("bigint"))


def _mark_strings(text: Column) -> Column:
    """Insert the marker after each quote, first protecting escaped quotes as Unicode escapes."""
    for escape, unicode_escape in _NUMERIC_ESCAPES:
        text = replace(text, lit(escape), lit(unicode_escape))
    return replace(text, lit('"'), lit(f'"{_STRING_MARKER}'))


def _parse_token_members(token: Column) -> Column:
    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]

        def is_last(entry: Column, index: Column) -> Column:
            return ~array_contains(
                F.slice(keys, index + 2, array_size(keys)), entry["key"]
            )

        has_duplicates = array_size(array_distinct(keys)) < array_size(entries)
        return when(has_duplicates, F.filter(entries, is_last)).otherwise(entries)

    parsed = from_json(token, "MAP<STRING, STRING>", _STRICT_JSON_OPTIONS)
    return bind_once(map_entries(parsed), deduplicate_keys)


def _parse_single_value(marked_text: Column, data_type: str, sentinel: str) -> Column:
    """Parse `marked_text` as exactly one valid JSON value of `data_type`, or return null."""
    wrapped = concat(lit('{"values":['), marked_text, lit(f",{sentinel}]}}"))
    schema = f"values ARRAY<{data_type}>, unparsed STRING"
    parsed = from_json(
        wrapped,
        schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "unparsed"},
    )

    def extract_if_valid(result: Column) -> Column:
        values = result["values"]
        sentinel_matches = get(values, 1) == from_json(lit(sentinel), data_type)
        return when(result["unparsed"].isNull() & sentinel_matches, values[0])

    return bind_once(parsed, extract_if_valid)
