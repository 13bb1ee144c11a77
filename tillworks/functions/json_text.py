"""Parse and serialize JSON objects more strictly than `from_json` and `to_json` do on their own.

`from_json` ignores trailing text, reformats numbers and accepts the string "NaN" as a number, and
`to_json` writes NaN as a string. Each could make a malformed record appear valid, or vice versa.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    struct,
    to_json,
    when,
)

# Randomly generated per process and never persisted, so producers cannot forge it.
_NUMBER_MARKER = f"m{secrets.token_hex(8)}"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "columnNameOfCorruptRecord": "damaged",
}

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity"
)
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9NI-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?=[ \t\r\n]*+[,\]}}])'


def try_parse_object(text: Column, object_type: str, sentinel_field: str) -> Column:
    """Parse text as a struct or map of strings, to be validated by `extract_valid_object`.

    Numbers are first converted to marker-prefixed strings to preserve their formatting. The text is then
    parsed inside an array, followed by a sentinel object, which is the second element only if the text
    was exactly one value. `object_type` must be able to hold `sentinel_field`.
    """
    marked = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    wrapped = concat(
        lit(f'{{"{_NUMBER_MARKER}":['),
        marked,
        lit(f',{{"{sentinel_field}":"{_NUMBER_MARKER}"}}]}}'),
    )
    parsed = from_json(
        wrapped,
        f"{_NUMBER_MARKER} array<{object_type}>, damaged string",
        _PARSER_OPTIONS,
    )
    return when(is_valid_utf8(text), parsed)


def extract_valid_object(parsed: Column, sentinel_field: str) -> Column:
    """Return the object parsed by `try_parse_object`, or null unless the text was exactly one UTF-8 JSON object."""
    items = parsed[_NUMBER_MARKER]
    return when(
        parsed["damaged"].isNull() & (get(items, 1)[sentinel_field] == _NUMBER_MARKER),
        get(items, 0),
    )


def get_string_field(field_path: str) -> Column:
    """Return a field of an `extract_valid_object` result by column path. Non-string values become JSON text."""
    unmarked = f"""regexp_replace({field_path}, '"?{_NUMBER_MARKER}([^"]*)"?', '$1')"""
    return expr(
        f"CASE WHEN contains({field_path}, '{_NUMBER_MARKER}') THEN {unmarked} ELSE {field_path} END"
    )


def get_numeric_field(field_path: str, number_type: str) -> Column:
    """Return a field as an int or double, or null unless it was an unquoted number of that type."""
    number = (
        f"try_cast(substr({field_path}, {len(_NUMBER_MARKER) + 1}) AS {number_type})"
    )
    return expr(
        f"CASE WHEN startswith({field_path}, '{_NUMBER_MARKER}') THEN {number} END"
    )


def to_json_object(
    string_fields: Mapping[str, Column],
    numeric_fields: Mapping[str, Column],
    extra_fields: Column | None = None,
) -> Column:
    """Serialize string fields, numeric fields and a map of extra strings as one JSON object.

    Null string and numeric fields are omitted. At least one string field must be non-null, and
    `extra_fields` must be null rather than an empty map.
    """
    string_struct = struct(*[text.alias(name) for name, text in string_fields.items()])
    members = [
        _serialize_members(string_struct),
        *[
            concat(lit(f'"{name}":'), value.cast("string"))
            for name, value in numeric_fields.items()
        ],
    ]
    if extra_fields is not None:
        members.append(_serialize_members(extra_fields))
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def _serialize_members(fields: Column) -> Column:
    """Serialize a struct or map of strings as JSON without the outer braces."""
    return btrim(to_json(fields, {"ignoreNullFields": "true"}), lit("{}"))
