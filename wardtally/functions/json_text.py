"""Strict JSON parsing with Spark's built-in parser.

``from_json`` stops after the first value and ignores trailing text. To detect this, the input is
parsed as the first element of an array whose second element is a sentinel. The input is exactly
one JSON value only if the array parses cleanly, has two elements and ends with the sentinel.

``from_json`` also reformats numbers, turning ``40.50`` into ``40.5``. Numbers that could be
affected are parsed as sentinel-prefixed strings, then restored to their original text.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

ALL_FIELDS_SCHEMA = MapType(StringType(), StringType())

# Randomized so that a producer cannot inject the sentinel into a payload.
_SENTINEL = f"end_{secrets.token_hex(8)}"
_SENTINEL_ITEM = f'{{"{_SENTINEL}":""}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_STRING_TOKEN_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# Cheap check for a fraction, an exponent or a negative zero. Other numbers are never reformatted.
_REFORMATTABLE_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
# Matches a valid number in value position, so quoting it never changes whether the JSON is valid.
_NUMBER_PATTERN = (
    r"(?<=[:,\[\s])-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?=\s*+[,\]}])"
)
_NEXT_NUMBER_PATTERN = rf'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_NUMBER_PATTERN})[\d-]++)*+)({_NUMBER_PATTERN})'
_MARKED_NUMBER_PATTERN = rf'"?{_SENTINEL}([^"]*)"?'
_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def schema_for_fields(names: Iterable[str]) -> StructType:
    """Build a schema that reads the given object keys as strings and ignores all others."""
    return StructType([StructField(name, StringType()) for name in (*names, _SENTINEL)])


def parse_object(text: Column, shape: DataType) -> Column:
    """Parse the text, returning null unless it is exactly one JSON object.

    ``shape`` is either ``ALL_FIELDS_SCHEMA`` or a schema from ``schema_for_fields``.
    """

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            _get_sentinel_item(parsed)[_SENTINEL].isNotNull(), parsed[_SENTINEL][0]
        )

    def parse(source: Column) -> Column:
        # Bind the result to a lambda argument so that repeated references don't reparse the text.
        return transform(array(_parse_with_sentinel(source, shape)), unwrap_if_valid)

    marked = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
    restored = transform(parse(marked), lambda fields: _strip_sentinels(fields, shape))
    return when(text.rlike(_REFORMATTABLE_NUMBER_PATTERN), restored[0]).otherwise(
        parse(text)[0]
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value of any type. Never returns null."""
    return _get_sentinel_item(_parse_with_sentinel(text, StringType())).eqNullSafe(
        _SENTINEL_ITEM
    )


def tag_strings(text: Column) -> Column:
    """Prefix every string and key with ``s``, so values read as text retain their JSON type."""
    return regexp_replace(text, _STRING_TOKEN_PATTERN, '"s$1')


def untag(text: Column) -> Column:
    """Remove the prefix that ``tag_strings`` added to a string or key."""
    return substr(text, lit(2))


def tagged_type(value: Column) -> Column:
    """Infer the JSON type of a value that was read as text after ``tag_strings``."""
    json_type = when(value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        json_type = json_type.when(value.startswith(first_char), type_name)
    return json_type.otherwise("number")


def _strip_sentinels(fields: Column, shape: DataType) -> Column:
    def strip_sentinel(value: Column) -> Column:
        return regexp_replace(value, _MARKED_NUMBER_PATTERN, "$1")

    if isinstance(shape, MapType):
        return transform_values(fields, lambda _, value: strip_sentinel(value))
    values = (strip_sentinel(fields[name]).alias(name) for name in shape.names)
    return when(fields.isNotNull(), struct(*values))


def _parse_with_sentinel(text: Column, shape: DataType) -> Column:
    wrapped_json = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{_SENTINEL_ITEM}]}}"))
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(shape)).add("damage", StringType())
    )
    return from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)


def _get_sentinel_item(parsed: Column) -> Column:
    is_well_formed = parsed["damage"].isNull() & (size(parsed[_SENTINEL]) == 2)
    return when(is_well_formed, get(parsed[_SENTINEL], 1))
