"""Strict parsing of JSON messages.

Messages are parsed with a fixed schema. Variants preserve each value's JSON type but cost twice
as much, so they are only used for checks the schema cannot make: whether a record flagged as
corrupt is still valid JSON, and whether a value was encoded as a JSON string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from skyetl.functions import ColumnLike

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _wrap_in_json_array(text: ColumnLike) -> Column:
    """Wrap text in a JSON array to detect content after the first value, which the parsers otherwise ignore."""
    return concat(lit('{"entries":['), text, lit('],"ended":true}'))


def parse_json_object(text: ColumnLike, fields: str) -> Column:
    """Parse text into a struct of ``fields``, or null unless it is exactly one complete JSON object.

    A type mismatch, such as ``71.0`` for an integer, sets only the affected field to null.
    """

    def extract_single_entry(parsed: Column) -> Column:
        is_valid_json = (
            parsed["fault"].isNull()
            | try_parse_json(_wrap_in_json_array(text)).isNotNull()
        )
        has_single_entry = parsed["ended"] & (size(parsed["entries"]) == 1)
        return when(has_single_entry & is_valid_json, get(parsed["entries"], 0))

    # Pass the result as a lambda argument so the JSON is parsed once rather than once per reference.
    parsed = from_json(
        _wrap_in_json_array(text),
        f"entries array<struct<{fields}>>, ended boolean, fault string",
        _STRICT_JSON_OPTIONS,
    )
    return transform(array(parsed), extract_single_entry)[0]


def parse_array_lenient(text: ColumnLike, field: str, element_type: str) -> Column:
    """Parse a top-level array field, nulling mistyped elements. Schema-based parsing would null the whole array."""
    return try_variant_get(try_parse_json(text), f"$.{field}", f"array<{element_type}>")


def get_json_string(variant: ColumnLike, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null."""
    is_string = schema_of_variant(try_variant_get(variant, path, "variant")) == "STRING"
    return when(is_string, try_variant_get(variant, path, "string"))


def get_string_or_integer_text(variant: ColumnLike, path: str) -> Column:
    """Return the string at ``path`` or, for a number without an exponent, its integer part as a string."""
    value_type = schema_of_variant(try_variant_get(variant, path, "variant"))
    integer_part = try_variant_get(variant, path, "bigint").cast("string")
    return when(
        (value_type == "BIGINT") | value_type.startswith("DECIMAL"), integer_part
    ).otherwise(get_json_string(variant, path))
