"""Parse model-generated and hand-written JSON, in which any field may be missing or have the wrong type.

Values are Spark variants, so each string is parsed once and an invalid field does not affect the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    from_json,
    get,
    lit,
    map_concat,
    map_filter,
    regexp_extract,
    schema_of_variant,
    split,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from casewright.functions import ColumnOrName
from casewright.functions.arrays import as_column, empty_array, let
from casewright.functions.text import concat_text

# Strict JSON, without the parser's default length limits on strings and numbers. Spark builds variants recursively, so
# the nesting depth must stay capped to prevent a stack overflow in the task.
PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": "2500",
}


def _parse_json_strict(text: Column) -> Column:
    """Parse a single JSON value, returning null if it is malformed or has trailing content.

    Spark ignores anything after the first value. To detect that, the text is wrapped in an array followed by its own
    checksum, which it cannot contain. The checksum is the second element only if the text is exactly one value.
    """
    checksum = xxhash64(text)
    pair = from_json(
        concat_text("[", text, ",", checksum, "]"), "array<variant>", PARSER_OPTIONS
    )
    return let(
        pair,
        lambda arr: when(
            try_variant_get(get(arr, 1), "$", "bigint") == checksum, arr[0]
        ),
    )


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse a JSON object, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(r"^\s*\{"), _parse_json_strict(text))


def parse_json_list(text: ColumnOrName, element_type: str = "variant") -> Column:
    """Parse a JSON array, returning null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(r"^\s*\["),
        try_variant_get(_parse_json_strict(text), "$", f"array<{element_type}>"),
    )


def parse_json_or_delimited_list(text: ColumnOrName) -> Column:
    """Parse a JSON array, falling back to splitting on commas, semicolons, pipes and line breaks."""
    return coalesce(parse_json_list(text, "string"), split(text, r"[,;|\r\n]"))


def value_at(value: ColumnOrName, path: str) -> Column:
    """Return the variant at a JSON path, or null if it is missing."""
    return try_variant_get(value, path, "variant")


def type_at(value: ColumnOrName, path: str) -> Column:
    """Return the type of the value at ``path``, such as STRING, BIGINT or BOOLEAN; VOID if it is null or missing."""
    return coalesce(schema_of_variant(value_at(value, path)), lit("VOID"))


def text_at(value: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` cast to a string, or null if it is null or missing."""
    return try_variant_get(value, path, "string")


def string_at(value: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null."""
    return when(type_at(value, path) == "STRING", text_at(value, path))


def integer_at(value: ColumnOrName, path: str, integer_type: str = "int") -> Column:
    """Return the value at ``path`` if it is a JSON integer that fits ``integer_type``, otherwise null."""
    return when(
        type_at(value, path) == "BIGINT", try_variant_get(value, path, integer_type)
    )


def lenient_integer_at(value: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` as an int if it is a JSON integer or a string of digits, otherwise null."""
    digits = regexp_extract(string_at(value, path), r"^[0-9]+\z", 0)
    return coalesce(integer_at(value, path), digits.try_cast("int"))


def is_true_at(value: ColumnOrName, path: str) -> Column:
    """Return whether the value at ``path`` is the JSON boolean true. The result is never null."""
    return to_json(value_at(value, path)).eqNullSafe("true")


def list_at(value: ColumnOrName, path: str, element_type: str = "variant") -> Column:
    """Return the array at ``path``, or an empty array if the value is missing or not an array."""
    return coalesce(
        try_variant_get(value, path, f"array<{element_type}>"),
        empty_array(element_type),
    )


def set_json_fields(value: ColumnOrName, **fields: Column) -> Column:
    """Add or overwrite the given fields of an object, preserving the others, and return it as a JSON string."""
    existing = try_variant_get(value, "$", "map<string,variant>")
    updates = [
        part
        for name, field in fields.items()
        for part in (lit(name), field.cast("variant"))
    ]
    return to_json(
        map_concat(
            map_filter(existing, lambda name, _: ~name.isin(*fields)),
            create_map(*updates),
        )
    )
