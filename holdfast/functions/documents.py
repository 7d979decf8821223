"""Strict JSON parsing built on Spark's variant type, which distinguishes numbers, strings and null."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_extract,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from holdfast.functions.numbers import finite_or_null

_NUMBER_TYPE = r"^(BIGINT|DOUBLE|DECIMAL\([0-9,]+\))$"
# Matches a numeric array as serialised by Spark. A number that overflows a double becomes the string "Infinity".
_NUMERIC_ARRAY_PATTERN = r'\A\[(?:[-+.,0-9E]++|"-?Infinity")*+\]\z'


def parse_json(text: Column) -> Column:
    """Parse text into a variant, returning null unless the entire input is exactly one JSON value.

    Spark stops parsing after the first value, so ``{} junk`` would be accepted. To detect trailing
    content, the text is wrapped in an array with its own hash as a sentinel, which the parser reaches
    only if nothing else follows the value. Objects with duplicate keys are valid only in a session
    configured with ``session.allow_duplicate_json_keys``.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))

    def unwrap(parsed: Column) -> Column:
        sentinel_matches = try_variant_get(parsed, "$[1]", "string") == sentinel
        return when(sentinel_matches, json_value(parsed, "$[0]"))

    return _evaluate_once(wrapped, unwrap)


def json_value(document: Column, path: str) -> Column:
    """Return the variant at ``path``, or SQL null if it is missing. JSON null is preserved as a value."""
    return try_variant_get(document, path, "variant")


def json_object_as_map(document: Column, path: str = "$") -> Column:
    """Return the JSON object at ``path`` as a map, or null if it is not an object."""
    return try_variant_get(document, path, "map<string,variant>")


def json_array_elements(document: Column) -> Column:
    """Return the elements of a JSON array, or null if the document is not an array."""
    return try_variant_get(document, "$", "array<variant>")


def json_number(value: Column) -> Column:
    """Cast a finite JSON number to double. Return null for anything else, including numeric strings."""
    is_number = schema_of_variant(value).rlike(_NUMBER_TYPE)
    return when(is_number, finite_or_null(value.try_cast("double")))


def json_integer(value: Column) -> Column:
    """Cast a JSON number with no fraction or exponent to bigint. Return null for anything else."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_numbers(value: Column) -> Column:
    """Convert an empty or all-numeric JSON array to ``array<double>``. Return null for anything else.

    Validating the serialised array is several times faster than checking each element's type.
    """

    def parse_array(array_json: Column) -> Column:
        has_no_strings = ~array_json.contains('"') | (
            schema_of_variant(value) == "ARRAY<DOUBLE>"
        )
        return when(has_no_strings, from_json(array_json, "array<double>"))

    return _evaluate_once(
        regexp_extract(to_json(value), _NUMERIC_ARRAY_PATTERN, 0), parse_array
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` via a single-element array so an expensive expression is not recomputed on every reference."""
    return transform(array(value), func)[0]
