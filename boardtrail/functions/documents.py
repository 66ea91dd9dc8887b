"""Strict parsing of JSON documents whose fields may be missing or of any type."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_from_arrays,
    regexp_like,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from boardtrail.functions.binding import let

JSON_WHITE_SPACE = " \t\n\r"

_END_SENTINEL = uuid.uuid4().hex


def parse_json_object(text: Column | str) -> Column:
    """Parse text as a variant, returning null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is
    parsed as the first element of an array whose second element must be a sentinel that no document contains.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    parsed = let(
        wrapped,
        lambda items: when(
            field(items, "$[1]", "string") == _END_SENTINEL, field(items, "$[0]")
        ),
    )
    return when(regexp_like(text, lit(rf"\A[{JSON_WHITE_SPACE}]*\{{")), parsed)


def field(document: Column | str, path: str, as_type: str = "variant") -> Column:
    """Return the value at ``path`` cast to ``as_type``, or null if it is missing or the cast fails."""
    return try_variant_get(document, path, as_type)


def exact_field(document: Column | str, path: str, as_type: str) -> Column:
    """Return the value at ``path`` if its type is ``as_type`` (``string``, ``bigint`` or ``boolean``), else null.

    Types are not coerced: ``"true"`` is not a boolean, and neither ``"7"`` nor ``7.5`` is an integer.
    """
    return when(
        schema_of_variant(field(document, path)) == as_type.upper(),
        field(document, path, as_type),
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type name of a variant: string, number, boolean, object, array or null."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
        "VOID": "null",
    }
    lookup = map_from_arrays(lit(list(type_names)), lit(list(type_names.values())))
    return coalesce(try_element_at(lookup, spark_type), lit("number"))
