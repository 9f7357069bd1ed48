"""Parse the ``{"items": [...]}`` envelope that wraps every rainfall service response."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)

# Item schemas. Fields are read as strings so that one malformed value does not affect the others.
MEASURE_ITEMS_SCHEMA = "array<struct<`@id` string, parameter string, period string>>"
READING_ITEMS_SCHEMA = "array<struct<dateTime string, value string>>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_single_json_object(body: Column) -> Column:
    # Spark's JSON readers stop after the first value. Wrapping the body in an array exposes any trailing content.
    wrapped = concat(lit("["), body, lit(",0]"))
    return body.rlike(r"\A\s*\{") & (json_array_length(wrapped) == 2)


def parse_envelope_items(body: Column, items_schema: str) -> Column:
    """Parse the body's items. Returns an empty array if there are none, or null unless the body is one JSON object.

    Well-formed responses are parsed with the declared schema. That fails on an array with non-object elements, so
    such an array is parsed again as a variant, which nulls only the invalid elements.
    """
    strict_items = from_json(body, f"items {items_schema}", _STRICT_JSON_OPTIONS)[
        "items"
    ]
    variant = try_parse_json(body)
    lenient_items = coalesce(
        try_variant_get(variant, "$.items", items_schema), array().cast(items_schema)
    )
    return when(
        _is_single_json_object(body),
        coalesce(strict_items, when(variant.isNotNull(), lenient_items)),
    )
