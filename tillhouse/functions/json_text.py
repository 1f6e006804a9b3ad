"""Column expressions that parse JSON more strictly than Spark's built-in readers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    is_variant_null,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType


def json_fields(line: Column) -> Column:
    """Map a line's top-level keys to variants; return null unless it is one valid JSON object.

    `try_parse_json` rejects single quotes, bare NaN and duplicate keys, but ignores trailing
    content after the first value. To detect it, the line is wrapped in an array with its own hash
    as a sentinel. The sentinel is the second element only if the line is exactly one value.
    """
    sentinel = xxhash64(line)
    wrapped = concat(lit("["), line, lit(","), sentinel.cast("string"), lit("]"))

    def extract_fields(parsed: Column) -> Column:
        is_single_value = try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return when(
            is_single_value, try_variant_get(parsed, "$[0]", "map<string, variant>")
        )

    # A one-element array binds the result to a lambda variable, so the line is parsed only once.
    return transform(array(try_parse_json(wrapped)), extract_fields)[0]


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(variant_type == "STRING", "string")
        .when(variant_type == "OBJECT", "object")
        .when(variant_type == "ARRAY", "array")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .otherwise("number")
    )


def json_value(value: Column, data_type: DataType | str) -> Column:
    """Cast a variant to `data_type`, returning null if it is incompatible.

    Any value can be cast to string, but only JSON integers to bigint. A plain cast would also
    coerce 7.9 and "7" to 7, which could link a ticket to the wrong order.
    """
    if data_type == "bigint":
        return when(schema_of_variant(value) == "BIGINT", value.try_cast(data_type))
    return when(~is_variant_null(value), value.try_cast(data_type))
