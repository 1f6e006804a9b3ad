"""JSON Lines reader."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    format_string,
    json_object_keys,
    raise_error,
    schema_of_variant_agg,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tillhouse.errors import InvalidInputError
from tillhouse.functions.json_text import json_fields, json_value
from tillhouse.functions.numbers import raise_cast_error
from tillhouse.functions.times import coerce_timestamp
from tillhouse.operators.columns import make_unique_name, with_column_evaluated_once
from tillhouse.operators.rows import drop_blank_lines


def read_jsonl(
    spark: SparkSession, location: str, schema: str | None = None
) -> DataFrame:
    """Read one row per non-blank line, preserving nested values and reading missing keys as null.

    The columns are exactly the keys discovered in a first pass; input with no keys is rejected.
    When keys differ only by case, all but one get a suffix. A line that is not exactly one strict
    JSON object fails the job, reporting its file and text, so loads are all-or-nothing.

    `schema` declares types by key, and a value that cannot be cast fails the job. Types of
    undeclared keys are inferred from all their values, falling back to string.
    """
    declared = (
        {key.name: key.dataType for key in StructType.fromDDL(schema)} if schema else {}
    )
    error_message = format_string(
        "Malformed JSON line in %s: %s", "_metadata.file_path", "value"
    )
    parsed_fields = coalesce(json_fields(col("value")), raise_error(error_message))
    lines = drop_blank_lines(spark.read.text(location))
    records = with_column_evaluated_once(lines, "fields", parsed_fields)

    # Listing the keys is much cheaper than inferring their types, and is often sufficient.
    keys = lines.select(explode(json_object_keys("value"))).distinct()
    discovered = dict.fromkeys(key for (key,) in keys.collect()) if declared else {}
    if not discovered or discovered.keys() - declared:
        by_key = records.select(explode("fields")).groupBy("key")
        undeclared_value = when(~col("key").isin([*declared]), col("value"))
        discovered = dict(
            sorted(by_key.agg(schema_of_variant_agg(undeclared_value)).collect())
        )
    if not discovered:
        raise InvalidInputError(f"{location} is empty")
    types = {key: data_type for key, data_type in declared.items() if key in discovered}
    types |= {
        key: _column_type(ddl) for key, ddl in discovered.items() if key not in declared
    }

    names: dict[str, str] = {}
    for key in sorted(types, key=lambda key: (key not in declared, key != key.lower())):
        names[key] = make_unique_name(key, names.values())
    return records.select(
        *(_extract_typed_field(key, types[key]).alias(names[key]) for key in types)
    )


def _column_type(variant_schema: str) -> DataType:
    ddl = re.sub(
        "(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    return _to_storage_type(DataType.fromDDL(ddl))


def _to_storage_type(data_type: DataType) -> DataType:
    """Map decimals to doubles, and types that a table cannot store to JSON strings."""
    match data_type:
        case DecimalType():
            return DoubleType()
        case ArrayType(elementType=element_type):
            return ArrayType(_to_storage_type(element_type))
        case StructType(names=names) if names and len(names) == len(
            {*map(str.lower, names)}
        ):
            return StructType(
                [StructField(f.name, _to_storage_type(f.dataType)) for f in data_type]
            )
        case StructType() | VariantType() | NullType():
            return StringType()
    return data_type


def _extract_typed_field(key: str, data_type: DataType) -> Column:
    raw = col("fields")[key]
    type_name = data_type.simpleString()
    text = json_value(raw, "string")
    if type_name == "string":
        return text
    if type_name == "timestamp_ntz":
        value = coerce_timestamp(text)
    else:
        value = json_value(raw, "bigint" if type_name == "bigint" else data_type)
    return coalesce(
        value, when(text.isNotNull(), raise_cast_error(text, key, type_name))
    )
