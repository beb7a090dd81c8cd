"""Strict parsing of JSON string columns, evaluated once per row in the JVM."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    size,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from viewlake.functions.json_values import json_array_elements
from viewlake.operators.columns import with_column_once

ALLOW_DUPLICATE_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Marks the end of the JSON envelope. It is random so that input text cannot forge the end of the envelope.
_SENTINEL = secrets.randbits(62)


def with_json_value(
    df: DataFrame, name: str, text: Column, data_type: DataType
) -> DataFrame:
    """Parse ``text`` into a new column; null unless it is exactly one valid JSON value of ``data_type``.

    Spark's parser stops after the first value and returns partial results for malformed input. To detect
    both, the text is wrapped in an envelope that validates only if it holds a single complete value.
    """
    envelope_schema = (
        StructType()
        .add("values", ArrayType(data_type))
        .add("seal", "long")
        .add("error", "string")
    )
    wrapped = concat(lit('{"values":['), text, lit(f',null],"seal":{_SENTINEL}}}'))
    parsed = col(name)
    is_valid = (
        parsed["error"].isNull()
        & (parsed["seal"] == _SENTINEL)
        & (size(parsed["values"]) == 2)
    )
    parsed_df = with_column_once(
        df, name, from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn(name, when(is_valid, get(parsed["values"], 0)))


def with_json_object(
    df: DataFrame,
    name: str,
    text: Column,
    text_fields: Iterable[str] = (),
    variant_fields: Iterable[str] = (),
) -> DataFrame:
    """Add a struct of an object's top-level fields; null unless the text is one valid JSON object.

    Text fields read any value as a string, including numbers, so a bad field does not invalidate the others.
    Variant fields preserve the JSON type. Names must match exactly; other fields are ignored.
    """
    fields = [StructField(field, StringType()) for field in text_fields]
    fields += [StructField(field, VariantType()) for field in variant_fields]
    return with_json_value(df, name, text, StructType(fields))


def with_json_fields(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add a map of all top-level fields to variants; null unless the text is one valid JSON object.

    Objects with duplicate keys are accepted only when the ``ALLOW_DUPLICATE_KEYS`` Spark config is applied.
    """
    values = json_array_elements(
        try_parse_json(concat(lit("["), text, lit(f",{_SENTINEL}]")))
    )
    is_valid = (size(name) == 2) & (get(name, 1).try_cast("long") == _SENTINEL)
    fields = get(name, 0).try_cast(MapType(StringType(), VariantType()))
    return with_column_once(
        with_column_once(df, name, values), name, when(is_valid, fields)
    )
