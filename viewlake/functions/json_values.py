"""Typed access to JSON values stored as variants, for cases where ``7`` and ``"7"`` differ."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    btrim,
    concat,
    lit,
    regexp_extract_all,
    schema_of_variant,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    VariantType,
)

from viewlake.functions.text import lookup_value

# JSON type names, keyed by the first three letters of the Spark type from schema_of_variant.
_JSON_TYPE_BY_PREFIX = {
    "BIG": "bigint",
    "DEC": "double",
    "DOU": "double",
    "BOO": "boolean",
    "STR": "string",
    "OBJ": "struct",
    "ARR": "array",
}

# Matches a bracket, brace or comma, or a run of other characters. Quoted strings are never split.
_TOKEN_PATTERN = r'[\[\]{},]|(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{},]++)++'


def infer_json_type(value: Column) -> Column:
    """Return the type name (bigint, double, boolean, string, struct or array), or null for a JSON null.

    Integers that overflow 64 bits are reported as doubles.
    """
    return lookup_value(substring(schema_of_variant(value), 1, 3), _JSON_TYPE_BY_PREFIX)


def cast_json_strict(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type``, returning null on a type mismatch or overflow.

    Numbers, booleans and strings are never coerced to one another.
    """
    converted = value.try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return when(infer_json_type(value).isin("bigint", "double"), converted)
    if isinstance(data_type, IntegralType):
        return when(schema_of_variant(value) == "BIGINT", converted)
    if isinstance(data_type, (BooleanType, StringType)):
        return when(
            schema_of_variant(value) == data_type.simpleString().upper(), converted
        )
    return converted


def json_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other value."""
    return cast_json_strict(value, StringType())


def json_array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return value.try_cast(ArrayType(VariantType()))


def json_array_strings(value: Column) -> Column:
    """Return the string elements of a JSON array, or null if the value is not an array."""
    return array_compact(transform(json_array_elements(value), json_string))


def split_raw_json_array(array_text: Column) -> Column:
    """Split a valid JSON array string into its elements, preserving the raw text of each.

    Parsing and re-serializing would round long numbers and reorder object keys.
    """
    tokens = regexp_extract_all(array_text, lit(_TOKEN_PATTERN), 0)

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"] + when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        is_delimiter = ((state["depth"] == 1) & token.isin(",", "]")) | (
            state["depth"] == 0
        )
        element = array(btrim(state["current"], lit(" \t\r\n")))
        return struct(
            depth.alias("depth"),
            when(is_delimiter, "")
            .otherwise(concat(state["current"], token))
            .alias("current"),
            when(is_delimiter, concat(state["done"], element))
            .otherwise(state["done"])
            .alias("done"),
        )

    initial = struct(lit(0), lit(""), array()).cast(
        "struct<depth: int, current: string, done: array<string>>"
    )
    return array_remove(aggregate(tokens, initial, consume_token)["done"], "")
