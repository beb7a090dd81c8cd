"""String normalization and strict numeric parsing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, IntegralType

INTEGER_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"

_NUMBER_PARTS_PATTERN = r"^([+-]?)(\d*+)\.?(\d*+)[eE]?(.*)"


def normalize_label(text: Column) -> Column:
    """Lowercase a label and trim leading and trailing spaces. Tabs are preserved."""
    return trim(lower(text))


def lookup_value(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*[lit(item) for pair in mapping.items() for item in pair]), key
    )


def normalize_search_query(text: Column) -> Column:
    """Normalize a search query for aggregation: lowercase, trim and collapse whitespace."""
    return normalize_label(regexp_replace(text, r"[ \t\r\n]+", " "))


def replace_newlines(text: Column, replacement: str = " ") -> Column:
    """Replace each carriage return and line feed."""
    return replace(
        replace(text, lit("\r"), lit(replacement)), lit("\n"), lit(replacement)
    )


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces, tabs and line breaks."""
    return ~text.rlike(r"[^ \t\r\n]")


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null on invalid input or overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast a string to ``data_type``, returning null on failure. Integers may have surrounding spaces."""
    if isinstance(data_type, IntegralType):
        return parse_integer(trim(text), data_type.simpleString())
    return text.try_cast(data_type)


def parse_truncated_int(text: Column) -> Column:
    """Parse a decimal string and truncate it to an int, returning null on invalid input or 32-bit overflow.

    Truncation is done on the string because casting to double would round 59.99999999999999999 up.
    """
    sign, integer, fraction, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, group) for group in range(1, 5)
    )
    digits = concat(integer, fraction)
    # Cap the exponent: eleven trailing zeros make any nonzero value overflow 32 bits.
    shift = least(coalesce(exponent.try_cast("double"), lit(0)), length(fraction) + 11)
    int_digits = rpad(
        digits, greatest(length(integer) + shift, lit(0)).cast("int"), "0"
    )
    truncated = when(text.rlike(INTEGER_PATTERN), text).when(
        text.rlike(DECIMAL_PATTERN), concat(sign, lit("0"), int_digits)
    )
    return truncated.try_cast("int")


def prefix_numeric_id(text: Column, prefix: str) -> Column:
    """Prepend ``prefix`` to all-digit IDs and leave other IDs unchanged."""
    return when(text.rlike(r"^\d+\z"), concat(lit(prefix), text)).otherwise(text)
