"""Read JSON Lines files with a declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    lit,
    size,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from viewlake.events.model import APP_EVENT_SCHEMA
from viewlake.functions.json_values import cast_json_strict
from viewlake.functions.text import is_blank
from viewlake.operators.json_records import with_json_value


def read_json_events(
    spark: SparkSession, folder: str, schema: StructType = APP_EVENT_SCHEMA
) -> DataFrame:
    """Read a JSON Lines folder into typed rows, preserving malformed lines in ``corrupt_line``."""
    return parse_json_lines(
        spark.read.text(folder).select(col("value").alias("line")), schema
    )


def parse_json_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``line`` column into one row per JSON object, exploding arrays of objects.

    Blank lines are skipped. Any other line produces a row with only ``corrupt_line`` set. A value
    of the wrong type becomes null without affecting the rest of its row.
    """
    line = col("line")
    items = col("items")
    item = col("item")
    is_string = {field.name: isinstance(field.dataType, StringType) for field in schema}
    permissive_schema = StructType(
        [
            schema[name] if is_string[name] else StructField(name, VariantType())
            for name in is_string
        ]
    )

    def cast_field(field: StructField) -> Column:
        return (
            item[field.name]
            if is_string[field.name]
            else cast_json_strict(item[field.name], field.dataType)
        )

    is_array = line.rlike(r"^\s*\[")
    json_array = when(is_array, line).otherwise(concat(lit("["), line, lit("]")))
    object_count = size(array_compact(items))
    is_valid = (
        items.isNotNull()
        & (object_count == size(items))
        & (is_array | (object_count == 1))
    )
    return (
        with_json_value(
            lines_df.filter(~is_blank(line)),
            "items",
            json_array,
            ArrayType(permissive_schema),
        )
        .select(
            line,
            explode(
                when(is_valid, items).otherwise(
                    array(lit(None).cast(permissive_schema))
                )
            ).alias("item"),
        )
        .select(*map(cast_field, schema), when(item.isNull(), line))
        .toDF(*schema.names, "corrupt_line")
    )
