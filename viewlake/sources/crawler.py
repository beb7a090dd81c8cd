"""Schema discovery: infer the schema of raw JSON and keep its catalog table up to date."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    get,
    lit,
    lower,
    schema_of_variant_agg,
    size,
    sort_array,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from viewlake.functions.json_values import infer_json_type
from viewlake.lake import Lake
from viewlake.operators.json_records import ALLOW_DUPLICATE_KEYS, with_json_fields
from viewlake.operators.ranking import top_per_group
from viewlake.session import session_settings
from viewlake.storage import materialize
from viewlake.tables.catalog import Table, create_database

# Clients can send arbitrary fields. The most populated get typed columns; the rest share one variant column.
MAX_TYPED_COLUMNS = 500


def crawl_raw_table(
    lake: Lake,
    table_name: str,
    folder: str | None = None,
    typed_columns: int = MAX_TYPED_COLUMNS,
) -> DataFrame:
    """Crawl a JSON Lines folder into a lake table. ``folder`` defaults to the table's raw zone folder."""
    return crawl(
        Table(
            lake.spark, lake.database, table_name, folder or lake.raw(table_name).folder
        ),
        typed_columns,
    )


def crawl(table: Table, typed_columns: int = MAX_TYPED_COLUMNS) -> DataFrame:
    """Infer the schema of the JSON Lines files in the table's folder and register or update the table.

    Every record is scanned, so a single record can add a column or widen a type. Returns one row
    per field, regardless of the column limit, with its type and non-null count. If any field gets
    no column, the table ``<name>_records`` exposes the same files with one variant per record.
    """
    lines_df = table.spark.read.text(table.folder)
    partition_fields = lines_df.schema.fields[1:]
    with session_settings(table.spark, ALLOW_DUPLICATE_KEYS):
        field_stats_df = materialize(
            describe_fields(with_json_fields(lines_df, "fields", col("value")))
        )
    existing_columns = table.read().columns if table.exists() else []
    selected_fields = choose_columns(
        field_stats_df,
        existing_columns,
        [field.name for field in partition_fields],
        typed_columns,
    )
    create_database(table.spark, table.database)
    if selected_fields:
        _create_json_table(
            table,
            [
                StructField(row.column_name, _column_type(row))
                for row in selected_fields
            ],
            partition_fields,
        )
    if field_stats_df.count() > len(selected_fields):
        variant_table = replace(table, name=f"{table.name}_records")
        _create_json_table(
            variant_table,
            [StructField("record", VariantType())],
            partition_fields,
            {"singleVariantColumn": "record"},
        )
    return field_stats_df.select("column_name", "data_type", "filled_records")


def describe_fields(records: DataFrame) -> DataFrame:
    """Profile each field in the map column ``fields``, returning its non-null count and inferred types."""
    json_type = col("kind")
    json_types = col("kinds")
    is_numeric = json_types == lit(["bigint", "double"])
    data_type = (
        when(size(json_types) == 1, get(json_types, 0))
        .when(is_numeric, "double")
        .otherwise("string")
    )
    return (
        records.select(explode("fields").alias("column_name", "value"))
        .withColumn("kind", infer_json_type(col("value")))
        # Pre-aggregate with a count so the more expensive aggregates below process fewer rows.
        .groupBy(
            "column_name",
            json_type,
            when(json_type.isin("struct", "array"), col("value").cast("string")).alias(
                "json"
            ),
        )
        .agg(count(json_type).alias("filled_records"))
        .groupBy("column_name")
        .agg(
            F.sum("filled_records").alias("filled_records"),
            sort_array(collect_set(json_type)).alias("kinds"),
            schema_of_variant_agg(try_parse_json("json")).alias("nested_type"),
        )
        .withColumn("data_type", data_type)
    )


def choose_columns(
    field_stats_df: DataFrame,
    existing_columns: list[str],
    reserved_names: list[str],
    max_columns: int,
) -> list[Row]:
    """Collect the ``describe_fields`` rows for existing columns and the most populated new fields, sorted by name.

    New fields are added until the table has ``max_columns`` columns. Catalogs are case-insensitive, so
    when names differ only in case, the most populated one is selected.
    """
    name = col("column_name")
    allowed_df = field_stats_df.filter(
        ~lower(name).isin("", *map(str.lower, reserved_names))
    )
    new_fields_df = allowed_df.filter(
        ~lower(name).isin([column.lower() for column in existing_columns])
    ).withColumn("key", lower(name))
    sort_order = [desc("filled_records"), name]
    deduplicated_df = top_per_group(
        new_fields_df, ["key"], sort_order, 1, "place"
    ).select(field_stats_df.columns)
    selected_df = allowed_df.filter(name.isin(existing_columns)).union(
        deduplicated_df.orderBy(*sort_order).limit(
            max(max_columns - len(existing_columns), 0)
        )
    )
    return sorted(selected_df.collect(), key=lambda field: field.column_name)


def _column_type(field: Row) -> DataType:
    if field.data_type not in ("struct", "array"):
        return DataType.fromDDL(field.data_type)
    return _normalize_inferred_type(
        DataType.fromDDL(field.nested_type.replace("OBJECT<", "STRUCT<"))
    )


def _normalize_inferred_type(data_type: DataType) -> DataType:
    """Apply the top-level rules to nested types: fractional types become double and mixed types become string."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_normalize_inferred_type(data_type.elementType))
    if isinstance(data_type, StructType) and 0 < len(data_type) == len(
        {name.lower() for name in data_type.names}
    ):
        return StructType(
            [
                StructField(field.name, _normalize_inferred_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, (LongType, BooleanType)) else StringType()


def _create_json_table(
    table: Table,
    fields: list[StructField],
    partition_fields: list[StructField],
    options: dict | None = None,
) -> None:
    partition_by = [field.name for field in partition_fields]
    if table.exists():
        existing_types = {field.name: field.dataType for field in table.read().schema}
        types_unchanged = all(
            existing_types.get(field.name, field.dataType) == field.dataType
            for field in fields
        )
        if types_unchanged and table.partition_columns() == partition_by:
            table.add_columns(fields)
            if partition_by:
                table.recover_partitions()
            table.refresh()
            return
        # File-based tables cannot change a column's type in place, so recreate the table definition.
        table.unregister()
    table.create(StructType(fields + partition_fields), partition_by, "json", options)
