"""Two strategies for schema drift: evolve the table schema, or keep it fixed and log unknown fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    map_concat,
    map_filter,
    map_from_entries,
    map_keys,
    parse_json,
    struct,
    to_json,
    transform_values,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from viewlake.events.model import APP_EVENT_SCHEMA, STREAM_RECORDS, PLAYER_EVENT_SCHEMA
from viewlake.events.records import (
    coalesce_event_fields,
    is_parsed_event,
    with_parsed_event,
)
from viewlake.functions.json_values import cast_json_strict
from viewlake.functions.text import try_cast_text
from viewlake.functions.time import utc_date
from viewlake.lake import Lake
from viewlake.operators.json_records import (
    ALLOW_DUPLICATE_KEYS,
    with_json_fields,
    with_json_value,
)
from viewlake.session import session_settings
from viewlake.sources.crawler import MAX_TYPED_COLUMNS, choose_columns, describe_fields
from viewlake.storage import Snapshot
from viewlake.tables.catalog import quote_name
from viewlake.tables.layout import as_is
from viewlake.tables.writer import write_table

EVOLVING_EVENTS = "evolving_events"
FIXED_EVENTS = "fixed_schema_events"
DRIFT_LOG = "schema_drift_log"

FIXED_SCHEMA = StructType(
    [
        *APP_EVENT_SCHEMA,
        *(
            PLAYER_EVENT_SCHEMA[name]
            for name in ("event_ts", "playback_position_sec", "total_duration_sec")
        ),
    ]
)

_BY_ARRIVAL_DATE = ("arrival_date",)
_RESERVED_COLUMNS = ["sequence_number", "rescued_fields", "delivery_no"]
_KINDS_BY_TYPE = {
    LongType(): {"bigint"},
    DoubleType(): {"bigint", "double"},
    BooleanType(): {"boolean"},
    StringType(): {"string"},
}
_COLUMN_TYPES = (*_KINDS_BY_TYPE, VariantType())


def append_evolving(
    lake: Lake,
    records: DataFrame,
    delivery_no: int,
    target: str = EVOLVING_EVENTS,
    typed_columns: int = MAX_TYPED_COLUMNS,
) -> DataFrame:
    """Write a delivery of stream records with one column per field, evolving the schema for new fields.

    A field with a consistent primitive type gets that type; any other becomes a variant. Values with
    a type mismatch or no target column are preserved as JSON in ``rescued_fields``. Each delivery
    has its own partition, so earlier files are never rewritten and a delivery can be safely reloaded.
    """
    table = lake.processed(target)
    existing_schema = (
        table.read().drop(*_RESERVED_COLUMNS).schema if table.exists() else []
    )
    column_types = {column.name: column.dataType for column in existing_schema}
    with session_settings(lake.spark, ALLOW_DUPLICATE_KEYS):
        with Snapshot(
            describe_fields(with_json_fields(records, "fields", col("data")))
        ) as field_stats:
            json_types = {
                row.column_name: row.kinds
                for row in choose_columns(
                    field_stats, [*column_types], _RESERVED_COLUMNS, typed_columns
                )
            }
            has_other_fields = field_stats.count() > len(json_types)
        for name in json_types:
            column_types.setdefault(
                name,
                next(
                    data_type
                    for data_type in _COLUMN_TYPES
                    if _is_compatible_type(json_types[name], data_type)
                ),
            )
        typed_df = _parse_typed_columns(
            _with_other_fields(records, list(json_types), has_other_fields),
            json_types,
            column_types,
        )
        return write_table(
            typed_df.withColumn("delivery_no", lit(delivery_no)),
            table,
            ["delivery_no"],
            layout=as_is,
        )


def _is_compatible_type(json_types: Sequence[str], data_type: DataType | None) -> bool:
    """Return whether ``data_type`` can hold all of ``json_types``. A field with no values requires a variant."""
    return data_type == VariantType() or (
        bool(json_types) and set(json_types) <= _KINDS_BY_TYPE.get(data_type, set())
    )


def _with_other_fields(
    records: DataFrame, columns: list[str], has_other_fields: bool
) -> DataFrame:
    """Add ``other_fields``, mapping fields not in ``columns`` to their JSON. Skip parsing the payload if there are none."""
    parsed_df = with_json_fields(
        records,
        "other_fields",
        when(lit(has_other_fields), col("data")).otherwise("{}"),
    )
    other_fields = map_filter(
        "other_fields", lambda name, value: ~name.isin(columns) & value.isNotNull()
    )
    return parsed_df.withColumn(
        "other_fields", transform_values(other_fields, lambda _, value: to_json(value))
    )


def _parse_typed_columns(
    records: DataFrame,
    json_types: Mapping[str, Sequence[str]],
    column_types: Mapping[str, DataType],
) -> DataFrame:
    """Parse JSON fields into typed columns. Only fields with possible type mismatches are validated per value."""
    incompatible_fields = [
        name
        for name in json_types
        if not _is_compatible_type(json_types[name], column_types.get(name))
    ]
    read_schema = StructType(
        [
            StructField(
                name,
                VariantType() if name in incompatible_fields else column_types[name],
            )
            for name in json_types
        ]
    )
    values = {name: col("event")[name] for name in json_types}

    columns = {name: values[name] for name in column_types if name in json_types}
    rescued_entries = []
    for name in incompatible_fields:
        columns[name] = cast_json_strict(values[name], column_types[name])
        is_type_mismatch = columns[name].isNull() & values[name].isNotNull()
        rescued_entries.append(
            when(is_type_mismatch, struct(lit(name), to_json(values[name])))
        )
    rescued_fields = (
        map_from_entries(array_compact(array(*rescued_entries)))
        if rescued_entries
        else create_map()
    )
    return (
        with_json_value(records, "event", col("data"), read_schema)
        .filter(is_parsed_event())
        .select(
            "sequence_number",
            *[column.alias(name) for name, column in columns.items()],
            map_concat(
                rescued_fields.cast("map<string, string>"), "other_fields"
            ).alias("rescued_fields"),
        )
    )


def original_field_value(df: DataFrame, name: str) -> Column:
    """Return the original value of an evolving table's field as a variant, from its column or ``rescued_fields``."""
    rescued_value = parse_json(col("rescued_fields")[name])
    return (
        coalesce(col(quote_name(name)).cast("variant"), rescued_value)
        if name in df.columns
        else rescued_value
    )


def load_fixed_schema(
    lake: Lake, source: str = STREAM_RECORDS, target: str = FIXED_EVENTS
) -> DataFrame:
    """Write stream events using only the target table's columns, and log the dropped fields.

    Returns the drift log: record count and first sequence number per arrival date and unknown field.
    """
    table = lake.processed(target)
    table.create(
        StructType([*FIXED_SCHEMA, StructField("arrival_date", DateType())]),
        _BY_ARRIVAL_DATE,
    )
    schema = table.read().drop("arrival_date").schema
    records = (
        lake.raw(source).read().withColumn("arrival_date", utc_date(col("arrival_ts")))
    )

    columns = [
        try_cast_text(coalesce_event_fields(column.name), column.dataType).alias(
            column.name
        )
        for column in schema
    ]
    events = (
        with_parsed_event(records, *schema.names)
        .filter(is_parsed_event())
        .select(*columns, "arrival_date")
    )
    write_table(events, table, _BY_ARRIVAL_DATE, new_columns="log", layout=as_is)

    drift_df = count_unknown_fields(records, schema.names)
    return write_table(drift_df, lake.quality(DRIFT_LOG), _BY_ARRIVAL_DATE).select(
        drift_df.columns
    )


def count_unknown_fields(records: DataFrame, known_fields: Sequence[str]) -> DataFrame:
    """Count the events containing each top-level field not in ``known_fields``, per ``arrival_date``."""
    parsed_df = with_json_value(
        records, "fields", col("data"), MapType(StringType(), StringType())
    )
    return (
        parsed_df.withColumn("field_name", explode(array_distinct(map_keys("fields"))))
        .filter(~col("field_name").isin(*known_fields))
        .groupBy("arrival_date", "field_name")
        .agg(
            count("*").alias("records"),
            F.min("sequence_number").alias("first_sequence_number"),
        )
    )
