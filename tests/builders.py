"""Builders for small test event tables. All accounts, titles and payloads are synthetic."""

import itertools
import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from viewlake import Lake
from viewlake.events.model import RAW_SCHEMAS
from viewlake.tables.catalog import Table

_id_counter = itertools.count(1_000_000_000)


def utc_datetime(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def epoch_seconds(iso_timestamp: str) -> int:
    return int(utc_datetime(iso_timestamp).timestamp())


def app(
    event_time: str | None = "2026-01-27T10:00:00",
    landed: str = "2026-01-27T10",
    **fields,
) -> dict:
    """Build an app event with valid defaults, overridden by ``fields``. ``landed`` is the ingestion hour."""
    user_id = fields.get("user_id", "user_7")
    event = {
        "event_id": f"event-{next(_id_counter)}",
        "event_type": "play",
        "event_timestamp": event_time,
        "user_id": user_id,
        "title_id": "title_1",
        "device_type": "tv",
        "country": "DE",
        "partition_key": user_id,
    }
    return event | _ingest_partition_values(landed) | fields


def player(
    event_time: str | None = "2026-01-27T10:00:00",
    landed: str = "2026-01-27T10",
    **fields,
) -> dict:
    """Build a player event with valid defaults, overridden by ``fields``. ``landed`` is the ingestion hour."""
    event = {
        "user_id": 7,
        "title_id": 1,
        "event_type": "PLAY_START",
        "event_ts": event_time and epoch_seconds(event_time),
        "device_type": "tv",
        "country": "DE",
        "playback_position_sec": 0,
        "total_duration_sec": 3600,
    }
    return event | _ingest_partition_values(landed) | fields


def record(
    data: str | dict | list, arrived: str = "2026-01-27T10:00:00", **fields
) -> dict:
    """Build a log record, serializing non-string ``data`` as JSON."""
    return {
        "sequence_number": next(_id_counter),
        "shard_id": "shard-0",
        "partition_key": "user_7",
        "arrival_ts": utc_datetime(arrived),
        "data": data if isinstance(data, str) else json.dumps(data),
    } | fields


def title(title_id: int, **fields) -> dict:
    return {
        "title_id": title_id,
        "content_id": f"title_{title_id}",
        "title_name": f"Title {title_id}",
        "content_type": "movie",
        "genre": "drama",
        "total_duration_sec": 3600,
    } | fields


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_SCHEMAS[table_name]))


def create_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def append_raw_rows(lake: Lake, table_name: str, rows: Iterable[dict]) -> Table:
    """Append rows to a raw table as a single Parquet file, creating the table if needed."""
    table = lake.raw(table_name)
    table.create(RAW_SCHEMAS[table_name])
    # Write to a dotfile, which Spark ignores, then rename it so a running stream never reads a partial file.
    temp_path = local_path(table.folder) / ".draft"
    pq.write_table(create_arrow_table(table_name, rows), temp_path)
    temp_path.rename(temp_path.with_name(f"delivery-{next(_id_counter)}.parquet"))
    table.refresh()
    return table


def local_path(location: str) -> Path:
    return Path(urlparse(location).path)


def list_data_files(table: Table, partition: str = "") -> set[str]:
    """Return the data file paths of a table or one of its partitions, relative to the table root."""
    root = local_path(table.location())
    files = (file.relative_to(root) for file in (root / partition).rglob("part-*"))
    return {str(file) for file in files if not str(file).startswith(("_", "."))}


def _ingest_partition_values(landed: str) -> dict:
    hour = utc_datetime(landed)
    return {
        "ingest_year": hour.year,
        "ingest_month": hour.month,
        "ingest_day": hour.day,
        "ingest_hour": hour.hour,
    }
