"""Write Snappy-compressed Parquet to folders and catalog tables."""

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from viewlake.tables.catalog import Table
from viewlake.tables.insert import insert
from viewlake.tables.layout import Layout, by_size
from viewlake.tables.rewrite import (
    exclude_partitions,
    distinct_partitions,
    recover_table,
)

log = logging.getLogger(__name__)

BY_EVENT_DATE = ("event_date",)
BY_INGEST_DATE = ("ingest_date",)


def write_parquet(
    frame: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    mode: Literal["new", "append", "replace_partitions"] = "new",
    layout: Layout = by_size,
) -> None:
    """Write Parquet files without updating the catalog. Null partition keys go to the default partition."""
    if mode == "replace_partitions" and not partition_by:
        raise ValueError("replace_partitions needs partition columns")
    (
        layout(frame, partition_by)
        .write.mode(
            {
                "new": "errorifexists",
                "append": "append",
                "replace_partitions": "overwrite",
            }[mode]
        )
        .options(compression="snappy", partitionOverwriteMode="dynamic")
        .partitionBy(*partition_by)
        .parquet(folder)
    )


def write_table(
    frame: DataFrame,
    table: Table,
    partition_by: Sequence[str] = BY_EVENT_DATE,
    mode: Literal["replace_partitions", "append"] = "replace_partitions",
    new_columns: Literal["add", "log"] = "add",
    layout: Layout = by_size,
) -> DataFrame:
    """Write to a catalog table, creating it if needed and registering its partitions; return the table's contents.

    The default mode overwrites only the partitions present in ``frame``, so retries are
    idempotent. New columns are either added to the table schema, or logged and dropped.
    """
    overwrite = {"replace_partitions": True, "append": False}[mode]
    if table.exists():
        recover_table(table)
        _apply_schema_policy(frame, table, new_columns)
    else:
        table.create(frame.schema, partition_by)
    insert(layout(frame, partition_by), table, overwrite)
    return table.read()


def rebuild_table(
    frame: DataFrame,
    table: Table,
    partition_by: Sequence[str] = BY_EVENT_DATE,
    scope: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Write with ``write_table``, then clear stale partitions that have no rows in ``frame``.

    Table maintenance may have moved rows into those partitions, which would otherwise become duplicates. If
    ``scope`` lists partition columns, the rebuild is limited to the values ``frame`` has for those columns.
    """
    existing_partitions = table.partitions() if table.exists() else []
    write_table(frame, table, partition_by, **options)
    if existing_partitions:
        written_partitions = distinct_partitions(frame, partition_by)
        rebuilt_scopes = {
            (),
            *(
                tuple(partition[name] for name in scope)
                for partition in written_partitions
            ),
        }
        stale = exclude_partitions(table.partitions(), written_partitions)
        table.clear_partitions(
            [
                part
                for part in stale
                if tuple(part[name] for name in scope) in rebuilt_scopes
            ]
        )
    return table.read()


def _apply_schema_policy(
    frame: DataFrame, table: Table, policy: Literal["add", "log"]
) -> None:
    if policy == "add":
        table.add_columns(frame.schema)
    elif new_fields := table.missing_fields(frame.schema):
        log.warning(
            "%s keeps its schema; left out: %s",
            table.name,
            ", ".join(field.name for field in new_fields),
        )
