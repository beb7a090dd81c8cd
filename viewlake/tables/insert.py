"""The single write path for inserting rows into a catalog table."""

import logging
import secrets

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from viewlake.session import CODEGEN_SETTINGS, session_settings
from viewlake.tables.catalog import Table, quote_name

log = logging.getLogger(__name__)


def insert(df: DataFrame, table: Table, overwrite: bool) -> None:
    """Insert rows without repartitioning, matching columns by name and filling missing ones with null.

    An overwrite replaces only the partitions present in ``df``.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for field in table.read().schema:
        source = source_fields.get(field.name.lower())
        if source and source.dataType.simpleString() != field.dataType.simpleString():
            log.warning(
                "%s keeps %s; the source has %s",
                table.name,
                field.simpleString(),
                source.simpleString(),
            )
        columns.append(
            quote_name(source.name)
            if source
            else lit(None).cast(field.dataType).alias(field.name)
        )
    settings = {
        **CODEGEN_SETTINGS,
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Writes share a temporary directory by default; a unique attempt ID avoids committing a killed write's files.
        "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31)),
    }
    with session_settings(df.sparkSession, settings):
        df.select(columns).write.insertInto(table.qualified_name, overwrite=overwrite)
    table.refresh()
