"""Run analyst-provided SQL against the lake."""

import uuid
from importlib import resources

from pyspark.sql import DataFrame

from viewlake import storage
from viewlake.lake import Lake
from viewlake.session import session_settings
from viewlake.tables.catalog import quote_name
from viewlake.tables.writer import write_table

_ANSI_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def read_report_sql(name: str) -> str:
    """Return the text of one of the SQL files in ``viewlake/plans/reports``."""
    return (
        resources.files(__package__)
        .joinpath("reports", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def run_sql(lake: Lake, query: str, target: str) -> DataFrame:
    """Run a query with the lake's database as the default, and write its result to the table ``target``.

    Unqualified names resolve to the lake's tables regardless of the session's current database.
    ANSI double-quoted identifiers are supported. If the query fails, the previous result is preserved.
    """
    result = _resolve_query(lake, query)
    table = lake.report(target)
    if table.exists() and table.location() != storage.qualify_path(
        lake.spark, table.folder
    ):
        raise ValueError(
            f"{target} is a table and no stored report; choose another name for the result"
        )
    with storage.Snapshot(result) as materialized_df:
        if table.exists() and table.read().dtypes != materialized_df.dtypes:
            table.unregister()
        return write_table(materialized_df, table, partition_by=())


def run_sql_file(lake: Lake, path: str, target: str) -> DataFrame:
    """Run the query in a file and overwrite the table ``target`` with its result."""
    query = storage.read_text(lake.spark, path)
    if query is None:
        raise FileNotFoundError(path)
    return run_sql(lake, query, target)


def _resolve_query(lake: Lake, query: str) -> DataFrame:
    catalog = lake.spark.catalog
    view_name = f"report_{uuid.uuid4().hex}"
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(quote_name(lake.database))
    try:
        with session_settings(lake.spark, _ANSI_SQL_SETTINGS):
            # Wrap the query in a view to keep it read-only: statements that modify data fail to parse.
            lake.spark.sql(f"CREATE TEMPORARY VIEW {view_name} AS\n{query}")
            return lake.spark.table(view_name)
    finally:
        catalog.dropTempView(view_name)
        catalog.setCurrentDatabase(previous_database)
