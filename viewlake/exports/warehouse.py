"""Load lake tables into a warehouse database, overwriting any dates that are reloaded."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, xxhash64

from viewlake.lake import Lake
from viewlake.operators.frames import empty_frame
from viewlake.plans.curate import DAILY_USER_TITLE
from viewlake.plans.process import PROCESSED_EVENTS
from viewlake.tables.catalog import Table, create_database, quote_name
from viewlake.tables.layout import as_is
from viewlake.tables.writer import write_table


class Warehouse(Protocol):
    """A target database for date-partitioned tables."""

    def replace_days(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's rows for every event date in ``df``, including the null date."""

    def rows_per_day(self, name: str) -> DataFrame:
        """Return the warehouse table's ``row_count`` for each ``event_date``."""


@dataclass(frozen=True)
class CatalogWarehouse:
    """A dedicated database in the Spark catalog, for engines that query the metastore."""

    spark: SparkSession
    database: str
    location: str | None = None

    def replace_days(self, name: str, df: DataFrame) -> None:
        create_database(self.spark, self.database, self.location)
        write_table(df, Table(self.spark, self.database, name), layout=as_is)

    def rows_per_day(self, name: str) -> DataFrame:
        return (
            Table(self.spark, self.database, name)
            .read()
            .groupBy("event_date")
            .agg(count("*").alias("row_count"))
        )


@dataclass(frozen=True)
class JdbcWarehouse:
    """A JDBC database that supports ANSI identifier quoting and is reachable from the executors.

    Executors write to a staging table using at most ``connections`` connections. A single transaction
    then replaces the affected dates, so readers see either the old or the new rows and a failed load
    changes nothing. ``text_type``, such as ``VARCHAR(4000)``, overrides the database's default string type.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    text_type: str | None = None

    def replace_days(self, name: str, df: DataFrame) -> None:
        target = _quote_identifier(name)
        staging = _quote_identifier(f"{name}_{uuid.uuid4().hex[:12]}")
        # If an executor is lost right after committing, the task retry inserts its rows again.
        # Source file and row index let us deduplicate those while keeping legitimately identical rows.
        staging_df = df.select(
            "*",
            xxhash64("_metadata.file_path").alias("source_file"),
            "_metadata.row_index",
        )
        columns = ", ".join(map(_quote_identifier, df.columns))
        date_col = _quote_identifier("event_date")
        self._append(empty_frame(self.spark, df.schema), target)
        self._append(empty_frame(self.spark, staging_df.schema), staging)
        try:
            self._append(staging_df, staging)
            self._transaction(
                f"DELETE FROM {target} WHERE {date_col} IN (SELECT DISTINCT {date_col} FROM {staging})",
                f"DELETE FROM {target} WHERE {date_col} IS NULL AND EXISTS (SELECT 1 FROM {staging} WHERE {date_col} IS NULL)",
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM (SELECT DISTINCT * FROM {staging}) once",
            )
        finally:
            self._transaction(f"DROP TABLE {staging}")

    def rows_per_day(self, name: str) -> DataFrame:
        query = f'(SELECT "event_date", COUNT(*) AS "row_count" FROM {_quote_identifier(name)} GROUP BY "event_date") counts'
        counts_df = self.spark.read.jdbc(
            self.url, query, properties=dict(self.properties)
        )
        return counts_df.withColumn("row_count", col("row_count").cast("bigint"))

    def _append(self, df: DataFrame, table: str) -> None:
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        type_overrides = [
            f"{quote_name(name)} {self.text_type}"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        if self.text_type and type_overrides:
            writer = writer.option("createTableColumnTypes", ", ".join(type_overrides))
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def _transaction(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def load_tables(
    lake: Lake, warehouse: Warehouse, tables: Sequence[str], since: date | None = None
) -> DataFrame:
    """Load date-partitioned tables into a warehouse and return its row counts by table and date.

    If ``since`` is set, only rows on or after that date and rows with a null date are loaded.
    """
    event_date = col("event_date")
    for name in tables:
        df = lake.table(name).read()
        warehouse.replace_days(
            name,
            df.filter(event_date.isNull() | (event_date >= since)) if since else df,
        )
    count_dfs = [
        warehouse.rows_per_day(name).select(lit(name).alias("table_name"), "*")
        for name in tables
    ]
    return reduce(DataFrame.union, count_dfs)


def load_warehouse(
    lake: Lake,
    tables: Sequence[str] = (PROCESSED_EVENTS, DAILY_USER_TITLE),
    since: date | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Load tables into ``jdbc_url`` if set, otherwise into the catalog database ``<database>_warehouse``."""
    catalog_warehouse = CatalogWarehouse(
        lake.spark, f"{lake.database}_warehouse", f"{lake.root}/warehouse"
    )
    return load_tables(
        lake,
        JdbcWarehouse(lake.spark, jdbc_url) if jdbc_url else catalog_warehouse,
        tables,
        since,
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
