"""Catalog operations on databases, tables and partitions, always using qualified names."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, nullif, replace, str_to_map, url_decode
from pyspark.sql.types import StructField, StructType

from viewlake import storage
from viewlake.operators.frames import empty_frame

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Setting dynamic overwrite as a table option stops INSERT OVERWRITE from deleting partitions it has no rows for.
PARQUET_OPTIONS = {"compression": "snappy", "partitionOverwriteMode": "dynamic"}

# Partition spec mapping column names to string values; None represents the default partition.
Partition = dict[str, str | None]


class TableNotFound(LookupError):
    """Raised when a required table does not exist in its database."""


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def partition_clause(partition: Partition) -> str:
    return (
        "PARTITION ("
        + ", ".join(f"{quote_name(k)} = {quote_text(v)}" for k, v in partition.items())
        + ")"
    )


def partition_value(partition_name: Column, field: StructField) -> Column:
    """Read one partition column's value out of a name such as ``event_date=2026-01-27/event_type=A%2FB``."""
    encoded = nullif(
        str_to_map(partition_name, lit("/"), lit("="))[field.name],
        lit(DEFAULT_PARTITION),
    )
    return url_decode(replace(encoded, lit("+"), lit("%2B"))).cast(field.dataType)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist."""
    location_clause = (
        f" LOCATION {quote_text(storage.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}{location_clause}")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the names of a database's tables and views, excluding the session's temporary views."""
    tables = spark.sql(f"SHOW TABLES IN {quote_name(database)}").collect()
    return sorted(row.tableName for row in tables if not row.isTemporary)


def inventory(spark: SparkSession, database: str) -> DataFrame:
    """Return each table's column and row counts, verifying that every table in the database is readable."""
    counts = [
        empty_frame(
            spark,
            StructType.fromDDL("table_name string, column_count int, row_count bigint"),
        )
    ]
    for name in list_tables(spark, database):
        df = Table(spark, database, name).read()
        counts.append(df.agg(lit(name), lit(len(df.columns)), count("*")))
    return reduce(DataFrame.union, counts)


@dataclass(frozen=True)
class Table:
    """A catalog table: external if created with a ``folder``, otherwise managed."""

    spark: SparkSession
    database: str
    name: str
    folder: str | None = None

    @property
    def qualified_name(self) -> str:
        return f"{quote_name(self.database)}.{quote_name(self.name)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.qualified_name)

    def require(self) -> None:
        if not self.exists():
            raise TableNotFound(
                f"Database '{self.database}' has no table '{self.name}'"
            )

    def read(self) -> DataFrame:
        """Read the table, regardless of the session's current database."""
        self.require()
        return self.spark.table(self.qualified_name)

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Create the table if it does not exist, registering any partitions already at its location.

        If a previous catalog left files at the managed table location, they are kept as an external table.
        """
        if self.exists():
            return
        location = self.folder or self._abandoned_folder()
        options = {
            **(PARQUET_OPTIONS if file_format == "parquet" else {}),
            **(options or {}),
        }
        clauses = [
            f"CREATE TABLE {self.qualified_name} ({schema.toNullable().toDDL()}) USING {file_format}"
        ]
        if options:
            clauses.append(
                f"OPTIONS ({', '.join(f'{quote_text(k)} {quote_text(v)}' for k, v in options.items())})"
            )
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
            )
        if location:
            storage.make_folder(self.spark, location)
            clauses.append(
                f"LOCATION {quote_text(storage.qualify_path(self.spark, location))}"
            )
        self.spark.sql(" ".join(clauses))
        if location and partition_by and storage.exists(self.spark, f"{location}/*=*"):
            self.recover_partitions()

    def create_view(self, query: str) -> None:
        """Create or replace a view with this name."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified_name} AS {query}")

    def unregister(self) -> None:
        """Drop an external table from the catalog without deleting its files."""
        if self.is_managed():
            raise ValueError(
                f"{self.name} is a managed table; dropping it would remove its files"
            )
        self.spark.sql(f"DROP TABLE {self.qualified_name}")

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add any fields missing from the table schema; they are null for existing rows."""
        new_fields = self.missing_fields(fields)
        if new_fields:
            columns_ddl = StructType(new_fields).toNullable().toDDL()
            self.spark.sql(
                f"ALTER TABLE {self.qualified_name} ADD COLUMNS ({columns_ddl})"
            )

    def missing_fields(self, fields: Iterable[StructField]) -> list[StructField]:
        existing_columns = {column.lower() for column in self.read().columns}
        return [field for field in fields if field.name.lower() not in existing_columns]

    def location(self) -> str:
        return unquote(self._details()["Location"])

    def file_format(self) -> str:
        return self._details()["Provider"]

    def is_managed(self) -> bool:
        return self._details()["Type"] == "MANAGED"

    def partition_columns(self) -> list[str]:
        self.require()
        names = [
            row.col_name
            for row in self.spark.sql(f"DESCRIBE TABLE {self.qualified_name}").collect()
        ]
        return names[names.index("# col_name") + 1 :] if "# col_name" in names else []

    def partition_names(self) -> DataFrame:
        """Return the partitions currently registered in the catalog, in a ``partition_name`` column."""
        self.require()
        return self.spark.sql(f"SHOW PARTITIONS {self.qualified_name}").toDF(
            "partition_name"
        )

    def partitions(self) -> list[Partition]:
        return [
            parse_partition(row.partition_name)
            for row in self.partition_names().collect()
        ]

    def has_partitions(self) -> bool:
        return not self.partition_names().isEmpty()

    def add_partitions(self, partitions: Sequence[Partition]) -> None:
        if partitions:
            clauses = " ".join(map(partition_clause, partitions))
            self.spark.sql(
                f"ALTER TABLE {self.qualified_name} ADD IF NOT EXISTS {clauses}"
            )

    def recover_partitions(self) -> None:
        """Register partition directories missing from the catalog, without modifying data files."""
        self.spark.sql(f"MSCK REPAIR TABLE {self.qualified_name}")

    def drop_partitions(self, partitions: Sequence[Partition]) -> None:
        """Drop partitions from the catalog. Their files are deleted only if the table is managed."""
        if partitions:
            clauses = ", ".join(map(partition_clause, partitions))
            self.spark.sql(
                f"ALTER TABLE {self.qualified_name} DROP IF EXISTS {clauses}"
            )

    def clear_partitions(self, partitions: Sequence[Partition]) -> None:
        """Drop partitions and delete their data, whether the table is managed or external."""
        if partitions and not self.is_managed():
            data_columns = [
                name for name in self.read().columns if name not in partitions[0]
            ]
            empty_query = f"SELECT {', '.join(f'NULL AS {quote_name(name)}' for name in data_columns)} WHERE false"
            for partition in partitions:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.qualified_name} {partition_clause(partition)} {empty_query}"
                )
        self.drop_partitions(partitions)

    def refresh(self) -> None:
        """Refresh cached metadata so this session sees files added by a stream or another session."""
        self.spark.catalog.refreshTable(self.qualified_name)

    def _details(self) -> dict[str, str]:
        self.require()
        rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified_name}"
        ).collect()
        return {row.col_name: row.data_type for row in rows}

    def _abandoned_folder(self) -> str | None:
        database = self.spark.catalog.getDatabase(quote_name(self.database))
        location = f"{unquote(database.locationUri)}/{self.name.lower()}"
        return location if storage.exists(self.spark, f"{location}/*") else None


def parse_partition(name: str) -> Partition:
    """Read a name such as ``event_date=2026-01-27/event_type=A%2FB``."""
    pairs = (segment.split("=", 1) for segment in name.split("/"))
    return {
        unquote(column): None if value == DEFAULT_PARTITION else unquote(value)
        for column, value in pairs
    }
