"""Data lake layout: zones under one root folder, with tables registered in one database."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from viewlake.storage import scratch_folder
from viewlake.tables.catalog import Table, create_database


@dataclass(frozen=True)
class Lake:
    """Resolves the tables and paths that jobs read and write.

    The database is located in the processed zone, whose tables are managed: the catalog owns their
    files and deletes them when a partition is dropped. Tables in all other zones are external.
    """

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def open(cls, spark: SparkSession, root: str, database: str) -> "Lake":
        """Open the lake at ``root``, creating its database if it does not exist."""
        lake = cls(spark, root.rstrip("/"), database)
        create_database(spark, database, f"{lake.root}/processed")
        return lake

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch space."""
        return cls.open(
            spark, scratch_folder(spark, "lake"), f"viewlake_{uuid.uuid4().hex[:12]}"
        )

    def folder(self, zone: str, name: str) -> str:
        return f"{self.root}/{zone}/{name}"

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming or incremental job."""
        return self.folder("checkpoints", job_name)

    def table(self, name: str) -> Table:
        """Return an existing table or view from any zone."""
        return Table(self.spark, self.database, name)

    def raw(self, name: str) -> Table:
        """Return a table in the raw zone, which stores events as ingested."""
        return self._external("raw", name)

    def processed(self, name: str) -> Table:
        """Return a table in the processed zone, which stores typed rows with event dates."""
        return self.table(name)

    def streamed(self, name: str) -> Table:
        """Return a table in the streamed zone, which stores streaming output and state."""
        return self._external("streamed", name)

    def curated(self, name: str) -> Table:
        """Return a table in the curated zone, which stores aggregates for reporting."""
        return self._external("curated", name)

    def analytics(self, name: str) -> Table:
        """Return a table in the analytics zone, which stores dashboard exports."""
        return self._external("analytics", name)

    def report(self, name: str) -> Table:
        """Return a table in the reports zone, which stores the results of analysts' SQL queries."""
        return self._external("reports", name)

    def quality(self, name: str) -> Table:
        """Return a table in the quality zone, which stores check results, quarantined rows and dead letters."""
        return self._external("quality", name)

    def _external(self, zone: str, name: str) -> Table:
        return Table(self.spark, self.database, name, self.folder(zone, name))
