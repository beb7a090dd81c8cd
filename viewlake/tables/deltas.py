"""Merge-on-read tables for frequent small updates, where each update writes only its own rows.

Parquet files are immutable, so an in-place update would rewrite every partition that it touches.
Instead, updates are appended alongside the rows they supersede, and readers use a view that merges
rows for the updated keys only. Compaction runs only once pending updates reach a set fraction of
its estimated cost, which bounds the amortized write amplification.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from viewlake.tables.catalog import Table, quote_name
from viewlake.tables.journal import Change
from viewlake.tables.rewrite import (
    LOAD_ID,
    PartitionRewriter,
    distinct_partitions,
    read_partitions,
)

COMPACTION_THRESHOLD = 0.1


@dataclass(frozen=True)
class DeltaTable:
    """A ``view`` of the current rows over a ``store`` in which updates have a ``load_id`` until they are compacted.

    ``combine`` is a SQL query that merges ``{rows}`` with the same ``keys`` into their current state.
    ``reach`` takes the stored rows and the updates and returns all rows that the updates may affect.
    """

    view: Table
    store: Table
    keys: Sequence[str]
    combine: str
    reach: Callable[[DataFrame, DataFrame], DataFrame] = lambda stored, updates: updates

    def create(self, schema: StructType, partition_by: Sequence[str]) -> None:
        self.store.create(StructType([*schema, LOAD_ID]), partition_by)
        store_name = self.store.qualified_name
        columns = ", ".join(map(quote_name, schema.names))
        updated_keys = f"(SELECT DISTINCT {', '.join(self.keys)} FROM {store_name} WHERE load_id IS NOT NULL) AS updated"
        join_condition = " AND ".join(
            f"stored.{key} <=> updated.{key}" for key in self.keys
        )
        unchanged = f"(SELECT {columns} FROM {store_name} AS stored ANTI JOIN {updated_keys} ON {join_condition})"
        changed = f"(SELECT {columns} FROM {store_name} AS stored SEMI JOIN {updated_keys} ON {join_condition})"
        self.view.create_view(
            f"{unchanged} UNION ALL SELECT {columns} FROM ({self.combine.format(rows=changed)})"
        )

    def update(
        self,
        batch_df: DataFrame,
        change: Change,
        merge_share: float = COMPACTION_THRESHOLD,
    ) -> None:
        """Apply a batch of updates exactly once. Rows within the batch must already be merged by key."""
        rewriter = PartitionRewriter(self.store)
        if rewriter.has_applied(change):
            return
        with rewriter.stage(batch_df) as updates:
            if rewriter.is_unused():
                rewriter.fill(updates, change, folded_rows=updates.count())
                return
            pending_count = rewriter.tallies.get("waiting_rows", 0) + updates.count()
            rewriter.append(updates, change, waiting_rows=pending_count)
        if pending_count >= merge_share * rewriter.tallies.get("folded_rows", 0):
            self.fold()

    def fold(self) -> None:
        """Compact the partitions affected by pending updates. The view's contents do not change."""
        rewriter = PartitionRewriter(self.store)
        stored = self.store.read()
        affected = self.reach(stored, stored.filter(col("load_id").isNotNull()))
        partitions = distinct_partitions(affected, rewriter.partition_by)
        compacted = rewriter.stage(
            self.store.spark.sql(
                self.combine, rows=read_partitions(self.store, partitions)
            )
        )
        rewriter.replace(
            compacted, partitions, folded_rows=compacted.rows.count(), waiting_rows=0
        )
