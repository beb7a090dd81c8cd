"""Crash recovery and safe retries for non-idempotent table writes.

An overwrite deletes a partition's old files just before it moves the new ones in, so a crash at
that point would lose the only copy of those rows. An interrupted append leaves a partial write
behind. Each change is therefore recorded in a journal alongside the data, and the next writer
completes it or rolls it back. The journal also tracks which inputs have been applied, so that
none is applied twice. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when
from pyspark.sql.types import StringType, StructField

from viewlake.storage import Snapshot, exists
from viewlake.tables.catalog import Partition, Table
from viewlake.tables.insert import insert
from viewlake.tables.journal import Change, Journal
from viewlake.tables.layout import Layout, by_count, by_size

LOAD_ID = StructField("load_id", StringType())

# Readers skip folders whose names start with an underscore.
_WORK_FOLDER = "_rewrites"


def distinct_partitions(df: DataFrame, partition_by: Sequence[str]) -> list[Partition]:
    """Return a DataFrame's distinct partitions, with values cast to strings as the catalog does on commit."""
    distinct_df = df.select(*partition_by).distinct()
    return [
        row.asDict()
        for row in distinct_df.select(
            [col(name).cast("string") for name in partition_by]
        ).collect()
    ]


def exclude_partitions(
    partitions: Sequence[Partition], excluded: Sequence[Partition]
) -> list[Partition]:
    """Return the partitions that are not in ``excluded``."""
    excluded_keys = {frozenset(partition.items()) for partition in excluded}
    return [
        partition
        for partition in partitions
        if frozenset(partition.items()) not in excluded_keys
    ]


def read_partitions(table: Table, partitions: Sequence[Partition]) -> DataFrame:
    """Read only the given partitions of a table."""
    df = table.read()

    def build_in_filter(name: str, values: list[str | None]) -> Column:
        literals = [
            lit(value).cast(df.schema[name].dataType)
            for value in values
            if value is not None
        ]
        return col(name).isin(literals) | (
            col(name).isNull() if None in values else lit(False)
        )

    # One IN list per parent folder keeps the predicate flat, however many partitions there are.
    values_by_parent: dict[tuple, list[str | None]] = {}
    for partition in partitions:
        *parent, (name, value) = partition.items()
        values_by_parent.setdefault((*parent, name), []).append(value)
    predicates = [
        reduce(
            and_,
            [build_in_filter(column, [value]) for column, value in parent],
            build_in_filter(name, values),
        )
        for (*parent, name), values in values_by_parent.items()
    ]
    return df.filter(_any_of(predicates))


def read_time_ranges(
    table: Table, ticks_df: DataFrame, date_col: str, margin: int, ticks_per_hour: int
) -> DataFrame:
    """Read rows whose ``tick`` is within ``margin`` of the min/max ranges of ``ticks_df`` per date and hour.

    Files sorted by tick allow non-matching pages to be skipped. If the catalog lists none of the dates,
    Spark knows at planning time that the result is empty, and eliminates joins with it and the scans they need.
    """
    stored_dates = {partition[date_col] for partition in table.partitions()}
    if not stored_dates:
        return read_partitions(table, [])
    hour = when(col(date_col).isNotNull(), floor(col("tick") / ticks_per_hour))
    bounds = (
        ticks_df.groupBy(col(date_col).cast("string"), hour)
        .agg(F.min("tick"), F.max("tick"))
        .collect()
    )
    ranges: list[list[int]] = []
    for start, end in sorted(row[2:] for row in bounds):
        # Merging ranges up to half an hour apart keeps the filter short when whole days are requested.
        if not ranges or start - ranges[-1][1] > ticks_per_hour // 2:
            ranges.append([start, end])
        ranges[-1][1] = max(ranges[-1][1], end)
    in_range = _any_of(
        [col("tick").between(start - margin, end + margin) for start, end in ranges]
    )
    return read_partitions(
        table, [{date_col: date} for date in stored_dates & {row[0] for row in bounds}]
    ).filter(in_range)


def format_load_id(change: Change) -> str:
    return f"{change.source} #{change.number}"


class PartitionRewriter:
    """Applies journaled writes to a table's partitions. Recovers any interrupted change on initialization."""

    def __init__(self, table: Table):
        location = table.location()
        if exists(table.spark, f"{location}/_spark_metadata"):
            raise ValueError(
                f"A stream's commit log lists the files of {table.name}, so they cannot be rewritten"
            )
        self.table = table
        self.partition_by = table.partition_columns()
        if not self.partition_by:
            raise ValueError(f"{table.name} has no partitions to rewrite")
        self._folder = f"{location}/{_WORK_FOLDER}"
        self._journal = Journal(table.spark, self._folder)
        match self._journal.pending:
            case {"action": "replace"}:
                self._publish(by_count)
            case {"action": "fill"}:
                table.recover_partitions()
                table.clear_partitions(table.partitions())
                self._journal.save(pending=None)
            case {"action": "append", "load_id": load_id, "partitions": partitions}:
                table.recover_partitions()
                committed_df = read_partitions(table, partitions).filter(
                    ~col("load_id").eqNullSafe(load_id)
                )
                self.replace(self.stage(committed_df), partitions, layout=by_count)

    def has_applied(self, change: Change) -> bool:
        return self._journal.has_applied(change)

    def is_unused(self) -> bool:
        """Return whether the table still needs its initial load. After that load, only the journal is checked."""
        return not self._journal.has_applied_any() and not self.table.has_partitions()

    @property
    def tallies(self) -> dict[str, int]:
        """The latest counter values saved with a change."""
        return self._journal.tallies

    def fill(self, rows: DataFrame, change: Change, **tallies: int) -> None:
        """Write an empty table's initial load, which is usually its largest, without staging it."""
        self._journal.save(pending={"action": "fill"})
        insert(by_size(rows, self.partition_by), self.table, overwrite=True)
        self._journal.save(pending=None, applied=change, **tallies)

    def append(
        self, rows: DataFrame, change: Change, **tallies: int
    ) -> list[Partition]:
        """Append rows read directly from files, tagged with the input's ``load_id``; return the affected partitions."""
        load_id = format_load_id(change)
        with Snapshot(
            rows.groupBy(*self.partition_by).agg(count("*").alias("row_count"))
        ) as counts_df:
            partitions = distinct_partitions(counts_df, self.partition_by)
            tagged_df = by_count(rows, self.partition_by, counts_df).withColumn(
                "load_id", lit(load_id)
            )
            self._journal.save(
                pending={
                    "action": "append",
                    "load_id": load_id,
                    "partitions": partitions,
                }
            )
            insert(tagged_df, self.table, overwrite=False)
        self._journal.save(pending=None, applied=change, **tallies)
        return partitions

    def stage(self, rows: DataFrame) -> Snapshot:
        return Snapshot(rows, self._folder)

    def replace(
        self,
        staged: Snapshot,
        partitions: Sequence[Partition] = (),
        change: Change | None = None,
        layout: Layout = by_size,
        **tallies: int,
    ) -> None:
        """Overwrite the partitions present in ``staged``, and clear any in ``partitions`` that have no staged rows."""
        to_clear = (
            exclude_partitions(
                partitions, distinct_partitions(staged.rows, self.partition_by)
            )
            if partitions
            else []
        )
        self._journal.save(
            {"action": "replace", "staged": staged.folder, "emptied": to_clear},
            change,
            **tallies,
        )
        self._publish(layout)
        staged.discard()

    def _publish(self, layout: Layout) -> None:
        pending = self._journal.pending
        staged_df = self.table.spark.read.schema(self.table.read().schema).parquet(
            pending["staged"]
        )
        insert(layout(staged_df, self.partition_by), self.table, overwrite=True)
        self.table.clear_partitions(pending["emptied"])
        self._journal.save(pending=None)


def recover_table(table: Table) -> None:
    """Complete or roll back an interrupted change. Call before writing, as later recovery could undo newer writes."""
    if exists(table.spark, f"{table.location()}/{_WORK_FOLDER}"):
        PartitionRewriter(table)


def merge_into(
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    change: Change,
) -> None:
    """Upsert one input's aggregates into a table exactly once, rewriting only the affected partitions.

    ``updates_df`` has the table's columns and one row per key. ``merge_fn`` reduces the union of
    existing rows and updates to one row per key.
    """
    rewriter = PartitionRewriter(table)
    if rewriter.has_applied(change):
        return
    if rewriter.is_unused():
        rewriter.fill(updates_df, change)
        return
    with rewriter.stage(updates_df) as staged_df:
        existing_df = read_partitions(
            table, distinct_partitions(staged_df, rewriter.partition_by)
        )
        merged_snapshot = rewriter.stage(merge_fn(existing_df.unionByName(staged_df)))
    rewriter.replace(merged_snapshot, change=change)


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree to keep the expression shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
