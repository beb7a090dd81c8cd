"""Repartitioning strategies that distribute rows across write tasks and output files.

Each aims for few files per partition without sending a skewed partition to a single task.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
)

Layout = Callable[[DataFrame, Sequence[str]], DataFrame]

# A task sorts all its rows by partition before writing, so its memory usage scales with file size.
_MAX_ROWS_PER_FILE = 500_000
_MIN_ROWS_PER_FILE = 100_000
_ALLOTTED_PER_TASK = 8
_FILES_PER_SPLIT = 32
_PRIME_STRIDE = 1_000_003


def as_is(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return rows unchanged to avoid a shuffle. Use when the source is already partitioned by these columns."""
    return rows


def by_size(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Let AQE coalesce small partitions and split large ones. Use for aggregated or deduplicated rows."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def ordered_by(column: str) -> Layout:
    """Return a layout that applies ``by_size`` and sorts each file, so filters on the column can skip pages."""
    return lambda rows, partition_by: by_size(rows, partition_by).sortWithinPartitions(
        *partition_by, column
    )


def by_count(
    rows: DataFrame,
    partition_by: Sequence[str],
    counts: DataFrame | None = None,
    rows_per_file: int = 0,
) -> DataFrame:
    """Allocate tasks to each partition in proportion to its row count. Use for rows read directly from files.

    Byte sizes are misleading here because redelivered duplicates compress to almost nothing. ``counts``
    has the partition columns and a ``row_count`` to sum; if omitted, a column-pruned scan counts the rows.
    Unless ``rows_per_file`` is given, files are sized to use all cores and keep task memory low.

    Files are ordered by cumulative row offset, and each task writes those that start in its row range. A range
    is at most half a file, so no task gets two files of one partition, or much more than one and a half
    files' worth of rows. Partitions far smaller than a range are assigned to tasks by hash instead.
    This limits the offset lookup table to a few rows per task, so it can be broadcast.
    """
    if counts is None:
        counts = rows.select(*partition_by, lit(1).alias("row_count"))
    total_rows = counts.agg(F.sum("row_count")).first()[0] or 1
    rows_per_core = math.ceil(
        total_rows / rows.sparkSession.sparkContext.defaultParallelism
    )
    target_file_rows = rows_per_file or min(
        max(rows_per_core, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE
    )
    rows_per_task = min(rows_per_core, max(target_file_rows // 2, 1))
    num_tasks = math.ceil(total_rows / rows_per_task)

    join_keys = [f"_partition_{i}" for i in range(len(partition_by))]
    num_rows = col("_rows")
    num_files = ceil(col("_rows") / target_file_rows)
    offsets_df = (
        counts.groupBy(*partition_by)
        .agg(F.sum("row_count"))
        .toDF(*join_keys, "_rows")
        .filter(num_rows > rows_per_task / _ALLOTTED_PER_TASK)
        .withColumn(
            "_rows_before", F.sum(num_rows).over(Window.orderBy(*join_keys)) - num_rows
        )
    )
    join_conditions = [
        col(name).eqNullSafe(col(key)) for name, key in zip(partition_by, join_keys)
    ]
    offset = col("_rows_before") + _file_number(
        col("_place"), num_files, target_file_rows
    ) * (num_rows / num_files)
    task_id = coalesce(floor(offset / rows_per_task), F.hash(*partition_by))
    return (
        rows.withColumn("_place", monotonically_increasing_id())
        .join(broadcast(offsets_df), join_conditions, "left")
        .withColumn("_task", pmod(task_id, lit(num_tasks)).cast("int"))
        .drop("_place", *offsets_df.columns)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def _file_number(row_id: Column, num_files: Column, rows_per_file: int) -> Column:
    """Assign rows to files by position in their input split, which is stable on retry and differs among duplicates.

    A split maps to only a few of a partition's files at a time, which keeps shuffle blocks large. When there are
    many files, those few are spaced evenly, as a fixed stride can wrap around onto adjacent files and cause skew.
    """
    split_id = shiftright(row_id, 33)
    row_index = row_id.bitwiseAND(2**33 - 1)
    stride = when(num_files > _FILES_PER_SPLIT, num_files / _FILES_PER_SPLIT).otherwise(
        _PRIME_STRIDE
    )
    return (
        split_id
        + floor(row_index / rows_per_file)
        + floor(row_index % _FILES_PER_SPLIT * stride)
    ) % num_files
