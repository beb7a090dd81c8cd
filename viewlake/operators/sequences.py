"""Ordered window operations for skewed keys that are too large to sort in one task.

A plain window puts all rows of a key into one task. Here each key is first split into slices by
an expression that is non-decreasing in the sort order, such as the minute of an event. Rows are
sorted within slices, and only one or two rows per slice are shuffled to a single task per key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    last,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    when,
)


def with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Add ``next``: a struct of the ``carry`` columns from the key's next row, or null on its last row."""
    next_row = lead(struct(*carry))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    sliced = df.withColumn("_slice", slice_expr).withColumns(
        {"next": next_row.over(slice_window), "_place": row_number().over(slice_window)}
    )
    # Interior rows stay partitioned by slice; the first and last rows of a key's slices share one partition.
    interior_slice = when((col("_place") > 1) & col("next").isNotNull(), col("_slice"))
    boundary_window = Window.partitionBy(*keys, interior_slice).orderBy(
        "_slice", "_place"
    )
    return sliced.withColumn(
        "next", coalesce("next", next_row.over(boundary_window))
    ).drop("_slice", "_place")


def with_row_number(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_expr: Column,
) -> DataFrame:
    """Add a consecutive 1-based row number per key. Keys and ``slice_expr`` must not be null."""
    sliced = df.withColumn("_slice", slice_expr)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"))
        .select(
            *keys,
            "_slice",
            (F.sum("_rows").over(running_window) - col("_rows")).alias("_offset"),
        )
    )
    slice_row_number = row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    return (
        sliced.withColumn("_in_slice", slice_row_number)
        .join(offsets, [*keys, "_slice"])
        .select(*df.columns, (col("_offset") + col("_in_slice")).alias(name))
    )


def forward_asof_join(
    left: DataFrame,
    right: DataFrame,
    name: str,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
) -> DataFrame:
    """Forward as-of join: match each left row to the key's first strictly later right row within ``tolerance``.

    ``time_col`` is an integer time column in both DataFrames. The new column is a struct of the
    right row's time and its other non-key columns, which also break ties; it is null without a match.
    Slices are ``tolerance`` wide, so a match is in the left row's slice or is the first in the next one.
    The two sides are unioned and sorted, so row pairs are never generated.
    """
    ts = col(time_col)
    slice_start = ts - pmod(ts, lit(tolerance))
    value_cols = [column for column in right.columns if column not in (*keys, time_col)]
    candidates = right.select(
        *keys,
        time_col,
        struct(time_col, *value_cols).alias("_offer"),
        explode(array(slice_start, slice_start - tolerance)).alias("_slice"),
    )
    # In descending time order, left rows sort before candidates with the same time, excluding exact matches.
    descending_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(ts.desc(), col("_offer").desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    nearest = col("_nearest")
    return (
        left.withColumn("_slice", slice_start)
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn(
            "_nearest", last("_offer", ignorenulls=True).over(descending_window)
        )
        .filter(col("_offer").isNull())
        .select(
            *left.columns,
            when(nearest[time_col] - ts <= tolerance, nearest).alias(name),
        )
    )
