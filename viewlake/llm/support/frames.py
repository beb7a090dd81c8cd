"""DataFrame helpers for adding result columns to input rows and computing distributed prefix sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from viewlake.operators.joins import skew_aware_join
from viewlake.storage import materialize


def nest_input_columns(
    df: DataFrame, *working_cols: Column | str, without: str | None = None
) -> DataFrame:
    """Select ``working_cols`` and nest the input columns in a ``row`` struct to avoid name collisions.

    The text column named by ``without`` is set to an empty string in the struct to avoid shuffling it twice.
    """
    row = struct("*").withField(without, lit("")) if without else struct("*")
    return df.select(row.alias("row"), *working_cols)


def restore_input_columns(df: DataFrame, **results: Column | str) -> DataFrame:
    """Unnest the input columns from ``row`` and append ``results``, replacing any columns of the same name."""
    input_cols = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    result_cols = [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in results.items()
    ]
    return df.select(
        *[col("row").getField(name).alias(name) for name in input_cols], *result_cols
    )


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **exprs: Column
) -> DataFrame:
    """Add a column for each of ``exprs`` with its sum over all preceding rows in ``order_by`` order.

    Sums are computed within range partitions, so only the per-partition totals pass through a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )

    def prefix_sum(expr: Column | str, window) -> Column:
        return coalesce(
            F.sum(expr).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    totals = partitioned.groupBy("_range").agg(
        *[F.sum(expr).alias(name) for name, expr in exprs.items()]
    )
    offsets = totals.select(
        "_range",
        *[
            prefix_sum(name, Window.orderBy("_range")).alias(f"_{name}")
            for name in exprs
        ],
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    local_sums = partitioned.withColumns(
        {name: prefix_sum(expr, partition_window) for name, expr in exprs.items()}
    )
    global_sums = [(col(f"_{name}") + col(name)).alias(name) for name in exprs]
    return skew_aware_join(local_sums, offsets, ["_range"]).select(
        *df.columns, *global_sums
    )
