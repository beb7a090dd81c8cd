"""Top-k lists and exact quantiles per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in the column ``name``.

    Spark plans this as a window group limit, so each task shuffles only its local top rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= k)


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value; ties go to the smallest."""
    return F.min(when(value.isNotNull(), struct(-count, value.alias("value"))))["value"]


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute nearest-rank percentiles from a histogram with one row per key and value.

    Only distinct values are sorted, and null values are ignored. ``extra_aggs`` are additional
    aggregates to compute per group in the same pass.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col(count_col)))
    cumulative = histogram.withColumns(
        {
            "_through": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "_all": non_null_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    percentile_aggs = [
        F.min(
            when(col("_through") * 100 >= col("_all") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*extra_aggs, *percentile_aggs)
