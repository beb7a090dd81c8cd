"""Column profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, length, lit, posexplode, when

from viewlake.operators.ranking import most_frequent
from viewlake.tables.catalog import quote_name


def profile_columns(
    events: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute each column's completeness, exact cardinality, min/max length and most frequent value.

    All metrics are derived from value counts built in a single scan of ``columns`` (all columns by default).
    """
    columns = columns or events.columns
    value, row_count = col("value"), col("count")
    values = array(*[col(quote_name(name)).cast("string") for name in columns])
    value_counts = (
        events.select(posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    # Add a zero count per column so every column is reported even when the table is empty.
    zero_counts = events.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    return (
        value_counts.union(zero_counts)
        .groupBy(get(lit(list(columns)), "place").alias("column_name"))
        .agg(
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_values"),
            F.sum(when(value == "", row_count).otherwise(0)).alias("empty_values"),
            count(value).alias("distinct_values"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent(value, row_count).alias("top_value"),
            F.max(when(value.isNotNull(), row_count)).alias("top_count"),
        )
    )
