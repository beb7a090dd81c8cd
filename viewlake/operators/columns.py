"""Helpers for deriving columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter on it. Wrapping it in a
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(value)))


def key_hash(*keys: Column | str) -> Column:
    """Return a hash to prepend to keys that Spark sorts only to group equal values.

    Sorting is fastest when the eight-byte prefix of the first key distinguishes rows. Dates have low
    cardinality and string IDs share a common prefix, so neither works well as the first key.
    """
    return F.hash(*keys).alias("key_hash")


def column_or_null(df: DataFrame, name: str, data_type: str = "string") -> Column:
    """Return the named column, or a typed null if it is missing from the DataFrame."""
    return col(name) if name in df.columns else lit(None).cast(data_type)


def outer_join_totals(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Combine two sets of totals as in a null-safe full outer join on ``keys``, filling missing totals with 0."""
    combined = left.unionByName(right, allowMissingColumns=True)
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in combined.drop(*keys).columns
    ]
    return combined.groupBy(*keys).agg(*totals)
