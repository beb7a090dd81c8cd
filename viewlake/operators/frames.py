"""DataFrames built in the JVM. Unlike ``createDataFrame`` on a list, they start no Python workers on executors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given column names and types."""
    return spark.range(0).select(
        [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )
