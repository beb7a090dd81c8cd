"""Streaming sources. Each starts from the earliest available record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    shiftleft,
    substring_index,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from viewlake import storage
from viewlake.operators.frames import empty_frame
from viewlake.tables.catalog import Table

# Kafka offsets are per partition, so the partition ID goes in the low bits to make sequence numbers unique.
_PARTITION_BITS = 16


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    batch_bytes: int = 0,
) -> DataFrame:
    """Stream the files in a folder, oldest first. ``batch_bytes`` limits the input size of a micro-batch."""
    if storage.is_file(spark, path):
        # The file source only accepts folders and globs, so convert a single file path to a glob.
        folder, _, name = path.rpartition("/")
        path = f"{folder or '.'}/{{{name}}}"
    return _file_reader(spark, batch_bytes).load(path, file_format, schema)


def stream_table(table: Table, batch_bytes: int = 0) -> DataFrame:
    """Stream the files of a catalog table, oldest first."""
    location = table.location()
    if storage.is_file(table.spark, location):
        return stream_files(
            table.spark, location, table.read().schema, table.file_format(), batch_bytes
        )
    return _file_reader(table.spark, batch_bytes).table(table.qualified_name)


def committed_files(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return the ``file_name`` of every source file in the committed batches of a file stream's checkpoint."""
    if not storage.exists(spark, f"{checkpoint}/commits/[0-9]*"):
        return empty_frame(spark, StructType().add("file_name", "string"))
    last_batch_id = max(
        int(path.rpartition("/")[2])
        for path in storage.matches(spark, f"{checkpoint}/commits/[0-9]*")
    )
    source_log_df = spark.read.schema("path string, batchId long").json(
        f"{checkpoint}/sources/0"
    )
    return source_log_df.filter(col("batchId") <= last_batch_id).select(
        substring_index("path", "/", -1).alias("file_name")
    )


def stream_kafka_log(
    spark: SparkSession, bootstrap_servers: str, topic: str, batch_records: int = 0
) -> DataFrame:
    """Stream a Kafka topic as log records. Requires Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if batch_records:
        options["maxOffsetsPerTrigger"] = str(batch_records)
    return kafka_to_log(spark.readStream.format("kafka").options(**options).load())


def kafka_to_log(messages: DataFrame) -> DataFrame:
    """Map Kafka source rows to the log record schema."""
    return messages.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias(
            "sequence_number"
        ),
        concat_ws("-", "topic", "partition").alias("shard_id"),
        coalesce(col("key").cast("string"), lit("")).alias("partition_key"),
        col("timestamp").alias("arrival_ts"),
        coalesce(col("value").cast("string"), lit("")).alias("data"),
    )


def _file_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if batch_bytes
        else spark.readStream
    )
