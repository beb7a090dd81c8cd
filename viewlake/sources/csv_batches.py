"""Readers for CSV batches with a header line and one record per line.

Lines are read as text, and only those with the expected field count reach the CSV parser. An oversized
or malformed line therefore cannot fail a job, be silently dropped or affect another line.
"""

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    desc,
    from_csv,
    get,
    inline,
    lit,
    md5,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from viewlake.events.model import CSV_EVENT_SCHEMA
from viewlake.functions.text import DECIMAL_PATTERN, try_cast_text, parse_integer
from viewlake.lake import Lake
from viewlake.operators.columns import with_column_once
from viewlake.session import session_settings
from viewlake.storage import materialize
from viewlake.tables.layout import as_is
from viewlake.tables.writer import write_table

REJECTED_LINES = "rejected_csv_lines"

_DIALECT = {"quote": '"', "escape": '"'}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_TYPES_BY_WIDTH = ("int", "bigint", "double", "string")
# With Spark's default split size of 128 MB, a task reads about 2,000 files of this size.
_SMALL_FILE_BYTES = 64 * 1024


def load_csv_events(
    lake: Lake, folder: str, schema: StructType = CSV_EVENT_SCHEMA
) -> DataFrame:
    """Read CSV batches into typed rows, and quarantine lines with malformed quoting or the wrong field count.

    Empty fields and numbers that do not fit their type become null. Reloading a folder overwrites
    its quarantined lines.
    """
    lines_df = _read_lines(
        lake.spark, folder, needs_path=~_has_field_count(len(schema))
    )
    lines_df = lines_df.filter(~col("is_header") & (col("line_text") != ""))
    rejected_df = (
        lines_df.filter(col("file_path").isNotNull())
        .drop("is_header")
        .withColumn("load_id", md5(lit(folder)))
    )
    write_table(rejected_df, lake.quality(REJECTED_LINES), ["load_id"], layout=as_is)
    columns = [
        try_cast_text(col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return _parse(lines_df, schema.names).select("record.*").select(columns)


def infer_column_types(spark: SparkSession, folder: str, width: int = 0) -> DataFrame:
    """Infer the narrowest type (int, bigint, double or string) that fits all values in each column.

    Column names come from the most frequent header. Only records with ``width`` fields are considered;
    it defaults to that header's field count. Passing ``width`` avoids a second scan of the files.
    """
    lines_df = _read_lines(spark, folder, needs_path=lit(False)).filter(
        col("line_text") != ""
    )
    # Each distinct header is counted in its own group; all data rows share the empty-string grouping key.
    lines_df = lines_df.withColumn(
        "header", when(col("is_header"), col("line_text")).otherwise("")
    )
    width = width or len(_most_frequent_header(lines_df.groupBy("header").count()))
    if not width:
        raise ValueError(f"No CSV header under {folder}")
    fields = [f"field_{index}" for index in range(width)]
    max_type_indexes = [
        F.max(_narrowest_type_index(col("record")[field])).alias(f"{field}_widest")
        for field in fields
    ]
    non_null_counts = [
        F.count(col("record")[field]).alias(f"{field}_filled") for field in fields
    ]
    stats_df = materialize(
        _parse(lines_df, fields)
        .groupBy("header")
        .agg(F.count("*").alias("count"), *max_type_indexes, *non_null_counts)
    )

    header = _most_frequent_header(stats_df) + [None] * width
    type_names = lit(list(_TYPES_BY_WIDTH))
    columns = [
        struct(
            lit(index + 1).alias("column_no"),
            lit(header[index]).cast("string").alias("column_name"),
            coalesce(get(type_names, F.max(f"{field}_widest")), lit("string")).alias(
                "data_type"
            ),
            coalesce(F.sum(f"{field}_filled"), lit(0)).alias("filled_values"),
        )
        for index, field in enumerate(fields)
    ]
    return (
        stats_df.filter(col("header") == "")
        .agg(array(*columns).alias("columns"))
        .select(inline("columns"))
    )


def _read_lines(spark: SparkSession, folder: str, needs_path: Column) -> DataFrame:
    """Return ``line_text`` and ``is_header`` for every line, and ``file_path`` where ``needs_path`` is true.

    Spark's text source has no line numbers, but a task reads lines in order, so the header is the
    first line of the split at offset 0. Only a hash identifying the split is sent to the Python UDF.
    The other columns are buffered in memory meanwhile, and the path is often larger than the line itself.
    """

    @arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = pa.array([0])
        for values in batches:
            shifted = pa.concat_arrays([previous, values])
            previous = shifted[-1:]
            yield pc.not_equal(values, shifted[:-1])

    lines_df = _read_text_files(spark, folder).select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    )
    lines_df = _coalesce_small_files(
        lines_df.withColumn("file_path", when(needs_path, col("file_path")))
    )
    is_split_start = differs_from_previous.asNondeterministic()("split")
    is_header = is_split_start & (col("file_block_start") == 0)
    return lines_df.select("file_path", "line_text", is_header.alias("is_header"))


def _read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively as text, capping file listing parallelism to avoid one task per subfolder."""
    parallelism = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    with session_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)},
    ):
        return spark.read.text(folder, recursiveFileLookup=True)


def _coalesce_small_files(lines_df: DataFrame) -> DataFrame:
    """Coalesce small files into partitions no larger than the split size, without a shuffle.

    Spark assumes a 4 MB open cost per file, so task startup overhead dominates when files are small.
    Larger files keep their default partitioning, since coalescing full splits would overload a few tasks.
    """
    spark = lines_df.sparkSession
    max_total_bytes = len(lines_df._jdf.inputFiles()) * _SMALL_FILE_BYTES
    num_partitions = max(
        math.ceil(max_total_bytes / spark._jconf.filesMaxPartitionBytes()),
        spark.sparkContext.defaultParallelism,
    )
    is_small = col("file_size") <= _SMALL_FILE_BYTES
    return lines_df.filter(~is_small).union(
        lines_df.filter(is_small).coalesce(num_partitions)
    )


def _most_frequent_header(counts: DataFrame) -> list[str | None]:
    top_row = (
        counts.filter(col("header") != "")
        .orderBy(desc("count"), "header")
        .select("header")
        .first()
    )
    names = (
        re.findall(rf"({_FIELD_PATTERN}|[^,]*),", f"{top_row.header},")
        if top_row
        else []
    )
    return [
        (name[1:-1].replace('""', '"') if re.fullmatch('".*"', name) else name) or None
        for name in names
    ]


def _has_field_count(count: int) -> Column:
    return col("line_text").rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}+\z"
    )


def _parse(lines_df: DataFrame, field_names: list[str]) -> DataFrame:
    """Parse lines with the expected field count into a ``record`` of strings. Headers are kept with a null record."""
    schema = StructType(
        [StructField(name, StringType()) for name in field_names]
    ).toDDL()
    valid_df = lines_df.filter(col("is_header") | _has_field_count(len(field_names)))
    return with_column_once(
        valid_df,
        "record",
        when(~col("is_header"), from_csv("line_text", schema, _DIALECT)),
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the index in ``_TYPES_BY_WIDTH`` of the narrowest type that fits a value."""
    # An int has only sign bits above bit 30. A cast would also detect overflow, but throws for each such value.
    exceeds_int = ~shiftright(parse_integer(value), 31).isin(-1, 0)
    return coalesce(
        # Digits, signs and the decimal point sort before ":", so most non-numeric strings skip the regex.
        when(value >= ":", 3),
        exceeds_int.cast("int"),
        when(value.rlike(DECIMAL_PATTERN), 2).when(value.isNotNull(), 3),
    )
