"""Load and register raw tables stored in a data folder as ``<name>.parquet``, either a file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from viewlake.events.model import RAW_SCHEMAS
from viewlake.lake import Lake
from viewlake.sources.streams import stream_files
from viewlake.storage import exists
from viewlake.tables.catalog import Table


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a stream, starting from its earliest file."""
    return stream_files(spark, dataset_path(data_dir, name), RAW_SCHEMAS[name])


def register(lake: Lake, data_dir: str, *names: str) -> None:
    """Register raw tables as external tables in the lake's database. Registration is idempotent."""
    for name in names:
        Table(lake.spark, lake.database, name, dataset_path(data_dir, name)).create(
            RAW_SCHEMAS[name]
        )


def register_all(lake: Lake, data_dir: str) -> None:
    """Register all raw tables found in ``data_dir``."""
    register(
        lake,
        data_dir,
        *[
            name
            for name in RAW_SCHEMAS
            if exists(lake.spark, dataset_path(data_dir, name))
        ],
    )


def scratch_lake(spark: SparkSession, data_dir: str, *names: str) -> Lake:
    """Create a lake in the shared scratch space and register the given raw tables from ``data_dir``."""
    lake = Lake.scratch(spark)
    register(lake, data_dir, *names)
    return lake
