"""Shared storage utilities: scratch space accessible to all executors, and small control files."""

import tempfile
import uuid
from contextlib import closing
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from viewlake.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this setting, shuffle files stay on executor disks until garbage collection triggers their cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="viewlake-")


def scratch_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder. Only local sessions fall back to a temporary folder."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_scratch_root()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path in the shared scratch space."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class WorkFolder:
    """A uniquely named working folder. Only these folders are ever deleted, and only by the run that created them."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self._spark = spark
        self._folder = f"{parent}/{purpose}-{uuid.uuid4().hex}"

    @property
    def folder(self) -> str:
        return self._folder

    def discard(self) -> None:
        filesystem, path = _resolve_hadoop_path(self._spark, self._folder)
        filesystem.delete(path, True)


class Snapshot(WorkFolder):
    """A DataFrame materialized as Parquet in a new folder.

    Reading ``rows`` never recomputes the DataFrame and tolerates executor loss. As a context
    manager, it returns ``rows`` on entry and deletes the folder on exit.
    """

    def __init__(self, frame: DataFrame, parent: str | None = None):
        super().__init__(
            frame.sparkSession, parent or scratch_root(frame.sparkSession), "snapshot"
        )
        with session_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            frame.write.parquet(self._folder, mode="errorifexists")
        self.rows = self._spark.read.schema(frame.schema).parquet(self._folder)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.discard()


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to the shared scratch space."""
    return Snapshot(frame).rows


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own folder."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.isFile(path)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(path))


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def modified_millis(spark: SparkSession, location: str) -> int:
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getFileStatus(path).getModificationTime()


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = _resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        filesystem.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        return None
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    filesystem, path = _resolve_hadoop_path(spark, location)
    with closing(filesystem.create(path)) as stream:
        stream.write(text.encode())


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
