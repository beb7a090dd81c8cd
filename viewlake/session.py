"""Spark session setup."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, so skip whole-stage codegen for wide projections.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, microsecond timestamps carry statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The embedded metastore cannot filter on numeric partition columns, such as the ingest hour.
    "spark.sql.hive.metastorePartitionPruningFallbackOnException": "true",
    # Capturing the Python call site costs several JVM calls per column expression, in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "viewlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    persistent_catalog: bool = False,
) -> SparkSession:
    """Return a session with the recommended settings. Job results do not depend on these settings.

    With ``persistent_catalog``, tables are registered in the Hive metastore and persist across processes.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if persistent_catalog:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block. Concurrent jobs should not share a session."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
