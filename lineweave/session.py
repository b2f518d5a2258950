"""Spark sessions and the settings that the jobs rely on."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even if that introduces an extra shuffle.
SQL_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Streams accept arbitrarily late data, so their state must be able to grow beyond the heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share most of their stages, so size the codegen cache to hold them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("lineweave").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(
    spark: SparkSession, defaults: dict[str, str] = SQL_DEFAULTS
) -> SparkSession:
    """Apply default settings without overriding any that the user has set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override settings for actions run inside the context, and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
