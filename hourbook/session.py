"""SparkSession defaults and helpers. Jobs can also run in any caller-provided session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting when every build-side partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A monthly close, graph step or stream reuses more generated classes than the default of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs a dozen JVM calls per Column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying `settings` on top of `DEFAULT_SPARK_CONF`."""
    builder = SparkSession.builder.appName("hourbook")
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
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
