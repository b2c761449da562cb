"""SparkSession setup for the CLI, and temporary config overrides for an existing session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "landfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Configure resources through `settings` or `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Raw text is small in Parquet but costly to parse, so even small files are worth splitting.
        "spark.sql.files.openCostInBytes": "512k",
        # Likewise, monthly series are small but go through many window functions.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Avoid the pre-write sort when a task writes to only a few partitions.
        "spark.sql.maxConcurrentOutputFileWriters": "4",
        # Avoid recompilation when a long session exceeds the default of 100 generated classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording each expression's Python call site takes longer than planning the query.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which the user tunes to the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the settings that are not already set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings within the context and restore the previous values on exit."""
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
