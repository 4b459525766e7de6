"""Spark session setup for the CLI and tests, and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

Settings = Mapping[str, str | int | bool]

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "lanewise",
    master: str | None = None,
    settings: Settings | None = None,
) -> SparkSession:
    """Get or create a session. The jobs need no special settings and work with any session."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in get_unset_settings(
        spark, get_single_machine_settings(spark)
    ).items():
        spark.conf.set(key, value)
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine and therefore share its disk."""
    return spark.sparkContext.master.startswith("local")


def get_single_machine_settings(spark: SparkSession) -> Settings:
    """Return settings for about one shuffle partition per core in local mode.

    The result is empty on a cluster, where Spark's defaults are already suitable.
    """
    if not is_single_machine(spark):
        return {}
    return {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}


def get_unset_settings(spark: SparkSession, settings: Settings) -> Settings:
    """Return the subset of ``settings`` not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Apply the settings for the duration of the block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
