"""Spark session creation and temporary configuration overrides."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # The library uses UTC in any session time zone. This aligns ad-hoc SQL and displayed times.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parsing lines costs far more than opening a file, so even small splits justify a task.
    "spark.sql.files.openCostInBytes": "256k",
    # Keep streaming state on disk, so an hour of IDs does not have to fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings.

    If `master` is omitted, the master set by spark-submit is used.
    """
    add_package_to_worker_path()
    builder = SparkSession.builder.appName("pulselake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def add_package_to_worker_path() -> None:
    """Add the package's parent directory to `PYTHONPATH` so local Python workers can import it.

    Applies to the active session and future ones. Remote workers get the package via `--py-files`.
    """
    root = str(Path(__file__).resolve().parents[1])
    active_session = SparkSession.getActiveSession()
    for env in [
        os.environ,
        *([active_session.sparkContext.environment] if active_session else []),
    ]:
        paths = [path for path in env.get("PYTHONPATH", "").split(os.pathsep) if path]
        if root not in paths:
            env["PYTHONPATH"] = os.pathsep.join([*paths, root])


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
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
