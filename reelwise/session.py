"""Spark session configuration and helpers for sharing a session between threads."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results. Master, memory and spark.checkpoint.dir are
# deployment-specific, so they are not set here.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Maps (session, setting) to (reference count, original value).
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_overrides_lock = threading.Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization even if it adds a shuffle, unless already configured.

    Plays are joined by item and then grouped by user and item. By default, Spark avoids the second
    shuffle and sends all plays of the most popular item to a single task.
    """
    setting = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, "true")


@contextmanager
def holding_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a setting, restoring it when the last concurrent caller exits."""
    key = spark, setting
    with _overrides_lock:
        ref_count, original_value = _active_overrides.get(key) or (
            0,
            spark.conf.get(setting),
        )
        spark.conf.set(setting, value)
        _active_overrides[key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _active_overrides.pop(key)
            if ref_count > 1:
                _active_overrides[key] = ref_count - 1, original_value
            else:
                spark.conf.set(setting, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each action finishes instead of waiting for garbage collection."""
    return holding_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
