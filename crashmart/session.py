"""Helpers for Spark sessions, library configuration and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SMALL_TABLE_BYTES = "spark.crashmart.smallTableBytes"
ROWS_PER_TASK = "spark.crashmart.rowsPerTask"

_MAX_CONCURRENT_ACTIONS = 8

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A star schema load generates more classes than the default codegen cache holds, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs add no JARs, and per-session class loaders make every stream compile its own copy of a plan.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with tuned defaults. Job results do not depend on these defaults."""
    builder = SparkSession.builder.appName("crashmart").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_small_table_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(SMALL_TABLE_BYTES, str(64 * 2**20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a sort, join key or database key range is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "200000"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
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


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with runtime setting overrides, for lazy plans that need them at execution time."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - new_session.conf.getAll.items():
        # A builder can leave application-level settings in a running session, where they have no effect.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
