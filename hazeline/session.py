"""Spark session helpers and shared storage for intermediate results."""

import os
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# These settings do not affect results; they reduce the cost of planning and long-running jobs.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single sync overflows the default codegen cache, which would force recompilation every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Reference counts of the running jobs using a value set by ``setting``, per session and config key.
_HOLDERS, _HOLDERS_LOCK = Counter(), Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("hazeline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only local mode, where all tasks
    share one disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazeline-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def generate_unique_name() -> str:
    """Generate a file or directory name that is unique across runs and machines."""
    return uuid.uuid4().hex


def generate_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/hazeline-{purpose}-{generate_unique_name()}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and truncate its lineage with a checkpoint that survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This is sufficient in local mode or with a shared mount. Other clusters need the package
    installed on the executors or passed with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    import_root = str(Path(__file__).resolve().parents[1])
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it.

    With concurrent jobs, the last to finish unsets it, because a plan built with the value also
    needs it at execution time.
    """
    key = spark._jsparkSession.hashCode(), name
    with _HOLDERS_LOCK:
        if acquired := key in _HOLDERS or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
            _HOLDERS[key] += 1
    try:
        yield
    finally:
        if acquired:
            with _HOLDERS_LOCK:
                _HOLDERS[key] -= 1
                if not _HOLDERS[key]:
                    del _HOLDERS[key]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and wait for all results."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
