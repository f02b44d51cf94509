"""SparkSession creation and concurrent job submission."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings don't affect results: every job can also run in a caller-provided session.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A warehouse build generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Master, memory and partitions come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName("dialmart")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, names: Collection[str], func: Callable[[str], T]
) -> dict[str, T]:
    """Run ``func`` for each name concurrently so small Spark jobs don't leave the cluster idle."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(names)) as pool:
        futures = {name: pool.submit(wrap_target(func), name) for name in names}
    return {name: future.result() for name, future in futures.items()}
