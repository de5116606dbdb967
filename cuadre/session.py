"""Spark session setup, with helpers for running actions concurrently and caching expressions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache, wraps
from typing import Any

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on any of these; they only affect performance and housekeeping.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STREAMING = "org.apache.spark.sql.execution.streaming"
_FS_CHECKPOINT_FILE_MANAGER = (
    f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
)

CLUSTER_SETTINGS = {
    # Streaming state retains every ID seen, which exceeds the heap at production volumes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    # Observed metrics arrive as listener events, which must not be dropped when thousands of tasks fill the queue.
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
}

# In local mode files are cheap to open, and the default checkpoint manager spawns a process for every rename.
LOCAL_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.buffer.pageSize": "2m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.streaming.checkpointFileManagerClass": _FS_CHECKPOINT_FILE_MANAGER,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    If ``master`` is omitted, the ``spark-submit`` master is used and the cluster settings apply.
    """
    mode_settings = (
        LOCAL_SETTINGS if master and master.startswith("local") else CLUSTER_SETTINGS
    )
    builder = SparkSession.builder.appName("cuadre").config(
        map=RECOMMENDED_SETTINGS | mode_settings | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before any exception is raised, so no writes are still in flight when the caller retries.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def built_once(build: Callable) -> Callable:
    """Memoize the expressions returned by ``build`` per Spark context.

    Building a large expression takes thousands of JVM calls.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
