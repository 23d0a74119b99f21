"""SparkSession builders for the CLI and streaming jobs, and concurrent execution of Spark actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# These settings keep streaming state off the JVM heap and do not affect results.
_STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str) -> SparkSession:
    """Return a session for the jobs. Master, resources and config overrides are set externally."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def build_streaming_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session configured for stateful streaming, leaving the original as is.

    The state store defaults to RocksDB unless the caller configured another. Every partition
    commits its state store in every micro-batch, so in local mode the number of shuffle partitions
    is capped at the number of cores.
    """
    settings = _STREAMING_DEFAULTS | spark.conf.getAll
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), cores)
        )
    session = spark.newSession()
    for key, value in settings.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets the stages of one action use the cores that another leaves idle. All actions have
    finished by the time this function returns or raises.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
    return [future.result() for future in futures]
