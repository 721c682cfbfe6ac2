"""Spark session helpers. The library works on any session; ``build_session`` is a convenience."""

import contextvars
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Keeps streaming state off-heap, within a single memory limit per executor.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **ROCKSDB_STATE_CONF,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Lets lookups by user benefit from bucket pruning instead of scanning every bucket's files.
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # A micro-batch uses more generated classes than the default 100, and would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream runs in a cloned session. This lets them share code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python stack frame for every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
# This minimum adds little overhead and leaves headroom for a restart on more cores.
_MIN_PARTITIONS = 8


def build_session(
    app_name: str = "txguard", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings, overridden by ``conf``."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Return a copy of ``spark`` with ``overrides`` applied, leaving the original unchanged."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in spark.conf.getAll.items() - defaults.items():
        # The config may include application-level settings, which cannot be set per session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> dict[str, object]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs in local mode, in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_state_partition_conf(spark: SparkSession) -> dict[str, int]:
    """Return the config for one state partition per core, if a local session has no count set.

    State is never coalesced, so Spark's default would make every batch commit 200 state stores.
    """
    use_core_count = (
        is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    )
    return (
        {_SHUFFLE_PARTITIONS_KEY: spark.sparkContext.defaultParallelism}
        if use_core_count
        else {}
    )


def get_shuffle_partition_conf(
    spark: SparkSession, target_partitions: int
) -> dict[str, object]:
    """Return the config for ``target_partitions``, rounded up to a multiple of the core count.

    This substitutes for AQE partition coalescing, which stateful streams lack. An explicitly
    configured count therefore acts as an upper bound, and is used as is if coalescing is disabled.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = cores * -(-max(target_partitions, _MIN_PARTITIONS) // cores)
    if configured := spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None):
        coalesce_enabled = spark.conf.get(_COALESCE_PARTITIONS_KEY).lower() == "true"
        partitions = (
            min(partitions, int(configured)) if coalesce_enabled else configured
        )
    return {_SHUFFLE_PARTITIONS_KEY: partitions}


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a large shuffle."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_together(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
