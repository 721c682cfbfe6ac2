"""Scratch space on shared storage that all executors can access and that survives their loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from txguard.session import is_local
from txguard.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_TEMP_TABLES: ContextVar[list[str] | None] = ContextVar(
    "temporary_tables", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txguard-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/txguard/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created in this context without ``keep``."""
    temp_paths: list[str] = []
    token = _TEMP_TABLES.set(temp_paths)
    try:
        yield
    finally:
        _TEMP_TABLES.reset(token)
        for path in temp_paths:
            files.remove_staging_dir(spark, path)


def materialize(rows: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read the result back.

    This truncates the lineage like ``checkpoint()``, but the result supports column pruning and
    gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    if not keep and (temp_paths := _TEMP_TABLES.get()) is not None:
        temp_paths.append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
