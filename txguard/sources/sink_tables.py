"""Parquet tables that a single stream appends to through Spark's file sink."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from txguard.sources import files
from txguard.sources.tables import read_or_empty


@dataclass(frozen=True)
class FileSinkTable:
    """A table whose readers list files from the sink's commit log instead of the directories.

    Each batch therefore becomes visible atomically across partitions, and files from failed
    attempts are never read. A batch that is replayed after its commit is skipped. The log tracks
    the batch IDs of a single checkpoint, so a stream with a new checkpoint needs a new table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Sequence[str] = ()

    def claim(self, job_id: str) -> None:
        """Register the sole writer. Reject others, as Spark silently skips their early batches."""
        if (
            files.pinned(self.spark, f"{self.path}/_writer.txt", lambda: job_id)
            != job_id
        ):
            raise ValueError(
                f"{self.path} is written from another checkpoint; use a new folder"
            )

    def has_batch(self, batch_id: int) -> bool:
        log_path = f"{self.path}/_spark_metadata/{batch_id}"
        return files.exists(self.spark, log_path) or files.exists(
            self.spark, f"{log_path}.compact"
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.select(*self.schema.names).writeStream.format("parquet")
        return writer.partitionBy(*self.partitions).option("path", self.path)

    def read(self) -> DataFrame:
        """Return a snapshot of the batches committed so far. Later commits are not included."""
        return read_or_empty(self.spark, self.path, self.schema)

    def stream(self) -> DataFrame:
        """Stream each committed row exactly once. The writer must already have started."""
        return self.spark.readStream.schema(self.schema).parquet(self.path)
