"""Message transports: a Kafka topic, or a directory of Parquet files with the same records.

Both are read as ``MESSAGE_SCHEMA`` streams and publish rows of ``message_id`` and ``payload``.
Without a rate limit, a micro-batch reads the entire backlog, which may be too large after an outage.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.schemas import MESSAGE_SCHEMA
from txguard.sources import files
from txguard.sources.tables import read_table

# Wait for all in-sync replicas, retry up to five times, and batch for up to 100 ms.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5", "kafka.linger.ms": "100"}

# A message ID is the partition followed by this many offset bits, so it is stable across replays.
OFFSET_BITS = 48

# The file source cannot split a file across batches, so cap files at a fraction of the batch limit.
_MAX_FILES_PER_BATCH = 8


class Topic(Protocol):
    """A message transport. ``batch_label`` is an idempotency key for transports that support one."""

    def stream(self, spark: SparkSession) -> DataFrame: ...

    def publish(self, messages: DataFrame, batch_label: str) -> None: ...


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath and passes it ``options``."""

    bootstrap_servers: str
    name: str = "transactions"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_messages: int | None = None

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options.

        A new query starts at the latest offsets; a restarted query resumes from its checkpoint.
        """
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.max_messages)}
            if self.max_messages
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            **rate_limit,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return kafka_records_to_messages(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def publish(self, messages: DataFrame, batch_label: str) -> None:
        """Publish unkeyed records at least once. An unacknowledged message fails the job."""
        records = messages.select(F.col("payload").alias("value"))
        records.write.format("kafka").options(**self.write_options()).save()


@dataclass(frozen=True)
class FileTopic:
    """A file-backed, single-partition topic that uses the unique message IDs as offsets.

    Streams read the oldest files first, up to ``max_messages`` or ``max_bytes`` per batch. Files
    cannot be split, so configure publishers with the same ``max_messages`` to keep their files
    small enough. A file larger than ``max_bytes`` is read in a batch of its own.
    """

    path: str
    max_messages: int | None = None
    max_bytes: int | None = None

    def __post_init__(self) -> None:
        limits = [
            limit for limit in (self.max_messages, self.max_bytes) if limit is not None
        ]
        if len(limits) > 1 or min(limits, default=1) < 1:
            raise ValueError("give at most one batch limit, of at least 1")

    def create(self, spark: SparkSession) -> None:
        """Create the directory so that it can be read before anything is published."""
        files.make_dir(spark, self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.max_messages:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch(spark))
        if self.max_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes)
        # By default, Spark permanently skips files over a week older than the newest one it read.
        return reader.option("maxFileAge", "36500d").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, MESSAGE_SCHEMA)

    def publish(self, messages: DataFrame, batch_label: str) -> None:
        """Write a batch idempotently: republishing the same label overwrites its files.

        Existing partition, offset and arrival time columns are preserved.
        """
        defaults = {
            "topic_partition": F.lit(0).cast("bigint"),
            "topic_offset": F.col("message_id"),
            "received_at": F.current_timestamp(),
        }
        records = messages.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in messages.columns
            }
        )
        writer = records.select(*MESSAGE_SCHEMA.names).write.option(
            "maxRecordsPerFile", self._file_size()
        )
        writer.parquet(f"{self.path}/batch={batch_label}", mode="overwrite")

    def _file_size(self) -> int:
        """Return the maximum number of messages per published file, or 0 for no limit."""
        return (
            max(self.max_messages // _MAX_FILES_PER_BATCH, 1)
            if self.max_messages
            else 0
        )

    def _files_per_batch(self, spark: SparkSession) -> int:
        """Compute ``maxFilesPerTrigger``, accounting for the largest existing file.

        Only Parquet footers are read to get the row counts.
        """
        messages = (
            spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
        (max_file_rows,) = (
            messages.groupBy("_metadata.file_path").count().agg(F.max("count")).first()
        )
        if (max_file_rows or 0) > self.max_messages:
            raise ValueError(
                f"{self.path} has a file of {max_file_rows} messages, over the batch limit"
            )
        return self.max_messages // max(max_file_rows or 0, self._file_size())


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to ``MESSAGE_SCHEMA``."""
    partition = F.col("partition").cast("bigint")
    return records.select(
        (F.shiftleft(partition, OFFSET_BITS) + F.col("offset")).alias("message_id"),
        partition.alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").alias("payload"),
    )
