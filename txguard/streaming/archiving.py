"""Archive raw messages unmodified, beyond the topic's retention period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampType

from txguard.functions.instants import utc_date
from txguard.schemas import MESSAGE_SCHEMA, build_schema
from txguard.sources.sink_tables import FileSinkTable
from txguard.sources.tables import read_table
from txguard.streaming.job import FileSinkJob

ARCHIVED_MESSAGE_SCHEMA = StructType(
    [
        *MESSAGE_SCHEMA,
        *build_schema(archived_at=TimestampType(), received_date=DateType()),
    ]
)


class MessageArchiver(FileSinkJob):
    """Appends a message stream to ``archive`` exactly once, partitioned by UTC arrival date.

    Nothing is decoded or shuffled. With a rate limit on the source, a backlog of any size is
    processed in separately committed batches, so a restart reprocesses at most one batch. The
    archive can itself be read as a file-backed topic.
    """

    def __init__(self, spark: SparkSession, folder: str, archive: str) -> None:
        super().__init__(spark, folder)
        self.output = FileSinkTable(
            spark, archive, ARCHIVED_MESSAGE_SCHEMA, ["received_date"]
        )
        self.output.claim(self.name)

    def plan(self, *streams: DataFrame) -> DataFrame:
        metadata_columns = {
            "archived_at": F.current_timestamp(),
            "received_date": utc_date("received_at"),
        }
        return super().plan(*streams).withColumns(metadata_columns)

    def inventory(self) -> DataFrame:
        """List the archived messages with their payload hashes and 1-based batch numbers."""
        archived = self.output.read()
        batch_window = Window.partitionBy(F.lit(0)).orderBy("archived_at")
        batches = archived.select("archived_at").distinct()
        batch_numbers = batches.withColumn(
            "batch_no", F.row_number().over(batch_window).cast("bigint")
        )
        # Safe to broadcast: one row per batch is smaller than the file list in the scan's plan.
        return archived.join(F.broadcast(batch_numbers), "archived_at").select(
            *MESSAGE_SCHEMA.names[:-1],
            "received_date",
            F.sha2("payload", 256).alias("payload_sha256"),
            "batch_no",
        )


def read_archive_between(
    spark: SparkSession, archive: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the messages received in an inclusive date range, pruning all other partitions."""
    in_range = F.col("received_date").between(start_date, end_date)
    return (
        read_table(spark, archive, ARCHIVED_MESSAGE_SCHEMA)
        .filter(in_range)
        .select(*MESSAGE_SCHEMA.names)
    )
