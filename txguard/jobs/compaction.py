"""Online compaction of a ledger's small batch folders into fewer, larger files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.instants import timestamp_literal
from txguard.sources import files
from txguard.sources.ledgers import ParquetLedgers

ROWS_PER_FILE = 4_000_000
# Add partitions to use idle cores only while each file still gets this many rows.
_MIN_ROWS_PER_FILE = 250_000


def compact(
    ledgers: ParquetLedgers,
    ledger: str,
    cutoff: datetime,
    rows_per_file: int = ROWS_PER_FILE,
) -> list[str]:
    """Compact the committed batches written entirely before ``cutoff`` and return their names.

    Readers see either the original batches or their replacement, and a compacted batch stays
    hidden if it is rewritten. An interrupted run has no effect and can be retried.
    """
    eligible_parts_df = (
        ledgers.finished_parts(ledger)
        .groupBy("part")
        .agg(F.count("*").alias("rows"), F.max("created_at").alias("last"))
        .filter(F.col("last") < timestamp_literal(cutoff))
    )
    row_counts = dict(eligible_parts_df.select("part", "rows").collect())
    if row_counts:
        compacted_df = repartition_for_compaction(
            ledgers.read_parts(ledger, row_counts),
            sum(row_counts.values()),
            rows_per_file,
        )
        ledgers.fold(ledger, sorted(row_counts), compacted_df)
    return sorted(row_counts)


def repartition_for_compaction(
    df: DataFrame, row_count: int, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Range-partition and sort ledger rows by ``created_at`` so that filters on it can skip files."""
    min_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_FILE
    )
    partitioned_df = df.repartitionByRange(
        max(row_count // rows_per_file + 1, min_partitions), "created_at", "id"
    )
    return partitioned_df.sortWithinPartitions("created_at", "id")


def list_superseded_folders(ledgers: ParquetLedgers, ledger: str) -> list[str]:
    """List the folders replaced by a compaction or retention run, which new readers ignore.

    They are not deleted here because only their owner knows when existing readers, including any
    stream that forwards the ledger, have finished with them.
    """
    parts = (
        part for compaction in ledgers.folds(ledger) for part in compaction.batches
    )
    paths = (ledgers.part_path(ledger, part) for part in parts)
    return [path for path in paths if files.exists(ledgers.spark, path)]
