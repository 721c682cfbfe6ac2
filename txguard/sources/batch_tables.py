"""Parquet tables with idempotent, batch-by-batch updates.

Each batch writes to its own directory and reads only the output of earlier batches, so retrying
it after a crash gives the same result.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from txguard.schemas import build_schema
from txguard.sources import files
from txguard.sources.tables import (
    create_empty_df,
    build_in_filter,
    read_or_empty,
    read_table,
)

NUM_BUCKETS = 256

_CELL_COLUMN = "cell"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one partition per batch."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int | str) -> None:
        output_df = df.select(*self.schema.names)
        output_df.write.parquet(f"{self.path}/batch={batch_id}", mode="overwrite")

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: batches write only changed rows, and reads keep the latest per key.

    Copy-on-write would instead rewrite a whole day of data for every late row.
    ``partition`` optionally names a date column that is immutable for a given key. Batch
    directories are nested under the date partitions, so a read lists only the dates it needs.
    Files are sorted by *cell*, a clustering key that combines that date with one of
    ``NUM_BUCKETS`` hash buckets of the ``owner`` column, so that lookups of a few ``owner`` values
    can skip data using Parquet statistics.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition: str | None = None
    owner: str | None = None

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        partition_cols = [self.partition] if self.partition else []
        output_df = df.select(*self.schema.names, self.cell().alias(_CELL_COLUMN))
        sorted_df = output_df.withColumn("batch", F.lit(batch_id)).sortWithinPartitions(
            *partition_cols, "batch", _CELL_COLUMN
        )
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path, mode="overwrite", partitionBy=[*partition_cols, "batch"]
        )

    def cell(self) -> Column:
        """Return the cell expression, which needs only the ``partition`` and ``owner`` columns."""
        day = F.unix_date(self.partition) if self.partition else F.lit(0)
        bucket = (
            F.pmod(F.xxhash64(self.owner), F.lit(NUM_BUCKETS))
            if self.owner
            else F.lit(0)
        )
        return day.cast("bigint") * NUM_BUCKETS + bucket

    def cells_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct cells in ``df``: at most ``NUM_BUCKETS`` per date, at any size."""
        return [cell for (cell,) in df.select(self.cell()).distinct().collect()]

    def cells_from(self, start_cells: Collection[int]) -> set[int]:
        """Return the cells in each start cell's bucket, for all stored dates from its date on."""
        days = self._date_folders()
        first_day_by_bucket = {
            cell % NUM_BUCKETS: cell // NUM_BUCKETS
            for cell in sorted(start_cells, reverse=True)
        }
        return {
            day * NUM_BUCKETS + bucket
            for bucket, first_day in first_day_by_bucket.items()
            for day in days
            if day >= first_day
        }

    def versions(
        self, before: int | None = None, cells: Collection[int] | None = None
    ) -> DataFrame:
        """Read the stored row versions for ``newest``, optionally filtered by batch and cell."""
        storage_schema = StructType(
            [
                *self.schema,
                *build_schema(**{_CELL_COLUMN: LongType(), "batch": LongType()}),
            ]
        )
        if cells is None or not self.partition:
            df = read_or_empty(self.spark, self.path, storage_schema)
        else:
            df = self._of_days({cell // NUM_BUCKETS for cell in cells}, storage_schema)
        df = df if cells is None else df.filter(build_in_filter(_CELL_COLUMN, cells))
        return (df if before is None else df.filter(F.col("batch") < before)).drop(
            _CELL_COLUMN
        )

    def newest(self, versions_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.schema.names), "batch").alias("row")
        return versions_df.groupBy(*self.key).agg(latest_row).select("row.*")

    def read(self) -> DataFrame:
        return self.newest(self.versions())

    def _of_days(self, days: set[int], storage_schema: StructType) -> DataFrame:
        paths = [path for day, path in self._date_folders().items() if day in days]
        if not paths:
            return create_empty_df(self.spark, storage_schema)
        reader = self.spark.read.schema(storage_schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*storage_schema.names)

    def _date_folders(self) -> dict[int, str]:
        """Map epoch days to partition paths. Spark parses the dates, as it supports more years."""
        dir_names = files.list_names(
            self.spark, self.path, f"{self.partition}=", missing_ok=True
        )
        date_strings = F.split(
            F.lit(" ".join(name.partition("=")[2] for name in dir_names)), " "
        )
        epoch_days_col = F.transform(
            date_strings, lambda date_str: F.unix_date(date_str.try_cast("date"))
        )
        (epoch_days,) = self.spark.sql("VALUES (0)").select(epoch_days_col).first()
        return {day: f"{self.path}/{name}" for day, name in zip(epoch_days, dir_names)}


@dataclass(frozen=True)
class VersionedTable:
    """A table that is fully overwritten on each write, along with a few metadata values.

    Version ``n`` is computed from version ``n - 1``. Versions alternate between two directories,
    so the one being read is never the one being written, and old versions do not accumulate.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, version: int, df: DataFrame | None, **values: Any) -> None:
        """Write a version. The manifest is written last and acts as the commit marker."""
        if df is not None:
            df.select(*self.schema.names).write.parquet(
                self._slot(version), mode="overwrite"
            )
        manifest = {"version": version, "has_rows": df is not None, "values": values}
        files.write_text(
            self.spark, f"{self._slot(version)}/_version.json", json.dumps(manifest)
        )

    def load(self, version: int) -> tuple[DataFrame, dict[str, Any]]:
        """Return a version's rows and metadata values. Version -1 is the initial empty table."""
        if version < 0:
            return create_empty_df(self.spark, self.schema), {}
        manifest = self._note(version)
        if manifest is None or manifest["version"] != version:
            raise FileNotFoundError(f"{self.path} does not hold version {version}")
        if not manifest["has_rows"]:
            return create_empty_df(self.spark, self.schema), manifest["values"]
        return (
            read_table(self.spark, self._slot(version), self.schema),
            manifest["values"],
        )

    def latest_version(self) -> int:
        return max(
            (manifest["version"] for manifest in map(self._note, (0, 1)) if manifest),
            default=-1,
        )

    def read(self) -> DataFrame:
        return self.load(self.latest_version())[0]

    def _slot(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"

    def _note(self, version: int) -> dict[str, Any] | None:
        text = files.read_text(self.spark, f"{self._slot(version)}/_version.json")
        return json.loads(text) if text else None
