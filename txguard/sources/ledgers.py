"""Parquet and JDBC storage backends for the two append-only ledgers."""

import json
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txguard.operators.booking import union_ledgers
from txguard.schemas import (
    ALERTS,
    RUNNING_TOTAL_SCHEMA,
    LEDGER_SCHEMAS,
    OUTCOME_SCHEMA,
    MAX_TEXT_LENGTHS,
    VALIDATED,
)
from txguard.session import run_together
from txguard.sources import files
from txguard.sources.jdbc import Database
from txguard.sources.sink_tables import FileSinkTable
from txguard.sources.tables import create_empty_df, build_in_filter, read_table

_FOLD_NOTE = "note-"
_FOLD_ROWS = "rows-"
_BATCH = "batch="
_INDEXED_COLUMNS = {
    ALERTS: ["id", "user_id", "timestamp", "merchant_category"],
    VALIDATED: ["id", "user_id", "timestamp"],
}


class Ledgers(ABC):
    """Storage interface for the alerts ledger and the validated ledger."""

    spark: SparkSession

    @abstractmethod
    def exists(self) -> bool:
        """Return whether either ledger has ever been written to."""

    @abstractmethod
    def read(self, ledger: str) -> DataFrame:
        """Read a ledger's unarchived rows. The result is empty if nothing has been written."""

    @abstractmethod
    def book(self, ledger: str, df: DataFrame, batch_id: str) -> None:
        """Append rows. Writes are idempotent per batch, so retries are safe."""

    @abstractmethod
    def outlet(self, detector: str, work_dir: str) -> FileSinkTable:
        """Return the sink table for the given streaming detector's ``OUTCOME_SCHEMA`` rows."""

    def read_with_carried(self, ledger: str) -> tuple[DataFrame, DataFrame]:
        """Return a consistent snapshot of the unarchived rows and the totals of archived rows."""
        return self.read(ledger), create_empty_df(self.spark, RUNNING_TOTAL_SCHEMA)

    def read_for_totals(self, ledger: str) -> tuple[DataFrame, DataFrame]:
        """Return detail rows and category totals (``rows``, ``amount``) that cover all history."""
        return self.read_with_carried(ledger)

    def book_all(self, dfs_by_ledger: dict[str, DataFrame], batch_id: str) -> None:
        writes = (
            partial(self.book, name, df, batch_id) for name, df in dfs_by_ledger.items()
        )
        run_together(self.spark, *writes)

    def history(self) -> DataFrame:
        return union_ledgers(self.read(ALERTS), self.read(VALIDATED))

    def id_range(self) -> tuple[int | None, int | None]:
        """The least and greatest id in either ledger, archived rows included."""
        range_dfs = (
            archived_totals_df.select("min_id", "max_id").union(df.select("id", "id"))
            for df, archived_totals_df in map(self.read_with_carried, LEDGER_SCHEMAS)
        )
        min_id, max_id = (
            reduce(DataFrame.union, range_dfs)
            .agg(F.min("min_id"), F.max("max_id"))
            .first()
        )
        return min_id, max_id


@dataclass(frozen=True)
class Compaction:
    """Compaction manifest: directory ``fold`` replaces ``batches``, except rows in ``archive``."""

    fold: str
    batches: list[str]
    archive: str | None = None


@dataclass(frozen=True)
class ParquetLedgers(Ledgers):
    """Parquet-backed ledgers. Each consists of *parts*, named directories of three kinds:

    - ``live/<detector>/ledger=<ledger>/batch=<time>``: a micro-batch. Spark's file sink commits
      it atomically for both ledgers.
    - ``<ledger>.parquet/batch=<name>``: the output of a batch job, overwritten on retry.
    - ``<ledger>.folded/rows-<id>``: a compaction, committed once its manifest exists. From then
      on, readers use it instead of the parts listed in the manifest.
    """

    spark: SparkSession
    folder: str

    def path(self, ledger: str) -> str:
        return f"{self.folder}/{ledger}.parquet"

    def exists(self) -> bool:
        has_batch_output = any(
            files.exists(self.spark, self.path(ledger)) for ledger in LEDGER_SCHEMAS
        )
        return has_batch_output or bool(self._detectors())

    def book(self, ledger: str, df: DataFrame, batch_id: str) -> None:
        output_df = df.select(*LEDGER_SCHEMAS[ledger].names)
        output_df.write.parquet(
            f"{self.path(ledger)}/{_BATCH}{batch_id}", mode="overwrite"
        )

    def holds_only(self, batch_id: str) -> bool:
        """Return whether the ledgers are empty or contain only the given batch."""
        names = {
            name
            for ledger in LEDGER_SCHEMAS
            for name in self._names_in(self.path(ledger))
        }
        return not (
            names - {_BATCH + batch_id}
            or self._detectors()
            or any(map(self.folds, LEDGER_SCHEMAS))
        )

    def outlet(self, detector: str, work_dir: str = "") -> FileSinkTable:
        return FileSinkTable(
            self.spark,
            f"{self.folder}/live/{detector}",
            OUTCOME_SCHEMA,
            ["ledger", "batch"],
        )

    def read(self, ledger: str) -> DataFrame:
        return self._rows(ledger, self.folds(ledger), self._live())

    def history(self) -> DataFrame:
        """Union both ledgers, reading each commit log once so they end at the same micro-batch."""
        compactions = {ledger: self.folds(ledger) for ledger in (ALERTS, VALIDATED)}
        live_dfs = self._live()
        return union_ledgers(
            *(
                self._rows(ledger, compactions[ledger], live_dfs)
                for ledger in compactions
            )
        )

    def read_with_carried(self, ledger: str) -> tuple[DataFrame, DataFrame]:
        compactions = self.folds(ledger)
        totals_paths = [
            self._totals_path(ledger, c.fold) for c in compactions if c.archive
        ]
        reader = self.spark.read.schema(RUNNING_TOTAL_SCHEMA)
        archived_totals_df = (
            reader.parquet(*totals_paths)
            if totals_paths
            else create_empty_df(self.spark, RUNNING_TOTAL_SCHEMA)
        )
        return self._rows(ledger, compactions, self._live()), archived_totals_df

    def archived(self, ledger: str) -> DataFrame:
        """Read the archived rows. No other method reads the archive."""
        return self._read_folders(
            ledger, [c.archive for c in self.folds(ledger) if c.archive]
        )

    def streams(self, ledger: str) -> dict[str, DataFrame]:
        """Return one streaming DataFrame per detector, plus one under ``jobs`` for all batch jobs.

        Detector rows are delivered exactly once; rows from a retried batch job may be duplicated.
        """
        files.make_dir(self.spark, self.path(ledger))
        reader = self.spark.readStream.schema(LEDGER_SCHEMAS[ledger]).option(
            "recursiveFileLookup", True
        )
        detector_streams = {
            name: _select_ledger_rows(ledger, self.outlet(name).stream())
            for name in self._detectors()
        }
        return {"jobs": reader.parquet(self.path(ledger)), **detector_streams}

    def folds(self, ledger: str) -> list[Compaction]:
        """List compactions in commit order. If two runs raced for a part, the later is ignored."""
        compactions, compacted_parts = [], set()
        for name in self._names_in(self._fold_path(ledger), _FOLD_NOTE):
            compaction = Compaction(
                **json.loads(files.read_text(self.spark, self._fold_path(ledger, name)))
            )
            if compacted_parts.isdisjoint(compaction.batches):
                compactions.append(compaction)
                compacted_parts.update(compaction.batches)
        return compactions

    def finished_parts(self, ledger: str, with_folds: bool = False) -> DataFrame:
        """Read the parts eligible for compaction, tagging each row with its ``part`` name."""
        compactions = self.folds(ledger)
        ledger_path = self.path(ledger)
        excluded_parts = _get_compacted_parts(compactions)
        if files.exists(self.spark, ledger_path):
            excluded_parts |= files.find_subdirs_containing(
                self.spark, ledger_path, "_temporary"
            )
        names = self._names_in(ledger_path) + [
            c.fold for c in compactions if with_folds
        ]
        paths = [
            self.part_path(ledger, name) for name in names if name not in excluded_parts
        ]
        part_pattern = rf".*/{ledger}\.(?:parquet|folded)/([^/]+)"
        part_col = F.url_decode(
            F.regexp_extract("_metadata.file_path", part_pattern, 1)
        )
        part_dfs = [
            self._read_folders(ledger, paths).withColumn(
                "part", part_col if paths else F.lit("")
            )
        ]
        for detector, df in self._live().items():
            uncompacted_df = df.filter(
                ~build_in_filter(
                    "batch", _get_detector_batches(detector, excluded_parts)
                )
            )
            part_col = F.concat(F.lit(f"{detector}/{_BATCH}"), "batch").alias("part")
            part_dfs.append(_select_ledger_rows(ledger, uncompacted_df, part_col))
        return reduce(DataFrame.union, part_dfs)

    def read_parts(self, ledger: str, parts: Collection[str]) -> DataFrame:
        paths = [self.part_path(ledger, name) for name in parts if "/" not in name]
        live_dfs = (
            _select_ledger_rows(
                ledger,
                df.filter(
                    build_in_filter("batch", _get_detector_batches(detector, parts))
                ),
            )
            for detector, df in self._live().items()
        )
        return reduce(DataFrame.union, live_dfs, self._read_folders(ledger, paths))

    def part_path(self, ledger: str, part: str) -> str:
        detector, _, name = part.rpartition("/")
        if detector:
            return f"{self.outlet(detector).path}/ledger={ledger}/{name}"
        is_compaction = name.startswith(_FOLD_ROWS)
        return (
            self._fold_path(ledger, name)
            if is_compaction
            else f"{self.path(ledger)}/{name}"
        )

    def fold(
        self,
        ledger: str,
        parts: list[str],
        df: DataFrame,
        archived: tuple[str, DataFrame] | None = None,
    ) -> None:
        """Write ``df`` as the compaction of ``parts``. Readers see it only after the final rename.

        ``archived`` holds the archive path of the parts' remaining rows, and those rows' totals.
        """
        archive_path, totals_df = archived or (None, None)
        compaction = Compaction(f"{_FOLD_ROWS}{uuid.uuid4().hex}", parts, archive_path)
        df.write.parquet(self._fold_path(ledger, compaction.fold))
        if archive_path:
            totals_df.select(*RUNNING_TOTAL_SCHEMA.names).write.parquet(
                self._totals_path(ledger, compaction.fold)
            )
        staging_path = self._fold_path(ledger, f"{compaction.fold}/_note.json")
        files.write_text(self.spark, staging_path, json.dumps(asdict(compaction)))
        manifest_path = self._fold_path(
            ledger, f"{_FOLD_NOTE}{time.time_ns()}-{compaction.fold}"
        )
        files.move(self.spark, staging_path, manifest_path)

    def _rows(
        self,
        ledger: str,
        compactions: list[Compaction],
        live_dfs: Mapping[str, DataFrame],
    ) -> DataFrame:
        compacted_parts = _get_compacted_parts(compactions)
        if compactions:
            names = self._names_in(self.path(ledger)) + [c.fold for c in compactions]
            paths = [
                self.part_path(ledger, name)
                for name in names
                if name not in compacted_parts
            ]
        else:
            paths = (
                [self.path(ledger)]
                if files.exists(self.spark, self.path(ledger))
                else []
            )
        uncompacted_dfs = (
            _select_ledger_rows(
                ledger,
                df.filter(
                    ~build_in_filter(
                        "batch", _get_detector_batches(detector, compacted_parts)
                    )
                ),
            )
            for detector, df in live_dfs.items()
        )
        return reduce(
            DataFrame.union, uncompacted_dfs, self._read_folders(ledger, paths)
        )

    def _read_folders(self, ledger: str, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, LEDGER_SCHEMAS[ledger])
        reader = self.spark.read.schema(LEDGER_SCHEMAS[ledger]).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths)

    def _detectors(self) -> list[str]:
        return self._names_in(f"{self.folder}/live")

    def _live(self) -> dict[str, DataFrame]:
        return {
            detector: self.outlet(detector).read() for detector in self._detectors()
        }

    def _names_in(self, directory: str, prefix: str = "") -> list[str]:
        names = files.list_names(self.spark, directory, prefix, missing_ok=True)
        return [name for name in names if name[0] not in "._"]

    def _fold_path(self, ledger: str, name: str = "") -> str:
        return f"{self.folder}/{ledger}.folded/{name}"

    def _totals_path(self, ledger: str, compaction_name: str) -> str:
        return self._fold_path(ledger, f"carried-{compaction_name}")


def _select_ledger_rows(
    ledger: str, outcomes_df: DataFrame, *extra_cols: Column
) -> DataFrame:
    return outcomes_df.filter(F.col("ledger") == ledger).select(
        *LEDGER_SCHEMAS[ledger].names, *extra_cols
    )


def _get_compacted_parts(compactions: list[Compaction]) -> set[str]:
    return {part for compaction in compactions for part in compaction.batches}


def _get_detector_batches(detector: str, parts: Collection[str]) -> list[int]:
    prefix = f"{detector}/{_BATCH}"
    return [int(part.removeprefix(prefix)) for part in parts if part.startswith(prefix)]


@dataclass(frozen=True)
class DatabaseLedgers(Ledgers):
    """JDBC-backed ledgers: two tables named after the ledgers, created on first use.

    Indexes are checked before the first write of every run, so a crash cannot leave them missing.

    If a task is retried after it has committed, the unique index on ``id`` fails the batch instead
    of allowing duplicates. Retrying the batch then inserts only the missing rows.
    """

    spark: SparkSession
    database: Database
    _prepared: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        return any(
            self.database.has_table(self.spark, ledger) for ledger in LEDGER_SCHEMAS
        )

    def read(self, ledger: str) -> DataFrame:
        return self.database.read(self.spark, ledger, LEDGER_SCHEMAS[ledger])

    def read_for_totals(self, ledger: str) -> tuple[DataFrame, DataFrame]:
        """Push the aggregation down to the database, fetching only one row per category."""
        totals_df = self.database.category_totals(self.spark, ledger)
        return create_empty_df(self.spark, LEDGER_SCHEMAS[ledger]), totals_df

    def book(self, ledger: str, df: DataFrame, batch_id: str) -> None:
        if ledger not in self._prepared:
            self._prepare(ledger)
        self.database.append_missing(ledger, df.select(*LEDGER_SCHEMAS[ledger].names))

    def outlet(self, detector: str, work_dir: str) -> FileSinkTable:
        return _DatabaseSink(
            self.spark, f"{work_dir}/outcomes", OUTCOME_SCHEMA, ledgers=self
        )

    def _prepare(self, ledger: str) -> None:
        if not self.database.has_table(self.spark, ledger):
            self.database.create_table(
                self.spark, ledger, LEDGER_SCHEMAS[ledger], MAX_TEXT_LENGTHS
            )
        self.database.ensure_indexes(
            self.spark, ledger, _INDEXED_COLUMNS[ledger], unique="id"
        )
        self._prepared.add(ledger)


@dataclass(frozen=True, kw_only=True)
class _DatabaseSink(FileSinkTable):
    """Stages each batch as Parquet before inserting it, so the query plan runs once per batch."""

    ledgers: DatabaseLedgers

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.select(*self.schema.names).writeStream.foreachBatch(self._book)

    def _book(self, batch_df: DataFrame, batch_id: int) -> None:
        path = f"{self.path}/batch_id={batch_id}"
        batch_df.write.parquet(path, mode="overwrite", partitionBy="ledger")
        staged_df = read_table(self.spark, path, self.schema)
        non_empty_ledgers = (
            name
            for name in LEDGER_SCHEMAS
            if files.exists(self.spark, f"{path}/ledger={name}")
        )
        self.ledgers.book_all(
            {name: _select_ledger_rows(name, staged_df) for name in non_empty_ledgers},
            str(batch_id),
        )
