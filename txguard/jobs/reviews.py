"""Post-review corrections to the append-only ledgers, recorded in a journal of transfers."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from txguard.functions.money import round_to_cents, total
from txguard.functions.rules import ledger_name
from txguard.operators.ordering import running_count, with_lag, with_running_aggregates
from txguard.operators.skew import skew_safe_join
from txguard.schemas import (
    ALERTS,
    LEDGER_SCHEMAS,
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    VALIDATED,
    build_schema,
)
from txguard.sources import files
from txguard.sources.scratch import materialize, temporary_tables
from txguard.sources.tables import read_or_empty, replace_table

TRANSFER_SCHEMA = build_schema(
    txn_id=LongType(),
    entry_no=LongType(),
    decided_at=TimestampType(),
    user_id=StringType(),
    from_ledger=StringType(),
    to_ledger=StringType(),
    amount=MONEY_TYPE,
)
RESTATED_TOTAL_SCHEMA = build_schema(
    ledger=StringType(), amount_before=MONEY_TOTAL_TYPE, amount_after=MONEY_TOTAL_TYPE
)


@dataclass(frozen=True)
class ReviewJournal:
    """Stores ``transfers`` between ledgers and the resulting ``totals`` under ``folder``.

    Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def transfers(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/transfers", TRANSFER_SCHEMA)

    def totals(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/totals", RESTATED_TOTAL_SCHEMA)

    def post(self, classified_df: DataFrame, labels_df: DataFrame) -> None:
        """Append a transfer for each decision that changes a transaction's ledger, and restate totals.

        A decision combines a transaction's non-null labels at one timestamp, and is fraud if any of
        them confirms fraud. Each transaction resumes from its latest posted transfer, so a rerun
        adds transfers only for new labels. Labels dated before that transfer are ignored as late.
        """
        with temporary_tables(self.spark):
            columns = [
                "txn_id",
                "user_id",
                round_to_cents().alias("amount"),
                ledger_name().alias("ledger"),
            ]
            ledger_df = materialize(classified_df.select(*columns), "booked")
            new_transfers_df = materialize(
                _compute_transfers(
                    self._standing(ledger_df), _resolve_decisions(labels_df)
                ),
                "transfers",
            )
            if not new_transfers_df.isEmpty():
                self._append(new_transfers_df)
            totals_df = _compute_restated_totals(ledger_df, self.transfers())
            replace_table(totals_df, self.folder, "totals", RESTATED_TOTAL_SCHEMA)

    def _standing(self, ledger_df: DataFrame) -> DataFrame:
        """Return each transaction's current ledger, latest transfer time and transfer count."""
        latest_transfer = F.max(F.struct("entry_no", "decided_at", "to_ledger")).alias(
            "last"
        )
        return ledger_df.join(
            self.transfers().groupBy("txn_id").agg(latest_transfer), "txn_id", "left"
        ).select(
            "txn_id",
            "user_id",
            "amount",
            F.coalesce("last.to_ledger", "ledger").alias("ledger"),
            F.col("last.decided_at").alias("since"),
            F.coalesce("last.entry_no", F.lit(0)).alias("entries"),
        )

    def _append(self, transfers_df: DataFrame) -> None:
        """Append transfers atomically. A partial write would leave gaps in a transaction's entries."""
        run_partition = f"run={uuid.uuid4().hex}"
        files.make_dir(self.spark, f"{self.folder}/transfers")
        transfers_df.write.parquet(f"{self.folder}/staging/{run_partition}")
        files.move(
            self.spark,
            f"{self.folder}/staging/{run_partition}",
            f"{self.folder}/transfers/{run_partition}",
        )


def _resolve_decisions(labels_df: DataFrame) -> DataFrame:
    target_ledger = F.when(F.bool_or("confirmed_fraud"), ALERTS).otherwise(VALIDATED)
    grouped_labels = labels_df.dropna(
        subset=["txn_id", "labelled_at", "confirmed_fraud"]
    ).groupBy("txn_id", F.col("labelled_at").alias("decided_at"))
    return materialize(
        grouped_labels.agg(target_ledger.alias("to_ledger")), "decisions"
    )


def _compute_transfers(state_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Derive transfers from decisions. Each step splits hot keys, as ``txn_id`` may be heavily skewed."""
    key_cols, order_cols = ["txn_id"], ["decided_at"]
    is_pending = F.isnull("since") | (F.col("decided_at") >= F.col("since"))
    pending_df = materialize(
        skew_safe_join(decisions_df, state_df, key_cols, order_cols).filter(is_pending),
        "open-decisions",
    )
    transfers_df = (
        with_lag(pending_df, key_cols, order_cols, earlier="to_ledger")
        .withColumn("from_ledger", F.coalesce("earlier", "ledger"))
        .filter(F.col("from_ledger") != F.col("to_ledger"))
    )
    numbered_df = with_running_aggregates(
        materialize(transfers_df, "moves"),
        key_cols,
        order_cols,
        move_no=running_count(),
    )
    entry_no = F.col("entries") + F.col("move_no")
    return numbered_df.withColumn("entry_no", entry_no).select(*TRANSFER_SCHEMA.names)


def _compute_restated_totals(
    ledger_df: DataFrame, transfers_df: DataFrame
) -> DataFrame:
    """Return each ledger's total before and after transfers, including empty ledgers."""
    amount, null_amount = F.col("amount"), F.lit(None)
    entries_df = (
        ledger_df.select(
            "ledger", amount.alias("amount_before"), amount.alias("amount_after")
        )
        .union(transfers_df.select("from_ledger", null_amount, -amount))
        .union(transfers_df.select("to_ledger", null_amount, amount))
    )

    def aggregate_ledger(ledger: str) -> Column:
        sums = (
            total(F.when(F.col("ledger") == ledger, F.col(name))).alias(name)
            for name in RESTATED_TOTAL_SCHEMA.names[1:]
        )
        return F.struct(F.lit(ledger).alias("ledger"), *sums)

    return entries_df.agg(
        F.array(*map(aggregate_ledger, LEDGER_SCHEMAS)).alias("totals")
    ).select(F.inline("totals"))
