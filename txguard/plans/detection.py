"""Plans that apply the two fraud rules in batch and maintain the per-user state they depend on."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.jobs import loading, repairs
from txguard.operators.classify import classify, classify_from_state
from txguard.schemas import PAYMENT_COLUMNS, TRANSACTION_SCHEMA
from txguard.settings import Rules
from txguard.sources.batch_tables import VersionedTable
from txguard.sources.ledgers import ParquetLedgers
from txguard.sources.scratch import new_scratch_path
from txguard.sources.wallet import WalletData

# Columns of both ledgers, excluding ``created_at``, which varies between runs.
BOOKED_VERDICT = ["id", "ledger", *PAYMENT_COLUMNS, "fraud_reason"]


def classify_transactions(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Classify valid transactions in event-time order, with each previous time and location."""
    transactions = WalletData(spark, data_dir).transactions()
    return classify(transactions.select(*TRANSACTION_SCHEMA.names), rules)


def backfill_ledgers(
    spark: SparkSession, data_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Rebuild both ledgers from stored messages in one batch, without dropping late events."""
    ledgers = ParquetLedgers(spark, new_scratch_path(spark, "backfill"))
    loading.backfill(
        WalletData(spark, data_dir).messages(), ledgers, datetime.now(UTC), rules
    )
    return ledgers.history().select(*BOOKED_VERDICT)


def merge_into_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the ledgers, skipping duplicates, and return inserted rows."""
    ledgers = ParquetLedgers(spark, new_scratch_path(spark, "merged-ledgers"))
    loading.copy_ledgers(ParquetLedgers(spark, data_dir), ledgers)
    inserted_df = loading.merge(
        WalletData(spark, data_dir).transactions(), ledgers, datetime.now(UTC)
    )
    return inserted_df.select(
        "txn_id", "ledger", "user_id", "timestamp", "amount", "fraud_reason"
    )


def reclassify_one_day(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 6)
) -> DataFrame:
    """Reclassify the transactions for one event date, e.g. after an outage or a rule fix."""
    transactions = WalletData(spark, data_dir).transactions()
    return repairs.reclassify_day(
        transactions, day, new_scratch_path(spark, "verdicts")
    )


def resume_from_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the feed from saved detector state to catch impossible travel across a restart."""
    data = WalletData(spark, data_dir)
    classified_df = classify_from_state(data.transactions(), data.saved_state())
    return classified_df.select("txn_id", "user_id", "fraud_reason", "used_saved_state")


def last_seen_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the detector's state from the ledgers to recover from a lost checkpoint."""
    history = WalletData(spark, data_dir).history()
    return repairs.rebuild_state(history, new_scratch_path(spark, "state"))


def merge_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's latest transaction from the feed into a copy of the saved state."""
    data = WalletData(spark, data_dir)
    table = VersionedTable(
        spark, new_scratch_path(spark, "state"), repairs.MERGED_STATE_SCHEMA
    )
    table.write(
        0, data.saved_state().withColumn("merge_action", F.lit(None).cast("string"))
    )
    repairs.upsert_state(table, data.transactions())
    return table.read()
