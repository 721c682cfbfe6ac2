"""Readers for the wallet's input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txguard import schemas
from txguard.operators.booking import union_ledgers
from txguard.operators.classify import filter_valid_transactions
from txguard.sources.tables import read_table


@dataclass(frozen=True)
class WalletData:
    """Reads the wallet's tables from a directory, where each is stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{name}.parquet", schema)

    def messages(self) -> DataFrame:
        """Return the raw records from the transactions topic."""
        return self.table("wallet_messages", schemas.MESSAGE_SCHEMA)

    def feed(self) -> DataFrame:
        """Return the typed but unvalidated transactions."""
        return self.table("wallet_txns", schemas.RECEIVED_TRANSACTION_SCHEMA)

    def transactions(self) -> DataFrame:
        """Return the feed rows that satisfy the ledger constraints."""
        return filter_valid_transactions(self.feed())

    def alerts(self) -> DataFrame:
        return self.table(schemas.ALERTS, schemas.ALERT_SCHEMA)

    def validated(self) -> DataFrame:
        return self.table(schemas.VALIDATED, schemas.VALIDATED_SCHEMA)

    def history(self) -> DataFrame:
        """Return the union of the alert and validated ledgers."""
        return union_ledgers(self.alerts(), self.validated())

    def saved_state(self) -> DataFrame:
        return self.table("detector_state", schemas.USER_STATE_SCHEMA)

    def labels(self) -> DataFrame:
        """Return the fraud labels from investigations and disputes."""
        return self.table("fraud_labels", schemas.LABEL_SCHEMA)
