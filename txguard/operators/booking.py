"""Convert classified transactions to ledger rows, and split or union the two ledgers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.functions.instants import timestamp_literal
from txguard.functions.money import round_to_cents
from txguard.schemas import ALERTS, LEDGER_SCHEMAS, VALIDATED


def ledger_columns(created_at: datetime) -> dict[str, Column]:
    """Return the columns to add or replace when writing a transaction to a ledger."""
    return {
        "id": F.col("txn_id"),
        "timestamp": F.col("event_ts"),
        "amount": round_to_cents(),
        "created_at": timestamp_literal(created_at),
    }


def split_by_ledger(df: DataFrame) -> dict[str, DataFrame]:
    """Split rows into alerts and validated by ``fraud_reason``, each with its ledger's schema."""
    is_flagged = F.isnotnull("fraud_reason")
    return {
        ALERTS: df.filter(is_flagged).select(*LEDGER_SCHEMAS[ALERTS].names),
        VALIDATED: df.filter(~is_flagged).select(*LEDGER_SCHEMAS[VALIDATED].names),
    }


def union_ledgers(alerts_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Union both ledgers, adding a ``ledger`` name column. IDs are unique only within a ledger."""
    return alerts_df.withColumn("ledger", F.lit(ALERTS)).unionByName(
        validated_df.withColumn("ledger", F.lit(VALIDATED)), allowMissingColumns=True
    )


def is_alert() -> Column:
    """Return a predicate that matches alert rows in the output of ``union_ledgers``."""
    return F.col("ledger") == ALERTS
