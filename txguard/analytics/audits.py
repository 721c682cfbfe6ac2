"""Ledger audits for duplicates, double bookings and verdict mismatches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.rules import verdict
from txguard.operators.booking import is_alert
from txguard.operators.classify import classify
from txguard.schemas import MONEY_TOTAL_TYPE, PAYMENT_COLUMNS
from txguard.settings import Rules


def deduplicate_ledger(ledger: DataFrame) -> DataFrame:
    """Keep the row with the smallest id per payment, with the original row count as ``copies``."""
    non_key_cols = [name for name in ledger.columns if name not in PAYMENT_COLUMNS]
    return (
        ledger.groupBy(*PAYMENT_COLUMNS)
        .agg(
            *(F.min_by(name, "id").alias(name) for name in non_key_cols),
            F.count("*").alias("copies"),
        )
        .select(*ledger.columns, "copies")
    )


def find_double_bookings(alerts: DataFrame, validated: DataFrame) -> DataFrame:
    """Return payments found in both ledgers and how much each overstates the reconciliation."""

    def aggregate_by_payment(ledger: DataFrame, prefix: str) -> DataFrame:
        return ledger.groupBy(*PAYMENT_COLUMNS).agg(
            F.min("id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_rows")
        )

    duplicate_count = F.col("alert_rows") + F.col("validated_rows") - 1
    matched = aggregate_by_payment(alerts, "alert").join(
        aggregate_by_payment(validated, "validated"), PAYMENT_COLUMNS
    )
    return matched.select(
        "alert_id",
        "validated_id",
        "user_id",
        "timestamp",
        "amount",
        "alert_rows",
        "validated_rows",
    ).withColumn(
        "overstated_amount", (F.col("amount") * duplicate_count).cast(MONEY_TOTAL_TYPE)
    )


def find_verdict_mismatches(history: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return ledger rows whose stored verdict differs from one recomputed in event-time order."""
    rows = history.withColumns(
        {
            "event_ts": F.col("timestamp"),
            "is_cleared": ~is_alert(),
            "stored_verdict": verdict(),
        }
    )
    reclassified = classify(rows, rules, ["event_ts", "created_at", "is_cleared", "id"])
    return reclassified.select(
        "ledger",
        "id",
        "user_id",
        F.col("event_ts").alias("timestamp"),
        "stored_verdict",
        verdict().alias("expected_verdict"),
    ).filter(F.col("stored_verdict") != F.col("expected_verdict"))


def compare_live_verdicts(
    transactions: DataFrame, live_verdicts: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return transactions whose live and batch verdicts differ due to late or out-of-order data."""
    return (
        classify(transactions, rules)
        .withColumn("batch_verdict", verdict())
        .join(live_verdicts, "txn_id")
        .filter(F.col("live_verdict") != F.col("batch_verdict"))
        .select("txn_id", "user_id", "live_verdict", "batch_verdict")
    )
