"""Batch loading of the ledgers from raw messages, a typed feed, or other ledgers."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from txguard.functions.checks import is_bookable, reject_reason
from txguard.functions.instants import from_epoch_micros, shift_timestamp
from txguard.functions.money import round_to_cents
from txguard.functions.rules import ledger_name
from txguard.operators import messages
from txguard.operators.booking import ledger_columns, split_by_ledger
from txguard.operators.classify import classify
from txguard.schemas import (
    ALERT_SCHEMA,
    LEDGER_SCHEMAS,
    PAYMENT_COLUMNS,
    QUARANTINED_MESSAGE_SCHEMA,
    TRANSACTION_SCHEMA,
    VALIDATED_SCHEMA,
)
from txguard.session import persisted, run_together
from txguard.settings import Rules
from txguard.sources.ledgers import Ledgers, ParquetLedgers
from txguard.sources.scratch import materialize, temporary_tables
from txguard.sources.tables import replace_table

REJECTED_TRANSACTION_SCHEMA = StructType(
    [*TRANSACTION_SCHEMA, StructField("reject_reason", StringType())]
)

_BACKFILL = "backfill"


def quarantine(decoded: DataFrame, folder: str) -> DataFrame:
    """Overwrite the folder's ``quarantine`` table with the decoded messages that failed validation."""
    return replace_table(
        messages.rejected(decoded), folder, "quarantine", QUARANTINED_MESSAGE_SCHEMA
    )


def backfill(
    raw_messages: DataFrame,
    ledgers: ParquetLedgers,
    created_at: datetime,
    rules: Rules = Rules(),
) -> None:
    """Load stored messages into the ledgers by event time alone, overwriting any earlier backfill.

    No message is treated as late, so each is written to a ledger or to the adjacent quarantine
    table. Raises ``ValueError`` if the ledgers contain other data, to avoid loading messages twice.
    """
    if not ledgers.holds_only(_BACKFILL):
        raise ValueError(
            f"{ledgers.folder} holds other rows; backfill into a new folder"
        )

    def write_ledgers() -> None:
        classified_df = classify(messages.accepted(decoded_df), rules).withColumns(
            ledger_columns(created_at)
        )
        with persisted(classified_df.select(*ALERT_SCHEMA.names)) as ledger_df:
            ledgers.book_all(split_by_ledger(ledger_df), _BACKFILL)

    with temporary_tables(ledgers.spark):
        decoded_df = materialize(messages.decode_for_routing(raw_messages), "decoded")
        run_together(
            ledgers.spark,
            write_ledgers,
            partial(quarantine, decoded_df, ledgers.folder),
        )


def conform_feed(
    feed: DataFrame, folder: str, created_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return the folder's ``accepted`` and ``rejected`` tables.

    Valid rows are written in the ledger schema. Invalid rows are written as is, with a reject reason.
    """
    valid_df = feed.filter(is_bookable()).withColumns(ledger_columns(created_at))
    invalid_df = feed.withColumn("reject_reason", reject_reason()).filter(
        F.isnotnull("reject_reason")
    )
    accepted_df, rejected_df = run_together(
        feed.sparkSession,
        partial(replace_table, valid_df, folder, "accepted", VALIDATED_SCHEMA),
        partial(
            replace_table, invalid_df, folder, "rejected", REJECTED_TRANSACTION_SCHEMA
        ),
    )
    return accepted_df, rejected_df


def copy_ledgers(source: Ledgers, target: Ledgers) -> None:
    """Copy both ledgers, preserving ids, for example from a database to Parquet."""
    target.book_all(
        {ledger: source.read(ledger) for ledger in LEDGER_SCHEMAS}, "copied"
    )


def merge(
    transactions: DataFrame,
    ledgers: Ledgers,
    created_at: datetime,
    rules: Rules = Rules(),
) -> DataFrame:
    """Book the bookable transactions that neither ledger holds yet, judged against the history.

    Returns the inserted rows with their ``txn_id`` and ``ledger``. Their ids count down below zero,
    because those above the greatest in use belong to messages that a detector has yet to book.
    """
    spark = ledgers.spark
    (first_us, last_us), (min_id, _) = run_together(
        spark,
        transactions.agg(
            F.unix_micros(F.min("event_ts")), F.unix_micros(F.max("event_ts"))
        ).first,
        ledgers.id_range,
    )
    lookback_start = shift_timestamp(from_epoch_micros(first_us), -rules.travel_window)
    history_df = ledgers.history().filter(
        F.col("timestamp").between(lookback_start, from_epoch_micros(last_us))
    )

    # Existing rows have a null txn_id. Nulls sort first, so they precede new rows on timestamp ties.
    order_cols = ["event_ts", "txn_id", "location", "merchant_category", "amount"]
    unused_id = min(min_id or 0, 0) - 1 - F.monotonically_increasing_id()
    columns = {**ledger_columns(created_at), "id": unused_id, "ledger": ledger_name()}
    with temporary_tables(spark):
        payments_df = materialize(
            _deduplicate_payments(transactions, history_df), "payments"
        )
        new_df = classify(payments_df, rules, order_cols).filter(F.isnotnull("txn_id"))
        ledger_df = new_df.withColumns(columns).select(
            "txn_id", "ledger", *ALERT_SCHEMA.names
        )
        inserted_df = materialize(ledger_df, "inserted", keep=True)
    if not inserted_df.isEmpty():
        ledgers.book_all(split_by_ledger(inserted_df), f"merge-{uuid.uuid4().hex[:12]}")
    return inserted_df


def _deduplicate_payments(transactions: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return one row per payment, with its lowest ``txn_id`` if new or null if already in a ledger."""
    incoming_df = transactions.withColumns(
        {
            "timestamp": F.col("event_ts"),
            "sent_amount": F.col("amount"),
            "amount": round_to_cents(),
        }
    ).select(*PAYMENT_COLUMNS, "txn_id", "sent_amount")
    combined_df = incoming_df.unionByName(
        history_df.select(*PAYMENT_COLUMNS), allowMissingColumns=True
    )
    is_new = F.bool_and(F.isnotnull("txn_id"))
    payments_df = combined_df.groupBy(*PAYMENT_COLUMNS).agg(
        F.when(is_new, F.min("txn_id")).alias("txn_id"),
        F.min_by("sent_amount", "txn_id").alias("sent_amount"),
    )
    return payments_df.withColumns(
        {"event_ts": F.col("timestamp"), "amount": F.coalesce("sent_amount", "amount")}
    ).select(*TRANSACTION_SCHEMA.names)
