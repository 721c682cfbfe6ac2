"""Decode raw messages into typed transactions, and encode transactions and alerts as messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.functions import payloads
from txguard.functions.checks import (
    BAD_PAYLOAD,
    FUTURE_TIMESTAMP,
    is_future_dated,
    reject_reason,
)
from txguard.functions.instants import parse_iso_timestamp
from txguard.schemas import (
    ALERT_SCHEMA,
    QUARANTINED_MESSAGE_SCHEMA,
    RECEIVED_TRANSACTION_SCHEMA,
    TRANSACTION_SCHEMA,
)


def decode(
    messages_df: DataFrame, max_clock_lead: timedelta | None = None
) -> DataFrame:
    """Add the parsed payload fields, ``event_ts`` and ``reject_reason`` without dropping rows.

    Malformed payloads never fail the job. Supports batch and streaming DataFrames. If
    ``max_clock_lead`` is set, an otherwise valid message is rejected when its timestamp is more
    than that far ahead of its arrival time.
    """
    parsed_payload = F.col("members")
    fields = {
        name: payloads.get_typed_field(parsed_payload, name)
        for name in payloads.JSON_FIELD_TYPES
    }
    reason = F.when(parsed_payload.isNull(), BAD_PAYLOAD).otherwise(reject_reason())
    if max_clock_lead is not None:
        reason = F.coalesce(
            reason, F.when(is_future_dated(max_clock_lead), FUTURE_TIMESTAMP)
        )
    return (
        messages_df.select(
            "*",
            _evaluate_once(payloads.parse_transaction_fields("payload")).alias(
                "members"
            ),
        )
        .withColumns(fields)
        .select(
            "*",
            _evaluate_once(parse_iso_timestamp(F.col("timestamp"))).alias("event_ts"),
        )
        .withColumn("reject_reason", reason)
        .drop("members")
    )


def decode_for_routing(
    messages_df: DataFrame, max_clock_lead: timedelta | None = None
) -> DataFrame:
    """Decode messages, keeping only what ``accepted`` and ``rejected`` need, for caching."""
    payload_if_rejected = F.when(F.isnotnull("reject_reason"), F.col("payload"))
    decoded_df = decode(messages_df, max_clock_lead)
    return decoded_df.drop("timestamp").withColumn("payload", payload_if_rejected)


def accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the valid messages as transactions, using ``message_id`` as ``txn_id``."""
    return (
        decoded_df.filter(F.isnull("reject_reason"))
        .withColumnRenamed("message_id", "txn_id")
        .select(*RECEIVED_TRANSACTION_SCHEMA.names)
    )


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their reason and original payload, for repair and replay."""
    return decoded_df.filter(F.isnotnull("reject_reason")).select(
        *QUARANTINED_MESSAGE_SCHEMA.names
    )


def encode_transactions(
    transactions_df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Encode each transaction as a ``message_id`` and a JSON ``payload``.

    Rows with a null field or a non-finite amount cannot be fully encoded and are dropped.
    """
    payload_fields = [
        F.col("event_ts" if name == "timestamp" else name).alias(name)
        for name in payloads.JSON_FIELD_TYPES
    ]
    return (
        transactions_df.dropna(subset=TRANSACTION_SCHEMA.names)
        .filter(F.abs("amount") < float("inf"))
        .select(
            F.col("txn_id").alias("message_id"),
            payloads.encode(*payload_fields).alias("payload"),
            *passthrough_cols,
        )
    )


def encode_alerts(alerts_df: DataFrame) -> DataFrame:
    """Encode each alert as a ``message_id`` and a JSON ``payload``.

    The payload includes ``id`` so that consumers can deduplicate redelivered alerts.
    """
    payload_fields = [name for name in ALERT_SCHEMA.names if name != "created_at"]
    return alerts_df.select(
        F.col("id").alias("message_id"),
        payloads.encode(*payload_fields).alias("payload"),
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown cannot duplicate it."""
    return F.explode(F.array(expr))
