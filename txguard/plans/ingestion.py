"""Plans for decoding, validating, publishing and generating transactions."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.functions.instants import WEEK
from txguard.functions.payloads import decode_utf8
from txguard.jobs import loading, quarantine_repair
from txguard.jobs.drill import run_fraud_simulation
from txguard.operators import messages, synthetic
from txguard.schemas import MONEY_TYPE, TRANSACTION_FIELDS, VALIDATED_SCHEMA
from txguard.session import run_together
from txguard.sources.scratch import new_scratch_path
from txguard.sources.topics import FileTopic
from txguard.sources.wallet import WalletData
from txguard.streaming.forwarding import AlertForwarder
from txguard.streaming.replay import Recording, replay

LOAD_TIME = datetime(2025, 3, 10, tzinfo=UTC)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into typed columns, dropping those without a parseable event time."""
    decoded_df = messages.decode(WalletData(spark, data_dir).messages())
    return decoded_df.filter(F.isnotnull("event_ts")).select(
        "message_id",
        "user_id",
        "timestamp",
        "event_ts",
        "merchant_category",
        "amount",
        "location",
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail ledger validation so they can be repaired and replayed."""
    decoded_df = messages.decode(WalletData(spark, data_dir).messages())
    quarantined_df = loading.quarantine(
        decoded_df, new_scratch_path(spark, "quarantine")
    )
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return quarantined_df.select(
        "message_id", "topic_partition", "topic_offset", "reject_reason", payload_bytes
    )


def repair_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix formatting errors in quarantined messages and release those that now pass validation."""
    quarantine_dir = new_scratch_path(spark, "quarantine")
    quarantined_df = loading.quarantine(
        messages.decode(WalletData(spark, data_dir).messages()), quarantine_dir
    )
    is_valid = F.isnull("reject_reason")
    return quarantine_repair.reprocess_quarantined(
        quarantined_df, f"{quarantine_dir}/repaired"
    ).select(
        "message_id",
        "old_reason",
        F.col("reject_reason").alias("new_reason"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in TRANSACTION_FIELDS),
    )


def conform_to_ledger(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Conform the typed feed to the ledger schema, with a reject reason for each invalid row."""
    feed = WalletData(spark, data_dir).feed()
    accepted_df, rejected_df = loading.conform_feed(
        feed, new_scratch_path(spark, "conformed"), load_time
    )
    reasons_df = rejected_df.select(F.col("txn_id").alias("id"), "reject_reason")
    combined_df = accepted_df.unionByName(reasons_df, allowMissingColumns=True)
    return combined_df.select("id", "reject_reason", *VALIDATED_SCHEMA.names[1:])


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed feed in the detector's input format and return the published messages."""
    topic = FileTopic(new_scratch_path(spark, "transactions-topic"))
    topic.publish(
        messages.encode_transactions(WalletData(spark, data_dir).feed()), "feed"
    )
    payload = decode_utf8("payload")
    return topic.read(spark).select(
        F.col("message_id").alias("txn_id"),
        payload.alias("payload"),
        F.get_json_object(payload, "$.timestamp").alias("timestamp_text"),
    )


def publish_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward alerts downstream in ``created_at`` order and return the published messages."""
    work_dir = new_scratch_path(spark, "alert-forwarding")
    topic = FileTopic(f"{work_dir}/topic")
    topic.create(spark)
    alert_source = Recording(WalletData(spark, data_dir).alerts(), "created_at")
    replay(AlertForwarder(spark, work_dir, topic), alert_source, every=WEEK)
    alert_schema = f"id bigint, timestamp string, amount {MONEY_TYPE.simpleString()}, fraud_reason string"
    published_df = topic.read(spark).select(decode_utf8("payload").alias("payload"))
    return published_df.withColumn(
        "alert", F.from_json("payload", alert_schema)
    ).select(
        "alert.id",
        "payload",
        F.col("alert.timestamp").alias("timestamp_text"),
        "alert.amount",
        "alert.fraud_reason",
    )


def synthesize_transactions(
    spark: SparkSession, data_dir: str, start: datetime = LOAD_TIME
) -> DataFrame:
    """Generate fraud-free transactions with the feed's row count, top categories and countries."""
    count, categories, locations = _profile_feed(spark, data_dir)
    return synthetic.generate_transactions(
        spark, count, start, categories=categories, locations=locations
    )


def inject_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject labelled high-value fraud into the feed to test the rules against known cases."""
    return synthetic.inject_high_value(WalletData(spark, data_dir).transactions())


def inject_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject labelled impossible travel into the feed, using its most frequent countries."""
    transactions = WalletData(spark, data_dir).transactions()
    countries = synthetic.most_frequent(
        transactions, "location", len(synthetic.COUNTRIES)
    )
    return synthetic.inject_impossible_travel(transactions, countries)


def fraud_drill(
    spark: SparkSession, data_dir: str, start: datetime = LOAD_TIME
) -> DataFrame:
    """Stream traffic with injected fraud through the detector and pair each result with its label."""
    count, categories, locations = _profile_feed(spark, data_dir)
    work_dir = new_scratch_path(spark, "drill")
    return run_fraud_simulation(
        spark, work_dir, count, start, categories=categories, locations=locations
    )


def _profile_feed(spark: SparkSession, data_dir: str) -> list:
    """Return the feed's row count and its most frequent categories and countries."""
    feed = WalletData(spark, data_dir).feed()
    return run_together(
        spark,
        feed.count,
        partial(
            synthetic.most_frequent,
            feed,
            "merchant_category",
            len(synthetic.CATEGORIES),
        ),
        partial(synthetic.most_frequent, feed, "location", len(synthetic.COUNTRIES)),
    )
