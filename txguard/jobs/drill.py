"""Fraud simulation: inject fraud into synthetic traffic, run the detector, and compare with the labels."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from txguard.functions.instants import WEEK
from txguard.operators import synthetic
from txguard.operators.classify import filter_valid_transactions
from txguard.operators.messages import encode_transactions
from txguard.schemas import build_schema
from txguard.settings import Rules
from txguard.sources.ledgers import ParquetLedgers
from txguard.sources.scratch import materialize, temporary_tables
from txguard.sources.tables import replace_table
from txguard.sources.topics import FileTopic
from txguard.streaming.detector import Detector
from txguard.streaming.replay import Recording, replay

INJECTED_FRAUD_SCHEMA = build_schema(
    txn_id=LongType(), drawn_reason=StringType(), injected_reason=StringType()
)


def run_fraud_simulation(
    spark: SparkSession,
    folder: str,
    count: int,
    start: datetime,
    *,
    fraud_share: float = synthetic.FRAUD_RATE,
    seed: int = synthetic.SEED,
    rules: Rules = Rules(),
    categories: Sequence[str] = synthetic.CATEGORIES,
    locations: Sequence[str] = synthetic.COUNTRIES,
) -> DataFrame:
    """Return each ledger row with its detected ``fraud_reason`` and its sampled and injected labels.

    ``folder`` must be new. The unlabelled ``messages``, their ``labels`` and the simulation's own
    ``ledgers`` are written to it separately. Messages arrive at their event time, so none is late
    and the verdicts do not depend on batch boundaries. Each batch covers one week of messages.
    """
    generator_options = {"categories": categories, "locations": locations, "seed": seed}
    baseline_df = filter_valid_transactions(
        synthetic.generate_transactions(spark, count, start, **generator_options)
    )
    countries = synthetic.most_frequent(baseline_df, "location", len(locations))
    topic = FileTopic(f"{folder}/messages")
    with temporary_tables(spark):
        traffic_df = synthetic.inject_fraud(
            baseline_df, countries, fraud_share, rules, seed
        )
        traffic_df = materialize(traffic_df, "drill-traffic")
        topic.publish(
            encode_transactions(traffic_df, F.col("event_ts").alias("received_at")),
            "drill",
        )
        labels_df = replace_table(
            traffic_df.dropna(subset="drawn_reason"),
            folder,
            "labels",
            INJECTED_FRAUD_SCHEMA,
        )

    ledgers = ParquetLedgers(spark, f"{folder}/ledgers")
    detector = Detector(spark, f"{folder}/detector", ledgers, rules)
    replay(detector, Recording(topic.read(spark)), every=WEEK)
    ledger_df = ledgers.history().withColumnsRenamed(
        {"id": "txn_id", "timestamp": "event_ts"}
    )
    return ledger_df.join(labels_df, "txn_id", "left").select(
        *baseline_df.columns, "drawn_reason", "injected_reason", "fraud_reason"
    )
