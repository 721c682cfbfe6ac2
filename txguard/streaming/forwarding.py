"""Forward alerts to downstream systems as they are written to the ledger."""

from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txguard.operators.messages import encode_alerts
from txguard.schemas import ALERTS
from txguard.sources.ledgers import ParquetLedgers
from txguard.sources.topics import Topic
from txguard.streaming.job import ForeachBatchJob


class AlertForwarder(ForeachBatchJob):
    """Publishes a stream of alerts as JSON messages, with at-least-once delivery across restarts."""

    def __init__(self, spark: SparkSession, folder: str, destination: Topic) -> None:
        super().__init__(spark, folder)
        self.destination = destination

    def plan(self, *streams: DataFrame) -> DataFrame:
        return encode_alerts(super().plan(*streams))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.destination.publish(batch, self.batch_label(batch_id))


def forward_ledger_alerts(
    ledgers: ParquetLedgers, folder: str, topic: Topic, **trigger: Any
) -> None:
    """Forward alerts from every writer to ``ledgers``. Restart to pick up a new detector.

    Each source runs in its own query, because a checkpointed query's sources cannot change.
    """
    with ExitStack() as stack:
        queries = []
        for source, alerts in ledgers.streams(ALERTS).items():
            forwarder = AlertForwarder(ledgers.spark, f"{folder}/{source}", topic)
            queries.append(stack.enter_context(forwarder.running(alerts, **trigger)))
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
