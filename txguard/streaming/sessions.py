"""Incremental sessionization in which late rows can still extend or merge user sessions.

Spark's ``session_window`` emits a session only after the watermark has closed it, so it can
neither show open sessions nor accept very late rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    TimestampType,
)

from txguard.functions.instants import shift_timestamp, utc_date
from txguard.functions.money import round_to_cents, total
from txguard.operators.sessions import spans, array_union_agg, with_session_start
from txguard.schemas import MONEY_TOTAL_TYPE, build_schema
from txguard.session import persisted
from txguard.settings import StreamTiming
from txguard.sources.batch_tables import UpsertTable
from txguard.streaming.job import ForeachBatchJob

SESSION_SCHEMA = build_schema(
    user_id=StringType(),
    first_ts=TimestampType(),
    last_ts=TimestampType(),
    txn_count=LongType(),
    locations=ArrayType(StringType()),
    amount=MONEY_TOTAL_TYPE,
    is_current=BooleanType(),
    last_date=DateType(),
)

_SESSION_BOUND_COLUMNS = ["first_ts", "last_ts"]


class UserSessions(ForeachBatchJob):
    """Merges each batch of valid transactions into the affected sessions and upserts them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = StreamTiming().idle_timeout,
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        key_columns = ["user_id", *_SESSION_BOUND_COLUMNS]
        self.table = UpsertTable(
            spark,
            f"{folder}/sessions",
            SESSION_SCHEMA,
            key_columns,
            partition="last_date",
            owner="user_id",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_sessions_df = spans(
            batch,
            "event_ts",
            self.gap,
            F.count("*").alias("txn_count"),
            F.collect_set("location").alias("locations"),
            F.sum(round_to_cents()).alias("amount"),
        )
        with persisted(new_sessions_df):
            stored_sessions_df = self._within_reach(new_sessions_df, batch_id)
            sessions_df = new_sessions_df.unionByName(
                stored_sessions_df, allowMissingColumns=True
            )
            self.table.upsert(
                self._merge(sessions_df).hint("rebalance", "last_date"), batch_id
            )

    def read(self) -> DataFrame:
        current_df = (
            self.table.read().filter("is_current").drop("is_current", "last_date")
        )
        return current_df.withColumn("locations", F.size("locations").cast("bigint"))

    def _within_reach(self, new_sessions_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions that end late enough to merge with their user's new rows.

        A very late row only widens the partition scan for its own user's bucket.
        """
        lookback_df = new_sessions_df.groupBy("user_id").agg(
            shift_timestamp(F.min("first_ts"), -self.gap).alias("since")
        )
        start_partitions = self.table.cells_of(
            lookback_df.withColumn("last_date", utc_date("since"))
        )
        versions_df = self.table.versions(
            batch_id, self.table.cells_from(start_partitions)
        )
        candidates_df = versions_df.join(lookback_df, "user_id").filter(
            F.col("last_ts") >= F.col("since")
        )
        return self.table.newest(candidates_df).filter("is_current")

    def _merge(self, sessions_df: DataFrame) -> DataFrame:
        """Return the sessions with new rows, plus a tombstone for each superseded session."""
        is_stored = F.isnotnull("is_current")
        merged_df = (
            with_session_start(sessions_df, self.gap)
            .groupBy("user_id", "session_start")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("txn_count").alias("txn_count"),
                array_union_agg("locations").alias("locations"),
                total("amount").alias("amount"),
                F.collect_list(
                    F.when(is_stored, F.struct(*_SESSION_BOUND_COLUMNS))
                ).alias("absorbed"),
                F.bool_or(~is_stored).alias("gained_rows"),
            )
            .filter("gained_rows")
        )
        merged_bounds = F.array(F.struct(*_SESSION_BOUND_COLUMNS))
        versions_df = merged_df.select(
            "*",
            F.posexplode(F.array_union(merged_bounds, "absorbed")).alias(
                "position", "bounds"
            ),
        )
        return versions_df.withColumns(
            {
                **{name: F.col("bounds")[name] for name in _SESSION_BOUND_COLUMNS},
                "is_current": F.col("position") == 0,
                "last_date": utc_date("bounds.last_ts"),
            }
        )
