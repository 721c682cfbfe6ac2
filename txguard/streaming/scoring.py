"""Score streaming transactions with a saved model."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, TimestampType

from txguard.models.behaviour import (
    ARRIVAL_ORDER,
    USER_BASELINE_SCHEMA,
    log_amount,
    with_behaviour_features,
)
from txguard.models.fraud_score import FraudModel
from txguard.schemas import RECEIVED_TRANSACTION_SCHEMA, build_schema
from txguard.sources.batch_tables import AppendTable
from txguard.sources.scratch import materialize
from txguard.streaming.job import ForeachBatchJob

SCORE_ROW = build_schema(
    txn_id=LongType(),
    user_id=StringType(),
    received_at=TimestampType(),
    score=DoubleType(),
)

# State schema of a (user, location) profile. The last three fields describe its latest arrival.
_STORED_HABIT = build_schema(
    user_id=StringType(),
    location=StringType(),
    rows=LongType(),
    log_amounts=DoubleType(),
    received_us=LongType(),
    txn_id=LongType(),
    event_us=LongType(),
)

# Spark's per-key Python call takes milliseconds, so users are hashed into this many state keys.
HABIT_GROUPS = 1 << 15


class StreamingScorer(ForeachBatchJob):
    """Scores valid transactions received in arrival order, with the same results as a batch run.

    User profiles are kept in Spark's state store, bucketed by a hash of the user ID. A batch only
    reads and writes the buckets of its own users, regardless of how many batches preceded it.
    """

    def __init__(self, spark: SparkSession, folder: str, model_path: str) -> None:
        super().__init__(spark, folder)
        self.model = FraudModel.load(model_path)
        self.scores = AppendTable(spark, f"{folder}/scores", SCORE_ROW)

    def plan(self, *streams: DataFrame) -> DataFrame:
        transactions_df = (
            super().plan(*streams).select(*RECEIVED_TRANSACTION_SCHEMA.names)
        )
        return transactions_df.unionByName(
            compute_prior_user_profiles(transactions_df), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch, "batch")
        is_profile = F.isnotnull("rows")
        transactions_df = materialized_df.where(~is_profile).select(
            *RECEIVED_TRANSACTION_SCHEMA.names
        )
        profiles_df = materialized_df.where(is_profile).select(
            *USER_BASELINE_SCHEMA.names
        )
        features_df = with_behaviour_features(
            transactions_df, ARRIVAL_ORDER, profiles_df
        )
        self.scores.append(self.model.score(features_df), batch_id)


def compute_prior_user_profiles(transactions_df: DataFrame) -> DataFrame:
    """For each micro-batch, return its users' profiles as they were before that batch.

    Rows are pre-aggregated per Arrow batch before the shuffle to limit skew from hot keys.
    """
    columns = _STORED_HABIT.names

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sort_columns = ["received_us", "txn_id", "event_us"]
        aggregations = [
            ("rows", "sum"),
            ("log_amounts", "sum"),
            *((name, "last") for name in sort_columns),
        ]
        for batch in batches:
            sorted_table = pa.table(batch).sort_by(
                [(name, "ascending") for name in sort_columns]
            )
            profiles = sorted_table.group_by(
                ["user_id", "location"], use_threads=False
            ).aggregate(aggregations)
            yield from profiles.rename_columns(columns).to_batches()

    def update_profile_state(
        key: tuple[int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_profiles = (
            [tuple(profile) for profile in state.get[0]] if state.exists else []
        )
        profiles = {profile[:2]: profile for profile in stored_profiles}
        batch_user_ids = set()
        for pdf in pdf_iter:
            for profile in zip(*(pdf[name].tolist() for name in columns)):
                batch_user_ids.add(profile[0])
                if existing := profiles.get(profile[:2]):
                    sums = existing[2] + profile[2], existing[3] + profile[3]
                    profile = profile[:2] + sums + max(existing[4:], profile[4:])
                profiles[profile[:2]] = profile
        state.update((list(profiles.values()),))
        if prior_profiles := [
            profile for profile in stored_profiles if profile[0] in batch_user_ids
        ]:
            yield pd.DataFrame(prior_profiles, columns=columns, dtype=object)

    derived_columns = {
        "rows": F.lit(1).cast("long"),
        "log_amounts": log_amount(),
        "received_us": F.unix_micros("received_at"),
        "event_us": F.unix_micros("event_ts"),
    }
    grouped = (
        transactions_df.withColumns(derived_columns)
        .select(*columns)
        .mapInArrow(pre_aggregate, _STORED_HABIT)
        .withColumn("group", F.pmod(F.xxhash64("user_id"), F.lit(HABIT_GROUPS)))
        .groupBy("group")
    )
    state_schema = build_schema(habits=ArrayType(_STORED_HABIT))
    prior_profiles_df = grouped.applyInPandasWithState(
        update_profile_state,
        _STORED_HABIT,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    timestamp_columns = {"received_at": "received_us", "event_ts": "event_us"}
    result_df = prior_profiles_df.withColumns(
        {name: F.timestamp_micros(us) for name, us in timestamp_columns.items()}
    )
    return result_df.select(*USER_BASELINE_SCHEMA.names)
