"""Read-only access to the per-user state in a streaming checkpoint."""

import json
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType, TimestampType

from txguard.functions.instants import utc_date
from txguard.schemas import USER_STATE_SCHEMA, build_schema
from txguard.sources import files
from txguard.sources.scratch import materialize
from txguard.sources.tables import create_empty_df, read_table

STORED_USER_SCHEMA = StructType(
    [
        *USER_STATE_SCHEMA,
        *build_schema(expires_at=TimestampType(), received_at=TimestampType()),
    ]
)
STATE_CHANGE_SCHEMA = build_schema(
    batch_id=LongType(),
    batch_date=DateType(),
    user_id=StringType(),
    state_change=StringType(),
    last_event_ts=TimestampType(),
    last_location=StringType(),
)


def list_committed_batches(spark: SparkSession, checkpoint_path: str) -> list[int]:
    """Return the sorted IDs of the committed batches still retained under ``minBatchesToRetain``."""
    names = files.list_names(spark, f"{checkpoint_path}/commits", "", missing_ok=True)
    return sorted(int(name) for name in names if name.isdigit())


@dataclass(frozen=True)
class UserStateReader:
    """Reads the checkpoint of a query that uses the ``user_memory`` state format.

    Timers fire one batch after the watermark advances. A user is treated as expired as soon as the
    watermark passes their expiry, so results do not depend on whether that next batch has run.
    """

    spark: SparkSession
    path: str

    def batches(self) -> list[int]:
        return list_committed_batches(self.spark, self.path)

    def stored(self, batch_id: int) -> DataFrame:
        """Return every user in the state store after a batch, with their expiry time."""
        return _flatten_user_state(self._state_source(batchId=batch_id))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return the unexpired users and their ``expires_at`` after a batch (default: latest)."""
        retained_ids = self.batches()
        if batch_id is None and not retained_ids:
            return create_empty_df(self.spark, STORED_USER_SCHEMA).drop("received_at")
        batch_id = retained_ids[-1] if batch_id is None else batch_id
        if batch_id not in retained_ids:
            raise ValueError(f"{self.path} does not hold batch {batch_id}")
        watermark = F.timestamp_millis(F.lit(self._watermark_ms_after(batch_id)))
        return (
            self.stored(batch_id)
            .filter(F.col("expires_at") >= watermark)
            .drop("received_at")
        )

    def export(self, output_path: str, batch_id: int | None = None) -> DataFrame:
        """Write the unexpired users to a new table, usable as another detector's initial state."""
        self.read(batch_id).select(*USER_STATE_SCHEMA.names).write.parquet(output_path)
        return read_table(self.spark, output_path, USER_STATE_SCHEMA)

    def changes(self) -> DataFrame:
        """Return the users inserted, updated or expired per batch, from the state change feed.

        ``batch_date`` is the UTC date of the batch's latest arrival. If early batches have been
        purged, the oldest retained batch is the baseline. Requires RocksDB changelog checkpointing.
        """
        retained_ids = self.batches()
        reported_ids = retained_ids if retained_ids[:1] == [0] else retained_ids[1:]
        if not reported_ids:
            return create_empty_df(self.spark, STATE_CHANGE_SCHEMA)
        change_feed = self._state_source(
            readChangeFeed=True,
            changeStartBatchId=reported_ids[0],
            changeEndBatchId=reported_ids[-1],
        ).select("key", "value", "batch_id")
        if reported_ids != retained_ids:
            baseline = self._state_source(batchId=retained_ids[0]).select(
                "key", "value"
            )
            change_feed = change_feed.unionByName(
                baseline.withColumn("batch_id", F.lit(retained_ids[0]))
            )
        change_feed = materialize(_flatten_change_feed(change_feed), "state-feed")
        watermarks = pa.table(
            {
                "batch_id": retained_ids,
                "ms": list(map(self._watermark_ms_after, retained_ids)),
            }
        )
        changes = _compute_net_changes(
            change_feed, self.spark.createDataFrame(watermarks), retained_ids[-1]
        )
        batch_dates = change_feed.groupBy("batch_id").agg(
            utc_date(F.max("received_at")).alias("batch_date")
        )
        dated_changes = changes.join(F.broadcast(batch_dates), "batch_id")
        return dated_changes.filter(F.col("batch_id") >= reported_ids[0]).select(
            *STATE_CHANGE_SCHEMA.names
        )

    def _state_source(self, **options: int | bool) -> DataFrame:
        return self.spark.read.format("statestore").options(**options).load(self.path)

    def _watermark_ms_after(self, batch_id: int) -> int:
        commit = files.read_text(self.spark, f"{self.path}/commits/{batch_id}")
        return json.loads(commit.splitlines()[-1])["nextBatchWatermarkMs"]


def _flatten_user_state(state: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten the state to one row per user, whether it is keyed by user or by user group."""
    if _is_grouped_state(state):
        members = F.inline(F.arrays_zip(*_get_state_field_names(state)))
        users = state.select(*passthrough_cols, "value.groupState.*").select(
            *passthrough_cols, members
        )
    else:
        expires_ms = F.col("value.timeoutTimestamp").alias("expires_ms")
        users = state.select(
            *passthrough_cols, "key.user_id", "value.groupState.*", expires_ms
        )
    return users.select(*passthrough_cols, *_user_state_columns())


def _flatten_change_feed(change_feed: DataFrame) -> DataFrame:
    """Flatten the change feed to per-user rows. Deletes set only ``user_id`` and ``batch_id``."""
    versions = _flatten_user_state(change_feed, "batch_id")
    if not _is_grouped_state(change_feed):
        return versions
    members = F.coalesce("value.groupState.user_id", F.array())
    prev_members = F.lag(members).over(
        Window.partitionBy("key.user_id").orderBy("batch_id")
    )
    removed_users = change_feed.select(
        "batch_id", F.array_except(prev_members, members).alias("users")
    )
    deletes = removed_users.select("batch_id", F.explode("users").alias("user_id"))
    return versions.unionByName(deletes, allowMissingColumns=True)


def _get_state_field_names(state: DataFrame) -> list[str]:
    return state.schema["value"].dataType["groupState"].dataType.names


def _is_grouped_state(state: DataFrame) -> bool:
    return "user_id" in _get_state_field_names(state)


def _user_state_columns() -> list[Column]:
    return [
        F.col("user_id"),
        F.timestamp_micros("event_us").alias("last_event_ts"),
        F.col("location").alias("last_location"),
        F.timestamp_millis("expires_ms").alias("expires_at"),
        F.timestamp_micros("received_us").alias("received_at"),
    ]


def _compute_net_changes(
    change_feed: DataFrame, watermarks: DataFrame, last_batch_id: int
) -> DataFrame:
    """Derive the inserts, updates and expirations from each user's state versions.

    A version takes effect in the batch that wrote it and may expire in the last batch that stores
    it. Each retained batch has at most one version per user and exactly one row in ``watermarks``.
    """
    user_window = Window.partitionBy("user_id").orderBy("batch_id")
    versions = change_feed.withColumn(
        "until", F.lead("batch_id", default=last_batch_id + 1).over(user_window) - 1
    )
    for batch_col, flag_col in (("batch_id", "at_first"), ("until", "at_last")):
        is_active = F.coalesce(F.unix_millis("expires_at") >= F.col("ms"), F.lit(False))
        batch_watermarks = F.broadcast(watermarks.toDF(batch_col, "ms"))
        versions = (
            versions.join(batch_watermarks, batch_col)
            .withColumn(flag_col, is_active)
            .drop("ms")
        )

    user_state = F.struct("last_event_ts", "last_location")
    start_state, end_state = (
        F.when(F.col(flag_col), user_state) for flag_col in ("at_first", "at_last")
    )
    transitions = [
        ("batch_id", F.col("earlier"), start_state),
        ("until", start_state, end_state),
    ]
    transition_structs = (
        F.struct(
            F.col(batch_col).alias("batch_id"),
            before.alias("before"),
            after.alias("after"),
        )
        for batch_col, before, after in transitions
    )
    change_type = F.when(F.isnull("before"), "inserted").when(
        F.isnull("after"), "expired"
    )
    return (
        versions.withColumn("earlier", F.lag(end_state).over(user_window))
        .select("user_id", F.inline(F.array(*transition_structs)))
        .filter(~F.equal_null("before", "after"))
        .select(
            "batch_id",
            "user_id",
            change_type.otherwise("updated").alias("state_change"),
            "after.*",
        )
    )
