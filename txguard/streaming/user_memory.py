"""Streaming lag that keeps each active user's last transaction in Spark's state store.

Grouping by user would send all of a hot key's rows in a batch to one task. To avoid that skew:

1. The batch is range-partitioned by user, event time and id, and split into evenly sized slices.
2. The stateful operator receives one row per user and slice. It returns the row preceding each
   slice, stores the last row, and sets the event-time timeout at which the user's state expires.
3. Each slice computes its own lag, seeded with the rows returned by the stateful operator.

A batch therefore reads and writes state only for its own users. Each task holds an even share of
the batch in memory, so limit the source's batch size wherever a backlog can build up.

Spark calls Python once per state row that a batch touches, at about a millisecond per call. In a
backlog, most users appear and time out within the same batch. On startup, a job therefore reads
from its checkpoint which users have state, so those transient users skip step 2 in its first batch.

If every batch is large, ``user_groups`` can instead hash users into a fixed number of state rows.
This bounds the calls regardless of the user count, but a batch fully rewrites each group it touches.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from txguard.functions.instants import (
    MILLISECOND,
    to_interval_string,
    to_micros,
    shift_timestamp,
)
from txguard.operators.classify import EVENT_ORDER
from txguard.schemas import MAX_TEXT_LENGTHS, build_schema
from txguard.settings import StreamTiming
from txguard.sources import files
from txguard.streaming import slices
from txguard.streaming.checkpoints import UserStateReader
from txguard.streaming.job import StreamJob, get_checkpoint_path

# Slices are hash-partitioned across tasks, so each task needs many of them to balance the load.
ROWS_PER_SLICE = 10_000
# Tuned for replays: a batch's Python calls take seconds, and a million users give ~25 KB state rows.
REPLAY_USER_GROUPS = 2048

# Timestamps are epoch microseconds because pandas cannot represent every date a message may contain.
STATE_SCHEMA = build_schema(
    event_us=LongType(), location=StringType(), received_us=LongType()
)
GROUP_STATE_SCHEMA = build_schema(
    user_id=ArrayType(StringType()),
    expires_ms=ArrayType(LongType()),
    **{field.name: ArrayType(field.dataType) for field in STATE_SCHEMA},
)

_ADDED_COLUMNS_SCHEMA = build_schema(
    is_late=BooleanType(), prev_ts=TimestampType(), prev_location=StringType()
)


class UserStateJob(StreamJob):
    """A streaming job that maintains per-user state, readable through ``memory``.

    ``user_groups`` is the number of state rows that users are hashed into; 0 means one row per user.
    It does not affect results, and a resumed job keeps the value from its first run.
    """

    partition_bytes = 16 << 20

    def __init__(self, spark: SparkSession, folder: str, user_groups: int = 0) -> None:
        super().__init__(spark, folder)
        if user_groups < 0:
            raise ValueError("user_groups must not be negative")
        self.memory = UserStateReader(spark, get_checkpoint_path(folder))
        # An existing checkpoint with no pinned group count has one state row per user.
        initial_groups = 0 if files.exists(spark, self.memory.path) else user_groups
        self.user_groups = int(self.pinned("user_groups", lambda: initial_groups))
        self.catches_up_at_start = not self.user_groups
        self.preferred_settings = {
            # Decoding costs far more than opening a file, so give each core several small partitions.
            "spark.sql.files.openCostInBytes": 512 << 10,
            "spark.sql.files.minPartitionNum": 3
            * spark.sparkContext.defaultParallelism,
            # With a lower limit, Spark checks buffer sizes after each row. The row limit still applies.
            "spark.sql.execution.arrow.maxBytesPerBatch": (1 << 31) - 1,
        }


def with_previous_event_from_state(
    transactions: DataFrame,
    timing: StreamTiming = StreamTiming(),
    saved: DataFrame | None = None,
    slice_rows: int = ROWS_PER_SLICE,
    partitions: int | None = None,
    memory: UserStateReader | None = None,
    user_groups: int = 0,
) -> DataFrame:
    """Add ``is_late``, ``prev_ts`` and ``prev_location`` to a stream of bookable transactions.

    A user's rows are ordered by batch, event time and id, so an older row in a later batch still
    becomes the previous event. A row is late if it is at or before Spark's watermark, which only
    applies once it is past the epoch. Late rows neither have nor become a previous event, and rows
    without a user and an event time pass through.

    ``saved`` is a ``USER_STATE_SCHEMA`` stream of initial state that arrives in the first batch and
    is ordered before that batch's rows. ``partitions`` sets the output partition count and defaults
    to that of the state store. ``memory`` reads the checkpoint this same query is about to start
    from. Neither ``memory`` nor ``user_groups`` affects results, but ``user_groups`` must not change
    for the lifetime of the checkpoint.
    """
    state_output = _apply_stateful_step(
        _split_into_slices(transactions, timing, memory, slice_rows, saved),
        timing,
        user_groups,
    )
    if partitions:
        # Shuffling the stateful operator's output directly fails, so apply a projection first.
        state_output = state_output.withColumn(
            "slice", -state_output.slice
        ).repartition(partitions, "slice")
    schema = StructType([*transactions.schema, *_ADDED_COLUMNS_SCHEMA]).toNullable()
    arrow_schema = to_arrow_schema(schema)
    return state_output.groupBy("slice").applyInArrow(
        lambda table: slices.reassemble_slice(table, arrow_schema), schema
    )


def track_user_state(
    transactions: DataFrame,
    timing: StreamTiming = StreamTiming(),
    memory: UserStateReader | None = None,
    user_groups: int = 0,
) -> DataFrame:
    """Maintain the per-user state without classifying rows. The stream's output can be discarded."""
    projected = transactions.select("user_id", *EVENT_ORDER, "location", "received_at")
    return _apply_stateful_step(
        _split_into_slices(
            projected, timing, memory, ROWS_PER_SLICE, with_parcels=False
        ),
        timing,
        user_groups,
    )


def _apply_stateful_step(
    sliced: DataFrame, timing: StreamTiming, user_groups: int
) -> DataFrame:
    """Apply the stateful operator, mapping ``slices.TAIL_OR_PARCEL`` rows to ``slices.REPLY`` rows."""
    rows = sliced.withWatermark("newest_ts", to_interval_string(timing.watermark_delay))
    # Spark drops rows whose watermark column is late, so move its metadata to a never-late column.
    watermark_metadata = rows.schema["newest_ts"].metadata
    last_event = F.struct(
        "slice",
        "user_id",
        F.unix_micros("event_ts").alias("event_us"),
        "location",
        F.unix_micros("received_at").alias("received_us"),
        F.unix_millis(shift_timestamp("newest_ts", -timing.watermark_delay)).alias(
            "coming_watermark_ms"
        ),
    )
    # Key each slice payload by slice number, padded beyond the max user id length to avoid collisions.
    payload_key = F.lpad(
        rows.slice.cast("string"), MAX_TEXT_LENGTHS["user_id"] + 1, "0"
    )
    state_key = rows.user_id
    is_grouped = user_groups > 0
    if is_grouped:
        state_key = F.when(
            state_key.isNotNull(),
            F.pmod(F.xxhash64(state_key), user_groups).cast("string"),
        )
    # Each column costs one pandas conversion per user, and numbers cost twice as much as strings.
    keyed = rows.select(
        F.coalesce(state_key, payload_key).alias("user_id"),
        F.lit(None).alias("never_late", metadata=watermark_metadata),
        F.coalesce("parcel", F.to_json(last_event).cast("binary")).alias("body"),
    )
    idle_ms = timing.idle_timeout // MILLISECOND

    def update_state(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState):
        return slices.process_state_group(key, frames, state, idle_ms, is_grouped)

    output_schema = from_arrow_schema(slices.REPLY)
    state_schema = GROUP_STATE_SCHEMA if is_grouped else STATE_SCHEMA
    return keyed.groupBy("user_id").applyInPandasWithState(
        update_state,
        output_schema,
        state_schema,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _split_into_slices(
    transactions: DataFrame,
    timing: StreamTiming,
    memory: UserStateReader | None,
    slice_rows: int,
    saved: DataFrame | None = None,
    with_parcels: bool = True,
) -> DataFrame:
    """Range-partition the transactions and split them into slices.

    Rows from ``saved`` have ``is_live`` set to false: they sort first and never advance the watermark.
    """
    rows = transactions.withColumn("is_live", F.lit(True))
    if saved is not None:
        initial_state = saved.dropna().toDF("user_id", "event_ts", "location")
        rows = rows.unionByName(
            initial_state.withColumn("is_live", F.lit(False)), allowMissingColumns=True
        )
    partitioned = rows.repartitionByRange("user_id", "is_live", *EVENT_ORDER)
    split_partition = partial(
        slices.cut,
        slice_rows=slice_rows,
        with_parcels=with_parcels,
        roster=_build_bloom_filter(memory) if memory else None,
        delay_us=to_micros(timing.watermark_delay),
        idle_ms=timing.idle_timeout // MILLISECOND,
    )
    with_bloom_position = partitioned.select("*", *_bloom_filter_position())
    return with_bloom_position.mapInArrow(
        split_partition, from_arrow_schema(slices.TAIL_OR_PARCEL)
    )


def _build_bloom_filter(memory: UserStateReader) -> slices.UserBloomFilter:
    """Build a Bloom filter, at most 4 MB in size, of the users with state before the next batch."""
    if not (committed := memory.batches()):
        return slices.UserBloomFilter(0, *np.zeros((2, 0), np.int64))
    positions = memory.read(committed[-1]).select(*_bloom_filter_position())
    words = positions.groupBy("roster_word").agg(F.bit_or("roster_bits")).toArrow()
    return slices.UserBloomFilter(
        committed[-1] + 1, *(column.to_numpy() for column in words.columns)
    )


def _bloom_filter_position() -> tuple[Column, Column]:
    """Return a user's Bloom filter word index and four-bit mask, from separate parts of one hash."""
    user_hash = F.xxhash64("user_id")
    bit_offsets = (
        F.shiftright(user_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 38, 44, 50)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in bit_offsets
    )
    word_index = F.pmod(user_hash, F.lit(slices.ROSTER_WORDS))
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return word_index.alias("roster_word"), bitmask.alias("roster_bits")
