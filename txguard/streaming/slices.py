"""Executor-side functions for ``user_memory``: slicing, state updates and slice reassembly.

A *slice* is a bounded chunk of a batch's rows, sorted by user, event time and ID. A *tail* is a
user's last row in a slice. Only tails are applied to the user's state; the full rows pass through
the stateful operator as one serialized Arrow payload per slice (the ``parcel`` column). Given a
Bloom filter of the users in state (``roster``), tails also skip the state lookup if their user
has no state either before or after the batch. A state row holds either one user or a *group* of
users in parallel arrays.
"""

import json
import sys
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAIL_OR_PARCEL = pa.schema(
    {
        "slice": pa.int64(),
        "user_id": pa.string(),
        "event_ts": pa.timestamp("us", "UTC"),
        "location": pa.string(),
        "received_at": pa.timestamp("us", "UTC"),
        "newest_ts": pa.timestamp("us", "UTC"),
        "parcel": pa.binary(),
    }
)
REPLY = pa.schema(
    {
        "slice": pa.int64(),
        "user_id": pa.string(),
        "prev_us": pa.int64(),
        "prev_location": pa.string(),
        "watermark_us": pa.int64(),
        "parcel": pa.binary(),
    }
)

# Bloom filter size in 64-bit words. False positives only affect performance.
ROSTER_WORDS = 1 << 18

_BATCH_ID = "streaming.sql.batchId"
_REPLY_COLUMNS = pd.Index(REPLY.names)
_ORDER = [(name, "ascending") for name in ("user_id", "is_live", "event_ts", "txn_id")]
_NO_WATERMARK = -(1 << 63)
# Tails are JSON objects, and an Arrow IPC stream never starts with this byte.
_TAIL_START = b"{"

# Maps each user ID to the (event time, location, arrival time) of that user's last event.
_StateByUser = dict[str, tuple]


class UserBloomFilter(NamedTuple):
    """Sparse Bloom filter of the users in state before a batch.

    ``words`` holds the indices of the non-zero words and ``bits`` holds their values.
    """

    batch_id: int
    words: np.ndarray
    bits: np.ndarray


def cut(
    batches: Iterator[pa.RecordBatch],
    slice_rows: int,
    with_parcels: bool,
    roster: UserBloomFilter | None,
    delay_us: int,
    idle_ms: int,
) -> Iterator[pa.RecordBatch]:
    """Sort one range partition, split it into slices, and yield their tails and payloads.

    ``newest_ts`` is the maximum event time among the partition's live rows.
    """
    if not (input_batches := list(batches)):
        return
    task_context = TaskContext.get()
    sorted_table = pa.Table.from_batches(input_batches).sort_by(_ORDER)
    first_slice_id = task_context.partitionId() << 32
    max_event_ts = pc.max(sorted_table["event_ts"].filter(sorted_table["is_live"]))
    is_filter_current = roster is not None and task_context.getLocalProperty(
        _BATCH_ID
    ) == str(roster.batch_id)
    for slice_id, rows in enumerate(
        sorted_table.to_batches(slice_rows), first_slice_id
    ):
        users = rows["user_id"]
        tails = rows.filter(
            np.append(_find_user_boundaries(users), True)
            & _to_bool_mask(users.is_valid())
        )
        if is_filter_current and max_event_ts.is_valid and len(tails):
            next_watermark_ms = (max_event_ts.value - delay_us) // 1000
            tails = tails.filter(
                _needs_state(tails, roster, next_watermark_ms, idle_ms)
            )
        tail_columns = [
            tails[name] for name in ("user_id", "event_ts", "location", "received_at")
        ]
        constant_columns = pa.repeat(max_event_ts, len(tails)), pa.nulls(
            len(tails), pa.binary()
        )
        yield pa.record_batch(
            [np.full(len(tails), slice_id), *tail_columns, *constant_columns],
            TAIL_OR_PARCEL,
        )
        if with_parcels:
            payload = _serialize_rows(rows.drop_columns(["roster_word", "roster_bits"]))
            yield pa.RecordBatch.from_pylist(
                [{"slice": slice_id, "parcel": payload}], TAIL_OR_PARCEL
            )


def process_state_group(
    key: tuple[str],
    pdf_iter: Iterator[pd.DataFrame],
    state: GroupState,
    idle_ms: int,
    grouped: bool,
) -> Iterator[pd.DataFrame]:
    """Update state, emit each user's previous event per slice, and add the watermark to payloads.

    The key identifies a user, a user group or a payload's slice; a slice and a user may share the
    same key. On timeout this is called with no rows, and the state row's least recently active
    user has expired.
    """
    (name,) = key
    watermark_ms = state.getCurrentWatermarkMs()
    watermark_us = 1000 * watermark_ms or _NO_WATERMARK
    messages = (
        []
        if state.hasTimedOut
        else [x for pdf in pdf_iter for x in pdf.to_numpy()[:, -1]]
    )
    tails = json.loads(
        b"[%b]" % b",".join(msg for msg in messages if msg.startswith(_TAIL_START))
    )
    on_time_tails = [tail for tail in tails if tail["event_us"] > watermark_us]
    on_time_tails.sort(key=itemgetter("slice"))
    results, users = _advance_user_state(
        _load_state(name, state, grouped), on_time_tails, watermark_ms, idle_ms
    )
    _save_state(users, state, idle_ms, grouped)
    payloads = (msg for msg in messages if not msg.startswith(_TAIL_START))
    results += [
        (int(name), None, None, None, watermark_us, payload) for payload in payloads
    ]
    if results:
        yield pd.DataFrame(
            np.array(results, object), columns=_REPLY_COLUMNS, dtype=object
        )


def reassemble_slice(state_output: pa.Table, schema: pa.Schema) -> pa.Table:
    """Return one slice's live rows with ``is_late``, ``prev_ts`` and ``prev_location`` added."""
    payload_row = state_output.filter(state_output["parcel"].is_valid())
    rows = pa.ipc.open_stream(payload_row["parcel"][0].as_buffer()).read_next_batch()
    users = rows["user_id"]
    event_times = rows["event_ts"]
    locations = rows["location"]
    is_late = _to_bool_mask(
        pc.less_equal(event_times.cast(pa.int64()), payload_row["watermark_us"][0])
    )

    # Index into the slice's rows followed by the state output, which supplies the previous event
    # for each user's first on-time row.
    state_index = pc.index_in(users, state_output["user_id"]).fill_null(-1).to_numpy()
    is_first = np.append(True, _find_user_boundaries(users) | is_late[:-1])
    has_no_prev = (
        is_late | _to_bool_mask(users.is_null()) | (is_first & (state_index < 0))
    )
    prev_index = pa.array(
        np.where(is_first, len(rows) + state_index, np.arange(len(rows)) - 1),
        mask=has_no_prev,
    )
    all_times = pa.chunked_array(
        [event_times, *state_output["prev_us"].cast(event_times.type).chunks]
    )
    all_locations = pa.chunked_array([locations, *state_output["prev_location"].chunks])
    new_columns = (
        pa.array(is_late),
        all_times.take(prev_index),
        all_locations.take(prev_index),
    )
    enriched = pa.table(
        [*rows.drop_columns("is_live").columns, *new_columns], schema=schema
    )
    return enriched.filter(rows["is_live"])


def _needs_state(
    tails: pa.RecordBatch, roster: UserBloomFilter, next_watermark_ms: int, idle_ms: int
) -> np.ndarray:
    """Flag tails whose user may have state before or after the batch, or span multiple slices."""
    event_times_ms = tails["event_ts"].cast(pa.int64()).fill_null(0).to_numpy() // 1000
    user_bits = tails["roster_bits"].to_numpy()
    filter_bits = np.zeros(ROSTER_WORDS, np.int64)
    filter_bits[roster.words] = roster.bits
    is_in_filter = filter_bits[tails["roster_word"].to_numpy()] & user_bits == user_bits
    needs_state = is_in_filter | (
        np.maximum(event_times_ms + idle_ms, 1) >= next_watermark_ms
    )
    needs_state[[0, -1]] = True
    return needs_state


def _advance_user_state(
    users: _StateByUser, tails: list[dict], watermark_ms: int, idle_ms: int
) -> tuple[list[tuple], _StateByUser]:
    """Apply tails to the user state and return their previous events and the unexpired users.

    When processing a backlog, most users expire before their batch ends and are never stored.
    """
    prev_events = []
    for tail in tails:
        user_id = tail["user_id"]
        if (last_event := users.get(user_id)) and _compute_expiry_ms(
            last_event, idle_ms
        ) >= watermark_ms:
            prev_events.append(
                (tail["slice"], user_id, last_event[0], last_event[1], None, None)
            )
        users[user_id] = tail["event_us"], tail["location"], tail.get("received_us")
    next_watermark_ms = max(
        [watermark_ms, *(tail.get("coming_watermark_ms", 0) for tail in tails)]
    )
    active_users = {
        user: event
        for user, event in users.items()
        if _compute_expiry_ms(event, idle_ms) >= next_watermark_ms
    }
    return prev_events, active_users


def _load_state(name: str, state: GroupState, grouped: bool) -> _StateByUser:
    if not state.exists:
        return {}
    if not grouped:
        return {name: state.get}
    user_ids, _, *columns = state.get
    return dict(zip(user_ids, zip(*columns)))


def _save_state(
    users: _StateByUser, state: GroupState, idle_ms: int, grouped: bool
) -> None:
    """Save the state with a timeout at the earliest expiry, or remove it if no users remain."""
    if users:
        last_events = list(users.values())
        expiries = [_compute_expiry_ms(event, idle_ms) for event in last_events]
        state.update(
            (list(users), expiries, *map(list, zip(*last_events)))
            if grouped
            else last_events[0]
        )
        state.setTimeoutTimestamp(min(expiries))
    elif state.exists:
        state.remove()


def _compute_expiry_ms(last_event: tuple, idle_ms: int) -> int:
    """Return the timeout timestamp for a user's last event.

    Timeouts must be after the epoch, and fire once the watermark is strictly past them.
    """
    return max(last_event[0] // 1000 + idle_ms, 1)


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    buffer = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(buffer, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return buffer.getvalue().to_pybytes()


def _find_user_boundaries(users: pa.Array) -> np.ndarray:
    """For each row but the last, flag whether the next user differs. Nulls never compare equal."""
    return ~_to_bool_mask(pc.equal(users[:-1], users[1:]))


def _to_bool_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.fill_null(False).to_numpy(zero_copy_only=False)
