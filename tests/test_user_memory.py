"""Tests for the stateful streaming lag, its state timeouts and its checkpoint.

Results are compared with a pure-Python reference implementation and hand-computed values.
"""

import random
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    index_by_key,
    list_data_files,
    create_df,
    make_payment,
    payments,
    records,
)
from txguard.functions.instants import MINUTE
from txguard.schemas import RECEIVED_TRANSACTION_SCHEMA, USER_STATE_SCHEMA
from txguard.session import clone_session
from txguard.streaming import replay as replaying
from txguard.streaming import scoring, slices
from txguard.streaming.job import ForeachBatchJob
from txguard.streaming.replay import Recording, replay
from txguard.streaming.scoring import compute_prior_user_profiles
from txguard.streaming.tracking import ShadowDetector, UserTracker
from txguard.streaming.user_memory import with_previous_event_from_state

STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"


def run(job, *batches):
    """Replay each list of payments as one daily micro-batch and return the job."""
    rows = [
        {**row, "received_at": at("12:00", day)}
        for day, batch in enumerate(batches)
        for row in batch
    ]
    replay(job, Recording(payments(job.spark, rows)))
    return job


def get_state_metric(job, name):
    return [batch[name] for batch in records(job.progress.state().orderBy("batch_id"))]


def compute_expected_previous_rows(batches):
    """Map each transaction ID to the user's previous (event time, location), or to "late"."""
    expected, state, watermark = {}, {}, datetime.min.replace(tzinfo=UTC)
    for rows in batches:
        state = {
            user: event
            for user, event in state.items()
            if event[0] + 20 * MINUTE >= watermark
        }
        for row in sorted(rows, key=lambda row: (row["event_ts"], row["txn_id"])):
            if row["event_ts"] <= watermark:
                expected[row["txn_id"]] = "late"
            else:
                expected[row["txn_id"]] = state.get(row["user_id"], (None, None))
                state[row["user_id"]] = row["event_ts"], row["location"]
        watermark = max(watermark, *(row["event_ts"] - 15 * MINUTE for row in rows))
    return expected


def collect_previous_rows(job):
    return {
        row["txn_id"]: (
            "late" if row["live_verdict"] == "LATE" else (row["prev_ts"], row["place"])
        )
        for row in records(
            job.output.read().withColumnRenamed("prev_location", "place")
        )
    }


@pytest.mark.parametrize("slice_rows", [1, 7, 1000])
def test_streaming_lag_matches_reference_for_any_slice_size(spark, folder, slice_rows):
    rng = random.Random(slice_rows)
    ids = iter(rng.sample(range(10_000), 600))
    users = ["hot"] * 20 + [f"U{n}" for n in range(39)] + [""]
    batches = [
        [
            make_payment(
                next(ids),
                rng.choice(users),
                "10:00",
                rng.choice("XYZ"),
                event_ts=at("10:00")
                + (20 * batch_id + 5 * rng.randint(-6, 6)) * MINUTE,
            )
            for _ in range(150)
        ]
        for batch_id in range(4)
    ]
    job = run(ShadowDetector(spark, folder, slice_rows=slice_rows), *batches)
    assert collect_previous_rows(job) == compute_expected_previous_rows(batches)
    assert not any(get_state_metric(job, "dropped_rows"))


def test_hot_key_duplicates_are_distributed_across_tasks(spark, folder):
    hot_key_rows = [make_payment(n, "hot", "10:00") for n in range(8000)]
    job = run(ShadowDetector(spark, folder, slice_rows=100), hot_key_rows)
    assert collect_previous_rows(job) == compute_expected_previous_rows([hot_key_rows])
    assert (
        max(
            pq.read_metadata(path).num_rows for path in list_data_files(job.output.path)
        )
        < 2000
    )


def test_stream_handles_timestamps_outside_pandas_range(spark, folder):
    far_past = datetime(1601, 1, 1, tzinfo=UTC)
    far_future = datetime(9999, 1, 1, tzinfo=UTC)
    timestamps = [
        far_past,
        far_past + MINUTE,
        far_future,
        far_future + MINUTE,
        at("10:00"),
    ]
    batches = [
        [make_payment(n, "A", "10:00", event_ts=ts)] for n, ts in enumerate(timestamps)
    ]
    assert collect_previous_rows(
        run(ShadowDetector(spark, folder), *batches)
    ) == compute_expected_previous_rows(batches)


def test_batch_writes_state_only_for_updated_and_evicted_users(spark, folder):
    initial_batch = [
        make_payment(n, f"U{n}", "10:00" if n < 100 else "10:30") for n in range(300)
    ]
    small_batches = [
        [make_payment(300, "U299", "10:40")],
        [make_payment(301, "U298", "10:41")],
    ]
    job = run(UserTracker(spark, folder), initial_batch, *small_batches)
    assert get_state_metric(job, "updated_rows") == [300, 1, 1]
    assert get_state_metric(job, "evicted_rows") == [0, 0, 100]
    assert get_state_metric(job, "state_rows") == [300, 300, 200]


def test_timeouts_survive_restart_and_fire_only_after_watermark_passes(spark, folder):
    first_batch = [
        make_payment(1, "gone", "09:59:59.999999"),
        make_payment(2, "kept", "10:00:00.000999"),
    ]
    for rows in (first_batch, [make_payment(3, "clock", "10:35:00.000999")]):
        payments(spark, rows).coalesce(1).write.parquet(f"{folder}/feed", mode="append")
        job = UserTracker(spark, f"{folder}/job")
        stream_df = spark.readStream.schema(RECEIVED_TRANSACTION_SCHEMA).parquet(
            f"{folder}/feed"
        )
        job.run(stream_df, availableNow=True)
    state_df = job.memory.stored(job.memory.batches()[-1])
    assert index_by_key(state_df, "user_id", "expires_at") == {
        "kept": at("10:20"),
        "clock": at("10:55"),
    }


@pytest.mark.parametrize(
    "provider", ["HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"]
)
def test_state_reader_reports_all_changes_without_modifying_checkpoint(
    spark, folder, provider
):
    conf = {
        "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORE_PACKAGE}.{provider}"
    }
    job = run(
        UserTracker(clone_session(spark, conf), f"{folder}/job"),
        [
            make_payment(1, "A", "10:00"),
            make_payment(2, "B", "10:10"),
            make_payment(3, "idle at once", "09:00"),
        ],
        [
            make_payment(4, "A", "10:00"),
            make_payment(5, "B", "10:05", "India"),
            make_payment(6, "late", "09:55"),
        ],
        [make_payment(7, "C", "10:36")],
        [make_payment(8, "A", "12:00"), make_payment(9, "B", "10:30")],
    )
    checkpoint_dir = Path(job.memory.path)
    state_reader = job.memory
    original_contents = {
        path: path.read_bytes() for path in checkpoint_dir.rglob("*") if path.is_file()
    }
    expected = [
        (0, "A", "inserted", at("10:00"), "Japan"),
        (0, "B", "inserted", at("10:10"), "Japan"),
        (1, "B", "updated", at("10:05"), "India"),
        (2, "A", "expired", None, None),
        (2, "C", "inserted", at("10:36"), "Japan"),
        (3, "A", "inserted", at("12:00"), "Japan"),
        (3, "B", "expired", None, None),
        (3, "C", "expired", None, None),
    ]

    def collect_changes():
        rows = records(state_reader.changes())
        assert all(
            row.pop("batch_date") == at("00:00", row["batch_id"]).date() for row in rows
        )
        return sorted(tuple(row.values()) for row in rows)

    assert collect_changes() == expected
    exported_df = state_reader.export(f"{folder}/state", batch_id=2)
    assert index_by_key(exported_df, "user_id", "last_location") == {
        "B": "India",
        "C": "Japan",
    }
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )

    (checkpoint_dir / "commits" / "0").unlink()
    assert collect_changes() == expected[3:]
    with pytest.raises(ValueError, match="batch 0"):
        state_reader.read(0)


@pytest.fixture
def backlogs(monkeypatch):
    """Set the backlog threshold to zero so that even small batches are treated as a backlog."""
    monkeypatch.setattr(replaying, "BACKLOG_BYTES", 0)


def generate_churning_user_payments():
    """Generate three daily batches of random payments for 400 users, some close to midnight."""
    rng, ids = random.Random(7), iter(range(10_000))

    def make_user_payment(user, day, minutes):
        event_ts = at("00:00", day) + minutes * MINUTE
        return make_payment(
            next(ids), f"U{user}", "10:00", rng.choice("XYZ"), event_ts=event_ts
        )

    return [
        [
            make_user_payment(rng.randrange(400), day, rng.randrange(1380))
            for _ in range(800)
        ]
        + [
            make_user_payment(user, day, 1440 - rng.randrange(45))
            for user in range(0, 400, 20)
        ]
        + [
            make_user_payment(user, day, rng.randint(-25, 5))
            for user in range(0, 400, 40)
        ]
        for day in range(3)
    ]


def count_state_input_rows(job, batches):
    """Replay the batches and return the stateful operator's input row count for each."""
    plans, original_running = [], job.running

    @contextmanager
    def run_and_capture_plan(*streams):
        with original_running(*streams) as query:
            yield query
            plans.append(query._jsq.streamingQuery().lastExecution().executedPlan())

    def count_shuffled_rows(plan):
        while plan.nodeName() != "FlatMapGroupsInPandasWithState":
            plan = plan.children().head()
        while plan.nodeName() != "Exchange":
            plan = plan.children().head()
        return plan.metrics().apply("shuffleRecordsWritten").value()

    job.running = run_and_capture_plan
    run(job, *batches)
    return list(map(count_shuffled_rows, plans))


def test_users_expiring_within_backlog_bypass_stateful_operator(
    spark, folder, backlogs
):
    batches = generate_churning_user_payments()
    job = ShadowDetector(spark, folder)
    input_counts = count_state_input_rows(job, batches)
    assert collect_previous_rows(job) == compute_expected_previous_rows(batches)
    assert len(input_counts) == 3 and max(input_counts) < 120


def test_heavily_loaded_bloom_filter_excludes_most_unseen_users(
    spark, folder, backlogs, monkeypatch
):
    monkeypatch.setattr(slices, "ROSTER_WORDS", 256)
    initial_batch = [make_payment(n, f"U{n}", "23:59") for n in range(600)]
    new_user_rows = [
        make_payment(
            n, f"U{n}", "10:00", event_ts=at("10:00" if n % 500 else "23:59", 1)
        )
        for n in range(600, 20_600)
    ]
    known_user_rows = [
        make_payment(-n, f"U{n}", "10:00", event_ts=at("00:01", 1))
        for n in range(1, 51)
    ]
    batches = [initial_batch, new_user_rows + known_user_rows]
    job = ShadowDetector(spark, folder)
    input_counts = count_state_input_rows(job, batches)
    assert collect_previous_rows(job) == compute_expected_previous_rows(batches)
    # With only one bit set per user, about 720 of the new users would be false positives.
    assert input_counts[1] < 200


def test_packed_rows_add_no_key_column_and_handle_user_id_collision(spark, folder):
    colliding_user_id = "0" * 33
    batches = [
        [
            make_payment(1, colliding_user_id, "10:00", "India"),
            make_payment(2, "0", "10:00"),
        ],
        [make_payment(3, "0", "10:01")],
        [make_payment(4, colliding_user_id, "10:02")],
    ]
    job = run(ShadowDetector(spark, folder), *batches)
    assert collect_previous_rows(job) == compute_expected_previous_rows(batches)
    expiry_by_user = index_by_key(job.memory.read(), "user_id", "expires_at")
    assert expiry_by_user == {colliding_user_id: at("10:22"), "0": at("10:21")}
    state_df = spark.read.format("statestore").load(job.memory.path)
    assert state_df.select("key.*").columns == ["user_id"]


def test_backlog_produces_same_state_with_or_without_startup_catch_up(
    spark, folder, backlogs
):
    restarted_job, continuous_job = (
        UserTracker(spark, f"{folder}/{name}") for name in ("first", "second")
    )
    continuous_job.catches_up_at_start = False
    change_dfs = [
        run(job, *generate_churning_user_payments()).memory.changes()
        for job in (restarted_job, continuous_job)
    ]
    assert (
        Counter(change_dfs[0].collect())
        == Counter(change_dfs[1].collect())
        != Counter()
    )


def test_initial_state_is_not_stored_for_users_expiring_in_first_batch(spark, folder):
    state_rows = [
        {
            "user_id": f"U{n}",
            "last_event_ts": at("09:59", day=n // 199),
            "last_location": "India",
        }
        for n in range(200)
    ]
    create_df(spark, state_rows, USER_STATE_SCHEMA).write.parquet(f"{folder}/saved")

    class InitialStateDetector(ShadowDetector):
        def plan(self, stream):
            initial_state_df = stream.sparkSession.readStream.schema(
                USER_STATE_SCHEMA
            ).parquet(f"{folder}/saved")
            lagged_df = with_previous_event_from_state(
                stream, saved=initial_state_df, memory=self.memory
            )
            return lagged_df.withColumn(
                "live_verdict", F.when(lagged_df.is_late, "LATE")
            )

    first_batch = [
        make_payment(n, f"U{n // 2}", "10:00" if n % 2 else "12:00") for n in range(199)
    ]
    job = run(
        InitialStateDetector(spark, f"{folder}/job"),
        first_batch,
        [make_payment(199, "U199", "12:01")],
    )
    expected = {
        n: (at("09:59"), "India") if n % 2 else (at("10:00"), "Japan")
        for n in range(198)
    }
    expected |= {198: (at("09:59"), "India"), 199: (at("09:59", day=1), "India")}
    assert collect_previous_rows(job) == expected
    assert sum(get_state_metric(job, "updated_rows")) < 120


@pytest.mark.parametrize("user_groups", [1, 5])
def test_bucketed_state_tracks_previous_row_per_user(spark, folder, user_groups):
    batches = generate_churning_user_payments()
    job = run(
        ShadowDetector(spark, folder, slice_rows=7, user_groups=user_groups), *batches
    )
    assert collect_previous_rows(job) == compute_expected_previous_rows(batches)
    assert (
        max(get_state_metric(job, "state_rows"))
        <= user_groups
        < job.memory.read().count()
    )


class HabitRecorder(ForeachBatchJob):
    def plan(self, *streams):
        return compute_prior_user_profiles(*streams)

    def process(self, batch_df, batch_id):
        self.seen = sorted(tuple(row.values()) for row in records(batch_df))


def test_batch_loads_profiles_only_for_its_users_across_restarts(spark, folder):
    other_user_rows = [make_payment(n, f"U{n}", "09:00") for n in range(100)]
    history_rows = [
        make_payment(100 + n, "A", "10:00", "XXY"[n % 3], amount=0.0) for n in range(30)
    ]
    second_batch = [
        make_payment(200, "A", "10:01", "Y", amount=0.0, event_ts=at("08:00"))
    ]
    job = HabitRecorder(spark, f"{folder}/job")
    for rows in (
        other_user_rows + history_rows,
        second_batch,
        [make_payment(201, "A", "10:02"), make_payment(202, "new", "10:02")],
    ):
        payments(spark, rows).repartition(3).write.parquet(
            f"{folder}/feed", mode="append"
        )
        stream_df = spark.readStream.schema(RECEIVED_TRANSACTION_SCHEMA).parquet(
            f"{folder}/feed"
        )
        job.run(stream_df, availableNow=True)
    assert job.seen == [
        ("A", "X", 20, 0, at("10:00"), 128, at("10:00")),
        ("A", "Y", 11, 0, at("10:01"), 200, at("08:00")),
    ]
    assert get_state_metric(job, "updated_rows") == [101, 1, 2]


def test_bucketed_state_tracks_profile_per_user(spark, folder, monkeypatch):
    monkeypatch.setattr(scoring, "HABIT_GROUPS", 2)
    initial_batch = [
        make_payment(n, f"U{n % 50}", "09:00", amount=0.0) for n in range(100)
    ]
    job = HabitRecorder(spark, f"{folder}/job")
    for rows in (
        initial_batch,
        [make_payment(100, "U7", "10:00"), make_payment(101, "new", "10:00")],
    ):
        payments(spark, rows).write.parquet(f"{folder}/feed", mode="append")
        stream_df = spark.readStream.schema(RECEIVED_TRANSACTION_SCHEMA).parquet(
            f"{folder}/feed"
        )
        job.run(stream_df, availableNow=True)
    assert job.seen == [("U7", "Japan", 2, 0, at("09:00"), 57, at("09:00"))]
    assert get_state_metric(job, "state_rows") == [2, 2]
