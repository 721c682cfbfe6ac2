"""Compare the skew-safe operators with brute-force results on data with one hot key."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, index_by_key, make_payment, payments, records
from txguard import Rules
from txguard.operators.components import connected_components
from txguard.operators.ordering import (
    SLICE,
    KeyedWindow,
    running_count,
    running_min,
    running_sum,
    with_lag,
    with_running_aggregates,
)
from txguard.operators.percentiles import exact_percentiles
from txguard.operators.ranges import compute_trailing_totals
from txguard.operators.skew import HotKeys, skew_safe_join
from txguard.operators.trusted_location import (
    find_multi_location_runs,
    detect_travel_from_trusted,
)

ORDER = ["event_ts", "txn_id"]


def generate_skewed_rows(seed, count=900, duration_seconds=14_400):
    """Generate payments where about half belong to one user, and half of those share a timestamp."""
    rng = random.Random(seed)
    rows = []
    for txn_id in rng.sample(range(-count, count), count):
        user_id = "hot" if rng.random() < 0.5 else f"user {rng.randrange(150)}"
        offset_seconds = (
            3000
            if user_id == "hot" and rng.random() < 0.5
            else 30 * rng.randrange(duration_seconds // 30)
        )
        fields = {
            "event_ts": at("00:00") + timedelta(seconds=offset_seconds),
            "amount": float(rng.randrange(9)),
        }
        rows.append(
            make_payment(txn_id, user_id, "00:00", rng.choice("AAABBCD"), **fields)
        )
    return rows


def get_user_histories(rows):
    rows_by_user = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["event_ts"], row["txn_id"])):
        rows_by_user[row["user_id"]].append(row)
    return rows_by_user.values()


@pytest.fixture(scope="module")
def rows():
    return generate_skewed_rows(seed=1)


@pytest.mark.parametrize("partitions", [1, 7])
def test_lag_returns_previous_row(spark, rows, partitions):
    lagged_df = with_lag(
        payments(spark, rows).repartition(partitions), ["user_id"], ORDER, prev="txn_id"
    )
    assert index_by_key(lagged_df, "txn_id", "prev") == {
        row["txn_id"]: prev_row and prev_row["txn_id"]
        for history in get_user_histories(rows)
        for prev_row, row in zip([None, *history], history)
    }


@pytest.mark.parametrize("count", [12, 900])
def test_marks_one_last_row_per_key_even_if_row_is_sampled(spark, count):
    rows = generate_skewed_rows(seed=2, count=count)
    df = payments(spark, rows)
    marked_df = KeyedWindow(df, ["user_id"], ORDER).previous(
        df, {}, mark_last="is_last"
    )
    actual = sorted(row.txn_id for row in marked_df.filter("is_last").collect())
    assert actual == sorted(
        history[-1]["txn_id"] for history in get_user_histories(rows)
    )


def test_lag_with_null_and_invalid_utf8_keys(spark):
    key = F.when(F.col("id") % 2 == 0, F.unhex(F.lit("ff")).cast("string"))
    lagged_df = with_lag(
        spark.range(500).withColumn("key", key), ["key"], ["id"], prev="id"
    )
    assert index_by_key(lagged_df, "id", "prev") == {
        n: n - 2 if n > 1 else None for n in range(500)
    }


def test_running_aggregates_forward_backward_and_within_subgroups(spark, rows):
    df = payments(spark, rows)
    window = KeyedWindow(df, ["user_id"], ORDER)
    aggregates = {
        "spent": running_sum("amount"),
        "least_ahead": running_min("amount", backwards=True),
    }
    result_df = window.running(
        window.running(df, aggregates), {"visit": running_count()}, within=["location"]
    )
    actual = {
        row["txn_id"]: (row["spent"], row["least_ahead"], row["visit"])
        for row in records(result_df)
    }
    assert actual == {
        row["txn_id"]: (
            sum(other["amount"] for other in history[: n + 1]),
            min(other["amount"] for other in history[n:]),
            sum(other["location"] == row["location"] for other in history[: n + 1]),
        )
        for history in get_user_histories(rows)
        for n, row in enumerate(history)
    }


def test_running_count_without_partition_keys(spark):
    numbered_df = with_running_aggregates(
        spark.range(1000), [], ["id"], number=running_count()
    )
    assert index_by_key(numbered_df, "id", "number") == {n: n + 1 for n in range(1000)}


def test_slice_size_is_bounded_for_hot_key_with_tied_timestamps(spark):
    user_id = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(300_000).withColumns({"user_id": user_id, "event_ts": F.lit(0)})
    sliced_df = KeyedWindow(df, ["user_id"], ["event_ts", "id"]).sliced(df)
    (max_slice_size,) = (
        sliced_df.groupBy("user_id", SLICE).count().agg(F.max("count")).first()
    )
    assert max_slice_size < 300_000 / 16


def test_only_the_dominant_key_is_hot(spark):
    df = spark.range(100_000).withColumn("key", F.greatest(F.col("id"), F.lit(33_000)))
    hot_df = df.filter(HotKeys.sample(df, ["key"], ["id"]).is_hot)
    assert [key for (key,) in hot_df.select("key").distinct().collect()] == [33_000]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    df = payments(spark, rows)
    counts_df = df.groupBy("user_id").count().filter("count > 2")
    salted_df = skew_safe_join(df, counts_df, ["user_id"], ["txn_id"], how)
    unsalted_df = df.join(counts_df, "user_id", how)
    assert index_by_key(salted_df, "txn_id", "count") == index_by_key(
        unsalted_df, "txn_id", "count"
    )


def test_salted_join_rejects_mismatched_join_key_types(spark):
    df = spark.range(100).withColumn("key", F.lit(1))
    with pytest.raises(TypeError, match="same types"):
        skew_safe_join(df, spark.range(2).toDF("key"), ["key"], ["id"])


def test_exact_percentiles(spark, rows):
    percentiles = {"low": 1, "median": 50, "high": 99, "top": 100}
    result_df = exact_percentiles(
        payments(spark, rows), ["user_id"], "amount", ["txn_id"], **percentiles
    )
    expected = {}
    for history in get_user_histories(rows):
        amounts = sorted(row["amount"] for row in history)
        ranks = (
            math.ceil(len(amounts) * percentile / 100)
            for percentile in percentiles.values()
        )
        expected[history[0]["user_id"]] = tuple(amounts[rank - 1] for rank in ranks)
    assert {
        user_id: tuple(values) for user_id, *values in result_df.collect()
    } == expected


def test_trailing_totals(spark, rows):
    window_duration = timedelta(minutes=30)
    result_rows = records(
        compute_trailing_totals(payments(spark, rows), window_duration, "amount")
    )
    expected = {}
    for history in get_user_histories(rows):
        for row in history:
            start, end = row["event_ts"] - window_duration, row["event_ts"]
            window_rows = [
                other for other in history if start <= other["event_ts"] <= end
            ]
            total = sum(other["amount"] for other in window_rows)
            expected[row["txn_id"]] = (
                len(window_rows),
                total,
                window_rows[0]["event_ts"],
            )
    actual = {
        row["txn_id"]: (row["events"], row["total"], row["first_ts"])
        for row in result_rows
    }
    assert actual == expected


@pytest.mark.parametrize(("seed", "minutes"), [(1, 10), (2, 2), (3, 0), (4, 600)])
def test_trusted_location_propagates_across_slices(spark, seed, minutes):
    rows = generate_skewed_rows(seed)
    travel_window = timedelta(minutes=minutes)
    expected = {}
    for trusted_row, *remaining_rows in get_user_histories(rows):
        for row in remaining_rows:
            gap = row["event_ts"] - trusted_row["event_ts"]
            if row["location"] != trusted_row["location"] and gap <= travel_window:
                expected[row["txn_id"]] = trusted_row["txn_id"]
            else:
                trusted_row = row
    flagged_df = detect_travel_from_trusted(
        payments(spark, rows), Rules(travel_window=travel_window)
    )
    assert index_by_key(flagged_df, "txn_id", "trusted_txn_id") == expected


def test_only_multi_location_runs_are_selected(spark):
    events = [
        ("09:00", "Japan"),
        ("09:05", "Japan"),
        ("10:00", "Japan"),
        ("10:10", "India"),
    ]
    events += [("10:20", "India"), ("10:30:00.000001", "Japan")]
    df = payments(
        spark, [make_payment(n, "A", *event) for n, event in enumerate(events)]
    )
    multi_location_df = find_multi_location_runs(df, ["user_id"], Rules.travel_window)
    assert sorted(row["txn_id"] for row in records(multi_location_df)) == [2, 3, 4]


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 700)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert index_by_key(components_df, "node", "component") == {
        **dict.fromkeys(chain, 0),
        **dict.fromkeys([*range(500, 700), 999], 500),
        **dict.fromkeys([300, 301], 300),
    }
