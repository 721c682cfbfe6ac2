"""Check the error bounds of sketches and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, index_by_key, records
from txguard.analytics.accounts import stratified_sample
from txguard.analytics.sketches import (
    DailyUserSketches,
    PaymentBloomFilter,
    estimate_amount_quantiles,
    find_heavy_hitters,
)
from txguard.plans import investigation, monitoring, reporting
from txguard.schemas import MONEY_TYPE
from txguard.sources.wallet import WalletData


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_key(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def test_amount_quantiles(spark, data_dir):
    rows_by_category = group_by_key(
        records(WalletData(spark, data_dir).history()),
        lambda row: row["merchant_category"],
    )
    estimates = records(reporting.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == 4 * len(rows_by_category)
    for row in estimates:
        amounts = sorted(
            source_row["amount"]
            for source_row in rows_by_category[row["merchant_category"]]
        )
        min_rank = bisect_left(amounts, row["amount"]) + 1
        max_rank = bisect_right(amounts, row["amount"])
        target_rank = len(amounts) * row["pct"] / 100
        tolerance = len(amounts) / 1000 + 1
        assert row["row_count"] == len(amounts)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_amount_quantiles_beyond_sketch_capacity(spark):
    row_count = 2_000_000
    amount = (F.col("id") * 7919 % row_count / 100).cast(MONEY_TYPE)
    history_df = spark.range(row_count).withColumns(
        {"merchant_category": F.lit("x"), "amount": amount}
    )
    for percentile, estimate in index_by_key(
        estimate_amount_quantiles(history_df), "pct", "amount"
    ).items():
        assert (
            abs(float(estimate) * 100 - row_count * percentile / 100) < row_count / 1000
        )


def test_heavy_hitters_beyond_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    user_id = F.when(bucket < 330, -1).when(bucket < 333, -2).otherwise(F.col("id"))
    feed_df = spark.range(1_000_000).select(user_id.cast("string").alias("user_id"))
    estimates = index_by_key(find_heavy_hitters(feed_df), "user_id", "estimated_rows")
    assert estimates == pytest.approx({"-1": 330_000, "-2": 3000}, abs=400)


def test_distinct_users(spark, data_dir):
    history = records(WalletData(spark, data_dir).history())
    rows_by_ledger_date = group_by_key(
        history, lambda row: (row["ledger"], row["timestamp"].date())
    )
    estimates = records(reporting.approx_distinct_users(spark, data_dir))
    assert {
        (row["ledger"], row["event_date"]): row["row_count"] for row in estimates
    } == {key: len(rows) for key, rows in rows_by_ledger_date.items()}
    for row in estimates:
        for column, window_days in (("day_users", 1), ("week_users", 7)):
            window_keys = [
                (row["ledger"], row["event_date"] - timedelta(days=offset))
                for offset in range(window_days)
            ]
            exact_count = len(
                {
                    source_row["user_id"]
                    for key in window_keys
                    for source_row in rows_by_ledger_date.get(key, [])
                }
            )
            assert abs(row[column] - exact_count) <= 0.02 * exact_count


def test_daily_sketches_can_be_built_incrementally(spark, awkward_dir, folder):
    history_df = WalletData(spark, awkward_dir).history()
    sketches = DailyUserSketches(spark, folder)
    sketches.summarize(history_df.filter("timestamp < '2025-02-14'"))
    sketches.summarize(history_df.filter("timestamp >= '2025-02-14'"))
    assert_same_rows(
        records(sketches.trailing_week()),
        records(reporting.approx_distinct_users(spark, awkward_dir)),
    )


def test_heavy_hitters(spark, data_dir):
    counts = Counter(
        row["user_id"] for row in records(WalletData(spark, data_dir).feed())
    )
    del counts[None]
    heavy_hitters = records(monitoring.approx_heavy_users(spark, data_dir))
    total = counts.total()
    assert {row["user_id"] for row in heavy_hitters} >= {
        user_id for user_id, n in counts.items() if n > total / 500
    }
    for row in heavy_hitters:
        assert row["total_rows"] == total and counts[row["user_id"]] >= total / 1000
        assert abs(row["estimated_rows"] - counts[row["user_id"]]) <= total / 1000


def test_bloom_filter_has_low_false_positive_rate_on_near_duplicates(
    spark, sample_dir, folder
):
    history_df = WalletData(spark, sample_dir).history()
    bloom_filter = PaymentBloomFilter(spark, folder)
    bloom_filter.summarize(history_df)
    near_duplicates_df = history_df.withColumns(
        {
            "txn_id": F.xxhash64("ledger", "id"),
            "event_ts": F.col("timestamp"),
            "amount": F.col("amount") + 0.01,
        }
    )
    assert bloom_filter.suspects(near_duplicates_df).count() < 0.01 * history_df.count()


def test_stratified_sample_covers_all_strata_and_is_unbiased(spark, data_dir):
    def get_stratum(row):
        return row["ledger"], row["merchant_category"]

    strata = group_by_key(records(WalletData(spark, data_dir).history()), get_stratum)
    samples = group_by_key(
        records(investigation.review_sample(spark, data_dir)), get_stratum
    )
    assert samples.keys() == strata.keys()
    in_lower_half = []
    for key, rows in samples.items():
        ids = sorted(row["id"] for row in strata[key])
        assert (
            len({row["id"] for row in rows} & set(ids))
            == len(rows)
            == min(25, len(ids))
        )
        assert {(row["stratum_rows"], row["weight"]) for row in rows} == {
            (len(ids), len(ids) / len(rows))
        }
        in_lower_half += [
            row["id"] < ids[len(ids) // 2] for row in rows if len(ids) >= 200
        ]
    assert abs(sum(in_lower_half) - len(in_lower_half) / 2) <= 2.5 * math.sqrt(
        len(in_lower_half)
    )


def test_sample_does_not_depend_on_partitioning(spark, awkward_dir):
    history_df = WalletData(spark, awkward_dir).history()
    assert_same_rows(
        records(stratified_sample(history_df, 3)),
        records(stratified_sample(history_df.repartition(7), 3)),
    )
