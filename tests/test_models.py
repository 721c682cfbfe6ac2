"""Evaluate models on held-out rows and labels."""

import math
from collections import defaultdict
from functools import partial
from statistics import fmean

import numpy as np
import pytest

from tests.support import (
    compute_roc_auc,
    assert_same_rows,
    at,
    index_by_key,
    create_df,
    make_ledger_row,
    make_payment,
    payments,
    records,
)
from txguard import schemas
from txguard.models.anomalies import compute_anomaly_scores
from txguard.models.behaviour import with_behaviour_features
from txguard.models.fraud_score import FraudModel
from txguard.models.segments import FEATURE_COLUMNS
from txguard.operators.classify import EVENT_ORDER
from txguard.operators.labels import final_labels
from txguard.plans import scoring
from txguard.session import run_together
from txguard.sources.wallet import WalletData


@pytest.fixture(scope="module")
def outcomes(spark, sample_dir):
    return index_by_key(
        final_labels(WalletData(spark, sample_dir).labels()),
        "txn_id",
        "confirmed_fraud",
    )


@pytest.fixture(scope="module")
def live_scores(spark, sample_dir, awkward_dir):
    """Run both streaming replays concurrently, since each mostly waits on query planning."""
    data_dirs = sample_dir, awkward_dir
    tasks = (
        partial(scoring.stream_model_scoring, spark, data_dir) for data_dir in data_dirs
    )
    return dict(zip(data_dirs, map(records, run_together(spark, *tasks))))


def get_ids_since_cutoff(spark, data_dir, timestamp_col):
    rows = records(WalletData(spark, data_dir).transactions())
    return {row["txn_id"] for row in rows if row[timestamp_col] >= scoring.CUTOFF}


def test_fraud_model_ranks_transactions_after_cutoff(spark, sample_dir, outcomes):
    scores = index_by_key(
        scoring.fraud_score_model(spark, sample_dir), "txn_id", "score"
    )
    assert scores.keys() == get_ids_since_cutoff(spark, sample_dir, "event_ts")
    assert all(0 <= score <= 1 for score in scores.values())
    assert compute_roc_auc(scores, outcomes) > 0.9


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_streaming_scores_match_batch_scores(
    spark, request, tables, live_scores, outcomes
):
    data_dir = request.getfixturevalue(tables)
    rows = live_scores[data_dir]
    expected_ids = get_ids_since_cutoff(spark, data_dir, "received_at")
    assert sorted(row["txn_id"] for row in rows) == sorted(expected_ids)
    assert max(abs(row["score"] - row["batch_score"]) for row in rows) < 1e-9
    if tables == "sample_dir":
        assert (
            compute_roc_auc({row["txn_id"]: row["score"] for row in rows}, outcomes)
            > 0.9
        )


def test_behaviour_features_use_only_preceding_rows(spark):
    rows = [
        make_payment(n, "A", f"10:0{n}", location, amount=math.e - 1)
        for n, location in enumerate("XYXX")
    ]
    actual = records(
        with_behaviour_features(payments(spark, rows), EVENT_ORDER).orderBy("txn_id")
    )
    assert [row["earlier_rows_here"] for row in actual] == [0, 0, 1, 2]
    assert [row["earlier_log_amounts"] for row in actual] == pytest.approx([0, 1, 2, 3])
    assert [row["prev_location"] for row in actual] == [None, "X", "Y", "X"]


@pytest.mark.parametrize(
    "known_at", ["11:00", "13:00"], ids=["one class", "no label in time"]
)
def test_model_trains_without_both_classes(spark, known_at):
    features_df = with_behaviour_features(
        payments(
            spark, [make_payment(1, "A", "10:00"), make_payment(2, "B", "12:30", "X")]
        ),
        EVENT_ORDER,
    )
    labels_df = create_df(
        spark,
        [{"txn_id": 1, "confirmed_fraud": True, "labelled_at": at(known_at)}],
        schemas.LABEL_SCHEMA,
    )
    scores = index_by_key(
        FraudModel.train(features_df, labels_df, at("12:00")).score(features_df),
        "txn_id",
        "score",
    )
    assert all(0 < score < 1 for score in scores.values())
    assert (scores[1] == 0.5) == (known_at == "13:00")


def test_model_learns_synthetic_pattern_and_ignores_labels_after_cutoff(spark):
    def make_row(n):
        category = "gift cards" if n % 5 == 0 else ["", "雲", "a,b"][n % 3]
        return make_payment(
            n, f"U{n % 7}", f"{n // 20:02}:{n % 20:02}", merchant_category=category
        )

    ground_truth = {n: n % 5 == 0 for n in range(400)}
    labels = [
        {
            "txn_id": n,
            "confirmed_fraud": is_fraud == is_correct,
            "labelled_at": at(labelled_at),
        }
        for n, is_fraud in ground_truth.items()
        for is_correct, labelled_at in ((True, "14:59"), (False, "15:00"))
    ]
    features_df = with_behaviour_features(
        payments(spark, map(make_row, ground_truth)), EVENT_ORDER
    )
    model = FraudModel.train(
        features_df, create_df(spark, labels, schemas.LABEL_SCHEMA), at("15:00")
    )
    holdout_scores = index_by_key(
        model.score(features_df.where("txn_id >= 300")), "txn_id", "score"
    )
    assert compute_roc_auc(holdout_scores, ground_truth) > 0.99


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir, outcomes):
    scores = index_by_key(scoring.anomaly_scores(spark, sample_dir), "txn_id", "score")
    assert len(scores) == WalletData(spark, sample_dir).transactions().count()
    assert compute_roc_auc(scores, outcomes) > 0.9


def test_anomaly_scores_are_finite_on_edge_case_rows(spark, awkward_dir):
    assert all(
        math.isfinite(row["score"])
        for row in records(scoring.anomaly_scores(spark, awkward_dir))
    )


def test_unusual_location_amount_or_category_increases_anomaly_score(spark):
    baseline_rows = [
        make_ledger_row(n, "A", "10:00", f"{10 + n % 5}.00") for n in range(50)
    ]
    rows = [
        make_payment(0, "A", "10:00"),
        make_payment(1, "A", "10:00", "japan"),
        make_payment(2, "A", "10:00", amount=-9000.0),
        make_payment(3, "A", "10:00", merchant_category=""),
    ]
    scored_df = compute_anomaly_scores(
        payments(spark, rows), create_df(spark, baseline_rows, schemas.VALIDATED_SCHEMA)
    )
    scores = index_by_key(scored_df, "txn_id", "score")
    assert all(scores[outlier_id] > scores[0] + 1 for outlier_id in (1, 2, 3))


def test_user_segment_features(spark, awkward_dir):
    rows_by_user = defaultdict(list)
    for row in records(WalletData(spark, awkward_dir).history()):
        rows_by_user[row["user_id"]].append(row)
    expected = [
        {
            "user_id": user_id,
            "log_rows": math.log(len(rows)),
            "log_amount": math.log1p(fmean(abs(row["amount"]) for row in rows)),
            "log_locations": math.log(len({row["location"] for row in rows})),
            "alert_share": fmean(row["ledger"] == schemas.ALERTS for row in rows),
            "night_share": fmean(row["timestamp"].hour < 6 for row in rows),
        }
        for user_id, rows in rows_by_user.items()
    ]
    assert_same_rows(
        records(scoring.user_segments(spark, awkward_dir).drop("segment")), expected
    )


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    users_pdf = scoring.user_segments(spark, sample_dir).toPandas()
    scaled_features = (
        (users_pdf[FEATURE_COLUMNS] - users_pdf[FEATURE_COLUMNS].mean())
        / users_pdf[FEATURE_COLUMNS].std(ddof=0)
    ).to_numpy()
    assert set(users_pdf.segment) == set(range(5)) and users_pdf.user_id.is_unique
    centroids = np.array(
        [
            scaled_features[users_pdf.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() > 0.97
    assert (
        squared_distances[np.arange(len(users_pdf)), users_pdf.segment].sum()
        < 0.6 * (scaled_features**2).sum()
    )


@pytest.mark.parametrize(
    "plan", [scoring.anomaly_scores, scoring.user_segments, scoring.fraud_score_model]
)
def test_empty_input_returns_no_rows(spark, empty_dir, plan):
    assert plan(spark, empty_dir).isEmpty()
