"""Plans that train models on historical wallet data and apply them to the feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.functions.instants import WEEK, timestamp_literal
from txguard.models import anomalies, segments
from txguard.models.behaviour import ARRIVAL_ORDER, with_behaviour_features
from txguard.models.fraud_score import FraudModel
from txguard.operators.classify import EVENT_ORDER
from txguard.sources.scratch import materialize, new_scratch_path
from txguard.sources.wallet import WalletData
from txguard.streaming.replay import Recording, replay
from txguard.streaming.scoring import StreamingScorer

CUTOFF = datetime(2025, 3, 8, tzinfo=UTC)


def fraud_score_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train and save a model on data available at the cutoff, then score later transactions."""
    data = WalletData(spark, data_dir)
    features = materialize(
        with_behaviour_features(data.transactions(), EVENT_ORDER), "behaviour"
    )
    model = FraudModel.train(features, data.labels(), cutoff)
    model.save(new_scratch_path(spark, "fraud-model"))
    holdout = features.filter(F.col("event_ts") >= timestamp_literal(cutoff))
    return model.score(holdout).select("txn_id", "user_id", "score")


def stream_model_scoring(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return a saved model's streaming and batch scores for rows received from the cutoff on."""
    data = WalletData(spark, data_dir)
    work_dir = new_scratch_path(spark, "live-scoring")
    is_holdout = F.col("received_at") >= timestamp_literal(cutoff)
    features = materialize(
        with_behaviour_features(data.transactions(), ARRIVAL_ORDER), "behaviour"
    )
    FraudModel.train(features.filter(~is_holdout), data.labels(), cutoff).save(
        f"{work_dir}/model"
    )

    scorer = StreamingScorer(spark, work_dir, f"{work_dir}/model")
    replay(scorer, Recording(data.transactions()), every=WEEK)
    live_scores = (
        scorer.scores.read().filter(is_holdout).select("txn_id", "user_id", "score")
    )
    batch_scores = scorer.model.score(features.filter(is_holdout))
    return live_scores.join(
        batch_scores.select("txn_id", F.col("score").alias("batch_score")), "txn_id"
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for new transactions to find fraud not covered by rules or labels."""
    data = WalletData(spark, data_dir)
    return anomalies.compute_anomaly_scores(data.transactions(), data.validated())


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments so that rules can be tuned per segment."""
    return segments.segment_users(WalletData(spark, data_dir).history())
