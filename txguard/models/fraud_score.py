"""Logistic regression model that predicts the probability that a transaction is confirmed fraud."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.functions.instants import timestamp_literal, utc_hour
from txguard.functions.rules import (
    gap_us,
    has_location_changed,
    is_high_value,
    is_impossible_travel,
)
from txguard.models.behaviour import log_amount
from txguard.operators.labels import join_final_labels
from txguard.settings import Rules
from txguard.sources.scratch import materialize

# Categorical features are hashed so that the model has a fixed size and needs no vocabulary.
_NUM_HASHED_FEATURES = 2048
_REGULARIZATION = 0.001
_MAX_ITERATIONS = 20


@dataclass(frozen=True)
class FraudModel:
    """Fraud classifier. Training and scoring both need ``behaviour.with_behaviour_features``."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls, df: DataFrame, labels_df: DataFrame, cutoff: datetime
    ) -> "FraudModel":
        """Fit the model using only transactions and labels dated before ``cutoff``."""
        known_labels_df = labels_df.filter(
            F.col("labelled_at") < timestamp_literal(cutoff)
        )
        features = _feature_columns()
        training_df = join_final_labels(
            df.filter(F.col("event_ts") < timestamp_literal(cutoff)), known_labels_df
        ).select(
            F.col("confirmed_fraud").cast("double").alias("label"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        # Add one all-null example per class to keep the odds finite when a class has no rows.
        prior_df = df.sparkSession.range(2, numPartitions=1).toDF("label")
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS
        )
        training_df = materialize(
            training_df.unionByName(prior_df, allowMissingColumns=True), "examples"
        )
        return cls(
            PipelineModel([hasher, regression.fit(hasher.transform(training_df))])
        )

    @classmethod
    def load(cls, path: str) -> "FraudModel":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model. Fails if ``path`` exists, as a running stream may be using that model."""
        self.pipeline.save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted fraud probability."""
        predictions_df = self.pipeline.transform(df.withColumns(_feature_columns()))
        return predictions_df.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions, keyed by column name.

    Numeric features are linear terms, string features are categorical, and nulls are ignored.
    The two fraud rules are also features, with fixed settings so that saved models stay valid.
    """
    prior_count = F.col("earlier_rows")
    prior_location_count = F.col("earlier_rows_here")
    log_amount_deviation = log_amount() - F.try_divide(
        "earlier_log_amounts", prior_count
    )
    gap_bucket = F.floor(F.log1p(F.abs(gap_us()) / 1e6) / 2)
    return {
        "f_category": F.col("merchant_category"),
        "f_location": F.col("location"),
        "f_hour": utc_hour("event_ts").cast("string"),
        "f_size": F.floor(log_amount()).cast("string"),
        "f_pace": F.concat_ws(
            " ", has_location_changed().cast("string"), gap_bucket.cast("string")
        ),
        "f_high_value": is_high_value(Rules()).cast("double"),
        "f_travel": is_impossible_travel(Rules()).cast("double"),
        "f_familiarity": (prior_location_count + 0.5) / (prior_count + 1),
        "f_visits": F.log1p(prior_location_count),
        "f_experience": F.log1p(prior_count),
        "f_above_usual": F.greatest(log_amount_deviation, F.lit(0.0)),
        "f_below_usual": F.greatest(-log_amount_deviation, F.lit(0.0)),
    }
