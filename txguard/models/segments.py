"""K-means segmentation of users by transaction behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.instants import utc_hour
from txguard.operators.booking import is_alert
from txguard.sources.scratch import materialize

FEATURE_COLUMNS = [
    "log_rows",
    "log_amount",
    "log_locations",
    "alert_share",
    "night_share",
]

_NIGHT_END_HOUR = 6


def user_traits(history_df: DataFrame) -> DataFrame:
    row_count = F.count("*")
    return history_df.groupBy("user_id").agg(
        F.log(row_count).alias("log_rows"),
        F.log1p(F.sum(F.abs("amount")).cast("double") / row_count).alias("log_amount"),
        F.log(F.count_distinct("location")).alias("log_locations"),
        (F.count_if(is_alert()) / row_count).alias("alert_share"),
        (F.count_if(utc_hour("timestamp") < _NIGHT_END_HOUR) / row_count).alias(
            "night_share"
        ),
    )


def segment_users(
    history_df: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each user's features and ``segment``, using k-means on the standardised features."""
    users_df = materialize(user_traits(history_df), "user-traits")
    feature_stats = users_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return users_df.withColumn("segment", F.lit(0))
    features_df = users_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
