"""K-means segmentation of users by payment behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    stddev_pop,
)

from paystrata.functions.money import money_mean
from paystrata.functions.numbers import log_amount
from paystrata.plans.silver import failed
from paystrata.sources.parquet import materialize

NUM_SEGMENTS = 4


def segment_users(
    payments: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 42
) -> DataFrame:
    """Return each user's payment count, average amount, failure rate, recency and ``segment``."""
    user_stats = materialize(
        payments.groupBy("user_id").agg(
            count("*").alias("payments"),
            money_mean(col("amount")).alias("avg_amount"),
            (count_if(failed()) / count("*")).alias("failure_share"),
            F.max("created_at").cast("date").alias("last_day"),
        ),
        "habits",
    )
    latest_day = user_stats.agg(F.max("last_day")).first()[0]
    recency = datediff(lit(latest_day), "last_day")
    users = user_stats.withColumn("recency_days", recency).drop("last_day")
    scaled_features = _standardize(
        users,
        log("payments"),
        log_amount(col("avg_amount")),
        col("failure_share"),
        col("recency_days"),
    )
    if not scaled_features:
        return users.withColumn("segment", lit(0))

    vectors = users.withColumn("features", array_to_vector(array(*scaled_features)))
    estimator = KMeans(
        k=num_segments, seed=seed, tol=1e-2, maxIter=50, predictionCol="segment"
    )
    return estimator.fit(vectors).transform(vectors).drop("features")


def _standardize(df: DataFrame, *features: Column) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant ones."""
    moments = df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev
    ]
