"""Entry points that train and apply each model on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paystrata.models import anomalies, churn, failure_risk, forecast, latency, segments
from paystrata.plans.inputs import read_facts, read_payments, read_routed_payments

# Models are trained on data before this date.
CUTOFF = date(2025, 1, 1)


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of payments on or after the cutoff, to reroute risky ones.

    ``failed`` is the ground-truth label, included for evaluation.
    """
    return failure_risk.score_failure_risk(
        read_routed_payments(spark, data_dir), CUTOFF
    )


def latency_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict latency for facts where it is missing and for facts on or after the cutoff."""
    return latency.impute_latency(read_facts(spark, data_dir), CUTOFF)


def user_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of 60 days of inactivity from the cutoff, to target offers.

    ``churned`` is the ground-truth label, included for evaluation.
    """
    return churn.score_churn(read_payments(spark, data_dir), CUTOFF)


def user_segments_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by payment behaviour, without manual thresholds."""
    return segments.segment_users(read_payments(spark, data_dir))


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each payment method's volume forecast against actuals for the last 28 days.

    The result indicates how accurate a forecast for the next 28 days would be.
    """
    return forecast.backtest(read_facts(spark, data_dir))


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment's deviation from its user's typical behaviour, to prioritize reviews.

    ``main_reason`` names the feature with the largest deviation.
    """
    return anomalies.score_anomalies(read_routed_payments(spark, data_dir))
