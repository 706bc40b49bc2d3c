"""Predict user churn from payment history."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from paystrata.functions.dates import days_between
from paystrata.models import logistic
from paystrata.plans.silver import failed
from paystrata.sources.parquet import materialize

HORIZON_DAYS = 60
# Decay time constants for the activity features: a payment's weight is 1/e at this age in days.
LOOKBACK_DAYS = (30, 120)


def score_churn(
    payments: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each user's probability of making no payment in the ``horizon`` days from ``cutoff``.

    Only users with a payment before ``cutoff`` are scored. The model is trained on a snapshot from
    one horizon earlier, whose labels are known by the cutoff. ``churned`` is the ground truth
    label, for evaluation only.
    """
    train_cutoff = cutoff - timedelta(days=horizon)
    snapshots = materialize(
        _snapshots(payments, [train_cutoff, cutoff], horizon), "user-snapshots"
    )
    features = _build_features()
    model = logistic.fit(
        snapshots.filter(col("as_of") == train_cutoff), col("churned"), features
    )
    recency_baseline = col("recency_days") / (col("recency_days") + horizon)
    probability = model.probability(features) if model else recency_baseline
    scored = snapshots.filter(col("as_of") == cutoff).withColumn(
        "churn_probability", probability
    )
    return scored.select(
        "user_id", "past_payments", "recency_days", "churned", "churn_probability"
    )


def _snapshots(payments: DataFrame, as_of_dates: list[date], horizon: int) -> DataFrame:
    """Build point-in-time user aggregates and churn labels as of the start of each given date."""
    age = days_between(col("created_at"), col("as_of"))
    past_age = when(age > 0, age)
    return (
        payments.withColumn("as_of", explode(lit(as_of_dates)))
        .groupBy("user_id", "as_of")
        .agg(
            count(past_age).alias("past_payments"),
            count_if((age > 0) & failed()).alias("past_failures"),
            F.min(past_age).alias("recency_days"),
            F.max(past_age).alias("tenure_days"),
            *(
                F.sum(exp(-past_age / days)).alias(f"activity_{days}")
                for days in LOOKBACK_DAYS
            ),
            (~bool_or(age.between(1 - horizon, 0))).alias("churned"),
        )
        .filter(col("past_payments") > 0)
    )


def _build_features() -> dict[str, Column]:
    n_payments = col("past_payments")
    recency = col("recency_days")
    return {
        "recency": sqrt(recency),
        "payments": log(n_payments),
        "tenure": log("tenure_days"),
        "payments_missed": log1p(recency * n_payments / col("tenure_days")),
        "failure_share": col("past_failures") / n_payments,
        **{f"activity_{days}": log1p(f"activity_{days}") for days in LOOKBACK_DAYS},
    }
