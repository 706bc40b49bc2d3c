"""Predict payment failure using only features available before the outcome."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, lit, log1p, zeroifnull

from paystrata.functions.dates import MINUTE, timestamp_literal
from paystrata.functions.numbers import log_amount, logit, smoothed_rate
from paystrata.models import logistic
from paystrata.operators.joins import join_parent
from paystrata.operators.timeline import trailing_sums
from paystrata.plans.gold import METHOD_CHANNEL_KEYS
from paystrata.plans.silver import find_hot_users, failed
from paystrata.sources.parquet import materialize

RECENT_WINDOW_SECONDS = 30 * MINUTE
NIGHT_END_HOUR = 5
# Number of payments at which a route's or user's failure rate has the same weight as the base rate.
ROUTE_PRIOR_WEIGHT = 100
USER_PRIOR_WEIGHT = 10


def score_failure_risk(payments: DataFrame, cutoff: date) -> DataFrame:
    """Train on payments before ``cutoff`` and predict ``failure_probability`` for later ones.

    The input must include the payment method and channel. Features come from the payment itself,
    training payments on the same route, and the outcomes of the user's strictly earlier payments.
    """
    columns = [
        "transaction_id",
        "user_id",
        "amount",
        "status",
        "created_at",
        *METHOD_CHANNEL_KEYS,
    ]
    payments = materialize(payments.select(columns), "payments")
    is_train = col("created_at") < timestamp_literal(cutoff)
    outcome_aggs = [
        count_if(failed()).alias("route_failed"),
        count("*").alias("route_payments"),
    ]
    failures, trials = payments.filter(is_train).agg(*outcome_aggs).first()
    base_rate = (failures + 1) / (trials + 2)

    route_stats = materialize(
        payments.filter(is_train).groupBy(*METHOD_CHANNEL_KEYS).agg(*outcome_aggs),
        "routes",
    )
    examples = materialize(
        join_parent(
            _add_user_history(payments), route_stats, METHOD_CHANNEL_KEYS, "left"
        ),
        "examples",
    )
    features = _build_features(base_rate)
    model = logistic.fit(examples.filter(is_train), failed(), features)
    probability = model.probability(features) if model else lit(base_rate)
    return examples.filter(~is_train).select(
        "transaction_id",
        failed().alias("failed"),
        probability.alias("failure_probability"),
    )


def _add_user_history(payments: DataFrame) -> DataFrame:
    """Add each user's payment and failure counts for prior days and the preceding 30 minutes."""
    with_date = payments.withColumn("day", col("created_at").cast("date"))
    user_window = Window.partitionBy("user_id").orderBy("day")
    prior_days_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_history = (
        with_date.groupBy("user_id", "day")
        .agg(count("*").alias("payments"), count_if(failed()).alias("failed"))
        .select(
            "user_id",
            "day",
            F.sum("payments").over(prior_days_window).alias("user_payments"),
            F.sum("failed").over(prior_days_window).alias("user_failed"),
        )
    )
    count_exprs = {"recent_payments": lit(1), "recent_failed": failed().cast("int")}
    trailing_counts = trailing_sums(
        payments,
        ["user_id"],
        "created_at",
        count_exprs,
        RECENT_WINDOW_SECONDS,
        include_now=False,
    )
    recent_activity = trailing_counts.filter(col("recent_payments") > 0)
    with_history = join_parent(
        with_date, daily_history, ["user_id", "day"], hot=find_hot_users(payments)
    )
    return join_parent(with_history, recent_activity, ["user_id", "created_at"], "left")


def _build_features(base_rate: float) -> dict[str, Column]:
    def compute_log_odds(scope: str, prior_weight: float) -> Column:
        failures = zeroifnull(f"{scope}_failed")
        trials = zeroifnull(f"{scope}_payments")
        return logit(smoothed_rate(failures, trials, base_rate, prior_weight))

    recent_failed = zeroifnull("recent_failed")
    return {
        "route_odds": compute_log_odds("route", ROUTE_PRIOR_WEIGHT),
        "user_odds": compute_log_odds("user", USER_PRIOR_WEIGHT),
        "recent_odds": compute_log_odds("recent", USER_PRIOR_WEIGHT),
        "after_failure": (recent_failed > 0).cast("double"),
        "recent_payments": log1p(zeroifnull("recent_payments")),
        "amount": log_amount(col("amount")),
        "at_night": (hour("created_at") < NIGHT_END_HOUR).cast("double"),
    }
