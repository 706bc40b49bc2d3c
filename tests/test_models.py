"""Evaluate the models against simple baselines on held-out data and check for data leakage."""

from datetime import date, datetime, timedelta
from math import inf, isfinite

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, to_date, when

from paystrata.models import (
    anomalies,
    churn,
    failure_risk,
    forecast,
    latency,
    queries,
    segments,
)
from paystrata.models.queries import CUTOFF
from paystrata.plans.inputs import read_facts, read_routed_payments
from paystrata.sources.parquet import materialize
from tests.comparing import assert_same_rows

PAYMENT_SCHEMA = """transaction_id string, user_id string, amount double, status string,
             created_at timestamp_ntz, payment_method string, channel string"""


@pytest.fixture(scope="module")
def payments(spark, medium_dir):
    return materialize(read_routed_payments(spark, medium_dir), "payments")


@pytest.fixture(scope="module")
def facts(spark, large_dir):
    return materialize(read_facts(spark, large_dir), "facts")


def to_pandas(df):
    return df.toArrow().to_pandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_failure_risk_beats_route_baseline_without_leakage(payments):
    observed = to_pandas(payments).fillna({"payment_method": "?", "channel": "?"})
    train = observed[observed.created_at < str(CUTOFF)]
    failure_rates = (
        (train.status == "failed").groupby([train.payment_method, train.channel]).mean()
    )
    scores = failure_risk.score_failure_risk(payments, CUTOFF)
    scored = (
        to_pandas(scores)
        .merge(observed)
        .join(failure_rates.rename("share"), on=failure_rates.index.names)
    )
    assert len(scored) == len(observed) - len(train)
    baseline_auc = area_under_roc(
        scored.share.fillna(failure_rates.mean()), scored.failed
    )
    assert (
        area_under_roc(scored.failure_probability, scored.failed) > baseline_auc + 0.05
    )
    assert scored.failure_probability.mean() == pytest.approx(
        scored.failed.mean(), abs=0.03
    )

    flip_start = scored.created_at.sort_values().iloc[len(scored) // 2]
    is_flipped = col("created_at").cast("string") >= str(flip_start)
    flipped_status = when(col("status") == "failed", "success").otherwise("failed")
    perturbed = payments.withColumn(
        "status", when(is_flipped, flipped_status).otherwise(col("status"))
    )
    rescored = to_pandas(failure_risk.score_failure_risk(perturbed, CUTOFF))
    joined = scored[scored.created_at <= flip_start].merge(
        rescored, on="transaction_id"
    )
    assert np.allclose(
        joined.failure_probability_x, joined.failure_probability_y, atol=1e-5
    )


def test_churn_beats_recency_baseline_without_leakage(payments):
    scores = churn.score_churn(payments, CUTOFF)
    scored = to_pandas(scores)
    baseline_auc = area_under_roc(scored.recency_days, scored.churned)
    assert area_under_roc(scored.churn_probability, scored.churned) > baseline_auc

    observed = to_pandas(payments)
    age_days = (pd.Timestamp(CUTOFF) - observed.created_at.dt.normalize()).dt.days
    retained = set(observed.user_id[age_days.between(-59, 0)])
    history = age_days[age_days > 0].groupby(observed.user_id).agg(["size", "min"])
    expected = [
        (user, *features, user not in retained)
        for user, *features in history.itertuples()
    ]
    assert_same_rows(scores.drop("churn_probability"), expected)

    pre_cutoff_scores = churn.score_churn(
        payments.where(to_date("created_at") < CUTOFF), CUTOFF
    )
    assert_same_rows(pre_cutoff_scores.drop("churned"), scores.drop("churned"))


def test_segments_are_compact_and_assign_users_to_nearest_centroid(payments):
    users = to_pandas(segments.segment_users(payments))
    log_features = np.log(users[["payments", "avg_amount"]])
    features = np.c_[log_features, users[["failure_share", "recency_days"]]]
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.97
    assert (
        distances[np.arange(len(users)), users.segment].sum() <= 0.6 * (points**2).sum()
    )


def test_latency_model_beats_channel_mean_without_leakage(facts):
    observed = to_pandas(
        facts.select("detail_id", "channel", "transaction_at", "processing_time_ms")
    )
    means = (
        observed[observed.transaction_at < str(CUTOFF)]
        .groupby("channel")
        .processing_time_ms.mean()
    )
    predictions = latency.impute_latency(facts, CUTOFF)
    scored = to_pandas(predictions).merge(observed)
    needs_prediction = observed.processing_time_ms.isna() | (
        observed.transaction_at >= str(CUTOFF)
    )
    assert len(scored) == needs_prediction.sum() and (scored.predicted_ms >= 50).all()
    baseline_mae = (scored.channel.map(means) - scored.processing_time_ms).abs().mean()
    assert (
        scored.predicted_ms - scored.processing_time_ms
    ).abs().mean() < 0.95 * baseline_mae

    factor = when(col("transaction_date") < CUTOFF, 1).otherwise(9)
    perturbed = facts.withColumn(
        "processing_time_ms", col("processing_time_ms") * factor
    )
    columns = ["detail_id", "predicted_ms"]
    rescored = latency.impute_latency(perturbed, CUTOFF)
    assert_same_rows(rescored.select(columns), predictions.select(columns))


def test_forecast_beats_trailing_mean_without_leakage(facts):
    forecasts = forecast.backtest(facts)
    held_out = to_pandas(forecasts)
    first_day = held_out.transaction_date.min()
    observed = to_pandas(
        facts.select("payment_method", "transaction_date", "transaction_id").dropna()
    )
    assert len(held_out) == 28 * observed.payment_method.nunique()
    assert (
        held_out.actual.sum()
        == (observed.drop_duplicates().transaction_date >= first_day).sum()
    )

    recent = observed[
        observed.transaction_date.between(first_day - timedelta(28), first_day, "left")
    ]
    means = recent.groupby("payment_method").transaction_id.nunique() / 28
    baseline_mae = (held_out.payment_method.map(means) - held_out.actual).abs().mean()
    assert (held_out.forecast - held_out.actual).abs().mean() < 0.7 * baseline_mae

    perturbed = facts.where(
        (col("transaction_date") < first_day) | (col("status") == "failed")
    )
    assert_same_rows(
        forecast.backtest(perturbed).drop("actual"), forecasts.drop("actual")
    )


def test_injected_anomalies_score_highest_with_expected_reason(table):
    def make_payment(user, day):
        created_at = datetime(2024, 1, 1, 10) + timedelta(days=day)
        return [
            f"{user}-{day}",
            user,
            100.0 + day % 7,
            "success",
            created_at,
            "card",
            "web",
        ]

    rows = [make_payment(f"U{i}", day) for i in range(5) for day in range(60)]
    features = ("amount", "hour", "method", "channel")
    outliers = {name: make_payment(f"U{i}", 70) for i, name in enumerate(features)}
    outliers["amount"][2], outliers["hour"][4] = 90_000.0, datetime(2024, 3, 11, 3)
    outliers["method"][5], outliers["channel"][6] = None, "kiosk"
    burst = [[f"burst-{n}", *make_payment("U4", 70)[1:]] for n in range(4)]
    scores = anomalies.score_anomalies(
        table(PAYMENT_SCHEMA, [*rows, *outliers.values(), *burst])
    )
    top_scores = scores.orderBy(desc("anomaly_score")).limit(8)
    expected = [(row[0], name) for name, row in outliers.items()] + [
        (row[0], "pace") for row in burst
    ]
    assert_same_rows(top_scores.select("transaction_id", "main_reason"), expected)


@pytest.mark.parametrize(
    ("query", "column", "lowest", "highest"),
    [
        (queries.failure_risk_model, "failure_probability", 0, 1),
        (queries.user_churn_model, "churn_probability", 0, 1),
        (queries.user_segments_learned, "segment", 0, 3),
        (queries.latency_imputation_model, "predicted_ms", 50, inf),
        (queries.daily_volume_forecast, "forecast", 0, inf),
        (queries.payment_anomaly_scores, "anomaly_score", 0, inf),
    ],
)
def test_predictions_are_finite_on_edge_cases(
    spark, awkward_dir, query, column, lowest, highest
):
    values = [row[column] for row in query(spark, awkward_dir).collect()]
    assert values and all(
        isfinite(value) and lowest <= value <= highest for value in values
    )


def test_models_handle_single_payment_without_training_data(table):
    df = table(
        PAYMENT_SCHEMA, [("T1", "U1", inf, "success", datetime(2024, 6, 1), None, None)]
    )
    assert (
        failure_risk.score_failure_risk(df, date(2024, 1, 1))
        .first()
        .failure_probability
        == 0.5
    )
    assert 0 < churn.score_churn(df, date(2024, 6, 9)).first().churn_probability < 1
    assert segments.segment_users(df).first().segment == 0
    assert anomalies.score_anomalies(df).first().anomaly_score == 0
