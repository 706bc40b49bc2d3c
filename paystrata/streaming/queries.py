"""Queries that replay a folder of raw tables through each streaming job, with restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.functions.money import money_sum
from paystrata.operators.reshape import union_labelled
from paystrata.sources.feeds import read_raw
from paystrata.sources.files import create_scratch_folder
from paystrata.streaming.layers import BronzeStream, FactStream, SilverStream
from paystrata.streaming.monitors import QualityMonitor, UnmatchedMonitor
from paystrata.streaming.replay import replay_archive, replay_rows
from paystrata.streaming.summaries import (
    DailyTotalsStream,
    FailureAlertStream,
    SessionStream,
)


def stream_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Silver transactions between refreshes. The result matches ``silver_transactions``."""
    raw = read_raw(spark, data_dir)
    job = SilverStream(spark, create_scratch_folder(spark, "silver-stream"), raw.users)
    return replay_rows(job, [raw.transactions])


def stream_enriched_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the fact table by joining two streams. Unmatched rows stay in state indefinitely."""
    raw = read_raw(spark, data_dir)
    job = FactStream(spark, create_scratch_folder(spark, "fact-stream"), raw.users)
    facts = replay_rows(job, [raw.transactions, raw.details])
    return facts.drop("user_email", "transaction_date", "_ingested_at")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals for a live dashboard. Late payments count toward their event date."""
    raw = read_raw(spark, data_dir)
    job = DailyTotalsStream(
        spark, create_scratch_folder(spark, "daily-stream"), raw.users
    )
    return replay_rows(job, [raw.transactions])


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ongoing outages: six-hour windows where a method's failure rate is at least 30%.

    Windows slide hourly and require at least five fact rows. Later data can retract an alert.
    """
    raw = read_raw(spark, data_dir)
    job = FailureAlertStream(
        spark, create_scratch_folder(spark, "alert-stream"), raw.users, raw.details
    )
    return replay_rows(job, [raw.transactions])


def stream_payment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per checkout session, using a 30-minute inactivity gap.

    A session is ``abandoned`` if its last payment failed.
    """
    raw = read_raw(spark, data_dir)
    job = SessionStream(
        spark, create_scratch_folder(spark, "session-stream"), raw.users
    )
    return replay_rows(job, [raw.transactions])


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid amounts, statuses and users per load date to detect a broken feed."""
    raw = read_raw(spark, data_dir)
    job = QualityMonitor(
        spark, create_scratch_folder(spark, "quality-stream"), raw.users
    )
    return replay_rows(job, [raw.transactions])


def stream_unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return potentially stuck raw transactions: those with no detail ingested within 24 hours."""
    raw = read_raw(spark, data_dir)
    job = UnmatchedMonitor(spark, create_scratch_folder(spark, "unmatched-stream"))
    return replay_rows(job, [raw.transactions, raw.details])
