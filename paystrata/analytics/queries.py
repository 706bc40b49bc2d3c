"""Entry points that run each analysis on a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from paystrata.analytics import customers, friction, profiles, sequences, trends
from paystrata.plans import silver
from paystrata.plans.inputs import read_facts, read_payments, read_routed_payments
from paystrata.sources.feeds import USERS, read_raw, read_raw_feed
from paystrata.sources.files import create_scratch_folder
from paystrata.sources.parquet import write_table


def kpi_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs by method and channel, counting each transaction once.

    The rates sum to 1. ``overstated_amount`` is the excess Gold reports by counting every detail row.
    """
    return friction.compute_transaction_kpis(read_facts(spark, data_dir))


def friction_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each method-channel failure rate to screen out noise.

    ``verdict`` indicates whether the whole interval lies above or below the global rate.
    """
    return friction.compute_failure_significance(read_facts(spark, data_dir))


def friction_expected_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate failures specific to a method-channel pair from method-wide or channel-wide ones.

    An ``excess_ratio`` above 1 suggests a problem with the pair itself.
    """
    return friction.compute_expected_failures(read_facts(spark, data_dir))


def method_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each payment method outage with its dates and failed amount, for provider escalation.

    An outage is a run of days that each have at least five transactions, of which at least 40% failed.
    """
    return friction.detect_outages(read_facts(spark, data_dir))


def method_outage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the users and revenue at risk if a method fails, to show where a fallback is needed.

    Captive users have never paid successfully with any other method.
    """
    return friction.compute_outage_exposure(read_facts(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all subtotals by month, method and channel, since distinct counts are not additive."""
    return trends.kpi_cube(read_facts(spark, data_dir))


def daily_trend_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series with rolling 7-day sums to smooth day-of-week effects."""
    return trends.compute_rolling_daily_metrics(read_facts(spark, data_dir))


def weekday_hour_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and failure rate for all 168 hours of the week, to plan capacity and maintenance."""
    return trends.compute_seasonality(read_payments(spark, data_dir))


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct payers over trailing 1, 7 and 30 days for each day, within a few percent.

    The daily sketches are stored, so other windows need no second scan of the payments. Pass
    ``output_dir`` to retain them; otherwise they are written to a scratch folder.
    """
    sketches = trends.build_daily_user_sketches(read_payments(spark, data_dir))
    path = f"{output_dir or create_scratch_folder(spark, 'activity')}/daily_sketches"
    return trends.estimate_rolling_active_users(write_table(sketches, path))


def sampled_kpi_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly totals from a 10% sample of payments, to evaluate that sampling rate."""
    return trends.estimate_monthly_totals(read_payments(spark, data_dir))


def user_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every user on the cumulative revenue curve, so any top segment can be selected."""
    return customers.compute_revenue_pareto(read_facts(spark, data_dir))


def user_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paying user an RFM segment such as ``435`` for campaign targeting.

    The digits score recency, frequency and monetary value from 1 to 5.
    """
    return customers.compute_rfm_segments(read_payments(spark, data_dir))


def user_method_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue to one row per user and one column per method, for downstream tools.

    A cell is 0 if all attempts failed, and null if there were none.
    """
    return customers.pivot_revenue_by_method(read_facts(spark, data_dir))


def monthly_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten users by revenue, with their previous rank to show movement."""
    return customers.monthly_top_users(read_facts(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue changes into new, reactivation, expansion, contraction and churn."""
    return customers.revenue_bridge(read_payments(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention triangle: users by month of first successful payment and cohort age."""
    return customers.cohort_retention(read_payments(spark, data_dir))


def signup_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from sign-up to payment attempt to successful payment, by sign-up month.

    The funnel starts from all users, so it includes those missing from Gold.
    """
    raw = read_raw(spark, data_dir)
    return customers.compute_signup_activation(
        silver.clean_users(raw.users), silver.build_payments(raw)
    )


def user_profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each user's name and email history, with payment totals per version.

    Pass ``output_dir`` to retain the ``user_versions`` table; otherwise it is written to a scratch
    folder.
    """
    versions = profiles.user_versions(read_raw_feed(spark, data_dir, USERS))
    history = profiles.add_payment_totals(versions, read_payments(spark, data_dir))
    return write_table(
        history,
        f"{output_dir or create_scratch_folder(spark, 'history')}/user_versions",
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one ``group_id`` to accounts that share an email, or a name and sign-up time.

    Links are resolved transitively, so that people can be counted instead of accounts.
    """
    raw_users = read_raw_feed(spark, data_dir, USERS)
    return customers.linked_accounts(silver.deduplicate_feed(raw_users, USERS))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failed payment, distinguishing lost sales from transient failures.

    A failure is recovered if the same user pays the same amount successfully within thirty minutes.
    """
    return sequences.match_successful_retries(read_payments(spark, data_dir))


def retry_method_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retries by failed method and next method tried, to identify which fallbacks to offer."""
    return sequences.compute_method_fallbacks(read_routed_payments(spark, data_dir))


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refund candidates: repeat successful charges for a user and amount within five minutes.

    They have distinct transaction ids, so deduplication does not remove them.
    """
    return sequences.detect_double_charges(read_payments(spark, data_dir))


def payment_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that are at least their user's fifth in ten minutes, a sign of card testing."""
    return sequences.detect_velocity_alerts(read_payments(spark, data_dir))
