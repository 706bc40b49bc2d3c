"""Sequence analysis of each user's payments: retries, double charges and bursts.

Each analysis needs only minutes of lookback or lookahead, so payments are partitioned into time
buckets. This limits skew: even a user with a third of all payments is spread over many tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    last,
    lit,
    row_number,
    struct,
    when,
)

from paystrata.functions.dates import MINUTE
from paystrata.functions.money import cents, money_sum
from paystrata.operators.joins import join_parent
from paystrata.operators.timeline import SECOND, add_range_window_columns, trailing_sums
from paystrata.plans.silver import failed, succeeded
from paystrata.sources.feeds import TRANSACTIONS
from paystrata.sources.parquet import materialize

RETRY_WINDOW_SECONDS = 30 * MINUTE
DOUBLE_CHARGE_WINDOW_SECONDS = 5 * MINUTE
BURST_WINDOW_SECONDS = 10 * MINUTE
BURST_MIN_PAYMENTS = 5

# Payments with the same user and exact amount are treated as attempts at the same purchase.
_PURCHASE_KEY = ("user_id", "amount")


def match_successful_retries(
    payments: DataFrame, window_seconds: int = RETRY_WINDOW_SECONDS
) -> DataFrame:
    """Match each failed payment to its purchase's next success within ``window_seconds``, if any."""

    def next_success_columns(window: WindowSpec) -> dict[str, Column]:
        desc_window = window.orderBy(desc(SECOND), desc("transaction_id"))
        running_window = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        success = when(succeeded(), struct("transaction_id", SECOND, "place"))
        return {
            "place": row_number().over(desc_window),
            "success": last(success, ignorenulls=True).over(running_window),
            "wait": col("success")[SECOND] - col(SECOND),
        }

    def when_recovered(value: Column) -> Column:
        return when(col("wait") <= window_seconds, value)

    further_failures = (col("place") - col("success.place") - 1).cast("long")
    return (
        add_range_window_columns(
            payments,
            _PURCHASE_KEY,
            "created_at",
            next_success_columns,
            ahead=window_seconds,
        )
        .filter(failed())
        .select(
            "transaction_id",
            *_PURCHASE_KEY,
            col("created_at").alias("failed_at"),
            when_recovered(col("success.transaction_id")).alias("recovered_by"),
            when_recovered(col("wait")).alias("seconds_to_recover"),
            when_recovered(further_failures).alias("further_failures"),
        )
    )


def compute_method_fallbacks(
    payments: DataFrame, window_seconds: int = RETRY_WINDOW_SECONDS
) -> DataFrame:
    """Compute retry counts and recovery rates by failed method and next method tried.

    ``payments`` must include a ``payment_method`` column.
    """
    lag_columns = {"from_method": col("payment_method"), "after_failure": failed()}
    return (
        _find_repeat_payments(payments, lag_columns, window_seconds)
        .filter("after_failure")
        .groupBy("from_method", col("payment_method").alias("to_method"))
        .agg(
            count("*").alias("retries"),
            count_if(succeeded()).alias("recovered"),
            (count_if(succeeded()) / count("*")).alias("recovery_rate"),
            money_sum(col("amount"), where=succeeded()).alias("recovered_amount"),
        )
    )


def detect_double_charges(
    payments: DataFrame, window_seconds: int = DOUBLE_CHARGE_WINDOW_SECONDS
) -> DataFrame:
    """Find successful payments within ``window_seconds`` of a prior success for the same purchase."""
    lag_columns = {"previous_transaction_id": col("transaction_id")}
    return _find_repeat_payments(
        payments.filter(succeeded()), lag_columns, window_seconds
    ).select(
        "transaction_id",
        "previous_transaction_id",
        *_PURCHASE_KEY,
        col("created_at").alias("charged_at"),
        "gap_seconds",
    )


def detect_velocity_alerts(
    payments: DataFrame, min_payments: int = BURST_MIN_PAYMENTS
) -> DataFrame:
    """Find payments whose user made at least ``min_payments`` in the trailing ten-minute window."""
    metrics = {
        "payments_10m": lit(1),
        "failed_10m": failed().cast("int"),
        "cents": cents(col("amount")),
    }
    payments = materialize(payments.select(*TRANSACTIONS.columns), "payments")
    rolling_totals = trailing_sums(
        payments, ["user_id"], "created_at", metrics, BURST_WINDOW_SECONDS
    )
    bursts = rolling_totals.filter(col("payments_10m") >= min_payments)
    return join_parent(payments, bursts, ["user_id", "created_at"]).select(
        "transaction_id",
        "user_id",
        col("created_at").alias("transaction_at"),
        "payments_10m",
        "failed_10m",
        (col("cents") / 100).alias("amount_10m"),
    )


def _find_repeat_payments(
    payments: DataFrame, lag_columns: Mapping[str, Column], window_seconds: int
) -> DataFrame:
    """Find payments within ``window_seconds`` of the previous attempt at the same purchase.

    Each expression in ``lag_columns`` is evaluated on the previous attempt and added as a column.
    """

    def prev_payment_columns(window: WindowSpec) -> dict[str, Column]:
        values = struct(
            SECOND, *(value.alias(name) for name, value in lag_columns.items())
        )
        return {
            "previous": lag(values).over(window.orderBy(SECOND, "transaction_id")),
            "gap_seconds": col(SECOND) - col("previous")[SECOND],
        }

    return (
        add_range_window_columns(
            payments,
            _PURCHASE_KEY,
            "created_at",
            prev_payment_columns,
            back=window_seconds,
        )
        .filter(col("gap_seconds") <= window_seconds)
        .withColumns({name: col("previous")[name] for name in lag_columns})
    )
