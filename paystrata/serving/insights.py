"""Trends, rankings and insights, computed from the KPI tables rather than the fact table.

Rankings break ties on the table's key so that results are deterministic. Amounts are compared to
the cent. Only the per-user table grows with the data, so it is never globally sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat_ws,
    desc,
    first,
    lit,
    try_divide,
)

from paystrata.functions.dates import format_month
from paystrata.functions.money import cents, money_sum, round_to_cents
from paystrata.functions.text import title_case
from paystrata.operators.ranking import desc_order, asc_order, rank_summary, top_k
from paystrata.operators.reshape import pivot_first, union_labelled
from paystrata.plans import gold

TOP_N = 10
TOP_USER_COUNT = 50


def amount_desc_order(amount_col: str, tie_breaker: str) -> list[Column]:
    """Return the sort order for ranking by amount: rounded to cents, descending."""
    return desc_order(round_to_cents(col(amount_col)), tie_breaker)


def monthly_trend(by_day: DataFrame) -> DataFrame:
    """Roll up daily KPIs by month. The success rate is the unweighted mean of the daily rates."""
    return (
        by_day.groupBy(format_month(col("transaction_date")).alias("mes"))
        .agg(
            F.sum("total_transactions").alias("total_transactions"),
            money_sum(col("total_amount")).alias("total_amount"),
            avg("success_rate").alias("success_rate"),
        )
        .orderBy(asc_nulls_last("mes"))
    )


def method_success_ranking(by_method: DataFrame) -> DataFrame:
    """Rank payment methods by success percentage, lowest first."""
    ranked = rank_summary(by_method, asc_order(col("success_rate"), "payment_method"))
    success_pct = (col("success_rate") * 100).alias("success_pct")
    return ranked.select("payment_method", success_pct, "position")


def friction_matrix(
    by_cell: DataFrame, channels: Sequence[str] | None = None
) -> DataFrame:
    """Pivot success rates to one row per method and one column per channel (all by default)."""
    matrix = pivot_first(by_cell, "payment_method", "channel", "success_rate", channels)
    return matrix.orderBy("payment_method")


def top_users(by_user: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top users by revenue, with their rank as ``position``."""
    return top_k(by_user, amount_desc_order("revenue", "user_id"), limit)


def top_failing_cells(by_cell: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the top method-channel pairs by failure rate, with their rank as ``position``."""
    return top_k(by_cell, gold.failure_rate_order(), limit)


def worst_cell(by_cell: DataFrame, overall: DataFrame) -> DataFrame:
    """Return the method-channel pair with the highest failure rate, and 1 - overall success rate."""
    global_failure_rate = overall.select(1 - col("success_rate")).scalar()
    return top_failing_cells(by_cell, 1).select(
        *gold.METHOD_CHANNEL_KEYS,
        "failure_rate",
        "total_transactions",
        global_failure_rate.alias("global_failure_rate"),
    )


def channel_latency_gap(by_channel: DataFrame) -> DataFrame:
    """Return the slowest and fastest channels and their latency ratio. Empty if no latency data."""
    latency = col("avg_processing_time_ms")
    latency_window = Window.orderBy(*asc_order(latency, "channel"))
    pairs = by_channel.filter(latency.isNotNull()).select(
        col("channel").alias("slowest_channel"),
        latency.alias("slowest_ms"),
        first("channel").over(latency_window).alias("fastest_channel"),
        first(latency).over(latency_window).alias("fastest_ms"),
    )
    slowest = pairs.orderBy(*desc_order(col("slowest_ms"), "slowest_channel")).limit(1)
    return slowest.withColumn("ratio", try_divide("slowest_ms", "fastest_ms"))


def method_concentration(by_method: DataFrame) -> DataFrame:
    """Compute each payment method's share of the total amount and flag the largest."""
    amount = cents(col("total_amount"))
    share = try_divide(amount, F.sum(amount).over(Window.partitionBy()))
    return rank_summary(
        by_method, amount_desc_order("total_amount", "payment_method")
    ).select(
        "payment_method",
        "total_amount",
        (share * 100).alias("share_pct"),
        "success_rate",
        (col("position") == 1).alias("is_top"),
    )


def user_concentration(by_user: DataFrame, limit: int = TOP_USER_COUNT) -> DataFrame:
    """Return one row with the top users' revenue, the total revenue and their share of it."""
    revenues = by_user.select("revenue")
    top_revenues = revenues.orderBy(desc("revenue")).limit(limit)

    def sum_revenue(group: str) -> Column:
        return coalesce(
            money_sum(col("revenue"), where=col("group") == group), lit(0.0)
        )

    return (
        union_labelled({"best": top_revenues, "all": revenues}, "group")
        .agg(
            sum_revenue("best").alias("top_revenue"),
            sum_revenue("all").alias("total_revenue"),
        )
        .withColumn("top_users_share", try_divide("top_revenue", "total_revenue"))
    )


def subject(insight: str) -> Column:
    """Build an insight's subject label from its source row. Null labels are shown as ``?``."""

    def label_cols(*names: str) -> list[Column]:
        return [coalesce(col(name), lit("?")) for name in names]

    return {
        "friction": lambda: concat_ws(" + ", *label_cols(*gold.METHOD_CHANNEL_KEYS)),
        "latency_gap": lambda: concat_ws(
            " vs ", *label_cols("slowest_channel", "fastest_channel")
        ),
        "user_concentration": lambda: lit(f"top {TOP_USER_COUNT}"),
        "method_concentration": lambda: title_case(*label_cols("payment_method")),
    }[insight]()


def executive_insights(
    by_cell: DataFrame, by_channel: DataFrame, by_user: DataFrame, by_method: DataFrame
) -> DataFrame:
    """Return four rows of ``insight``, ``subject`` and ``value``, with nulls for missing data."""
    top_method = method_concentration(by_method).filter("is_top")
    sources = {
        "friction": (top_failing_cells(by_cell, 1), col("failure_rate")),
        "latency_gap": (channel_latency_gap(by_channel), col("ratio")),
        "user_concentration": (user_concentration(by_user), col("top_users_share")),
        "method_concentration": (top_method, col("share_pct") / 100),
    }
    results = {
        insight: df.agg(
            F.max(subject(insight)).alias("subject"), F.max(value).alias("value")
        )
        for insight, (df, value) in sources.items()
    }
    return union_labelled(results, "insight")
