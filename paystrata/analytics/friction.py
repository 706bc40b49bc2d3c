"""Payment failure analysis: failure rates, statistical significance and outage impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    grouping,
    isnotnull,
    row_number,
    try_divide,
    when,
)

from paystrata.functions.money import money_sum, weighted_money_sum
from paystrata.functions.numbers import wilson_interval
from paystrata.operators.fitting import fit_margins
from paystrata.plans.gold import METHOD_CHANNEL_KEYS, summarize
from paystrata.plans.silver import failed, succeeded

CONFIDENCE_Z = 1.96
OUTAGE_MIN_TRANSACTIONS = 5
OUTAGE_FAILURE_RATE = 0.4


def compute_transaction_kpis(facts: DataFrame) -> DataFrame:
    """Compute method and channel KPIs over distinct transactions, and the amount Gold overstates."""
    amount = col("amount")
    return (
        facts.groupBy(*METHOD_CHANNEL_KEYS, "transaction_id", "amount", "status")
        .count()
        .groupBy(*METHOD_CHANNEL_KEYS)
        .agg(
            count("*").alias("transactions"),
            money_sum(amount).alias("amount"),
            money_sum(amount, where=succeeded()).alias("revenue"),
            (count_if(succeeded()) / count("*")).alias("success_rate"),
            (count_if(failed()) / count("*")).alias("failure_rate"),
            weighted_money_sum(amount, col("count") - 1).alias("overstated_amount"),
        )
    )


def compute_failure_significance(
    facts: DataFrame, z: float = CONFIDENCE_Z
) -> DataFrame:
    """Compare each method-channel pair's failure rate to the global rate using a Wilson interval."""
    transaction_cols = ["transaction_id", "status"]
    counts = (
        facts.groupingSets(
            [[*METHOD_CHANNEL_KEYS, *transaction_cols], transaction_cols],
            *METHOD_CHANNEL_KEYS,
            *transaction_cols,
        )
        .agg((grouping("channel") == 1).alias("is_global"))
        .groupBy("is_global", *METHOD_CHANNEL_KEYS)
        .agg(count("*").alias("transactions"), count_if(failed()).alias("failed"))
    )
    failure_rate = col("failed") / col("transactions")
    global_rate = F.max(when(col("is_global"), failure_rate)).over(Window.partitionBy())
    lower, upper = wilson_interval(col("failed"), col("transactions"), z)
    verdict = (
        when(lower > col("global_share"), "worse")
        .when(upper < col("global_share"), "better")
        .otherwise("unclear")
    )
    return (
        counts.withColumn("global_share", global_rate)
        .filter(~col("is_global"))
        .select(
            *METHOD_CHANNEL_KEYS,
            "transactions",
            "failed",
            failure_rate.alias("failure_share"),
            lower.alias("lower_bound"),
            upper.alias("upper_bound"),
            "global_share",
            verdict.alias("verdict"),
        )
    )


def compute_expected_failures(facts: DataFrame) -> DataFrame:
    """Compare each method-channel pair's failures to those expected from main effects alone."""
    counts = summarize(facts, METHOD_CHANNEL_KEYS, "facts", "failed_facts")
    return (
        fit_margins(counts, METHOD_CHANNEL_KEYS, start="facts", observed="failed_facts")
        .withColumnRenamed("fitted", "expected_failed")
        .withColumn("excess_ratio", try_divide("failed_facts", "expected_failed"))
    )


def detect_outages(
    facts: DataFrame,
    min_transactions: int = OUTAGE_MIN_TRANSACTIONS,
    min_failure_rate: float = OUTAGE_FAILURE_RATE,
) -> DataFrame:
    """Find each method's runs of consecutive high-failure days, with the total failed amount."""
    outage_days = (
        facts.filter(isnotnull("transaction_date") & isnotnull("payment_method"))
        .select(
            "payment_method", "transaction_date", "transaction_id", "amount", "status"
        )
        .distinct()
        .groupBy("payment_method", "transaction_date")
        .agg(
            count("*").alias("transactions"),
            count_if(failed()).alias("failed"),
            money_sum(col("amount"), where=failed()).alias("failed_amount"),
        )
        .filter(col("transactions") >= min_transactions)
        .filter(col("failed") / col("transactions") >= min_failure_rate)
    )
    method_window = Window.partitionBy("payment_method").orderBy("transaction_date")
    row_num = row_number().over(method_window)
    return (
        outage_days.withColumn("episode", date_sub("transaction_date", row_num))
        .groupBy("payment_method", "episode")
        .agg(
            F.min("transaction_date").alias("start_date"),
            F.max("transaction_date").alias("end_date"),
            count("*").cast("int").alias("bad_days"),
            F.sum("transactions").alias("transactions"),
            F.sum("failed").alias("failed"),
            money_sum(col("failed_amount")).alias("failed_amount"),
        )
        .drop("episode")
    )


def compute_outage_exposure(facts: DataFrame) -> DataFrame:
    """Compute the users and revenue that depend solely on each method, and its peak daily revenue."""
    method_col = "payment_method"
    user_col = "user_id"
    date_col = "transaction_date"
    revenue = col("revenue")
    revenue_by_user_or_day = (
        facts.filter(succeeded() & isnotnull(method_col))
        .groupingSets(
            [[method_col, user_col], [method_col, date_col]],
            method_col,
            user_col,
            date_col,
        )
        .agg(money_sum(col("amount")).alias("revenue"))
    )
    method_count = count(user_col).over(Window.partitionBy(user_col, date_col))
    captive_revenue = money_sum(revenue, where=col("captive"))
    return (
        revenue_by_user_or_day.withColumn("captive", method_count == 1)
        .groupBy(method_col)
        .agg(
            count(user_col).alias("paying_users"),
            money_sum(revenue, where=isnotnull(user_col)).alias("revenue"),
            count_if("captive").alias("captive_users"),
            captive_revenue.alias("captive_revenue"),
            (captive_revenue / money_sum(revenue, where=isnotnull(user_col))).alias(
                "captive_share"
            ),
            F.max(when(isnotnull(date_col), revenue)).alias("peak_day_revenue"),
        )
    )
