"""Exact and approximate time series of payment volume and revenue."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    lit,
    pmod,
    sequence,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from paystrata.functions import draws
from paystrata.functions.dates import month_start
from paystrata.functions.money import cents, money_sum
from paystrata.operators.cube import first_occurrence_flags
from paystrata.operators.timeline import fill_gaps
from paystrata.plans.gold import METHOD_CHANNEL_KEYS, summarize
from paystrata.plans.silver import failed, succeeded

DAYS_PER_WEEK = 7
HOURS_PER_DAY = 24
ACTIVE_USER_WINDOWS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}
# 2**14 registers give a standard error of 0.8% in at most 16 kB per day.
HLL_LG_CONFIG_K = 14


def kpi_cube(facts: DataFrame) -> DataFrame:
    """Build a KPI cube over month, method and channel, with exact distinct counts.

    ``rolled_up`` is the grouping id bitmask: 4 for month, 2 for method and 1 for channel. Spark's
    built-in cube with two distinct counts would expand each fact into 24 rows. Flagging each
    transaction and user once per group makes the counts additive, so only the finest-grain
    aggregates are cubed.
    """
    dimensions = ["month_start", *METHOD_CHANNEL_KEYS]
    transaction_flags = first_occurrence_flags("transaction_id", METHOD_CHANNEL_KEYS)
    user_flags = first_occurrence_flags("user_id", dimensions)
    transaction_cols = {
        f"transactions_{grouping_id}": flag
        for grouping_id, flag in transaction_flags.items()
    }
    user_cols = {
        f"users_{grouping_id}": flag for grouping_id, flag in user_flags.items()
    }

    def sum_metrics(*flag_cols: str) -> list[Column]:
        money_sums = [
            money_sum(col(name)).alias(name) for name in ("total_amount", "revenue")
        ]
        return [
            *money_sums,
            *(F.sum(name).alias(name) for name in ("success_facts", *flag_cols)),
        ]

    with_month = facts.withColumn("month_start", month_start(col("transaction_date")))
    grain = ["transaction_id", "user_id", *dimensions]
    cube = (
        summarize(with_month, grain, "total_amount", "revenue", "success_facts")
        .withColumns(transaction_cols)
        .groupBy("user_id", *dimensions)
        .agg(*sum_metrics(*transaction_cols))
        .withColumns(user_cols)
        .groupBy(dimensions)
        .agg(*sum_metrics(*transaction_cols, *user_cols))
        .cube(dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sum_metrics(*transaction_cols, *user_cols),
        )
    )
    # A transaction belongs to one month, so its flags are the same whether or not month is rolled up.
    grouping_id = col("rolled_up")
    total_transactions = get(
        array(*transaction_cols), grouping_id % len(transaction_cols)
    )
    return cube.select(
        grouping_id,
        *dimensions,
        total_transactions.alias("total_transactions"),
        get(array(*user_cols), grouping_id).alias("total_users"),
        "total_amount",
        "revenue",
        (col("success_facts") / total_transactions).alias("success_rate"),
    )


def compute_rolling_daily_metrics(facts: DataFrame) -> DataFrame:
    """Build a gap-filled daily series with rolling 7-day metrics and month-to-date revenue."""
    metrics = ["total_transactions", "revenue", "success_facts"]
    dated_facts = facts.filter(isnotnull("transaction_date"))
    daily_totals = summarize(dated_facts, ["transaction_date"], *metrics)
    date_window = Window.orderBy("transaction_date")
    window_7d = date_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
    prev_window_7d = date_window.rowsBetween(1 - 2 * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    window_mtd = date_window.partitionBy(month_start(col("transaction_date")))
    transactions = F.sum("total_transactions")
    revenue_cents = F.sum(cents(col("revenue")))
    transactions_7d = transactions.over(window_7d)
    return fill_gaps(daily_totals, [], "transaction_date", metrics).select(
        "transaction_date",
        "total_transactions",
        "revenue",
        transactions_7d.alias("transactions_7d"),
        (revenue_cents.over(window_7d) / 100).alias("revenue_7d"),
        try_divide(F.sum("success_facts").over(window_7d), transactions_7d).alias(
            "success_rate_7d"
        ),
        try_divide(transactions_7d, transactions.over(prev_window_7d)).alias(
            "week_ratio"
        ),
        (revenue_cents.over(window_mtd) / 100).alias("revenue_mtd"),
    )


def compute_seasonality(payments: DataFrame) -> DataFrame:
    """Compute volume and failure rate for all 168 hours of the week. Weekday 1 is Monday."""
    day = col("created_at").cast("date")
    hourly_stats = payments.groupBy(
        (weekday(day) + 1).alias("weekday"), hour("created_at").alias("hour_of_day")
    ).agg(
        count("*").alias("payments"),
        money_sum(col("amount")).alias("total_amount"),
        (count_if(failed()) / count("*")).alias("failure_rate"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    hour_spine = payments.sparkSession.range(
        DAYS_PER_WEEK * HOURS_PER_DAY, numPartitions=1
    ).select(
        (col("id") / HOURS_PER_DAY + 1).cast("int").alias("weekday"),
        (col("id") % HOURS_PER_DAY).cast("int").alias("hour_of_day"),
    )
    first_day = F.min("first_day").over(Window.partitionBy())
    last_day = F.max("last_day").over(Window.partitionBy())
    weekday_offset = pmod(col("weekday") - 1 - weekday(first_day), lit(DAYS_PER_WEEK))
    weekday_count = (
        floor((datediff(last_day, first_day) - weekday_offset) / DAYS_PER_WEEK) + 1
    )
    return (
        hour_spine.join(hourly_stats, ["weekday", "hour_of_day"], "left")
        .fillna(0, ["payments", "total_amount"])
        .withColumn("avg_per_day", try_divide("payments", weekday_count))
        .drop("first_day", "last_day")
    )


def build_daily_user_sketches(payments: DataFrame) -> DataFrame:
    """Compute each day's payment count and a HyperLogLog sketch of its users."""
    return payments.groupBy(col("created_at").cast("date").alias("activity_date")).agg(
        count("*").alias("payments"),
        hll_sketch_agg(xxhash64("user_id"), HLL_LG_CONFIG_K).alias("users"),
    )


def estimate_active_users(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated distinct user count for an inclusive date range."""
    sketches_in_range = sketches.filter(
        col("activity_date").between(start_date, end_date)
    )
    return sketches_in_range.agg(
        _estimate_distinct_count(col("users")).alias("active_users")
    )


def estimate_rolling_active_users(
    sketches: DataFrame, window_days: Mapping[str, int] = ACTIVE_USER_WINDOWS
) -> DataFrame:
    """Estimate distinct users over the trailing windows ending on each calendar day."""
    last_day = sketches.agg(F.max("activity_date")).scalar()
    age_days = col("age")
    user_sketch = col("users")
    return (
        sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days.values()) - 1)))
        )
        .withColumn("activity_date", date_add("activity_date", age_days))
        .filter(col("activity_date") <= last_day)
        .groupBy("activity_date")
        .agg(
            F.sum(when(age_days == 0, col("payments")).otherwise(0)).alias("payments"),
            *(
                _estimate_distinct_count(when(age_days < days, user_sketch)).alias(name)
                for name, days in window_days.items()
            ),
        )
        .transform(fill_gaps, [], "activity_date", ["payments", *window_days])
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))


def estimate_monthly_totals(
    payments: DataFrame, sampling_factor: int = 10, seed: int = 42
) -> DataFrame:
    """Estimate monthly volume, failures and revenue from a seeded 1-in-``sampling_factor`` sample."""
    is_sampled = (
        draws.random_uniform(seed, "preview", col("transaction_id"))
        < 1 / sampling_factor
    )
    return payments.groupBy(month_start(col("created_at")).alias("month_start")).agg(
        count_if(is_sampled).alias("sampled"),
        (sampling_factor * count_if(is_sampled)).alias("est_payments"),
        (sampling_factor * count_if(is_sampled & failed())).alias("est_failed"),
        (
            sampling_factor * money_sum(col("amount"), where=is_sampled & succeeded())
        ).alias("est_revenue"),
    )
