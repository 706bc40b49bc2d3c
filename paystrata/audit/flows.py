"""Audits of arrival delays, load volumes and Silver-to-Gold amount reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    sqrt,
    to_date,
    weekday,
    when,
    zeroifnull,
)

from paystrata.functions.dates import hours_between, read_timestamp
from paystrata.functions.money import money_sum, weighted_money_sum
from paystrata.operators.dedup import deduplicate_by_key
from paystrata.operators.quantiles import exact_quantiles
from paystrata.operators.reshape import union_labelled
from paystrata.operators.timeline import fill_gaps
from paystrata.sources.feeds import Layer
from paystrata.sources.parquet import materialize

LATE_ARRIVAL_HOURS = 24
BASELINE_WEEKS = 4
LOW_SHARE, HIGH_SHARE = 0.5, 1.5
# A daily count within this many Poisson standard deviations of the baseline is treated as noise.
NOISE_TOLERANCE_STDDEVS = 4


def reconcile_amounts(transactions: DataFrame, details: DataFrame) -> DataFrame:
    """Reconcile daily Silver and Gold totals by accounting for missing and repeated amounts.

    A transaction with no fact rows is missing from Gold, and one with several is counted once per
    row. Expects Silver transactions and deduplicated details.
    """
    detail_counts = details.groupBy("transaction_id").agg(count("*").alias("details"))
    fact_count = when(isnotnull("user_id"), zeroifnull("details")).otherwise(0)
    amount = col("amount")
    return (
        transactions.join(detail_counts, "transaction_id", "left")
        .groupBy(col("created_at").cast("date").alias("transaction_date"))
        .agg(
            count("*").alias("silver_transactions"),
            money_sum(amount).alias("silver_amount"),
            count_if(fact_count == 0).alias("missing_transactions"),
            money_sum(amount, where=fact_count == 0).alias("missing_amount"),
            weighted_money_sum(amount, fact_count - 1).alias("repeated_amount"),
            weighted_money_sum(amount, fact_count).alias("gold_amount"),
        )
    )


def compute_arrival_delays(raw_transactions: DataFrame) -> DataFrame:
    """Summarize arrival delays per load date, using the first record of each transaction.

    ``reopened_days`` counts the past transaction dates that received late-arriving records.
    """
    created_at = read_timestamp(col("created_at"))
    transactions_with_id = raw_transactions.filter(isnotnull("transaction_id"))
    arrivals = deduplicate_by_key(transactions_with_id, "transaction_id").select(
        col("ingested_at").cast("date").alias("load_date"),
        created_at.cast("date").alias("day"),
        hours_between(created_at, col("ingested_at")).alias("delay"),
    )
    arrivals = materialize(arrivals, "arrivals")
    counts = (
        arrivals.groupBy("load_date", "day")
        .agg(
            count("*").alias("rows"),
            count_if(col("delay") > LATE_ARRIVAL_HOURS).alias("late"),
            F.max("delay").alias("delay"),
        )
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("transactions"),
            F.sum(when(isnull("day"), col("rows")).otherwise(0)).alias("unreadable"),
            F.sum("late").alias("late"),
            count_if(col("late") > 0).alias("reopened_days"),
            F.max("delay").alias("max_delay_hours"),
        )
    )
    medians = exact_quantiles(
        arrivals, ["load_date"], col("delay"), {"median_delay_hours": 0.5}
    )
    return counts.join(medians, "load_date", "left").select(
        "load_date",
        "transactions",
        "unreadable",
        "late",
        "reopened_days",
        "median_delay_hours",
        "max_delay_hours",
    )


def check_load_volumes(raw: Layer, as_of: date | None = None) -> DataFrame:
    """Compare each feed's daily row count with its baseline, the ``usual`` column.

    Every feed, even an empty one, is reported from the earliest load across all feeds to ``as_of``
    (by default, the latest load). The baseline is the mean of the last four non-empty loads on the
    same weekday, so a long outage never becomes the baseline. A count outside the noise tolerance
    is ``missing`` if zero, ``low`` below 50% of the baseline, or ``high`` above 150%.
    """
    loads = {name: df.select("ingested_at") for name, df in raw.by_name().items()}
    daily_counts = (
        union_labelled(loads, "feed")
        .groupBy(to_date("ingested_at").alias("load_date"))
        .agg(*(count_if(col("feed") == name).alias(name) for name in loads))
        .filter(col("load_date") <= (as_of or date.max))
    )
    calendar = fill_gaps(
        daily_counts, [], "load_date", list(loads), lit(as_of) if as_of else None
    )
    counts = calendar.unpivot("load_date", list(loads), "feed", "records")

    records = col("records")
    baseline = col("usual")
    weekday_window = Window.partitionBy("feed", weekday("load_date"))
    history_window = weekday_window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    baseline_window = weekday_window.orderBy("deliveries").rangeBetween(
        -BASELINE_WEEKS, -1
    )
    status = (
        when(baseline.isNull(), "unknown")
        .when(
            F.abs(records - baseline) <= NOISE_TOLERANCE_STDDEVS * sqrt(baseline + 1),
            "normal",
        )
        .when(records == 0, "missing")
        .when(records < baseline * LOW_SHARE, "low")
        .when(records > baseline * HIGH_SHARE, "high")
        .otherwise("normal")
    )
    never_delivered = F.max(records).over(Window.partitionBy("feed")) == 0
    return (
        counts.withColumn("deliveries", count_if(records > 0).over(history_window))
        .withColumn("usual", avg(nullif(records, lit(0))).over(baseline_window))
        .withColumn("verdict", when(never_delivered, "missing").otherwise(status))
        .select("feed", "load_date", "records", "usual", "verdict")
    )
