"""Latency model used to impute missing processing times and provide a baseline for recent facts."""

from datetime import date
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    floor,
    greatest,
    grouping_id,
    hour,
    lit,
    percentile_approx,
    zeroifnull,
)

from paystrata.operators.joins import join_parent
from paystrata.sources.parquet import materialize

MIN_LATENCY_MS = 50.0
# Ordered from most to least predictive.
FEATURE_COLUMNS = ("channel", "payment_method", "daypart", "status")
DAYPART_HOURS = 3
# Sample size at which a group's median has the same weight as its parent group's estimate.
PRIOR_WEIGHT = 30


def impute_latency(facts: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_ms`` for facts with a null latency or a date on or after ``cutoff``.

    The model is a hierarchy of medians over facts before the cutoff, so it is robust to timeout
    outliers. Each level adds one feature and adjusts the parent estimate with a weight based on
    sample size, so an unseen category falls back to its parent group's estimate.
    """
    observed = col("processing_time_ms")
    facts = materialize(
        facts.withColumn(
            "daypart", floor(hour("transaction_at") / DAYPART_HOURS)
        ).select(
            "detail_id",
            "transaction_id",
            "transaction_date",
            observed,
            *FEATURE_COLUMNS,
        ),
        "facts",
    )
    medians = materialize(
        facts.filter((col("transaction_date") < cutoff) & (F.abs(observed) < inf))
        .rollup(*FEATURE_COLUMNS)
        .agg(
            (len(FEATURE_COLUMNS) - bit_count(grouping_id())).alias("depth"),
            (count("*") / (count("*") + PRIOR_WEIGHT)).alias("trust"),
            percentile_approx(observed, 0.5, 1_000).alias("median"),
        ),
        "latency-model",
    )

    global_stats = medians.filter(col("depth") == 0).first()
    scored = facts.filter(
        observed.isNull() | (col("transaction_date") >= cutoff)
    ).withColumn(
        "estimate", lit(global_stats["median"] if global_stats else MIN_LATENCY_MS)
    )
    adjustment = zeroifnull(col("trust") * (col("median") - col("estimate")))
    for depth in range(1, len(FEATURE_COLUMNS) + 1):
        level_stats = medians.filter(col("depth") == depth).select(
            *FEATURE_COLUMNS[:depth], "trust", "median"
        )
        scored = join_parent(scored, level_stats, FEATURE_COLUMNS[:depth], "left")
        scored = scored.withColumn("estimate", col("estimate") + adjustment).drop(
            "trust", "median"
        )
    predicted = greatest("estimate", lit(MIN_LATENCY_MS)).alias("predicted_ms")
    return scored.select("detail_id", "transaction_id", observed, predicted)
