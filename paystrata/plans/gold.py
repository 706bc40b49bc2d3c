"""Gold layer: a fact table with one row per clean detail, and six KPI tables aggregated from it.

Measures are computed at fact grain, not transaction grain. A transaction with two details adds its
amount twice and counts twice in a rate's numerator, but once in its denominator, so rates can
exceed 1. This is the established definition of these tables, and rates are never clamped. See the
analytics package for metrics that count each transaction once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    explode,
    format_string,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from paystrata.functions.dates import days_between, parse_timestamp
from paystrata.functions.money import cents, money_mean, money_sum
from paystrata.operators.dedup import split_duplicate_candidates
from paystrata.operators.joins import (
    drop_unmatched_hot_keys,
    inner_join_parent,
    join_parent,
)
from paystrata.operators.quantiles import exact_quantiles
from paystrata.operators.ranking import desc_order
from paystrata.operators.skew import SALT
from paystrata.plans import silver
from paystrata.plans.silver import failed, succeeded
from paystrata.sources.feeds import DETAILS, TRANSACTIONS, USERS, Layer
from paystrata.sources.parquet import materialize
from paystrata.tuning import estimate_shuffle_partitions

FACTS = "gold_transactions_enriched"
OVERALL = "gold_kpi_overall"
BY_USER = "gold_kpi_by_user"
BY_METHOD = "gold_kpi_by_payment_method"
BY_CHANNEL = "gold_kpi_by_channel"
BY_METHOD_CHANNEL = "gold_kpi_by_method_channel"
BY_DAY = "gold_kpi_by_day"

FACT_COLUMNS = (
    "detail_id",
    "transaction_id",
    "user_id",
    "user_name",
    "user_email",
    "amount",
    "status",
    "transaction_at",
    "transaction_date",
    "payment_method",
    "channel",
    "processing_time_ms",
    "_ingested_at",
)
METHOD_CHANNEL_KEYS = ("payment_method", "channel")
PROFILE_COLUMNS = ("user_name", "user_email")
DAY_MEASURES = (
    "total_transactions",
    "total_amount",
    "revenue",
    "success_rate",
    "avg_processing_time_ms",
)


def select_user_profiles(users: DataFrame) -> DataFrame:
    """Select the user columns included in the fact table."""
    return users.selectExpr("user_id", "name AS user_name", "email AS user_email")


def linked(transactions: DataFrame) -> DataFrame:
    """Conform Silver transactions to the fact schema, dropping null ids, which never match in Gold."""
    return (
        transactions.filter("transaction_id IS NOT NULL AND user_id IS NOT NULL")
        .withColumnRenamed("created_at", "transaction_at")
        .withColumn("transaction_date", to_date("transaction_at"))
    )


def enrich(silver_layer: Layer) -> DataFrame:
    """Build the fact table from Silver by joining each detail to its transaction and user."""
    joined = _join_feeds(
        select_user_profiles(silver_layer.users),
        silver_layer.transactions,
        silver_layer.details,
        silver_layer,
    )
    return linked(joined).select(*FACT_COLUMNS)


def build_facts_from_raw(raw: Layer, keep_salt: bool = False) -> DataFrame:
    """Build the fact table directly from raw feeds. The joins replace Silver's foreign key checks.

    The parse error message references a column that exists only on the user side. This stops the
    optimizer from pushing the parse below that join, where a malformed timestamp in a discarded row
    could fail the job.

    With ``keep_salt``, facts partitioned by user and ``_salt`` retain the salt column, provided
    that no transaction spans multiple salts.
    """
    num_partitions = estimate_shuffle_partitions(raw.transactions, raw.details)
    user_profiles = select_user_profiles(
        silver.deduplicate_feed(raw.users, USERS, num_partitions)
    )
    joined = _join_feeds(
        user_profiles.withColumn("payer", format_string("%s", "user_id")),
        silver.valid_transactions(raw.transactions, num_partitions),
        silver.normalize_details(silver.deduplicate_feed(raw.details, DETAILS)),
        raw,
        num_partitions,
    )
    parsed = joined.withColumn(
        "created_at", parse_timestamp(col("created_at"), col("payer"))
    )
    salt_cols = [SALT] if keep_salt and SALT in joined.columns else []
    return linked(parsed).select(*FACT_COLUMNS, *salt_cols)


def _join_feeds(
    user_profiles: DataFrame,
    transactions: DataFrame,
    details: DataFrame,
    source_layer: Layer,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join details to transactions, then to users.

    In this order, transactions are still partitioned by id and user names are shuffled only once.
    """
    hot_transactions = silver.find_hot_transactions(source_layer.details)
    details, hot_transactions = drop_unmatched_hot_keys(
        details.select(*DETAILS.columns), source_layer.transactions, hot_transactions
    )
    projected_transactions = transactions.select(*TRANSACTIONS.columns, "_ingested_at")
    transaction_details = inner_join_parent(
        details,
        projected_transactions,
        TRANSACTIONS.key,
        hot_transactions,
        num_partitions,
    )
    hot_users = silver.find_hot_users_by_details(
        source_layer.transactions, hot_transactions
    )
    joined = inner_join_parent(
        transaction_details, user_profiles, USERS.key, hot_users, num_partitions
    )
    return joined.drop(SALT) if hot_transactions else joined


def _rate(condition: Column) -> Column:
    return try_divide(count_if(condition), count_distinct("transaction_id"))


_MEASURES: dict[str, Callable[[], Column]] = {
    "total_transactions": lambda: count_distinct("transaction_id"),
    "total_users": lambda: count_distinct("user_id"),
    "total_amount": lambda: money_sum(col("amount")),
    "avg_ticket": lambda: money_mean(col("amount")),
    "revenue": lambda: money_sum(col("amount"), where=succeeded()),
    "facts": lambda: count("*"),
    "success_facts": lambda: count_if(succeeded()),
    "failed_facts": lambda: count_if(failed()),
    "success_rate": lambda: _rate(succeeded()),
    "failure_rate": lambda: _rate(failed()),
    "avg_processing_time_ms": lambda: avg("processing_time_ms"),
    "waited": lambda: F.sum("processing_time_ms"),
    "timed": lambda: count("processing_time_ms"),
    "first_transaction_at": lambda: F.min("transaction_at"),
    "last_transaction_at": lambda: F.max("transaction_at"),
}


def measures(*names: str) -> list[Column]:
    """Return the named aggregate expressions over facts. All tables share these definitions."""
    return [_MEASURES[name]().alias(name) for name in names]


class CountedFacts:
    """Stored facts with distinct transaction counts precomputed once for all KPI tables.

    A distinct count shuffles one row per transaction for each table. With precomputed counts, a
    table needs only sums, which are partially aggregated before the shuffle. A transaction has one
    user and one date, so for those keys the count is the number of facts minus ``repeats``. For
    method and channel it is derived from ``cells``, each transaction's set of method-channel pairs.
    """

    def __init__(self, facts: DataFrame):
        self.rows = facts
        user_day_keys = ("user_id", "transaction_date")
        self.apart = duplicate_candidates, unique_rows = split_duplicate_candidates(
            facts, "transaction_id"
        )
        grouped_candidates = duplicate_candidates.groupBy(
            *user_day_keys, "transaction_id"
        ).agg(
            (count("*") - 1).alias("repeats"),
            sort_array(collect_set(struct(*METHOD_CHANNEL_KEYS))).alias("cells"),
        )
        single_fact_transactions = unique_rows.withColumns(
            {"repeats": lit(0), "cells": array(struct(*METHOD_CHANNEL_KEYS))}
        )
        transactions = grouped_candidates.union(
            single_fact_transactions.select(grouped_candidates.columns)
        )
        keys_if_duplicated = (
            when(col("repeats") > 0, col(name)).alias(name) for name in user_day_keys
        )
        partial_counts = transactions.groupBy(*keys_if_duplicated, "cells").agg(
            count("*").alias("transactions"), F.sum("repeats").alias("repeats")
        )
        self._tally = materialize(partial_counts, "transaction-tally")

    def summarize(self, keys: Sequence[str], *measure_names: str) -> DataFrame:
        """Aggregate the named measures by the grouping keys of a KPI table."""
        join_keys = [key for key in keys if key not in PROFILE_COLUMNS]
        if set(join_keys) <= set(METHOD_CHANNEL_KEYS):
            dimension_values = arrays_zip(
                *(col("cells")[key].alias(key) for key in join_keys)
            )
            partial_counts = self._tally.select(
                inline(array_distinct(dimension_values)), "transactions"
            )
            count_agg = F.sum("transactions")
            transaction_count = col("tallied")
        else:
            partial_counts = self._tally
            count_agg = F.sum("repeats")
            transaction_count = col("facts") - zeroifnull("tallied")
        derived_measures = {
            "total_transactions": transaction_count,
            "success_rate": try_divide("success_facts", transaction_count),
            "failure_rate": try_divide("failed_facts", transaction_count),
        }
        base_measures = sorted(
            {"facts", "success_facts", "failed_facts", *measure_names}
            - set(derived_measures)
        )
        counts = partial_counts.groupBy(*join_keys).agg(count_agg.alias("tallied"))
        totals = join_parent(
            summarize(self.rows, keys, *base_measures), counts, join_keys, "left"
        )
        return totals.withColumns(derived_measures).select(*keys, *measure_names)


Facts = DataFrame | CountedFacts


def summarize(facts: Facts, keys: Sequence[str], *measure_names: str) -> DataFrame:
    """Aggregate the named measures by ``keys``. A null key forms its own group."""
    if isinstance(facts, CountedFacts):
        return facts.summarize(keys, *measure_names)
    return facts.groupBy(*keys).agg(*measures(*measure_names))


def kpi_overall(facts: Facts) -> DataFrame:
    """Return a single row of business totals, even when there are no facts.

    A transaction has one user, so per-user totals are additive. Counting distinct users and
    transactions in one aggregation would shuffle every fact three times.
    """
    volume_measures = (
        "total_transactions",
        "total_amount",
        "revenue",
        "facts",
        "success_facts",
    )
    time_measures = ("waited", "timed", "first_transaction_at", "last_transaction_at")
    user_totals = summarize(facts, ["user_id"], *volume_measures, *time_measures)
    amount = col("total_amount")
    transaction_count = F.sum("total_transactions")
    return user_totals.agg(
        zeroifnull(transaction_count).alias("total_transactions"),
        count("user_id").alias("total_users"),
        money_sum(amount).alias("total_amount"),
        try_divide(F.sum(cents(amount)), F.sum("facts") * 100).alias("avg_amount"),
        money_sum(col("revenue")).alias("total_amount_success"),
        try_divide(F.sum("success_facts"), transaction_count).alias("success_rate"),
        try_divide(F.sum("waited"), F.sum("timed")).alias("avg_processing_time_ms"),
        F.min("first_transaction_at").alias("first_transaction_at"),
        F.max("last_transaction_at").alias("last_transaction_at"),
    )


def kpi_by_user(facts: Facts) -> DataFrame:
    """Compute spend, revenue, success rate and lifetime per user."""
    spend_measures = ("total_transactions", "total_amount", "avg_ticket")
    time_measures = ("first_transaction_at", "last_transaction_at")
    user_keys = ["user_id", *PROFILE_COLUMNS]
    if isinstance(facts, CountedFacts):
        user_totals = facts.summarize(
            user_keys, *spend_measures, "success_rate", "revenue", *time_measures
        )
    elif SALT in facts.columns:
        user_totals = _aggregate_salted_users(facts, user_keys)
    else:
        partial_aggs = summarize(
            _split_ids_from_measures(facts),
            user_keys,
            *spend_measures,
            "success_facts",
            "revenue",
            *time_measures,
        )
        user_totals = partial_aggs.groupBy("user_id").agg(
            *(F.max(name).alias(name) for name in PROFILE_COLUMNS),
            *(F.sum(name).alias(name) for name in spend_measures),
            try_divide(F.sum("success_facts"), F.sum("total_transactions")).alias(
                "success_rate"
            ),
            F.sum("revenue").alias("revenue"),
            *(F.max(name).alias(name) for name in time_measures),
        )
    return user_totals.withColumn(
        "lifetime_days", days_between(*map(col, time_measures)).cast("long")
    )


def _aggregate_salted_users(facts: DataFrame, user_keys: Sequence[str]) -> DataFrame:
    """Aggregate by user and salt within the existing partitions, then roll up per user."""
    amount_cents = cents(col("amount"))
    time_measures = ("first_transaction_at", "last_transaction_at")
    partial_aggs = facts.groupBy(*user_keys, SALT).agg(
        *measures("total_transactions", "facts", "success_facts", *time_measures),
        F.sum(amount_cents).alias("cents"),
        F.sum(when(succeeded(), amount_cents).otherwise(0.0)).alias("earned_cents"),
    )
    transaction_count = F.sum("total_transactions")
    return partial_aggs.groupBy(*user_keys).agg(
        transaction_count.alias("total_transactions"),
        (F.sum("cents") / 100).alias("total_amount"),
        try_divide(F.sum("cents"), F.sum("facts") * 100).alias("avg_ticket"),
        try_divide(F.sum("success_facts"), transaction_count).alias("success_rate"),
        (F.sum("earned_cents") / 100).alias("revenue"),
        F.min("first_transaction_at").alias("first_transaction_at"),
        F.max("last_transaction_at").alias("last_transaction_at"),
    )


def _split_ids_from_measures(facts: DataFrame) -> DataFrame:
    """Split each fact into two rows keyed by user: one with the transaction id, one with the values.

    A distinct count shuffles one row per id. Splitting keeps names and sums out of those rows.
    """
    is_id = col("is_id")
    value_cols = (*PROFILE_COLUMNS, "amount", "status", "transaction_at")
    return facts.withColumn("is_id", explode(lit([True, False]))).select(
        "user_id",
        when(is_id, col("transaction_id")).alias("transaction_id"),
        *(when(~is_id, col(name)).alias(name) for name in value_cols),
    )


def kpi_by_method(facts: Facts) -> DataFrame:
    """Compute volume, rates, and mean and exact median latency per payment method."""
    return _kpi_by_dimension(facts, "payment_method")


def kpi_by_channel(facts: Facts) -> DataFrame:
    """Compute volume, rates, and mean and exact median latency per channel."""
    return _kpi_by_dimension(facts, "channel")


def select_dimension_inputs(facts: DataFrame, dimension: str) -> DataFrame:
    """Select the inputs for method or channel KPIs. They are read twice, so are best materialized."""
    return facts.select(
        dimension, "transaction_id", "amount", "status", "processing_time_ms"
    )


def _kpi_by_dimension(facts: Facts, dimension: str) -> DataFrame:
    totals = summarize(
        facts,
        [dimension],
        "total_transactions",
        "total_amount",
        "avg_ticket",
        "success_rate",
        "failure_rate",
        "avg_processing_time_ms",
    )
    facts_df = facts.rows if isinstance(facts, CountedFacts) else facts
    medians = exact_quantiles(
        facts_df,
        [dimension],
        col("processing_time_ms"),
        {"median_processing_time_ms": 0.5},
    )
    return join_parent(totals, medians.drop("measured"), [dimension], "left")


def kpi_by_method_channel(facts: Facts) -> DataFrame:
    """Compute volume, rates and latency per payment method and channel pair."""
    return summarize(
        facts,
        METHOD_CHANNEL_KEYS,
        "total_transactions",
        "total_amount",
        "success_rate",
        "failure_rate",
        "avg_processing_time_ms",
    )


def kpi_by_day(facts: Facts) -> DataFrame:
    """Compute daily KPIs. Days without facts are omitted."""
    return summarize(facts, ["transaction_date"], *DAY_MEASURES)


KPI_TABLES: dict[str, Callable[[Facts], DataFrame]] = {
    OVERALL: kpi_overall,
    BY_USER: kpi_by_user,
    BY_METHOD: kpi_by_method,
    BY_CHANNEL: kpi_by_channel,
    BY_METHOD_CHANNEL: kpi_by_method_channel,
    BY_DAY: kpi_by_day,
}
KPI_KEYS = {
    OVERALL: (),
    BY_USER: ("user_id",),
    BY_METHOD: ("payment_method",),
    BY_CHANNEL: ("channel",),
    BY_METHOD_CHANNEL: METHOD_CHANNEL_KEYS,
    BY_DAY: ("transaction_date",),
}
TABLES = (FACTS, *KPI_TABLES)


def failure_rate_order() -> list[Column]:
    """Return the sort order for method-channel pairs: failure rate, then volume, both descending."""
    return [
        desc_nulls_last("failure_rate"),
        *desc_order(col("total_transactions"), *METHOD_CHANNEL_KEYS),
    ]


def sort_for_display(table_name: str, df: DataFrame) -> DataFrame:
    """Sort a Gold table for display. Stored files do not guarantee row order."""
    sort_order = {
        BY_METHOD: desc_order(col("total_amount"), "payment_method"),
        BY_CHANNEL: desc_order(col("total_amount"), "channel"),
        BY_METHOD_CHANNEL: failure_rate_order(),
        BY_DAY: [asc_nulls_last("transaction_date")],
    }.get(table_name)
    return df.orderBy(*sort_order) if sort_order else df
