"""Serving jobs that run on a directory of raw tables.

Individual insight jobs compute only the KPIs they need. Front-end jobs publish Gold to a scratch
directory and then read its tables by name, as they would in production.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from paystrata.plans import gold
from paystrata.plans.inputs import publish_to_scratch, read_facts
from paystrata.serving import insights, presentation
from paystrata.sources.feeds import CHANNELS
from paystrata.sources.parquet import materialize

log = logging.getLogger(__name__)

MONTHLY_ROLLUP_SQL = """
SELECT trunc(transaction_date, 'month') AS mes,
       sum(total_transactions) AS tx,
       avg(success_rate) AS success_rate,
       sum(total_amount) AS amount
FROM gold_kpi_by_day
GROUP BY mes
ORDER BY mes NULLS LAST
"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per month, labelled ``yyyy-MM``, to track business growth."""
    return insights.monthly_trend(gold.kpi_by_day(read_facts(spark, data_dir)))


def method_success_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment methods by ascending success percentage, to prioritize fixes."""
    return insights.method_success_ranking(_by_method(read_facts(spark, data_dir)))


def friction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot success rates for the heat map: one row per method, with api, mobile and web columns."""
    by_method_channel = gold.kpi_by_method_channel(read_facts(spark, data_dir))
    return insights.friction_matrix(by_method_channel, sorted(CHANNELS))


def top_users_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by revenue from successful payments."""
    return insights.top_users(gold.kpi_by_user(read_facts(spark, data_dir))).select(
        "position",
        "user_id",
        "user_name",
        "total_transactions",
        "revenue",
        "avg_ticket",
        "success_rate",
    )


def top_failing_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten method/channel pairs with the highest failure rates.

    Low-volume pairs are included. See ``friction_significance`` for statistical significance.
    """
    return insights.top_failing_cells(
        gold.kpi_by_method_channel(read_facts(spark, data_dir))
    )


def worst_combo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the method/channel pair with the highest failure rate, alongside the global rate.

    The global rate is 1 minus the overall success rate, so it can be negative.
    """
    facts = _materialize_facts(
        spark, data_dir, *gold.METHOD_CHANNEL_KEYS, "transaction_id", "status"
    )
    by_method_channel = gold.summarize(
        facts, gold.METHOD_CHANNEL_KEYS, "failure_rate", "total_transactions"
    )
    return insights.worst_cell(
        by_method_channel, gold.summarize(facts, [], "success_rate")
    )


def channel_latency_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the highest and lowest mean channel latency, and their ratio."""
    return insights.channel_latency_gap(_by_channel(read_facts(spark, data_dir)))


def method_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each method's share of the processed amount, to measure concentration risk."""
    return insights.method_concentration(_by_method(read_facts(spark, data_dir)))


def user_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the top fifty users' share of revenue, to measure concentration risk."""
    return insights.user_concentration(_by_user(read_facts(spark, data_dir)))


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's eight headline KPIs, formatted for display."""
    return presentation.scorecard(gold.kpi_overall(read_facts(spark, data_dir)))


def unpivot_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the overall KPIs to one unrounded metric per row, for readability in notebooks."""
    return presentation.unpivot_metrics(gold.kpi_overall(read_facts(spark, data_dir)))


def executive_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive summary: a subject and a metric for each of four risks.

    The risks are the worst-failing method/channel pair, the channel latency gap, user
    concentration and payment method concentration.
    """
    required_columns = (
        "transaction_id",
        "user_id",
        "amount",
        "status",
        "processing_time_ms",
    )
    facts = _materialize_facts(
        spark, data_dir, *gold.METHOD_CHANNEL_KEYS, *required_columns
    )
    return insights.executive_insights(
        gold.kpi_by_method_channel(facts),
        _by_channel(facts),
        _by_user(facts),
        _by_method(facts),
    )


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per data point in the dashboard's charts, ready to plot."""
    return presentation.dashboard_series(_published_kpis(spark, data_dir))


def report_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per data point in the static report's charts, ready to plot."""
    return presentation.report_series(_published_kpis(spark, data_dir))


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's method, channel and user table rows, sorted and formatted as text."""
    return presentation.report_tables(_published_kpis(spark, data_dir))


def report_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten metrics cited in the report's findings, both raw and formatted."""
    return presentation.findings(_published_kpis(spark, data_dir))


def gold_adhoc_sql(
    spark: SparkSession, data_dir: str, query: str = MONTHLY_ROLLUP_SQL
) -> DataFrame:
    """Run a read-only ad hoc SQL query against the Gold tables.

    The default query rolls up the daily KPIs by month.
    """
    warehouse = publish_to_scratch(spark, data_dir)
    log.info("Tables available: %s", ", ".join(warehouse.names()))
    return warehouse.sql(query)


def _published_kpis(spark: SparkSession, data_dir: str) -> presentation.Kpis:
    return presentation.load_kpis(publish_to_scratch(spark, data_dir))


def _materialize_facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return materialize(read_facts(spark, data_dir).select(*columns), "facts")


def _by_method(facts: DataFrame) -> DataFrame:
    return gold.summarize(facts, ["payment_method"], "total_amount", "success_rate")


def _by_channel(facts: DataFrame) -> DataFrame:
    return gold.summarize(facts, ["channel"], "avg_processing_time_ms")


def _by_user(facts: DataFrame) -> DataFrame:
    return gold.summarize(facts, ["user_id"], "revenue")
