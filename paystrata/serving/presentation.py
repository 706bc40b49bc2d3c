"""Metrics, chart series and formatted tables for display in a front end."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from paystrata.functions import formats
from paystrata.operators.ranking import rank_summary
from paystrata.operators.reshape import to_long, union_labelled
from paystrata.plans import gold
from paystrata.serving import insights
from paystrata.sources.warehouse import Warehouse

Kpis = Mapping[str, DataFrame]

_INSIGHT_FORMATTERS = {
    "friction": {
        "failure_rate": formats.as_percent,
        "total_transactions": formats.as_whole,
        "global_failure_rate": formats.as_percent,
    },
    "latency_gap": {
        "slowest_ms": formats.as_milliseconds,
        "fastest_ms": formats.as_milliseconds,
        "ratio": formats.as_ratio,
    },
    "method_concentration": {
        "total_amount": formats.as_money,
        "share_pct": lambda percent: formats.as_whole(percent, "%"),
        "success_rate": formats.as_percent,
    },
    "user_concentration": {
        "top_users_share": lambda share: formats.as_whole(share * 100, "%")
    },
}


def load_kpis(warehouse: Warehouse) -> Kpis:
    """Load the six latest published KPI tables, keyed by name. Raises if Gold is missing."""
    published = warehouse.open()
    return {name: published.table(name) for name in gold.KPI_TABLES}


def scorecard(overall: DataFrame) -> DataFrame:
    """Return the eight headline KPIs as rows of ``metric`` and formatted ``value``."""
    formatters = {
        "total_transactions": formats.as_count,
        "total_users": formats.as_count,
        "total_amount": formats.as_money,
        "success_rate": formats.as_percent,
        "avg_amount": formats.as_money,
        "total_amount_success": formats.as_money,
        "avg_processing_time_ms": formats.as_milliseconds,
    }
    metrics = {name: formatter(col(name)) for name, formatter in formatters.items()}
    period = formats.format_period(
        col("first_transaction_at"), col("last_transaction_at")
    )
    return to_long(overall, {**metrics, "period": period}, "metric", "value")


def unpivot_metrics(df: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame into one ``metric`` and unformatted ``value`` per column."""
    values = {
        name: (
            formats.format_plain_number(col(name))
            if dtype == "double"
            else col(name).cast("string")
        )
        for name, dtype in df.dtypes
    }
    return to_long(df, values, "metric", "value")


def findings(kpis: Kpis) -> DataFrame:
    """Return the metrics of each ``insight`` as ``figure``, ``subject``, ``value`` and ``shown``.

    ``shown`` is the formatted value. Always returns ten rows, with nulls where Gold has no data.
    """
    sources = {
        "friction": insights.worst_cell(
            kpis[gold.BY_METHOD_CHANNEL], kpis[gold.OVERALL]
        ),
        "latency_gap": insights.channel_latency_gap(kpis[gold.BY_CHANNEL]),
        "method_concentration": insights.method_concentration(
            kpis[gold.BY_METHOD]
        ).filter("is_top"),
        "user_concentration": insights.user_concentration(kpis[gold.BY_USER]),
    }

    def build_struct(
        insight: str, name: str, formatter: Callable[[Column], Column]
    ) -> Column:
        value = F.max(name).cast("double")
        return struct(
            lit(name), F.max(insights.subject(insight)), value, formatter(value)
        )

    def build_metrics(insight: str) -> DataFrame:
        structs = array(
            *(
                build_struct(insight, *item)
                for item in _INSIGHT_FORMATTERS[insight].items()
            )
        )
        aggregated = sources[insight].agg(structs.alias("listed"))
        return aggregated.select(
            inline("listed").alias("figure", "subject", "value", "shown")
        )

    return union_labelled(
        {insight: build_metrics(insight) for insight in _INSIGHT_FORMATTERS}, "insight"
    )


def format_insights(kpis: Kpis) -> DataFrame:
    """Return the four executive insights with formatted values."""
    insights_df = insights.executive_insights(
        by_cell=kpis[gold.BY_METHOD_CHANNEL],
        by_channel=kpis[gold.BY_CHANNEL],
        by_user=kpis[gold.BY_USER],
        by_method=kpis[gold.BY_METHOD],
    )
    value = col("value")
    is_ratio = col("insight") == "latency_gap"
    return insights_df.withColumn(
        "value",
        when(is_ratio, formats.as_ratio(value)).otherwise(formats.as_percent(value)),
    )


def dashboard_series(kpis: Kpis) -> DataFrame:
    """Return the data points for the dashboard's eight charts."""
    by_method = kpis[gold.BY_METHOD]
    return _union_chart_series(
        **_shared_charts(kpis),
        method_transactions=_to_chart_points(
            by_method, "payment_method", col("total_transactions")
        ),
        method_success_pct=_to_chart_points(
            by_method, "payment_method", col("success_rate") * 100
        ),
        channel_success_rate=_to_chart_points(
            kpis[gold.BY_CHANNEL], "channel", col("success_rate")
        ),
    )


def report_series(kpis: Kpis) -> DataFrame:
    """Return the data points for the static report's six charts."""
    method_amount = _to_chart_points(
        kpis[gold.BY_METHOD], "payment_method", col("total_amount")
    )
    return _union_chart_series(**_shared_charts(kpis), method_amount=method_amount)


def report_tables(kpis: Kpis) -> DataFrame:
    """Return the static report's formatted tables of methods, channels and top users."""

    def rank_by_amount(df: DataFrame, label_col: str) -> DataFrame:
        ranked = rank_summary(df, insights.amount_desc_order("total_amount", label_col))
        return ranked.withColumns(
            {"label": col(label_col), "amount": col("total_amount")}
        )

    top_users = insights.top_users(kpis[gold.BY_USER])
    sections = {
        "method": rank_by_amount(kpis[gold.BY_METHOD], "payment_method"),
        "channel": rank_by_amount(kpis[gold.BY_CHANNEL], "channel").drop("avg_ticket"),
        "top_users": top_users.withColumnsRenamed(
            {"user_name": "label", "revenue": "amount"}
        ),
    }
    formatters = {
        "total_transactions": formats.as_count,
        "amount": formats.as_money,
        "avg_ticket": formats.as_money,
        "success_rate": formats.as_percent,
        "avg_processing_time_ms": formats.as_truncated,
    }
    return union_labelled(sections, "section").select(
        "section",
        "position",
        "label",
        *(formatter(col(name)).alias(name) for name, formatter in formatters.items()),
    )


def _shared_charts(kpis: Kpis) -> dict[str, DataFrame]:
    by_month = insights.monthly_trend(kpis[gold.BY_DAY])
    by_channel = kpis[gold.BY_CHANNEL]
    by_cell = kpis[gold.BY_METHOD_CHANNEL]
    top_users = insights.top_users(kpis[gold.BY_USER])
    return {
        "monthly_transactions": _to_chart_points(
            by_month, "mes", col("total_transactions")
        ),
        "monthly_success_rate": _to_chart_points(by_month, "mes", col("success_rate")),
        "channel_latency_ms": _to_chart_points(
            by_channel, "channel", col("avg_processing_time_ms")
        ),
        "friction": _to_chart_points(
            by_cell.filter(isnotnull("channel")),
            "payment_method",
            col("success_rate"),
            "channel",
        ),
        "top_user_revenue": _to_chart_points(
            top_users, "user_id", col("revenue"), "user_name"
        ),
    }


def _to_chart_points(
    df: DataFrame, label_col: str, value: Column, sublabel_col: str | None = None
) -> DataFrame:
    return df.select(
        col(label_col).alias("label"),
        (col(sublabel_col) if sublabel_col else lit(None).cast("string")).alias(
            "sublabel"
        ),
        value.cast("double").alias("value"),
    )


def _union_chart_series(**charts: DataFrame) -> DataFrame:
    return union_labelled(charts, "chart").filter(
        isnotnull("label") & isnotnull("value")
    )
