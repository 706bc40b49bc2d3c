"""Forecast daily transactions per payment method as a recent level times calendar effects."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    dayofmonth,
    exp,
    explode,
    isnotnull,
    lit,
    median,
    sequence,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from paystrata.plans.gold import summarize
from paystrata.sources.parquet import materialize

HOLDOUT_DAYS = 28
TREND_WINDOW_DAYS = 14
# Lookback period for a method's level. Weights decay exponentially to 1/e on the oldest day.
LEVEL_DECAY_DAYS = 28
# Number of observed days at which a calendar effect is shrunk halfway toward no effect.
EFFECT_PRIOR_DAYS = 2

_DATE_COLUMN = "transaction_date"


def backtest(facts: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return each method's ``actual`` and ``forecast`` for the holdout, trained on earlier days."""
    valid_facts = facts.filter(isnotnull(_DATE_COLUMN) & isnotnull("payment_method"))
    counts = summarize(
        valid_facts, ["payment_method", _DATE_COLUMN], "total_transactions"
    )
    series = materialize(
        counts.withColumnRenamed("total_transactions", "actual"), "daily-volume"
    )
    end_date = series.agg(F.max(_DATE_COLUMN)).first()[0] or date.max
    start_date = end_date - timedelta(days=holdout_days - 1)
    return (
        forecast(series.filter(col(_DATE_COLUMN) < start_date), start_date, end_date)
        .join(series, ["payment_method", _DATE_COLUMN], "left")
        .select(
            "payment_method",
            _DATE_COLUMN,
            zeroifnull("actual").alias("actual"),
            "forecast",
        )
    )


def forecast(history: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Forecast a date range from each method's historical daily ``actual`` counts.

    Missing days in the lookback period count as zero and lower the level. Calendar effects are
    estimated from observed days only.
    """
    forecast_dates = explode(sequence(lit(start_date), lit(end_date))).alias(
        _DATE_COLUMN
    )
    totals = history.groupBy(_DATE_COLUMN).agg(F.sum("actual").alias("total"))
    date_range = sequence(
        lit(start_date - timedelta(days=LEVEL_DECAY_DAYS)), lit(end_date)
    )
    daily_totals = totals.join(
        history.sparkSession.tvf.explode(date_range).toDF(_DATE_COLUMN),
        _DATE_COLUMN,
        "full",
    )
    calendar = materialize(_add_calendar_effects(daily_totals, start_date), "calendar")
    levels = (
        history.join(calendar, _DATE_COLUMN)
        .groupBy("payment_method")
        .agg(F.sum(col("actual") * col("weight")).alias("level"))
    )
    return (
        levels.select("*", forecast_dates)
        .join(calendar, _DATE_COLUMN)
        .select(
            "payment_method",
            _DATE_COLUMN,
            (col("level") * col("effect")).alias("forecast"),
        )
    )


def _add_calendar_effects(daily_totals: DataFrame, start_date: date) -> DataFrame:
    """Compute each date's seasonal ``effect`` (day of week and day of month) and its ``weight``.

    Weights favor recent days and are normalized so that a weighted sum of counts gives the
    deseasonalized level.
    """

    def estimate_effect(ratio: Column, season_key: Column) -> Column:
        season_window = Window.partitionBy(season_key)
        shrinkage_factor = count(ratio).over(season_window) / (
            count(ratio).over(season_window) + EFFECT_PRIOR_DAYS
        )
        return 1 + shrinkage_factor * zeroifnull(median(ratio).over(season_window) - 1)

    trend_window = Window.orderBy(unix_date(_DATE_COLUMN)).rangeBetween(
        -TREND_WINDOW_DAYS, TREND_WINDOW_DAYS
    )
    global_window = Window.partitionBy()
    age = datediff(lit(start_date), _DATE_COLUMN)
    decay_weight = when(age.between(1, LEVEL_DECAY_DAYS), exp(-age / LEVEL_DECAY_DAYS))
    weekly = col("weekly")
    recency = col("recency")
    return (
        daily_totals.withColumn("ratio", col("total") / avg("total").over(trend_window))
        .withColumn("weekly", estimate_effect(col("ratio"), weekday(_DATE_COLUMN)))
        .withColumn(
            "effect",
            weekly * estimate_effect(col("ratio") / weekly, dayofmonth(_DATE_COLUMN)),
        )
        .withColumn("recency", decay_weight.otherwise(0.0))
        .withColumn(
            "weight", recency / F.sum(recency * col("effect")).over(global_window)
        )
        .select(_DATE_COLUMN, "effect", "weight")
    )
