"""Data quality checks for the Silver layer and row count audits for pipeline runs."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from paystrata.functions.money import money_sum
from paystrata.operators.reshape import union_all, union_labelled
from paystrata.plans.silver import has_valid_amount, has_valid_status
from paystrata.sources.feeds import DETAILS, Feed, Layer

log = logging.getLogger(__name__)


class QualityError(RuntimeError):
    """At least one quality check failed."""


def check_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one check result per rule in a single scan. A null outcome counts as a violation."""

    def count_violations(name: str, rule: Column) -> Column:
        violations = count_if(~rule.eqNullSafe(True))
        return struct(lit(name).alias("check_name"), violations.alias("violations"))

    violation_counts = array(
        *(count_violations(name, rule) for name, rule in rules.items())
    )
    counts = df.agg(count("*").alias("rows_checked"), violation_counts.alias("tallies"))
    return _build_check_results(counts.select("rows_checked", inline("tallies")))


def check_referential_integrity(
    name: str, child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Check that every key in ``child`` exists in ``parent``, using null-safe matching.

    Rows are pre-aggregated by key before the shuffle, so hot keys cause no skew. Null keys are
    checked outside the join, so tables bucketed by the key need no shuffle.
    """
    parent_keys = parent.select(key).distinct().withColumn("known", lit(True))
    no_null_parent = parent.agg(count_if(isnull(key))).scalar() == 0
    key_counts = (
        child.groupBy(key)
        .agg(count("*").alias("rows"))
        .join(parent_keys, key, "left")
        .withColumn(
            "orphaned", when(isnull(key), no_null_parent).otherwise(isnull("known"))
        )
    )
    counts = key_counts.agg(
        zeroifnull(F.sum("rows")).alias("rows_checked"),
        zeroifnull(F.sum(when(col("orphaned"), col("rows")))).alias("violations"),
    )
    return _build_check_results(counts.withColumn("check_name", lit(name)))


def _build_check_results(counts: DataFrame) -> DataFrame:
    passed = (col("violations") == 0).alias("passed")
    return counts.select("check_name", "rows_checked", "violations", passed)


def check_layer(layer: Layer) -> DataFrame:
    """Run the four quality checks on a layer as is: amount, status and both foreign keys."""
    value_rules = {
        "amount_positive": has_valid_amount(),
        "status_allowed": has_valid_status(),
    }
    return union_all(
        [
            check_rows(layer.transactions, value_rules),
            check_referential_integrity(
                "transaction_has_user", layer.transactions, layer.users, "user_id"
            ),
            check_referential_integrity(
                "detail_has_transaction",
                layer.details,
                layer.transactions,
                "transaction_id",
            ),
        ]
    )


def enforce(check_results: DataFrame) -> None:
    """Log every check result, then raise ``QualityError`` if any check failed."""
    results = check_results.collect()
    messages = [
        f"{row.check_name} {'passed' if row.passed else 'FAILED'}: "
        f"{row.violations} violations in {row.rows_checked} rows"
        for row in results
    ]
    for row, message in zip(results, messages):
        log.log(logging.INFO if row.passed else logging.ERROR, message)
    if not all(row.passed for row in results):
        raise QualityError("; ".join(messages))


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, column count and total amount. Gold totals must all match."""

    def summarize(df: DataFrame) -> DataFrame:
        amounts = [
            col(name) for name in ("amount", "total_amount") if name in df.columns
        ]
        return df.agg(
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            (money_sum(amounts[0]) if amounts else lit(None).cast("double")).alias(
                "amount_sum"
            ),
        )

    return union_labelled(
        {name: summarize(df) for name, df in tables.items()}, "table_name"
    )


def row_audit(before: Layer, after: Layer) -> DataFrame:
    """Count the input, output and discarded rows per table between two layers."""

    def count_rows(input_df: DataFrame, output_df: DataFrame) -> DataFrame:
        combined = union_labelled(
            {"in": input_df.select(), "out": output_df.select()}, "side"
        )
        return combined.agg(
            count_if(col("side") == "in").alias("rows_in"),
            count_if(col("side") == "out").alias("rows_out"),
        )

    output_tables = after.by_name()
    counts = {
        name: count_rows(df, output_tables[name])
        for name, df in before.by_name().items()
    }
    discarded = col("rows_in") - col("rows_out")
    return union_labelled(counts, "table_name").withColumn("discarded", discarded)


def reconcile_row_counts(
    bronze: Layer, audit: DataFrame, facts: DataFrame
) -> DataFrame:
    """Reconcile each feed's row counts across Bronze, Silver (from ``row_audit``) and Gold.

    ``text_length`` and ``multiline_rows`` are control totals that the source system can reproduce.
    """

    def compute_metrics(feed: Feed, df: DataFrame) -> DataFrame:
        text = concat_ws(
            "", *(name for name, dtype in feed.columns.items() if dtype == "string")
        )
        gold_count = count("*") if feed is DETAILS else count_distinct(feed.key)
        return df.agg(
            count_if(text.contains("\n") | text.contains("\r")).alias("multiline_rows"),
            zeroifnull(F.sum(length(text))).alias("text_length"),
        ).withColumn("in_gold", facts.agg(gold_count).scalar())

    feed_metrics = {
        feed.name: compute_metrics(feed, df) for feed, df in bronze.by_feed()
    }
    return audit.join(
        union_labelled(feed_metrics, "table_name"), "table_name"
    ).selectExpr(
        "table_name AS feed",
        "rows_in AS bronze_rows",
        "multiline_rows",
        "text_length",
        "rows_out AS silver_rows",
        "discarded",
        "in_gold",
    )
