"""Inject exact, reproducible numbers of defects to test how downstream jobs handle them.

Rows are sampled by a seeded hash of a unique key, independently for each defect type.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from paystrata.operators.sampling import (
    sample_count_condition,
    sample_fraction_condition,
)

MISSING_USER = "U_MISSING"
MISSING_TRANSACTION = "T_MISSING"


@dataclass(frozen=True)
class Defects:
    """The number or fraction of rows affected by each defect type."""

    null_email_share: float = 0.02
    copied_users: int = 5
    negative_amounts: int = 10
    orphan_transactions: int = 15
    copied_transactions: int = 8
    orphan_details: int = 5
    null_latency_share: float = 0.01


def inject_nulls(
    rows: DataFrame, column: str, fraction: float, seed: int, key: str = "row_no"
) -> DataFrame:
    """Set the column to null in an exact fraction of the rows, and flag them as ``picked``."""
    flagged = rows.withColumn(
        "picked", sample_fraction_condition(rows, key, fraction, seed, "nulls")
    )
    return _overwrite_where(flagged, column, col("picked"), lit(None))


def inject_negatives(
    rows: DataFrame, column: str, count: int, seed: int, key: str = "row_no"
) -> DataFrame:
    """Negate the column in ``count`` rows."""
    return _overwrite_where(
        rows,
        column,
        sample_count_condition(rows, key, count, seed, "negate"),
        -col(column),
    )


def inject_orphans(
    rows: DataFrame,
    column: str,
    missing_id: str,
    count: int,
    seed: int,
    key: str = "row_no",
) -> DataFrame:
    """Set the foreign key to a nonexistent parent ID in ``count`` rows."""
    return _overwrite_where(
        rows,
        column,
        sample_count_condition(rows, key, count, seed, "orphan"),
        lit(missing_id),
    )


def inject_duplicates(
    rows: DataFrame, count: int, seed: int, key: str = "row_no"
) -> DataFrame:
    """Add exact duplicates of ``count`` rows, flagged by ``is_copy``."""
    is_sampled = sample_count_condition(rows, key, count, seed, "copy")
    copy_flags = when(is_sampled, lit([False, True])).otherwise(lit([False]))
    return rows.withColumn("is_copy", explode(copy_flags))


def inject_user_defects(users: DataFrame, defects: Defects, seed: int) -> DataFrame:
    """Inject null emails, then duplicate users."""
    with_nulls = inject_nulls(users, "email", defects.null_email_share, seed).drop(
        "picked"
    )
    return inject_duplicates(with_nulls, defects.copied_users, seed)


def spoil_transactions(
    transactions: DataFrame, defects: Defects, seed: int
) -> DataFrame:
    """Inject negated amounts and orphans, then duplicates, which inherit any earlier defects."""
    return (
        transactions.transform(
            inject_negatives, "amount", defects.negative_amounts, seed
        )
        .transform(
            inject_orphans, "user_id", MISSING_USER, defects.orphan_transactions, seed
        )
        .transform(inject_duplicates, defects.copied_transactions, seed)
    )


def inject_detail_defects(details: DataFrame, defects: Defects, seed: int) -> DataFrame:
    """Inject orphaned details and null latencies."""
    with_orphans = inject_orphans(
        details, "transaction_id", MISSING_TRANSACTION, defects.orphan_details, seed
    )
    with_nulls = inject_nulls(
        with_orphans, "processing_time_ms", defects.null_latency_share, seed
    )
    return with_nulls.drop("picked")


def _overwrite_where(
    rows: DataFrame, column: str, condition: Column, value: Column
) -> DataFrame:
    return rows.withColumn(column, when(condition, value).otherwise(col(column)))
