"""Ready-to-run audit queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from paystrata.audit import flows, profiles, rejects
from paystrata.plans import gold_checks, silver
from paystrata.plans.inputs import publish_to_scratch
from paystrata.plans.refresh import Lake
from paystrata.sources.feeds import DETAILS, TRANSACTIONS, read_raw, read_raw_feed
from paystrata.sources.files import create_scratch_folder
from paystrata.sources.parquet import write_table


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw rows that reference a missing user or transaction, for follow-up with the source."""
    return rejects.orphans(read_raw(spark, data_dir))


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw row excluded from Silver so that it can be repaired.

    Full rows are written to the ``quarantine`` table, which is temporary unless ``output_dir`` is
    set. Returns each row's id and the first rule it fails.
    """
    path = f"{output_dir or create_scratch_folder(spark, 'audit')}/quarantine"
    quarantined = write_table(rejects.rejected(read_raw(spark, data_dir)), path)
    return quarantined.select("table_name", "row_no", "record_id", "reason")


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions whose duplicate records have conflicting values.

    ``differing`` lists the conflicting columns. ``valid_copy_lost`` flags ids whose first record is
    invalid and for which deduplication drops a later, valid one.
    """
    raw = read_raw(spark, data_dir)
    return rejects.find_conflicting_duplicates(raw.transactions, raw.users)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of exact statistics per raw column, for initial exploration of a feed."""
    return profiles.profile_columns(read_raw(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the emails, users and transaction ids that are frequent enough to skew a join.

    Reports values that make up roughly 0.15% or more of a column, with counts estimated by a sketch.
    """
    raw = read_raw(spark, data_dir)
    return profiles.find_frequent_values(
        {
            "users.email": raw.users.select("email"),
            "transactions.user_id": raw.transactions.select("user_id"),
            "transaction_details.transaction_id": raw.details.select("transaction_id"),
        }
    )


def gold_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily Silver and Gold amounts, with a breakdown of the difference."""
    raw = read_raw(spark, data_dir)
    transactions = silver.clean_transactions(raw.transactions, raw.users)
    return flows.reconcile_amounts(
        transactions, silver.deduplicate_feed(raw.details, DETAILS)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays per load date, to help determine when a day's data is complete.

    A transaction is late if it was ingested more than 24 hours after it was created.
    """
    return flows.compute_arrival_delays(read_raw_feed(spark, data_dir, TRANSACTIONS))


def load_volume_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed's daily row count to detect failed or duplicate loads."""
    return flows.check_load_volumes(read_raw(spark, data_dir))


def gold_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published KPI tables with the fact table by key to detect stale or incorrect data.

    If ``data_dir`` is a lake, its latest Gold version is checked. If it holds raw tables, Gold is
    built first.
    """
    warehouse = Lake(data_dir).warehouse(spark)
    if not warehouse.versions():
        warehouse = publish_to_scratch(spark, data_dir)
    return gold_checks.reconcile_kpis(warehouse.open().tables())
